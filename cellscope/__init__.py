"""cellscope: Spark-native capacity planning for LTE networks.

Every job is a function from DataFrames (or a table folder) to a DataFrame:
validation of uploaded busy-cell lists, neighbour search by a distributed
radius join, remedy decisions, density clustering of located handset
samples, K-means centres, convex hulls, and a searchable, exportable
history of past diagnoses.
"""

__version__ = "0.1.0"
