"""Operators that prepare text for training language models.

Each module holds one operator with its general interface, followed by a
thin function of ``(spark, tables)`` that applies it to a whole table.
"""
