"""End-to-end jobs.  Functions named after a report take ``(spark, base)``,
where ``base`` is the folder holding the application's Parquet tables;
the others compose operators over DataFrames."""
