"""Busiest hours of cells, counted from the stream of located samples.

Samples arrive by hour, some after the hour in which they were taken.  Each
micro-batch is reduced to counts per cell and hour and stored under its own
number.  A batch that is repeated after a stop replaces its earlier counts, so
none is lost or counted twice.  No state is held between batches, hence a
sample counts however late it comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellscope.functions.values import cell_no_to_int
from cellscope.session import scratch_path
from cellscope.sources.sinks import exists
from cellscope.sources.tables import stream_path

CELL_DAY = ["enbid", "cellid", "stat_date"]
COUNTS = "enbid int, cellid int, stat_date date, hour int, n long, n_late long, batch long"


def hour_counts(samples: DataFrame) -> DataFrame:
    """Samples per cell and hour of measurement, and how many arrived later."""
    taken = F.col("start_time")
    parts = {"year": F.year(taken), "month": F.month(taken), "day": F.day(taken), "hour": F.hour(taken)}
    on_time = F.lit(True)
    for name, part in parts.items():
        on_time = on_time & (F.col(name) == part)
    rows = samples.select(
        F.col("enb_id").cast("int").alias("enbid"), cell_no_to_int("cell_no").alias("cellid"),
        F.to_date(taken).alias("stat_date"), parts["hour"].alias("taken_hour"), on_time.alias("on_time"))
    return (rows.filter("enbid is not null and cellid is not null")
            .groupBy(*CELL_DAY, F.col("taken_hour").alias("hour"))
            .agg(F.count("*").alias("n"), F.count_if(~F.col("on_time")).alias("n_late")))


def start(spark: SparkSession, source: str, target: str, checkpoint: str,
          files_per_batch: int | None = None) -> StreamingQuery:
    """Count all samples that ``source`` holds now and haven't been counted, then stop."""
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def count(batch: DataFrame, number: int) -> None:
        hour_counts(batch).write.mode("overwrite").parquet(f"{target}/batch={number}")

    return (reader.parquet(source).writeStream.foreachBatch(count)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def busiest_hours(counts: DataFrame) -> DataFrame:
    """The hour with the most samples of each cell and day, ties to the earliest."""
    hours = counts.groupBy(*CELL_DAY, "hour").agg(F.sum("n").alias("n"), F.sum("n_late").alias("n_late"))
    top = F.max(F.struct("n", (-F.col("hour")).alias("back")))
    return hours.groupBy(*CELL_DAY).agg(top.alias("top"), F.sum("n").alias("n_day"), F.sum("n_late").alias("n_late")) \
        .select(*CELL_DAY, (-F.col("top.back")).alias("busy_hour"), F.col("top.n").alias("n_busy"), "n_day", "n_late")


def cell_busy_hours(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Each cell's busiest hour of each day, to choose the hour to diagnose.

    Give the same ``root`` again to go on where an earlier run stopped.
    """
    root = root or scratch_path(spark, "busy-hours")
    start(spark, stream_path(base, "mr_samples"), f"{root}/counts", f"{root}/checkpoint").awaitTermination()
    if not exists(spark, f"{root}/counts"):  # nothing has arrived yet
        return busiest_hours(spark.createDataFrame([], COUNTS))
    return busiest_hours(spark.read.schema(COUNTS).parquet(f"{root}/counts"))
