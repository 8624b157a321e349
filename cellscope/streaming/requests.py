"""Continuous diagnosis of uploaded busy-cell lists.

Upload rows arrive as files in a folder (one or more uploads per file).
A file stream feeds ``foreachBatch``: every upload in a micro-batch is
validated, the accepted ones are diagnosed as separate runs (their finish time
is when their last rows arrived), their rows are appended to the history in a
per-upload partition and unseen cells are registered in the catalogue.
Rejected uploads are kept with their errors.

The checkpoint records which input files were processed, so a restart
resumes where the stream stopped.  ``foreachBatch`` is at-least-once; each
upload's history partition is overwritten on a replay, and the catalogue
insert is an anti-join, so a replay neither loses nor doubles rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from cellscope.operators import validation as V
from cellscope.plans.batch import BatchParams, diagnose
from cellscope.plans.runner import history_rows
from cellscope.schemas import REQUEST_ROWS
from cellscope.session import stored
from cellscope.sources import sinks
from cellscope.sources.tables import stream_path


def run_id_of(file_col) -> F.Column:
    """Partition-safe identifier of an upload file."""
    return F.sha2(file_col, 256)


def receive(batch: DataFrame, number: int, target: str, now: dt.datetime) -> DataFrame:
    """Store a micro-batch's rows with their time of arrival, and return all
    rows so far of the uploads in it.

    An upload cut over two batches is thus whole again in the second.  Rows are
    kept in a folder per upload, so a batch reads those of its own uploads only.
    A batch that is repeated after a stop keeps the rows and time of its first storing.
    """
    spark, done = batch.sparkSession, f"{target}/_batches/{number}"
    rows = batch.withColumn("upload", run_id_of(F.col("file")))
    if not sinks.exists(spark, f"{done}/_SUCCESS"):
        arrived = rows.withColumn("received_at", F.lit(now).cast("timestamp_ntz")).withColumn("batch", F.lit(number).cast("long"))
        (arrived.repartition("upload").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("upload", "batch").parquet(target))
        # The names of the batch's uploads, written last: the batch is stored.
        rows.select("upload").distinct().write.mode("overwrite").parquet(done)
    names = [r.upload for r in spark.read.schema("upload string").parquet(done).collect()]
    schema = StructType([*REQUEST_ROWS.fields, StructField("received_at", TimestampNTZType()),
                         StructField("upload", StringType()), StructField("batch", LongType())])
    if not names:
        return spark.createDataFrame([], REQUEST_ROWS).withColumn("finish_time", F.lit(now).cast("timestamp_ntz"))
    so_far = (spark.read.schema(schema).option("basePath", target).parquet(*(f"{target}/upload={n}" for n in names))
              .filter(F.col("batch") <= number))
    finish = so_far.groupBy("file").agg(F.max("received_at").alias("finish_time"))
    return so_far.drop("received_at", "upload", "batch").join(finish, "file")


def process_uploads(batch: DataFrame, number: int, cells: DataFrame, load: DataFrame, mr_raw: DataFrame,
                    history_target: str, catalog_target: str, errors_target: str, received_target: str,
                    params: BatchParams = BatchParams(),
                    clock=lambda: dt.datetime.now().replace(microsecond=0)) -> None:
    """Validate and diagnose every upload of a micro-batch, then persist."""
    uploads = stored(receive(batch, number, received_target, clock()), "uploads")
    summary = V.validation_summary(uploads)
    summary.filter(F.col("status") != 0).withColumn("run_id", run_id_of(F.col("file"))).write \
        .mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id") \
        .parquet(errors_target)
    requests = V.accepted_requests(uploads, "finish_time")
    if requests.isEmpty():
        return
    diagnosed = diagnose(requests, cells, load, mr_raw, params)
    rows = stored(history_rows(diagnosed, F.col("finish_time"), run_id_of(F.col("file"))), "rows")
    # Each upload is its own run, so row positions start again in each.
    first = rows.groupBy("file").agg(F.min("row_index").alias("first"))
    rows = rows.join(first, "file").withColumn("row_index", F.col("row_index") - F.col("first")).drop("first")
    sinks.append_history(rows, history_target)
    sinks.register_cells(rows, catalog_target)


def accepted_history(spark: SparkSession, history_target: str, errors_target: str) -> DataFrame:
    """Stored runs, but for uploads whose later part turned out faulty."""
    rejected = spark.read.schema("file string").parquet(errors_target)
    return sinks.read_history(spark, history_target).join(rejected, "file", "left_anti")


def start(spark: SparkSession, source: str, cells: DataFrame, load: DataFrame, mr_raw: DataFrame,
          history_target: str, catalog_target: str, errors_target: str, received_target: str, checkpoint: str,
          params: BatchParams = BatchParams(), files_per_batch: int | None = None,
          available_now: bool = True) -> StreamingQuery:
    """Start the stream over ``source`` (a folder or glob of Parquet upload rows)."""
    reader = spark.readStream.schema(REQUEST_ROWS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source)

    def each(batch: DataFrame, epoch_id: int) -> None:
        process_uploads(batch, epoch_id, cells, load, mr_raw, history_target, catalog_target,
                        errors_target, received_target, params)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


STREAM_SCHEMA = ("file string, row_no long, enbid int, cellid int, cellname string, freq_id int, lng double, lat double, "
                 "scene string, indoor string, action string, n_sites int, finish_time timestamp_ntz")
STREAM_COLUMNS = ["file", "row_no", "enbid", "cellid", "cellname", "freq_id", "lng", "lat", "scene",
                  "indoor", "action", "n_sites", "finish_time"]


def diagnose_request_stream(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Run the upload stream over the stored upload rows until all available
    files are processed; returns the history it appended."""
    from cellscope.plans import inputs
    from cellscope.session import scratch_path
    root = root or scratch_path(spark, "request-stream")
    q = start(spark, stream_path(base, "request_rows"), inputs.cells(spark, base),
              inputs.cell_load(spark, base), inputs.mr_samples(spark, base),
              f"{root}/history", f"{root}/catalog", f"{root}/errors", f"{root}/received",
              f"{root}/checkpoint")
    q.awaitTermination()
    if not sinks.exists(spark, f"{root}/history"):  # every upload was rejected
        return spark.createDataFrame([], STREAM_SCHEMA)
    return accepted_history(spark, f"{root}/history", f"{root}/errors").select(*STREAM_COLUMNS)
