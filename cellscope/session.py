"""Session helpers: a tuned SparkSession and shared scratch folders.

Iterative jobs (connected components, K-means) cut their lineage with
``DataFrame.checkpoint()``; the checkpoint folder must be on storage that
all executors share, so it is read from the session's
``spark.checkpoint.dir`` setting.  Only where that setting is absent (a
laptop or a test) does :func:`ensure_checkpoint_dir` pick a folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that every job relies on: adaptive execution to coalesce small
# shuffles and split skewed join partitions, and wall-clock timestamps.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "cellscope",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, default: str | None = None) -> str:
    """Register the session's checkpoint folder with the SparkContext.

    The folder comes from ``spark.checkpoint.dir``.  Only when that setting is
    absent is it ``default``, or else a folder in the session's warehouse,
    which executors share too.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = sc.getCheckpointDir() or default or f"{warehouse}/checkpoints"
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its file system's scheme: a path without one belongs to
    the cluster's default file system, not to each executor's own disk."""
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    fs = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    uri = fs.makeQualified(place).toString()
    return "file://" + uri.removeprefix("file:") if uri.startswith("file:/") and not uri.startswith("file://") else uri


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A fresh, unique folder path below the shared checkpoint folder."""
    root = qualified(spark, ensure_checkpoint_dir(spark)).rstrip("/")
    return f"{root}/{prefix}-{uuid.uuid4().hex}"


def stored(df: DataFrame, prefix: str = "table") -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back, which
    cuts its lineage and keeps it from being computed again."""
    path = scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
