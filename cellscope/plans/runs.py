"""Reports over the run log: state, duration, progress and order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.functions.values import elapsed_seconds
from cellscope.operators.positions import with_positions
from cellscope.plans import inputs
from cellscope.schemas import DEFAULT_AS_OF

UNKNOWN = "UNKNOWN"
STARTED = "STARTED"


def with_state(runs: DataFrame, run_state: DataFrame) -> DataFrame:
    """Runs with their task state (``UNKNOWN`` when none); orphan states drop."""
    st = run_state.select("task_id", "status", "date_done", "stage1_pct", "stage2_pct")
    out = runs.join(st, "task_id", "left")
    return out.withColumn("status", F.coalesce(F.col("status"), F.lit(UNKNOWN)))


def report(runs: DataFrame, run_state: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Run report, newest first: started runs show elapsed time and their
    stage progress and can be stopped; all others show the stored runtime
    and 100 percent."""
    r = with_state(runs, run_state)
    started = F.col("status") == F.lit(STARTED)
    now = F.lit(as_of).cast("timestamp_ntz")
    out = r.select(
        "id", "task_id", "name", "create_date", "status",
        started.alias("can_stop"),
        F.when(started, elapsed_seconds(F.col("create_date"), now).cast("double"))
         .otherwise(F.col("runtime")).alias("duration_s"),
        F.when(started, F.col("stage1_pct")).otherwise(F.lit(100)).cast("int").alias("stage1_pct"),
        F.when(started, F.col("stage2_pct")).otherwise(F.lit(100)).cast("int").alias("stage2_pct"))
    return out.orderBy(F.col("create_date").desc(), F.col("id").desc())


def run_report(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return report(inputs.runs(spark, base), inputs.run_state(spark, base), as_of)


def runs_with_state(spark: SparkSession, base: str) -> DataFrame:
    r = with_state(inputs.runs(spark, base), inputs.run_state(spark, base))
    return r.select("id", "task_id", "create_date", "status", "date_done")


def newest_runs(spark: SparkSession, base: str) -> DataFrame:
    """Runs numbered newest first (ties by id, descending)."""
    r = inputs.runs(spark, base).select("id", "name", "create_date")
    p = with_positions(r, [F.col("create_date").desc(), F.col("id").desc()])
    return p.select("id", "name", "create_date", (F.col("position") + 1).cast("int").alias("rank"))
