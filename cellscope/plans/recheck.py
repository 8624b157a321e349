"""Do the remedies of past diagnoses still hold?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.operators import remedy as R
from cellscope.plans import inputs
from cellscope.plans.batch import KEY, BatchParams, diagnose


def recheck(history: DataFrame, cells: DataFrame, load: DataFrame, mr_raw: DataFrame,
            params: BatchParams = BatchParams()) -> DataFrame:
    """Diagnose every cell of ``history`` again.

    Returns per cell the time of its last diagnosis, the actions stored then,
    those that today's tables call for, and whether they differ.
    """
    runs = history.groupBy(*KEY, "finish_time").agg(F.collect_set(R.action_of_result(F.col("result"))).alias("actions"))
    last = runs.groupBy(*KEY).agg(F.max(F.struct("finish_time", F.array_sort("actions").alias("actions"))).alias("last"))
    no_text = {c: F.lit(None).cast("string") for c in ("file", "province", "city", "cellname")}
    requests = history.select(*KEY).distinct().withColumns({**no_text, "row_no": F.lit(0).cast("long")})
    today = (diagnose(requests, cells, load, mr_raw, params, lists=False)
             .groupBy(*KEY).agg(F.array_sort(F.collect_set("action")).alias("current_actions")))
    return last.join(today, KEY).select(
        *KEY, "last.finish_time", F.col("last.actions").alias("stored_actions"), "current_actions",
        (F.col("last.actions") != F.col("current_actions")).alias("changed"))


def recheck_stored_remedies(spark: SparkSession, base: str) -> DataFrame:
    """Stored remedies beside those that today's inventory, load and samples
    call for."""
    return recheck(inputs.history(spark, base), inputs.cells(spark, base), inputs.cell_load(spark, base),
                   inputs.mr_samples(spark, base))
