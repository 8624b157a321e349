"""Load of cells from day to day, and what a diagnosis changed about it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellscope.functions.load import is_high_load
from cellscope.functions.values import finite_or_null
from cellscope.plans import inputs

KEY = ["enbid", "cellid"]
MEASURES = {"pdcp_up_flow": "up_change", "pdcp_down_flow": "down_change", "prb_percent": "prb_change"}


def cell_days(daily: DataFrame) -> DataFrame:
    """One row per cell and day: the largest value of each measure, and
    whether any single row of that day is highly loaded."""
    finite = daily.select(*KEY, "stat_date", *[finite_or_null(m).alias(m) for m in MEASURES])
    return finite.groupBy(*KEY, "stat_date").agg(
        *[F.max(m).alias(m) for m in MEASURES], F.bool_or(is_high_load()).alias("is_high"))


def load_trend(daily: DataFrame, cells: DataFrame) -> DataFrame:
    """Each cell day on each band of the cell, with the change since the day
    before and the length of the current run of highly loaded days.

    The windows run within one cell, whose rows are bounded by the calendar.
    """
    by_day = Window.partitionBy(*KEY).orderBy("stat_date")
    follows = F.lag("stat_date").over(by_day) == F.date_sub("stat_date", 1)
    goes_on = F.coalesce(follows & F.lag("is_high").over(by_day), F.lit(False))
    days = cell_days(daily).withColumns({
        **{change: F.when(follows, F.col(m) - F.lag(m).over(by_day)) for m, change in MEASURES.items()},
        "run_start": F.when(F.col("is_high") & ~goes_on, F.col("stat_date"))})
    run_length = F.date_diff("stat_date", F.last("run_start", ignorenulls=True).over(by_day)) + 1
    days = days.withColumn("high_days", F.when(F.col("is_high"), run_length).otherwise(0))
    bands = cells.select(*[F.col(k).cast("long").alias(k) for k in KEY], "freq_id").distinct()
    return days.join(bands, KEY, "left").select(
        *KEY, "freq_id", "stat_date", *MEASURES, *MEASURES.values(), "is_high", "high_days")


def remedy_text(result: Column) -> Column:
    """The remedy in a stored result, without the positions that follow it.

    Null unless the result is one JSON string, or a list that starts with one.
    """
    # Within brackets, text after the value makes the whole invalid or longer.
    whole = F.try_parse_json(F.concat(F.lit("["), result, F.lit("]")))
    value = F.when(F.try_variant_get(whole, "$[1]", "variant").isNull(),
                   F.try_variant_get(whole, "$[0]", "variant"))
    value = F.when(F.schema_of_variant(value).startswith("ARRAY"),
                   F.try_variant_get(value, "$[0]", "variant")).otherwise(value)
    text = F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
    return F.substring_index(text, "[", 1)


def load_around_diagnoses(history: DataFrame, daily: DataFrame, days: int = 7) -> DataFrame:
    """Per remedy: the share of highly loaded days in the ``days`` days before
    and after a diagnosis, over diagnoses with load on both sides.

    Each diagnosis asks for its own calendar days, so the join is on equal
    keys, and a cell diagnosed often is spread over its days.
    """
    diagnoses = history.select(
        F.col("enbid").cast("long").alias("enbid"), F.col("cellid").cast("long").alias("cellid"),
        "finish_time", remedy_text(F.col("result")).alias("remedy")).distinct()
    offsets = F.array(*[F.lit(d) for d in range(-days, days + 1) if d])
    asked = diagnoses.withColumn("offset", F.explode(offsets)).withColumn(
        "stat_date", F.date_add(F.to_date("finish_time"), F.col("offset")))
    before, high = F.col("offset") < 0, F.col("is_high")
    sides = asked.join(cell_days(daily).select(*KEY, "stat_date", "is_high"), KEY + ["stat_date"]).groupBy(
        *KEY, "finish_time", "remedy").agg(
        F.count_if(before).alias("days_before"), F.count_if(before & high).alias("high_before"),
        F.count_if(~before).alias("days_after"), F.count_if(~before & high).alias("high_after"))
    return sides.filter("days_before > 0 and days_after > 0").groupBy("remedy").agg(
        F.count("*").alias("n_diagnoses"),
        (F.sum("high_before") / F.sum("days_before")).alias("high_before"),
        (F.sum("high_after") / F.sum("days_after")).alias("high_after"))


def cell_load_trend(spark: SparkSession, base: str) -> DataFrame:
    """Day-to-day load of every cell and band, to see which busy cells stay busy."""
    return load_trend(inputs.cell_load_daily(spark, base), inputs.cells(spark, base))


def load_after_diagnosis(spark: SparkSession, base: str) -> DataFrame:
    """Whether diagnosed cells were less often highly loaded afterwards, per remedy."""
    return load_around_diagnoses(inputs.history(spark, base), inputs.cell_load_daily(spark, base))
