"""How likely is each cell to be highly loaded in the coming days?

A cell's next days depend on its latest state, its last three days and its
share of highly loaded days so far.  How strongly, is counted in the past: for
every earlier day, cells in a like position are followed for seven days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellscope.functions.load import is_high_load
from cellscope.plans import inputs

KEY = ["enbid", "cellid"]

#: Days ahead that are forecast.
DAYS = 7
#: A cell's own share counts as much as this many past cases.
OWN_WEIGHT = 3
#: What makes positions alike; with the days ahead, these have 336 values at most.
LIKE = ["latest", "share_step", "recent_step"]


def positions_of(days: DataFrame) -> DataFrame:
    """For each day of a cell (enbid, cellid, stat_date, high as 0 or 1), what
    was known at its end."""
    by_day = Window.partitionBy(*KEY).orderBy(F.unix_date("stat_date"))
    so_far, recent = by_day.rangeBetween(Window.unboundedPreceding, 0), by_day.rangeBetween(-2, 0)
    share = F.avg("high").over(so_far)
    # The cell's share stands in for days that are missing.
    lately = (F.sum("high").over(recent) + share) / (F.count("high").over(recent) + 1)
    return days.select(*KEY, "stat_date", share.alias("share"), F.col("high").alias("latest"),
                       F.round(share * 5).cast("int").alias("share_step"), F.round(lately * 3).cast("int").alias("recent_step"))


def forecast(load: DataFrame, last_day: dt.date) -> DataFrame:
    """The chance that a cell is highly loaded, per cell and day of the week
    after ``last_day``.  Only rows of ``load`` up to that day are used."""
    past = load.filter(F.col("stat_date") <= F.lit(last_day))
    days = past.groupBy(*KEY, "stat_date").agg(F.max(is_high_load().cast("int")).alias("high"))
    known = positions_of(days)
    ahead = F.explode(F.sequence(F.lit(1), F.lit(DAYS))).alias("ahead")
    later = known.select(*KEY, *LIKE, "stat_date", ahead).withColumn("stat_date", F.expr("date_add(stat_date, ahead)"))
    cases = later.join(days, [*KEY, "stat_date"]).groupBy(*LIKE, "ahead").agg(F.sum("high").alias("n_high"), F.count("high").alias("n"))

    latest = known.groupBy(*KEY).agg(F.max_by(F.struct("share", *LIKE), "stat_date").alias("now")).select(*KEY, "now.*", ahead)
    n_high, n = F.coalesce("n_high", F.lit(0)), F.coalesce("n", F.lit(0))
    return latest.join(F.broadcast(cases), [*LIKE, "ahead"], "left").select(
        *KEY, F.date_add(F.lit(last_day), F.col("ahead")).alias("stat_date"),
        ((n_high + OWN_WEIGHT * F.col("share")) / (n + OWN_WEIGHT)).alias("p_high"))


def busy_cell_forecast(spark: SparkSession, base: str, last_day: dt.date = dt.date(2018, 7, 24)) -> DataFrame:
    """The chance of high load for every cell on each of the next seven days."""
    return forecast(inputs.cell_load_daily(spark, base), last_day)
