"""One build plan from the new-site proposals of all stored diagnoses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.functions.geo import NEIGHBOR_RADIUS_M, haversine_m
from cellscope.operators.neighbors import radius_join
from cellscope.plans import inputs
from cellscope.session import stored

KEY = ["enbid", "cellid"]
SITE = ["lng", "lat"]
NUMBER = r"([-+]?[0-9]+(?:\.[0-9]+)?)"
POSITION = rf"\[\s*{NUMBER}\s*,\s*{NUMBER}\s*\]"


def current_proposals(history: DataFrame) -> DataFrame:
    """The positions that each cell's newest diagnosis proposes."""
    newest = history.groupBy(*KEY).agg(F.max("finish_time").alias("finish_time"))
    # Results without a position leave before the join.
    rows = history.filter(F.col("result").contains("[")).select(*KEY, "finish_time", "result").distinct()
    found = [F.regexp_extract_all("result", F.lit(POSITION), F.lit(i)) for i in (1, 2)]
    site = F.explode(F.arrays_zip(found[0].alias("lng"), found[1].alias("lat")))
    return (rows.join(newest, KEY + ["finish_time"], "left_semi").select(*KEY, site.alias("site"))
            .select(*KEY, *[F.col(f"site.{c}").cast("double").alias(c) for c in SITE]).distinct())


def spaced_sites(proposals: DataFrame, spacing_m: float = NEIGHBOR_RADIUS_M) -> DataFrame:
    """Keep the best supported proposals that stand ``spacing_m`` apart, and
    count for each the proposals and cells that it serves.

    A proposal's support is the number of cells that propose it or a position
    near it.  Each pass keeps every open proposal that no better open one is
    near to, and closes those around it; this gives what taking them one by one
    in order would, with far fewer passes than proposals.
    """
    proposals = stored(proposals, "proposals")
    sites = proposals.select(*SITE).distinct()
    other = sites.select(F.col("lng").alias("nb_lng"), F.col("lat").alias("nb_lat"))
    one_way = (radius_join(sites, other, spacing_m)
               .filter(F.struct("lng", "lat") < F.struct("nb_lng", "nb_lat"))
               .withColumn("distance_m", haversine_m("lng", "lat", "nb_lng", "nb_lat"))
               .filter(F.col("distance_m") < spacing_m))
    one_way = stored(one_way.select(F.struct("lng", "lat").alias("a"), F.struct(
        F.col("nb_lng").alias("lng"), F.col("nb_lat").alias("lat")).alias("b"), "distance_m"), "near")
    near = one_way.unionByName(one_way.select(F.col("b").alias("a"), F.col("a").alias("b"), "distance_m"))

    asked = proposals.select(*KEY, F.struct(*SITE).alias("site"))
    reached = asked.join(near.select(F.col("a").alias("site"), "b"), "site").select(*KEY, F.col("b").alias("site"))
    support = stored(asked.unionByName(reached.select(*KEY, "site")).distinct().groupBy("site")
                     .agg((-F.count("*")).alias("rank")).select("site", F.struct("rank", "site").alias("place")),
                     "support")

    place_a = support.select(F.col("site").alias("a"), F.col("place").alias("place_a"))
    place_b = support.select(F.col("site").alias("b"), F.col("place").alias("place_b"))
    worse = stored(near.join(place_a, "a").join(place_b, "b").filter("place_a < place_b").select("a", "b"), "order")
    closed = []
    while not worse.isEmpty():
        beaten = worse.select(F.col("b").alias("a")).distinct()
        out = stored(worse.join(beaten, "a", "left_anti").select(F.col("b").alias("site")).distinct(), "closed")
        closed.append(out)
        worse = stored(worse.join(out.withColumnRenamed("site", "a"), "a", "left_anti")
                       .join(out.withColumnRenamed("site", "b"), "b", "left_anti"), "order")

    kept = support.select("site")
    for out in closed:
        kept = kept.join(out, "site", "left_anti")
    kept = stored(kept, "kept")
    nearest = near.join(kept.withColumnRenamed("site", "b"), "b").groupBy(F.col("a").alias("site")).agg(
        F.min(F.struct("distance_m", "b"))["b"].alias("home"))
    served = asked.join(nearest, "site", "left").withColumn("home", F.coalesce("home", "site"))
    return served.groupBy("home").agg(
        F.countDistinct("site").alias("n_proposals"), F.countDistinct(*KEY).alias("n_cells")).select(
        "home.lng", "home.lat", "n_proposals", "n_cells")


def site_build_plan(spark: SparkSession, base: str) -> DataFrame:
    """Sites to build, at least 300 m apart, from each cell's newest diagnosis."""
    return spaced_sites(current_proposals(inputs.history(spark, base)))
