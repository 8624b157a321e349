"""Questions about the whole network rather than about requested cells."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellscope.functions.geo import EARTH_RADIUS_M, NEIGHBOR_RADIUS_M, haversine_m
from cellscope.functions.load import is_high_load
from cellscope.functions.values import finite_or_null
from cellscope.operators.nearer import with_rivals
from cellscope.operators.neighbors import neighbor_sources, radius_join
from cellscope.operators.positions import with_positions
from cellscope.plans import inputs
from cellscope.session import stored
from cellscope.sources.tables import scan_mr

KEY = ["enbid", "cellid"]

# A station must be nearer by more than this to count, so co-sited ones don't.
CLEARLY_NEARER_M = 0.001
AREA_DEG = 0.0005  # about 50 m
WIDER = 4  # small areas along each side of a wide one
FEW_RIVALS = 8
MANY_SAMPLES = 500_000  # of one cell


def relief_targets(load: DataFrame, cells: DataFrame, radius_m: float = NEIGHBOR_RADIUS_M) -> DataFrame:
    """For each highly loaded cell, the cells of other stations nearby that
    aren't, least used first.  A cell without any keeps one row of rank 0."""
    state = load.groupBy(*KEY).agg(F.bool_or(is_high_load()).alias("high"), F.max("prb_percent").alias("prb_percent"))
    busy = state.filter("high").select(*KEY)
    places = neighbor_sources(cells)
    free = places.join(state.filter("not high and prb_percent is not null"), KEY).select(
        F.col("enbid").alias("nb_enbid"), F.col("cellid").alias("nb_cellid"),
        F.col("lng").alias("nb_lng"), F.col("lat").alias("nb_lat"), "prb_percent")
    near = (radius_join(places.join(busy, KEY, "left_semi"), free, radius_m)
            .filter("enbid != nb_enbid")
            .withColumn("distance_m", haversine_m("lng", "lat", "nb_lng", "nb_lat"))
            .filter(F.col("distance_m") < radius_m)
            .groupBy(*KEY, "nb_enbid", "nb_cellid")
            .agg(F.min("distance_m").alias("distance_m"), F.first("prb_percent").alias("prb_percent")))
    order = Window.partitionBy(*KEY).orderBy("prb_percent", "distance_m", "nb_enbid", "nb_cellid")
    ranked = near.withColumn("target_rank", F.row_number().over(order))
    return busy.join(ranked, KEY, "left").select(
        *KEY, F.coalesce("target_rank", F.lit(0)).alias("target_rank"),
        "nb_enbid", "nb_cellid", "distance_m", "prb_percent")


def load_balance_targets(spark: SparkSession, base: str) -> DataFrame:
    """Neighbours that can take over load from each highly loaded cell."""
    return relief_targets(inputs.cell_load(spark, base), inputs.cells(spark, base))


def overshooting(samples: DataFrame, cells: DataFrame) -> DataFrame:
    """Per serving cell: its samples, how many of them stand nearer to another
    station, and the median distance to its own.

    ``samples`` has enbid, cellid, lng and lat.  Other stations are looked up once for
    all samples of a station in one small area, so the samples move only to meet them.
    """
    places = neighbor_sources(cells).select("enbid", "lng", "lat").distinct()
    own = places.groupBy("enbid").agg(F.collect_list(F.struct("lng", "lat")).alias("places"))

    def nearest(name: str) -> Column:
        return F.array_min(F.transform(name, lambda p: haversine_m(F.col("lng"), F.col("lat"), p.lng, p.lat)))

    area = ["enbid", "area_x", "area_y"]

    def with_stations(areas: DataFrame, step: float, width: float) -> DataFrame:
        """The station's own places and those of others that may be nearer to a
        sample; ``all_over`` if one of them is nearer to all samples of the area."""
        areas = stored(areas.join(own, "enbid").withColumns(
            {"lng": F.col("area_x") * step, "lat": F.col("area_y") * step}).withColumn("own_m", nearest("places")), "areas")
        # From a sample to its area's middle; both distances may differ by as much.
        off = math.radians(width) / math.sqrt(2) * EARTH_RADIUS_M + CLEARLY_NEARER_M
        areas = areas.withColumns({"owner": F.col("enbid"), "reach_m": F.col("own_m") + 2 * off, "sure_m": F.col("own_m") - 2 * off})
        rivals = with_rivals(areas, places.withColumnRenamed("enbid", "owner")).withColumn("met", F.lit(True))
        return stored(areas.join(rivals, ["owner", "lng", "lat", "reach_m", "sure_m"], "left").select(
            *area, "places", "rivals", (F.col("met").isNotNull() & F.col("rivals").isNull()).alias("all_over")), "stations")

    samples = samples.select(*KEY, "lng", "lat", F.rint(F.col("lng") / AREA_DEG).alias("area_x"),
                             F.rint(F.col("lat") / AREA_DEG).alias("area_y"))
    small = stored(samples.select(*area).distinct(), "small")
    wide = [F.rint(F.col(a) / WIDER).alias(a) for a in area[1:]]
    known = with_stations(small.select("enbid", *wide).distinct(), WIDER * AREA_DEG, (WIDER + 1) * AREA_DEG)
    known = small.select("*", *[c.alias(f"wide_{a}") for c, a in zip(wide, area[1:])]).join(
        known.withColumnsRenamed({a: f"wide_{a}" for a in area[1:]}), ["enbid", "wide_area_x", "wide_area_y"])
    # Only where stations stand close together are small areas looked up by themselves.
    many = F.coalesce(F.size("rivals"), F.lit(0)) > FEW_RIVALS
    areas = known.filter(~many).select(*area, "places", "rivals", "all_over").unionByName(
        with_stations(known.filter(many).select(*area), AREA_DEG, AREA_DEG))
    served = stored(samples.join(areas, area).withColumn("distance_m", nearest("places")).select(
        *KEY, "distance_m", (F.col("all_over") | F.coalesce(
            nearest("rivals") < F.col("distance_m") - CLEARLY_NEARER_M, F.lit(False))).alias("over")), "served")

    totals = stored(served.groupBy(*KEY).agg(F.count("*").alias("n_samples"), F.count_if("over").alias("n_overshot")), "totals")
    return totals.join(medians(served, totals), KEY).select(*KEY, "n_samples", "n_overshot", "median_m")


def medians(served: DataFrame, totals: DataFrame) -> DataFrame:
    """Median ``distance_m`` of each cell.  Cells with very many samples are read off
    one distributed ordering, so that none is a burden to a single task."""
    large = totals.filter(F.col("n_samples") > MANY_SAMPLES).select(*KEY, "n_samples")
    middle = "position - first in ((n_samples - 1) div 2, n_samples div 2)"
    each = Window.partitionBy(*KEY)
    ranked = (served.join(F.broadcast(large), KEY, "left_anti").select(*KEY, "distance_m")
              .withColumns({"position": F.row_number().over(each.orderBy("distance_m")), "n_samples": F.count("*").over(each)})
              .withColumn("first", F.lit(1)).filter(middle))
    if not large.isEmpty():
        many = with_positions(served.join(F.broadcast(large), KEY).select(*KEY, "n_samples", "distance_m"),
                              [F.col(c) for c in (*KEY, "distance_m")])
        first = many.groupBy(*KEY).agg(F.min("position").alias("first"))
        ranked = ranked.unionByName(many.join(F.broadcast(first), KEY).filter(middle))
    return ranked.groupBy(*KEY).agg(F.avg("distance_m").alias("median_m"))


def overshooting_cells(spark: SparkSession, base: str) -> DataFrame:
    """Cells that serve users who stand nearer to another base station."""
    samples = scan_mr(inputs.mr_samples(spark, base), None).withColumns(
        {c: finite_or_null(c) for c in ("lng", "lat")})
    samples = samples.filter("enbid is not null and cellid is not null and lng > 10 and lat is not null")
    return overshooting(samples, inputs.cells(spark, base))


def map_tiles(samples: DataFrame, load: DataFrame, zooms: range = range(10, 18)) -> DataFrame:
    """Samples (enbid, cellid, lng, lat) per map tile and zoom level.

    A tile has its samples, those served by highly loaded cells, and the cell
    that serves most.  Samples are counted once, in the smallest tiles; those of
    other levels are sums of four tiles of the level below.
    """
    top, lat = max(zooms), F.radians("lat")
    x = F.floor(2 ** top * (F.col("lng") + 180) / 360)
    y = F.floor(2 ** top * (1 - F.asinh(F.tan(lat)) / F.pi()) / 2)
    high = load.filter(is_high_load()).select(*KEY, F.lit(1).alias("high")).distinct()
    counts = samples.groupBy(x.alias("x"), y.alias("y"), *KEY).count().join(high, KEY, "left")
    levels = counts.withColumn("zoom", F.explode(F.array(*map(F.lit, zooms))))
    levels = levels.withColumns({c: F.expr(f"int(shiftright({c}, {top} - zoom))") for c in "xy"})
    cells = levels.groupBy("zoom", "x", "y", *KEY).agg(
        F.sum("count").alias("n"), F.sum(F.col("count") * F.coalesce("high", F.lit(0))).alias("n_high"))
    most = F.max(F.struct("n", (-F.col("enbid")).alias("e"), (-F.col("cellid")).alias("c")))
    return cells.groupBy("zoom", "x", "y").agg(
        F.sum("n").alias("n_samples"), F.sum("n_high").alias("n_high"), most.alias("most")).select(
        "zoom", "x", "y", "n_samples", "n_high", (-F.col("most.e")).alias("top_enbid"), (-F.col("most.c")).alias("top_cellid"))


def traffic_map_tiles(spark: SparkSession, base: str) -> DataFrame:
    """Where users gather, and how many depend on highly loaded cells, for
    maps of eight zoom levels."""
    samples = scan_mr(inputs.mr_samples(spark, base), None).filter(
        "enbid is not null and cellid is not null and lng > 10 and lng < 180 and lat between -85 and 85")
    return map_tiles(samples, inputs.cell_load(spark, base))
