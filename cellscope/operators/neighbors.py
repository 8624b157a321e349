"""Neighbour search: a distributed radius join over the cell inventory.

A pure distance predicate would plan as a nested-loop join.  Instead the
globe is cut into latitude bands of the search radius's height, each band
into longitude tiles roughly as wide as they are tall.  Every candidate sits
in exactly one tile; every source is expanded over the tiles its search
circle can touch (wrapping at +-180 degrees, all tiles of a band when the
circle covers a pole).  An equi-join on the tile then finds each candidate
pair exactly once, and the exact distance predicate runs on those pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.functions.geo import (
    EARTH_RADIUS_M, NEIGHBOR_RADIUS_M, haversine_m, legacy_box_half_height,
    legacy_box_half_width)
from cellscope.functions.load import is_high_load

# Extra search reach in metres, so that predicates on rounded positions
# and rounded distances never miss a pair.
SEARCH_MARGIN_M = 1.0

NEIGHBOR_FIELDS = ["nb_enbid", "nb_cellid", "nb_cellname", "nb_freq_id", "nb_lng", "nb_lat",
                   "nb_scene", "nb_indoor", "nb_up", "nb_down", "nb_prb", "nb_high_load"]


def _band_count(height_deg: float) -> int:
    return int(math.ceil(180.0 / height_deg))


def _band_of(lat: Column, height_deg: float) -> Column:
    n = _band_count(height_deg)
    b = F.floor((lat + F.lit(90.0)) / F.lit(height_deg)).cast("long")
    return F.least(F.greatest(b, F.lit(0)), F.lit(n - 1))


def _tiles_in_band(band: Column, height_deg: float) -> Column:
    """Number of longitude tiles of a band (about square tiles)."""
    lo = band * F.lit(height_deg) - F.lit(90.0)
    hi = lo + F.lit(height_deg)
    edge = F.least(F.greatest(F.abs(lo), F.abs(hi)), F.lit(90.0))
    width = F.lit(height_deg) / F.greatest(F.cos(F.radians(edge)), F.lit(1e-12))
    return F.greatest(F.floor(F.lit(360.0) / width), F.lit(1)).cast("long")


def _tile_of(lng: Column, ntiles: Column) -> Column:
    frac = F.pmod(lng + F.lit(180.0), F.lit(360.0)) / F.lit(360.0)
    return F.pmod(F.floor(frac * ntiles).cast("long"), ntiles)


def radius_join(sources: DataFrame, candidates: DataFrame, radius_m: float,
                src_lng: str = "lng", src_lat: str = "lat",
                cand_lng: str = "nb_lng", cand_lat: str = "nb_lat",
                margin_m: float = SEARCH_MARGIN_M) -> DataFrame:
    """All (source, candidate) rows whose candidate may lie within ``radius_m``.

    Both inputs need non-null coordinates in degrees.  The result is a
    superset of the true pairs; callers apply the exact predicate.
    """
    reach = radius_m + margin_m
    height = math.degrees(reach / EARTH_RADIUS_M)
    nbands = _band_count(height)
    sin_reach = math.sin(reach / EARTH_RADIUS_M)

    cand = candidates.withColumn("_band", _band_of(F.col(cand_lat), height))
    cand = cand.withColumn("_tile", _tile_of(F.col(cand_lng), _tiles_in_band(F.col("_band"), height)))

    lat = F.col(src_lat)
    cos_lat = F.cos(F.radians(lat))
    half_w = F.when(F.lit(sin_reach) < cos_lat,
                    F.degrees(F.asin(F.lit(sin_reach) / cos_lat))).otherwise(F.lit(180.0))
    src = sources.withColumn("_half_w", half_w)
    src = src.withColumn(
        "_band", F.explode(F.filter(
            F.sequence(_band_of(lat, height) - 1, _band_of(lat, height) + 1),
            lambda b: (b >= 0) & (b < nbands))))
    ntiles = _tiles_in_band(F.col("_band"), height)
    lo = F.floor((F.col(src_lng) - F.col("_half_w") + F.lit(180.0)) / F.lit(360.0) * ntiles).cast("long")
    hi = F.floor((F.col(src_lng) + F.col("_half_w") + F.lit(180.0)) / F.lit(360.0) * ntiles).cast("long")
    tiles = F.when((hi - lo + 1 >= ntiles) | (F.col("_half_w") >= 180.0),
                   F.sequence(F.lit(0).cast("long"), ntiles - 1)) \
             .otherwise(F.array_distinct(F.transform(F.sequence(lo, hi), lambda t: F.pmod(t, ntiles))))
    src = src.withColumn("_tile", F.explode(tiles)).drop("_half_w")
    return src.join(cand, ["_band", "_tile"]).drop("_band", "_tile")


def cells_with_load(cells: DataFrame, load: DataFrame) -> DataFrame:
    """Each distinct cells row with each distinct load row of its key.

    A cell without load keeps one row with null measures; load rows of
    unknown cells drop out.  ``is_high_load`` is never null.
    """
    measures = ["pdcp_up_flow", "pdcp_down_flow", "prb_percent"]
    ld = load.distinct().select("enbid", "cellid", *measures)
    out = cells.distinct().join(ld, ["enbid", "cellid"], "left")
    return out.withColumn("is_high_load", is_high_load())


def neighbor_candidates(cells: DataFrame, load: DataFrame) -> DataFrame:
    """Located inventory rows with their load, in neighbour column names."""
    cl = cells_with_load(cells.filter(F.col("lng").isNotNull() & F.col("lat").isNotNull()), load)
    return cl.select(
        F.col("enbid").alias("nb_enbid"), F.col("cellid").alias("nb_cellid"),
        F.col("cellname").alias("nb_cellname"), F.col("freq_id").alias("nb_freq_id"),
        F.col("lng").alias("nb_lng"), F.col("lat").alias("nb_lat"),
        F.col("scene").alias("nb_scene"), F.col("indoor").alias("nb_indoor"),
        F.col("pdcp_up_flow").alias("nb_up"), F.col("pdcp_down_flow").alias("nb_down"),
        F.col("prb_percent").alias("nb_prb"), F.col("is_high_load").alias("nb_high_load"))


def neighbor_sources(cells: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Distinct located positions of inventory cells, optionally only of ``keys``."""
    src = cells.filter(F.col("lng").isNotNull() & F.col("lat").isNotNull())
    if keys is not None:
        src = src.join(keys.select("enbid", "cellid").distinct(), ["enbid", "cellid"], "left_semi")
    return src.select("enbid", "cellid", "lng", "lat").distinct()


def find_neighbors(sources: DataFrame, candidates: DataFrame,
                   radius_m: float = NEIGHBOR_RADIUS_M, rounded: bool = True) -> DataFrame:
    """Cells of other base stations within ``radius_m`` of each source position.

    ``rounded=True`` follows the batch rules: both positions are rounded to
    6 decimals before the distance, which is rounded to 2 decimals, and the
    neighbour's position is reported rounded.  ``rounded=False`` uses exact
    positions and distance, as the drill-down does.  Every cell of the
    source's own base station is excluded, co-sited ones included.
    """
    pairs = radius_join(sources, candidates, radius_m)
    pairs = pairs.filter(F.col("enbid") != F.col("nb_enbid"))
    pairs = (pairs.withColumn("raw_nb_lng", F.col("nb_lng"))
             .withColumn("raw_nb_lat", F.col("nb_lat")))
    if rounded:
        pairs = (pairs.withColumn("nb_lng", F.round("nb_lng", 6))
                 .withColumn("nb_lat", F.round("nb_lat", 6)))
        dist = F.round(haversine_m(F.round("lng", 6), F.round("lat", 6),
                                   F.col("nb_lng"), F.col("nb_lat")), 2)
    else:
        dist = haversine_m("lng", "lat", "nb_lng", "nb_lat")
    return (pairs.withColumn("distance_m", dist)
            .filter(F.col("distance_m") < F.lit(radius_m)))


def legacy_box(pairs_with_raw: DataFrame) -> Column:
    """Historical bounding-box prefilter on unrounded positions (strict)."""
    h = legacy_box_half_height()
    w = legacy_box_half_width(F.col("lat"))
    return ((F.abs(F.col("raw_nb_lat") - F.col("lat")) < F.lit(h))
            & (F.abs(F.col("raw_nb_lng") - F.col("lng")) < w))


def neighbor_summary(pairs: DataFrame) -> DataFrame:
    """Per source position: neighbour count, any high load, and the bands on
    which a highly loaded neighbour stands at distance 0 (which block adding
    a carrier on the same band)."""
    return pairs.groupBy("enbid", "cellid", "lng", "lat").agg(
        F.count(F.lit(1)).cast("int").alias("n_neighbors"),
        F.bool_or("nb_high_load").alias("any_high_load"),
        F.collect_set(F.when(F.col("nb_high_load") & (F.col("distance_m") == 0),
                             F.col("nb_freq_id"))).alias("blocked_freqs"),
    )


def neighbor_list(pairs: DataFrame) -> DataFrame:
    """Per source position: its neighbours as a sorted array of structs."""
    item = F.struct(
        F.col("distance_m"), F.col("nb_enbid"), F.col("nb_cellid"), F.col("nb_cellname"),
        F.col("nb_freq_id"), F.col("nb_lng"), F.col("nb_lat"), F.col("nb_scene"),
        F.col("nb_indoor"), F.col("nb_up"), F.col("nb_down"), F.col("nb_prb"),
        F.col("nb_high_load"))
    return pairs.groupBy("enbid", "cellid", "lng", "lat").agg(
        F.array_sort(F.collect_list(item)).alias("nb_items"))
