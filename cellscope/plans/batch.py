"""Batch diagnosis of busy cells and the neighbour and clustering jobs it
is built from.

Requests are typed and joined to the inventory, and their neighbours come from
the tile radius join, which runs once and is kept.  The sample table is scanned
(one pruned partition) only for cells that reach the sample rules, then
clustered by the distributed DBSCAN.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope import schemas
from cellscope.functions.geo import NEIGHBOR_RADIUS_M, distance_label
from cellscope.functions.load import is_high_load
from cellscope.operators import neighbors as N
from cellscope.operators import remedy as R
from cellscope.operators import validation as V
from cellscope.operators.dbscan import cluster_summary, dbscan
from cellscope.operators.spread import spread_join
from cellscope.plans import inputs
from cellscope.plans.requests import with_attributes
from cellscope.session import stored
from cellscope.sources.tables import load_cell_load_from, load_cells_from, scan_mr

KEY = ["enbid", "cellid"]
POS = ["enbid", "cellid", "lng", "lat"]
PAIR_COLUMNS = ["enbid", "cellid", "lng", "lat", "nb_enbid", "nb_cellid", "nb_cellname",
                "nb_freq_id", "nb_lng", "nb_lat", "distance_m", "nb_high_load"]


@dataclass(frozen=True)
class BatchParams:
    """Parameters of a batch diagnosis; defaults are the production values."""
    radius_m: float = NEIGHBOR_RADIUS_M
    period: schemas.Period = schemas.BATCH_PERIOD
    eps: float = schemas.BATCH_EPS
    min_samples: int = schemas.BATCH_MIN_SAMPLES


# --- neighbours ---------------------------------------------------------------

def batch_neighbor_pairs(requests: DataFrame, cells: DataFrame, load: DataFrame,
                         radius_m: float = NEIGHBOR_RADIUS_M) -> DataFrame:
    """Neighbour pairs of requested cell positions under the batch rounding rules."""
    src = N.neighbor_sources(cells, requests)
    return N.find_neighbors(src, N.neighbor_candidates(cells, load), radius_m, rounded=True)


def exact_neighbor_pairs(targets: DataFrame, cells: DataFrame, load: DataFrame,
                         radius_m: float = NEIGHBOR_RADIUS_M) -> DataFrame:
    """Neighbour pairs of target cell positions by exact distance."""
    src = N.neighbor_sources(cells, targets)
    return N.find_neighbors(src, N.neighbor_candidates(cells, load), radius_m, rounded=False)


def with_neighbor_flags(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Attach n_neighbors, any_high_load and can_add_carrier to rows that
    carry a cell position (enbid, cellid, lng, lat) and its freq_id."""
    summ = N.neighbor_summary(pairs)
    out = rows.join(summ, POS, "left")
    blocked = F.coalesce(F.array_contains(F.col("blocked_freqs"), F.col("freq_id")), F.lit(False))
    return (out.withColumn("n_neighbors", F.coalesce(F.col("n_neighbors"), F.lit(0)).cast("int"))
            .withColumn("any_high_load", F.coalesce(F.col("any_high_load"), F.lit(False)))
            .withColumn("can_add_carrier", ~blocked)
            .drop("blocked_freqs"))


def _requests(spark: SparkSession, base: str) -> DataFrame:
    return V.accepted_requests(inputs.request_rows(spark, base))


def neighbor_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Neighbours of every requested cell position (batch rounding rules)."""
    pairs = batch_neighbor_pairs(_requests(spark, base), inputs.cells(spark, base),
                                 inputs.cell_load(spark, base))
    return pairs.select(*PAIR_COLUMNS)


def neighbor_pairs_exact(spark: SparkSession, base: str) -> DataFrame:
    """Neighbours of every catalogued cell position by exact distance."""
    pairs = exact_neighbor_pairs(inputs.catalog(spark, base), inputs.cells(spark, base),
                                 inputs.cell_load(spark, base))
    return pairs.select(*PAIR_COLUMNS)


def legacy_box_neighbor_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Batch neighbour pairs that also pass the historical box prefilter."""
    pairs = batch_neighbor_pairs(_requests(spark, base), inputs.cells(spark, base),
                                 inputs.cell_load(spark, base))
    return pairs.filter(N.legacy_box(pairs)).select(*PAIR_COLUMNS)


def _requests_with_cells(spark: SparkSession, base: str):
    req = _requests(spark, base)
    cells = inputs.cells(spark, base)
    load = inputs.cell_load(spark, base)
    attrs = with_attributes(req, cells)
    pairs = batch_neighbor_pairs(req, cells, load)
    return req, cells, load, attrs, pairs


REQUEST_COLUMNS = ["file", "row_no", "enbid", "cellid", "cellname", "freq_id", "lng", "lat",
                   "scene", "indoor"]


def neighbor_flags(spark: SparkSession, base: str) -> DataFrame:
    """Per request: neighbour count, any highly loaded, can a carrier be added."""
    _, _, _, attrs, pairs = _requests_with_cells(spark, base)
    out = with_neighbor_flags(attrs, pairs)
    return out.select(*REQUEST_COLUMNS, "n_neighbors", "any_high_load", "can_add_carrier")


def with_neighbor_lists(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Attach the sorted neighbour array, with per-neighbour labels and flags."""
    lists = N.neighbor_list(pairs)
    out = rows.join(lists, POS, "left")
    freq = F.col("freq_id")
    nb = F.transform(
        F.coalesce(F.col("nb_items"), F.array()),
        lambda n: F.struct(
            n["nb_enbid"].alias("nb_enbid"), n["nb_cellid"].alias("nb_cellid"),
            n["nb_cellname"].alias("nb_cellname"), n["nb_freq_id"].alias("nb_freq_id"),
            n["nb_lng"].alias("nb_lng"), n["nb_lat"].alias("nb_lat"),
            n["distance_m"].alias("distance_m"),
            distance_label(n["distance_m"]).alias("distance_label"),
            n["nb_high_load"].alias("is_high_load"),
            F.when(n["nb_high_load"],
                   ~F.coalesce((n["distance_m"] == 0) & (n["nb_freq_id"] == freq), F.lit(False)))
            .alias("can_add_carrier"),
            n["nb_scene"].alias("nb_scene"), n["nb_indoor"].alias("nb_indoor"),
            n["nb_up"].alias("nb_up"), n["nb_down"].alias("nb_down"),
            n["nb_prb"].alias("nb_prb")))
    return out.withColumn("neighbors_full", nb).drop("nb_items")


LIST_FIELDS = ["nb_enbid", "nb_cellid", "nb_cellname", "nb_freq_id", "nb_lng", "nb_lat",
               "distance_m", "distance_label", "is_high_load", "can_add_carrier"]


def neighbor_lists(spark: SparkSession, base: str) -> DataFrame:
    """Per request: its neighbours nested as they are stored with a diagnosis."""
    _, _, _, attrs, pairs = _requests_with_cells(spark, base)
    out = with_neighbor_lists(attrs, pairs)
    order = ["distance_m", "nb_enbid", "nb_cellid"]
    order += [f for f in LIST_FIELDS if f not in order]
    # Sorted by the fields that are returned, and by no other.
    slim = F.array_sort(F.transform("neighbors_full", lambda n: F.struct(*[n[f].alias(f) for f in order])))
    slim = F.transform(slim, lambda n: F.struct(*[n[f].alias(f) for f in LIST_FIELDS]))
    return out.select(*REQUEST_COLUMNS, slim.alias("neighbors"))


def co_sited_carrier_blocks(spark: SparkSession, base: str) -> DataFrame:
    """Requests blocked from a new carrier by a loaded co-sited cell on their band."""
    _, _, _, attrs, pairs = _requests_with_cells(spark, base)
    blockers = pairs.filter(F.col("nb_high_load") & (F.col("distance_m") == 0)
                            & F.col("nb_freq_id").isNotNull())
    out = attrs.join(blockers, POS).filter(F.col("nb_freq_id") == F.col("freq_id"))
    return out.select("file", "row_no", "enbid", "cellid", "freq_id", "nb_enbid", "nb_cellid")


# --- samples and clusters ---------------------------------------------------------

def period_samples(mr_raw: DataFrame, keys: DataFrame | None,
                   period: schemas.Period = schemas.BATCH_PERIOD) -> DataFrame:
    """Located samples of a period (first fix), optionally of some keys only."""
    s = scan_mr(mr_raw, period, fix="first")
    if keys is not None:
        s = spread_join(s, keys.select(*KEY).distinct(), KEY, ["lng", "lat"], "left_semi")
    return s


def requested_keys(requests: DataFrame) -> DataFrame:
    return requests.select(*KEY).filter(F.col("enbid").isNotNull() & F.col("cellid").isNotNull()).distinct()


def batch_labels(samples: DataFrame, params: BatchParams = BatchParams()) -> DataFrame:
    return dbscan(samples, KEY, params.eps, params.min_samples)


def site_positions(labelled: DataFrame) -> DataFrame:
    """Candidate sites per key: the sample-weighted mean of each cluster, or
    of all samples (site 0, fallback) when the key has no cluster."""
    wx = F.col("lng") * F.col("n")
    wy = F.col("lat") * F.col("n")
    clusters = (labelled.filter(F.col("label") >= 0).groupBy(*KEY, "label")
                .agg((F.sum(wx) / F.sum("n")).alias("lng"), (F.sum(wy) / F.sum("n")).alias("lat"),
                     F.sum("n").cast("long").alias("n_samples"))
                .select(*KEY, F.col("label").alias("site_no"), "lng", "lat", "n_samples",
                        F.lit(False).alias("is_fallback")))
    keys_with = labelled.filter(F.col("label") >= 0).select(*KEY).distinct()
    fallback = (labelled.join(keys_with, KEY, "left_anti").groupBy(*KEY)
                .agg((F.sum(wx) / F.sum("n")).alias("lng"), (F.sum(wy) / F.sum("n")).alias("lat"),
                     F.sum("n").cast("long").alias("n_samples"))
                .select(*KEY, F.lit(0).alias("site_no"), "lng", "lat", "n_samples",
                        F.lit(True).alias("is_fallback")))
    return clusters.unionByName(fallback)


def requested_samples(spark: SparkSession, base: str) -> DataFrame:
    """Batch-period located samples of the requested cells."""
    keys = requested_keys(_requests(spark, base))
    s = period_samples(inputs.mr_samples(spark, base), keys)
    return s.select("enbid", "cellid", "start_time", "lng", "lat")


def request_point_sets(spark: SparkSession, base: str) -> DataFrame:
    """Per request: count and sorted list of its cell's batch-period positions."""
    req = _requests(spark, base)
    s = period_samples(inputs.mr_samples(spark, base), requested_keys(req))
    sets = s.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_samples"),
                               F.sort_array(F.collect_list(F.struct("lng", "lat"))).alias("points"))
    out = req.join(sets, KEY, "left")
    return out.select("file", "row_no", "enbid", "cellid",
                      F.coalesce(F.col("n_samples"), F.lit(0)).cast("long").alias("n_samples"),
                      F.coalesce(F.col("points"), F.array().cast("array<struct<lng:double,lat:double>>"))
                      .alias("points"))


def samples_by_request(spark: SparkSession, base: str) -> DataFrame:
    """Per request: its cell's batch-period samples, null positions included."""
    req = _requests(spark, base)
    s = scan_mr(inputs.mr_samples(spark, base), schemas.BATCH_PERIOD, fix="first", keep_unlocated=True)
    counts = spread_join(s, requested_keys(req), KEY, ["lng", "lat", "start_time"], "left_semi").groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_samples"))
    out = req.join(counts, KEY, "left")
    return out.select("file", "row_no", "enbid", "cellid",
                      F.coalesce(F.col("n_samples"), F.lit(0)).cast("long").alias("n_samples"))


def scan_mr_period(spark: SparkSession, base: str) -> DataFrame:
    """Located samples of the batch hour for all cells, conformed."""
    return scan_mr(inputs.mr_samples(spark, base), schemas.BATCH_PERIOD, fix="first")


def cell_centroids(spark: SparkSession, base: str) -> DataFrame:
    """Mean batch-period sample position of every cell."""
    s = scan_mr(inputs.mr_samples(spark, base), schemas.BATCH_PERIOD, fix="first")
    s = s.filter(F.col("enbid").isNotNull() & F.col("cellid").isNotNull())
    return s.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_samples"),
                               F.avg("lng").alias("lng"), F.avg("lat").alias("lat"))


def _requested_labels(spark: SparkSession, base: str) -> DataFrame:
    keys = requested_keys(_requests(spark, base))
    return batch_labels(period_samples(inputs.mr_samples(spark, base), keys))


def dbscan_batch_labels(spark: SparkSession, base: str) -> DataFrame:
    """Density-cluster labels of the requested cells' batch-period positions."""
    lab = _requested_labels(spark, base)
    return lab.select("enbid", "cellid", "lng", "lat", F.col("n").alias("n_samples"),
                      "is_core", "label")


def cluster_counts(spark: SparkSession, base: str) -> DataFrame:
    """Clusters and noise samples per requested cell in the batch period."""
    summ = cluster_summary(_requested_labels(spark, base), KEY)
    return summ.select("enbid", "cellid", "n_samples", "n_clusters", "n_noise")


def candidate_sites(spark: SparkSession, base: str) -> DataFrame:
    """New-site positions per requested cell: cluster centres or the overall mean."""
    return site_positions(_requested_labels(spark, base)).select(
        "enbid", "cellid", "site_no", "lng", "lat", "n_samples", "is_fallback")


def network_hotspot_clusters(spark: SparkSession, base: str) -> DataFrame:
    """User hotspots of every cell over the whole sample table."""
    mr = inputs.mr_samples(spark, base)
    s = scan_mr(mr, None, fix="first").filter(F.col("enbid").isNotNull() & F.col("cellid").isNotNull())
    lab = dbscan(s, KEY, schemas.BATCH_EPS, schemas.BATCH_MIN_SAMPLES)
    return cluster_summary(lab, KEY).select("enbid", "cellid", "n_samples", "n_clusters",
                                            "n_noise", "largest")


# --- the diagnosis -------------------------------------------------------------------

def diagnose(requests: DataFrame, cells: DataFrame, load: DataFrame, mr_raw: DataFrame,
             params: BatchParams = BatchParams(), lists: bool = True,
             report: Callable[[str, int], None] = lambda stage, percent: None) -> DataFrame:
    """Diagnose typed requests: one row per request and inventory row of its key.

    Returns the request and cell columns plus ``n_neighbors``,
    ``any_high_load``, ``can_add_carrier``, ``action``, ``n_sites``, the
    ``sites`` array and, with ``lists``, the nested ``neighbors_full`` list.
    ``report`` hears when the neighbours (stage 1) and the clusters (stage 2)
    are done.
    """
    attrs = with_attributes(requests, cells)
    pairs = stored(batch_neighbor_pairs(requests, cells, load, params.radius_m), "pairs")
    rows = with_neighbor_flags(attrs, pairs)
    rows = rows.withColumn("pre_action", R.recommend_before_samples(
        F.col("any_high_load"), F.col("can_add_carrier"), F.col("indoor"),
        F.col("freq_id"), F.col("scene")))
    rows = stored(rows, "judged")
    report("stage1", 100)

    # Only cells that reach the sample rules are scanned and clustered.
    need = (rows.filter(F.col("pre_action").isNull()).select(*KEY)
            .filter(F.col("enbid").isNotNull() & F.col("cellid").isNotNull()).distinct())
    labelled = batch_labels(period_samples(mr_raw, need, params.period), params)
    report("stage2", 100)
    summary = cluster_summary(labelled, KEY).select(*KEY, "n_samples", "n_clusters")
    sites = (site_positions(labelled).groupBy(*KEY)
             .agg(F.array_sort(F.collect_list(F.struct("site_no", "lng", "lat"))).alias("sites")))

    out = rows.join(summary, KEY, "left").join(sites, KEY, "left")
    action = F.coalesce(F.col("pre_action"), R.recommend_after_samples(
        F.col("n_samples"), F.col("n_clusters"), F.col("freq_id")))
    out = out.withColumn("action", action)
    out = out.withColumn("n_sites", R.site_count(F.col("action"), F.col("n_clusters")))
    out = out.withColumn("sites", F.when(F.col("action").isin(*R.SITE_ACTIONS), F.col("sites")))
    out = out.drop("pre_action", "n_samples")
    return with_neighbor_lists(out, pairs) if lists else out


DIAGNOSIS_COLUMNS = ["file", "row_no", "city", "enbid", "cellid", "cellname", "freq_id", "lng",
                     "lat", "scene", "indoor", "n_neighbors", "any_high_load", "can_add_carrier",
                     "action", "n_sites"]


def new_site_candidates(spark: SparkSession, base: str) -> DataFrame:
    """One row per proposed new-site position of the batch diagnosis."""
    out = diagnose(_requests(spark, base), inputs.cells(spark, base),
                   inputs.cell_load(spark, base), inputs.mr_samples(spark, base), lists=False)
    sites = out.filter(F.col("action").isin(*R.SITE_ACTIONS)).select(
        "file", "row_no", "enbid", "cellid", "action", F.explode("sites").alias("s"))
    return sites.select("file", "row_no", "enbid", "cellid", "action",
                        F.col("s.site_no").alias("site_no"), F.col("s.lng").alias("lng"),
                        F.col("s.lat").alias("lat"))


def cells_with_load(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct inventory row with its load rows and high-load flag."""
    return N.cells_with_load(inputs.cells(spark, base), inputs.cell_load(spark, base)).select(
        "enbid", "cellid", "cellname", "freq_id", "lng", "lat", "scene", "indoor",
        "pdcp_up_flow", "pdcp_down_flow", "prb_percent", "is_high_load")


def import_exports(spark: SparkSession, cells_csv: str, load_csv: str, encoding: str = "GBK") -> DataFrame:
    """The inventory joined with the load counters, from their CSV exports.

    Every inventory row comes with each counters row of its cell, or with null
    measures; counters of other cells are left out."""
    cells, load = load_cells_from(spark, cells_csv, encoding), load_cell_load_from(spark, load_csv, encoding)
    return cells.join(load, KEY, "left")


def high_load_cells(spark: SparkSession, base: str) -> DataFrame:
    """Highly loaded cells with the count of distinct high rows and whether
    the inventory knows them."""
    load = inputs.cell_load(spark, base).distinct()
    high = load.filter(is_high_load()).groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_high_rows"))
    known = inputs.cells(spark, base).select(*KEY).distinct().withColumn("known", F.lit(True))
    out = high.join(known, KEY, "left")
    return out.select(*KEY, "n_high_rows",
                      F.coalesce(F.col("known"), F.lit(False)).alias("in_inventory"))


def load_cells(spark: SparkSession, base: str) -> DataFrame:
    """The inventory in its declared schema with missing values normalised."""
    return inputs.cells(spark, base)


def load_cell_load(spark: SparkSession, base: str) -> DataFrame:
    """Load counters by name, NaN as null, with the high-load flag."""
    return inputs.cell_load(spark, base).withColumn("is_high_load", is_high_load())


def drilldown_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Quick drill-down verdict for every accepted request."""
    req = _requests(spark, base)
    cells = inputs.cells(spark, base)
    attrs = with_attributes(req, cells)
    pairs = exact_neighbor_pairs(req, cells, inputs.cell_load(spark, base))
    rows = with_neighbor_flags(attrs, pairs)
    verdict = R.triage(F.col("any_high_load"), F.col("can_add_carrier"), F.col("indoor"),
                       F.col("freq_id"))
    return rows.select(*REQUEST_COLUMNS, verdict.alias("verdict"))
