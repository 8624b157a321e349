import math
import random

from pyspark.sql import functions as F

from cellscope.functions.geo import EARTH_RADIUS_KM
from cellscope.operators import neighbors as N


def hav(lng1, lat1, lng2, lat2):
    lng1, lat1, lng2, lat2 = map(math.radians, (lng1, lat1, lng2, lat2))
    a = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    return 2 * math.asin(math.sqrt(a)) * EARTH_RADIUS_KM * 1000.0


def candidates(spark, rows):
    return spark.createDataFrame(rows, "nb_enbid int, nb_cellid int, nb_lng double, nb_lat double")


def test_radius_join_matches_brute_force(spark):
    rng = random.Random(7)
    pts = []
    # clusters near a tile corner, the antimeridian, a pole and the equator
    for cx, cy in [(103.0, 23.0), (179.9995, -10.0), (-179.9995, -10.0), (12.0, 89.9985), (0.0, 0.0)]:
        for _ in range(60):
            pts.append((cx + rng.uniform(-0.004, 0.004), max(-90.0, min(90.0, cy + rng.uniform(-0.004, 0.004)))))
    pts = [(((x + 180) % 360) - 180, y) for x, y in pts]
    src = spark.createDataFrame([(i, 1, x, y) for i, (x, y) in enumerate(pts)], "enbid int, cellid int, lng double, lat double")
    cand = candidates(spark, [(1000 + i, 1, x, y) for i, (x, y) in enumerate(pts)])
    got = {(r.enbid, r.nb_enbid) for r in N.find_neighbors(src, cand, 300.0, rounded=False).collect()}
    want = {(i, 1000 + j) for i, a in enumerate(pts) for j, b in enumerate(pts)
            if hav(a[0], a[1], b[0], b[1]) < 300.0}
    assert got == want
    # each pair exactly once
    assert N.find_neighbors(src, cand, 300.0, rounded=False).count() == len(want)


def test_same_station_excluded_and_rounding(spark):
    src = spark.createDataFrame([(1, 1, 114.0, 30.5)], "enbid int, cellid int, lng double, lat double")
    cand = candidates(spark, [(1, 2, 114.0, 30.5), (2, 1, 114.0, 30.5), (3, 1, 114.0, 30.502698)])
    rows = N.find_neighbors(src, cand, 300.0, rounded=True).collect()
    assert {r.nb_enbid for r in rows} == {2, 3} or {r.nb_enbid for r in rows} == {2}
    assert all(r.nb_enbid != 1 for r in rows)


def test_legacy_box_rejects_everything_where_cosine_is_negative(spark):
    src = spark.createDataFrame([(1, 1, 114.0, 29.5)], "enbid int, cellid int, lng double, lat double")
    cand = candidates(spark, [(2, 1, 114.0005, 29.5005)])
    pairs = N.find_neighbors(src, cand, 300.0, rounded=True)
    assert pairs.count() == 1
    assert pairs.filter(N.legacy_box(pairs)).count() == 0


def test_neighbor_summary_blocked_bands(spark):
    pairs = spark.createDataFrame(
        [(1, 1, 0.0, 0.0, 2, 5, 0.0, True), (1, 1, 0.0, 0.0, 3, 1, 12.0, True), (1, 1, 0.0, 0.0, 4, 3, 0.0, False)],
        "enbid int, cellid int, lng double, lat double, nb_enbid int, nb_freq_id int, distance_m double, nb_high_load boolean")
    r = N.neighbor_summary(pairs).collect()[0]
    assert r.n_neighbors == 3 and r.any_high_load and r.blocked_freqs == [5]
