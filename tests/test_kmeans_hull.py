from pyspark.sql import functions as F

from cellscope.operators.hull import convex_hulls, monotone_chain
from cellscope.operators.kmeans import kmeans

import numpy as np
import pyarrow as pa


def test_kmeans_two_pairs(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0), (1, 0.0, 2.0), (1, 10.0, 0.0), (1, 10.0, 2.0)], "g int, lng double, lat double")
    rows = sorted((r.sub, r.lng, r.lat, r.n_points) for r in kmeans(df, ["g"], 2).collect())
    assert rows == [(0, 0.0, 1.0, 2), (1, 10.0, 1.0, 2)]


def test_kmeans_k_capped_and_sizes_add_up(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0), (2, 1.0, 1.0), (2, 3.0, 1.0), (2, 5.0, 9.0)], "g int, lng double, lat double")
    rows = kmeans(df, ["g"], 3).collect()
    assert sum(r.n_points for r in rows if r.g == 2) == 3
    assert [r.n_points for r in rows if r.g == 1] == [1]


def test_hull_square_with_inner_points(spark):
    pts = [(0.0, 0.0), (2.0, 0.0), (2.0, 2.0), (0.0, 2.0), (1.0, 1.0), (1.0, 0.0)]
    df = spark.createDataFrame([(7, x, y) for x, y in pts], "g int, lng double, lat double")
    rows = sorted(convex_hulls(df, ["g"]).collect(), key=lambda r: r.vertex_no)
    assert [(r.lng, r.lat) for r in rows] == [(0.0, 0.0), (2.0, 0.0), (2.0, 2.0), (0.0, 2.0)]


def test_hull_degenerate_cases():
    xs = np.array([0.0, 1.0, 2.0])
    assert monotone_chain(xs, np.array([0.0, 1.0, 2.0])) == [0, 2]
    assert monotone_chain(np.array([5.0]), np.array([5.0])) == [0]


def test_hull_merges_chunks(spark):
    rng = np.random.default_rng(1)
    xs, ys = rng.random(500), rng.random(500)
    df = spark.createDataFrame([(1, float(x), float(y)) for x, y in zip(xs, ys)], "g int, lng double, lat double")
    whole = [(r.lng, r.lat) for r in sorted(convex_hulls(df, ["g"]).collect(), key=lambda r: r.vertex_no)]
    chunked = [(r.lng, r.lat) for r in sorted(convex_hulls(df, ["g"], chunk_points=37).collect(), key=lambda r: r.vertex_no)]
    assert whole == chunked
    idx = monotone_chain(xs, ys)
    assert whole == [(float(xs[i]), float(ys[i])) for i in idx]


def test_kmeans_single_centre_is_mean(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0), (1, 2.0, 4.0), (1, 4.0, 2.0)], "g int, lng double, lat double")
    r = kmeans(df, ["g"], 1).collect()[0]
    assert (r.sub, r.lng, r.lat, r.n_points) == (0, 2.0, 2.0, 3)
    same = kmeans(df.withColumn("k", F.lit(1)), ["g"], "k").collect()[0]
    assert (same.lng, same.lat, same.n_points) == (2.0, 2.0, 3)


def test_hull_holds_points_that_differ_in_the_last_bit():
    from cellscope.operators.hull import monotone_chain
    x = np.array([102.0, 103.0, 103.0, 102.0, 102.5, np.nextafter(102.0, 0)])
    y = np.array([23.0, 23.0, 24.0, 24.0, 23.0, 23.5])
    assert monotone_chain(x, y) == [5, 0, 1, 2, 3]


def test_points_within_many_groups_are_dropped_in_one_call(spark):
    from cellscope.operators.hull import outer_points
    rng = np.random.default_rng(3)
    points = {g: rng.normal(100 + g, 0.01, (60, 2)).round(3) for g in range(200)}
    hulls = {g: [tuple(p[i]) for i in monotone_chain(p[:, 0], p[:, 1])] for g, p in points.items()}
    rows = [(g, float(x), float(y)) for g, p in points.items() for x, y in p]
    g, x, y = zip(*rows)
    kept = outer_points(pa.table({"g": g, "x": x, "y": y}), ["g"]).to_pylist()
    assert len(kept) < len(rows) / 2
    assert {(g, *v) for g, hull in hulls.items() for v in hull} <= {(r["g"], r["x"], r["y"]) for r in kept}
    got = {}
    for r in convex_hulls(spark.createDataFrame(rows, "g int, lng double, lat double"), ["g"]).orderBy("g", "vertex_no").collect():
        got.setdefault(r.g, []).append((r.lng, r.lat))
    assert got == hulls


def plain_kmeans(points, k):
    """Centres and sizes of one group, a round at a time; the seeds start at its smallest point."""
    points = points[np.lexsort((points[:, 1], points[:, 0]))]
    centres, near, rounds = points[:1], None, 0
    while len(centres) < k:
        centres = np.vstack([centres, points[((points[:, None] - centres) ** 2).sum(2).min(1).argmax()]])
    while True:
        now = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
        if near is not None and (now == near).all():
            return sorted((*centres[c], int((now == c).sum())) for c in range(k)), rounds
        near, rounds = now, rounds + 1
        centres = np.array([points[now == c].mean(0) for c in range(k)])


def test_kmeans_of_a_large_group_takes_few_jobs(spark, monkeypatch):
    from cellscope.operators import kmeans as module
    rng = np.random.default_rng(5)
    points = np.unique(rng.random((20_000, 2)).round(5), axis=0)
    want, rounds = plain_kmeans(points, 3)
    assert rounds > 25
    kept, stored = [], module.stored
    monkeypatch.setattr(module, "stored", lambda df, name: kept.append(name) or stored(df, name))
    df = spark.createDataFrame([(1, float(x), float(y)) for x, y in points], "g int, lng double, lat double")
    got = [(r.lng, r.lat, r.n_points) for r in kmeans(df, ["g"], 3).orderBy("sub").collect()]
    np.testing.assert_allclose(got, want, atol=1e-9)
    assert len(kept) < 2 * rounds
