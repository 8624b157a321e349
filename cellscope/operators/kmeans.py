"""K-means inside many groups at once (Lloyd's algorithm, deterministic seeds).

Seeds: the group's smallest point in (x, y) order, then repeatedly the point
farthest from its nearest seed (ties to the smaller point).  Points go to the
nearest centre (ties to the lower centre number) and centres move to their means
until no assignment changes.  Final centres are renumbered from 0 in (x, y) order.

A large group is cut into boxes.  Where one centre is the nearest by more than a
box's size, the box goes to it as a whole, with its number of points and their sums;
single points are only looked at in the boxes between centres.  That keeps a group
small enough for all its rounds to run in one go, until a centre comes near a box
whose points aren't there: then the group is taken up again from its present centres.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellscope.operators.spread import spread_join
from cellscope.session import stored

# Ship this module's code with the tasks, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WHOLE_POINTS = 10_000  # groups up to this size aren't cut into boxes
ROWS_AT_ONCE = 50_000  # of the groups handled in one call, about
# Points are at hand where the nearest two centres differ by less than this many box radii.
OPEN_RADII = 8


def move_centres(table: pa.Table) -> pa.Table:
    """Run the rounds of some groups to their end, or as far as their rows allow.

    ``table`` holds the points and boxes of each ``group``: the middle ``mx, my``, the
    radius ``r`` (0 for a point), the number ``n`` and sums ``sx, sy`` of its points,
    and the group's centres ``cx, cy``.  Returns ``group, done, cx, cy, n_points``.
    """
    names, first, g = np.unique(table["group"].to_numpy(), return_index=True, return_inverse=True)
    mx, my, r, n, sx, sy = (table[c].to_numpy() for c in ("mx", "my", "r", "n", "sx", "sy"))
    starts = [table[c].take(pa.array(first)).to_pylist() for c in ("cx", "cy")]
    size = np.array([len(c) for c in starts[0]])
    k = int(size.max())
    cx, cy = (np.array([c + [np.inf] * (k - len(c)) for c in axis]) for axis in starts)
    count, done = np.zeros((len(names), k), np.int64), np.zeros(len(names), bool)
    before = np.full(len(g), -1)
    while len(g):
        squares = (mx[:, None] - cx[g]) ** 2 + (my[:, None] - cy[g]) ** 2
        near = squares.argmin(1)
        unsure, moved = np.zeros(len(names), bool), np.zeros(len(names), bool)
        if k > 1:
            boxes = np.flatnonzero(r > 0)
            two = np.sqrt(np.partition(squares[boxes], 1, axis=1)[:, :2])
            unsure[g[boxes[two[:, 1] - two[:, 0] <= 2 * r[boxes] * (1 + 1e-6) + 1e-12]]] = True
        moved[g[near != before]] = True
        done[g[~(moved | unsure)[g]]] = True
        go_on = (moved & ~unsure)[g]
        g, mx, my, r, n, sx, sy, before = (v[go_on] for v in (g, mx, my, r, n, sx, sy, near))
        at = g * k + before
        total = np.bincount(at, n, count.size).reshape(count.shape)
        now = np.zeros(len(names), bool)
        now[g] = True
        count[now] = total[now]
        held = total > 0
        for c, s in ((cx, sx), (cy, sy)):
            c[held] = np.bincount(at, s, count.size).reshape(count.shape)[held] / total[held]
    lists = {c: pa.array([row[:m].tolist() for row, m in zip(v, size)], pa.list_(t))
             for c, v, t in (("cx", cx, pa.float64()), ("cy", cy, pa.float64()), ("n_points", count, pa.int64()))}
    return pa.table({"group": names, "done": done} | lists)


def kmeans(points: DataFrame, keys: list[str], k: int | str, x: str = "lng", y: str = "lat") -> DataFrame:
    """Centres of each group.

    ``points`` holds distinct positions per group; ``k`` is a fixed number
    of centres or the name of a per-row column holding the group's K (it is
    capped at the group's number of points).  Returns
    ``keys, sub, x, y, n_points``.
    """
    if k == 1:
        # One centre is the mean: a single aggregation, no iterations.
        return points.groupBy(*keys).agg(
            F.lit(0).alias("sub"), F.avg(x).alias(x), F.avg(y).alias(y),
            F.count(F.lit(1)).alias("n_points"))
    wanted = F.lit(k) if isinstance(k, int) else F.col(k)
    pts = stored(points.select(*keys, F.col(x).alias("px"), F.col(y).alias("py"), wanted.alias("k")), "points")

    # Boxes per side: as many as keep both the boxes and the points between centres few.
    side = F.when(F.col("size") > WHOLE_POINTS, F.ceil(F.cbrt(1.5 * F.col("size")))).otherwise(1)
    groups = stored(pts.groupBy(*keys).agg(
        F.least(F.max("k"), F.count("*")).cast("int").alias("k"), F.count("*").alias("size"),
        F.min(F.struct("px", "py")).alias("s"), *[f(c).alias(f"{name}_{c}") for c in ("px", "py") for name, f in (("lo", F.min), ("hi", F.max))])
        .withColumn("side", side).withColumn("group", F.monotonically_increasing_id()), "groups")
    box = [F.least(F.floor((F.col(c) - F.col(f"lo_{c}")) / (F.col(f"hi_{c}") - F.col(f"lo_{c}")) * F.col("side")),
                   F.col("side") - 1) for c in ("px", "py")]
    number = F.when(F.col("side") > 1, F.coalesce(box[0], F.lit(0)) * F.col("side") + F.coalesce(box[1], F.lit(0)))
    pts = stored(spread_join(pts.drop("k"), groups, keys, ["px", "py"]).select(
        "group", "px", "py", F.coalesce(number, F.lit(0)).cast("long").alias("box")), "boxed")

    def squares(px, py) -> Column:
        return F.transform(F.arrays_zip("cx", "cy"), lambda c: (px - c.cx) * (px - c.cx) + (py - c.cy) * (py - c.cy))

    centres = stored(groups.select("group", "k", F.array("s.px").alias("cx"), F.array("s.py").alias("cy")), "centres")
    for j in range(1, centres.agg(F.max("k")).first()[0] or 0):
        far = (spread_join(pts, centres.filter(F.col("k") > j), ["group"], ["px", "py"])
               .groupBy("group").agg(F.max(F.struct(
                   F.array_min(squares(F.col("px"), F.col("py"))).alias("d2"),
                   (-F.col("px")).alias("nx"), (-F.col("py")).alias("ny"))).alias("far")))
        centres = stored(centres.join(far, "group", "left").select("group", "k", *[
            F.when(F.col("far").isNull(), F.col(c)).otherwise(F.concat(c, F.array(-F.col(f"far.{n}")))).alias(c)
            for c, n in (("cx", "nx"), ("cy", "ny"))]), "centres")

    width, height = F.max("px") - F.min("px"), F.max("py") - F.min("py")
    boxes = stored(pts.groupBy("group", "box").agg(
        (F.min("px") + width / 2).alias("mx"), (F.min("py") + height / 2).alias("my"),
        (F.sqrt(width * width + height * height) / 2).alias("r"),
        F.count("*").alias("n"), F.sum("px").alias("sx"), F.sum("py").alias("sy")), "boxes")
    row = ["group", "mx", "my", "r", "n", "sx", "sy", "cx", "cy"]
    point = [F.col("px").alias("mx"), F.col("py").alias("my"), F.lit(0.0).alias("r"), F.lit(1).cast("long").alias("n"),
             F.col("px").alias("sx"), F.col("py").alias("sy")]
    finished, centres = None, centres.drop("k")
    while not centres.isEmpty():
        near = F.array_sort(F.transform(squares(F.col("mx"), F.col("my")), F.sqrt))
        met = boxes.join(centres, "group").withColumn("near", near).withColumn(
            "open", (F.col("r") > 0) & (F.size("near") > 1) & (F.get("near", F.lit(1)) - F.get("near", F.lit(0)) <= OPEN_RADII * F.col("r")))
        met = stored(met, "met")
        single = pts.join(met.filter("open").select("group", "box", "cx", "cy"), ["group", "box"]).select("group", *point, "cx", "cy")
        rows = stored(met.filter("not open").select(*row).unionByName(single.select(*row)), "rows")
        calls = rows.count() // ROWS_AT_ONCE + 1
        state = stored(rows.groupBy(F.pmod(F.xxhash64("group"), F.lit(calls))).applyInArrow(
            move_centres, "group long, done boolean, cx array<double>, cy array<double>, n_points array<long>"), "state")
        ended = state.filter("done").drop("done")
        finished = ended if finished is None else finished.unionByName(ended)
        centres = state.filter("not done").select("group", "cx", "cy")

    if finished is None:
        finished = centres.withColumn("n_points", F.array().cast("array<long>"))
    order = Window.partitionBy("group").orderBy("c.cx", "c.cy", "no")
    ranked = finished.select("group", F.posexplode(F.arrays_zip("cx", "cy", "n_points")).alias("no", "c")).withColumn(
        "sub", (F.row_number().over(order) - 1).cast("int"))
    return ranked.join(groups.select(*keys, "group"), "group").select(
        *keys, "sub", F.col("c.cx").alias(x), F.col("c.cy").alias(y), F.col("c.n_points").alias("n_points"))
