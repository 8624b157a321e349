"""Convex hulls of many point groups (Andrew's monotone chain, 1979).

Most points lie well within their group.  Each task first drops those inside a
polygon of some outer points of the group, so few rows are left to bring together,
and then many groups are outlined in one call.  Orientation tests run on exact
integers, so every point lies inside its hull or on it, and collinear points are
dropped reliably.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

from cellscope.session import stored

# Ship this module's code with the tasks, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_POINTS = 200_000  # looked at together
DIRECTIONS = 16


def exact_integers(values: np.ndarray) -> list[int]:
    """The values as whole multiples of one power of two, without rounding."""
    fraction, exponent = np.frexp(values)
    shift = exponent - exponent.min()
    return [whole << by for whole, by in zip((fraction * 2.0 ** 53).astype(np.int64).tolist(), shift.tolist())]


def monotone_chain(xs: np.ndarray, ys: np.ndarray) -> list[int]:
    """Indices of hull vertices, counter-clockwise from the smallest (x, y)
    point, without repeating the first one and without collinear points."""
    if len(xs) == 0:
        return []
    order = np.lexsort((ys, xs))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(xs[order]) != 0) | (np.diff(ys[order]) != 0)
    uniq = order[new].tolist()
    if len(uniq) <= 2:
        return uniq
    ix, iy = exact_integers(xs), exact_integers(ys)

    def cross(o, a, b):
        return (ix[a] - ix[o]) * (iy[b] - iy[o]) - (iy[a] - iy[o]) * (ix[b] - ix[o])

    lower: list[int] = []
    for i in uniq:
        while len(lower) >= 2 and cross(lower[-2], lower[-1], i) <= 0:
            lower.pop()
        lower.append(i)
    upper: list[int] = []
    for i in reversed(uniq):
        while len(upper) >= 2 and cross(upper[-2], upper[-1], i) <= 0:
            upper.pop()
        upper.append(i)
    hull = lower[:-1] + upper[:-1]
    if len(hull) < 2:
        return [uniq[0], uniq[-1]]
    return hull


def by_group(table: pa.Table, keys: list[str]) -> tuple[pa.Table, np.ndarray]:
    """The rows in order of their group, and where each group starts."""
    group = np.zeros(len(table), np.int64)
    for c in keys:
        code = table[c].combine_chunks().dictionary_encode().indices.to_numpy()
        group = np.unique(group * (int(code.max()) + 1) + code, return_inverse=True)[1]
    order = np.argsort(group, kind="stable")
    return table.take(pa.array(order)), np.flatnonzero(np.diff(group[order], prepend=-1))


def outer_points(table: pa.Table, keys: list[str]) -> pa.Table:
    """The rows without those that surely lie inside their group's hull: strictly
    to the left of every side of a polygon through outermost points."""
    if not len(table):
        return table
    table, first = by_group(table, keys)
    x, y = table["x"].to_numpy(), table["y"].to_numpy()
    group = np.repeat(np.arange(len(first)), np.diff(first, append=len(x)))
    corners = []
    for angle in np.arange(DIRECTIONS) * (2 * np.pi / DIRECTIONS):
        far = x * np.cos(angle) + y * np.sin(angle)
        at = np.flatnonzero(far == np.maximum.reduceat(far, first)[group])
        corner = first.copy()
        corner[group[at]] = at
        corners.append(corner)
    inside, sides = np.ones(len(x), bool), np.zeros(len(first), bool)
    for a, b in zip(corners, corners[1:] + corners[:1]):
        side = (x[a] != x[b]) | (y[a] != y[b])
        sides |= side
        left = (x[b] - x[a])[group] * (y - y[a][group])
        right = (y[b] - y[a])[group] * (x - x[a][group])
        # More than rounding can make of it.
        inside &= (left - right > 1e-15 * (np.abs(left) + np.abs(right))) | ~side[group]
    return table.filter(pa.array(~(inside & sides[group])))


def convex_hulls(points: DataFrame, keys: list[str], x: str = "lng", y: str = "lat",
                 chunk_points: int = CHUNK_POINTS) -> DataFrame:
    """One row per hull vertex: ``keys, vertex_no, x, y``."""
    kk = list(keys)
    pts = points.dropna(subset=kk).select(*kk, F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))

    def trim(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows >= chunk_points:
                yield from outer_points(pa.Table.from_batches(held), kk).to_batches()
                held, rows = [], 0
        if held:
            yield from outer_points(pa.Table.from_batches(held), kk).to_batches()

    def outline(table: pa.Table) -> pa.Table:
        table, first = by_group(outer_points(table, kk), kk)
        px, py = table["x"].to_numpy(), table["y"].to_numpy()
        hulls = [start + np.array(monotone_chain(px[start:stop], py[start:stop]))
                 for start, stop in zip(first, [*first[1:], len(px)])]
        found = table.take(pa.array(np.concatenate(hulls)))
        number = np.concatenate([np.arange(len(hull), dtype=np.int32) for hull in hulls])
        return pa.table({k: found[k] for k in kk} | {"vertex_no": number, x: found["x"], y: found["y"]})

    outer = stored(pts.mapInArrow(trim, pts.schema), "outer")
    calls = outer.count() // chunk_points + 1
    schema = T.StructType([points.schema[c] for c in kk] + [
        T.StructField("vertex_no", T.IntegerType()), T.StructField(x, T.DoubleType()), T.StructField(y, T.DoubleType())])
    return outer.groupBy(F.pmod(F.xxhash64(*kk), F.lit(calls))).applyInArrow(outline, schema)
