"""Places of other owners that are nearer to a point than a given distance.

Places are put in a tree of boxes in space: each level cuts every edge in four,
and each box knows the extent and the owners of what it holds.  A point starts
with the few boxes that its sphere can touch, at the level where boxes are as
wide as the sphere.  A box that holds another owner's place and lies fully within
a smaller sphere settles the point without a look at single places; only boxes
within reach are opened.  So a point far out at sea costs little even when a whole
city lies within its reach.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cellscope.functions.geo import EARTH_RADIUS_M, haversine_m
from cellscope.session import stored

FINEST = 8  # boxes of about 200 m
AXES = ("x", "y", "z")
POINT = ["owner", "lng", "lat", "reach_m", "sure_m"]
# Slack for rounding, in earth radii: less than a thousandth of a millimetre.
SLACK = 1e-13


def _on_sphere(lng="lng", lat="lat") -> dict[str, Column]:
    east, north = F.radians(lng), F.radians(lat)
    return {"x": F.cos(north) * F.cos(east), "y": F.cos(north) * F.sin(east), "z": F.sin(north)}


def _index(value: Column, level) -> Column:
    return F.floor((value + 1) / 2 * F.pow(F.lit(4.0), F.lit(level) if isinstance(level, int) else level))


def _number(x: Column, y: Column, z: Column) -> Column:
    """One number for a box: its place on each axis, up to 4 ** FINEST, takes 17 bits."""
    return (x * (1 << 17) + y) * (1 << 17) + z


def _box(level: int) -> Column:
    return _number(*[_index(F.col(a), level) for a in AXES])


def _boxes(places: DataFrame, level: int) -> DataFrame:
    """The boxes of one level; the last one names itself as its only part."""
    extent = [f(a).alias(f"{name}_{a}") for a in AXES for name, f in (("lo", F.min), ("hi", F.max))]
    return places.groupBy(_box(level).alias("box")).agg(
        *extent, F.min("owner").alias("first_owner"), F.max("owner").alias("last_owner"),
        F.collect_set(_box(min(level + 1, FINEST))).alias("parts"))


def _chord(metres: str) -> Column:
    return 2 * F.sin(F.least(F.col(metres) / (2 * EARTH_RADIUS_M), F.lit(1.5707963267948966)))


def with_rivals(points: DataFrame, places: DataFrame) -> DataFrame:
    """The distinct ``owner, lng, lat, reach_m, sure_m`` of ``points`` for which
    ``places`` (owner, lng, lat) has one of another owner less than ``reach_m``
    metres away.  No value may be null.

    ``rivals`` lists all such places (lng, lat).  It is null where one was found less
    than ``sure_m`` away, as then the others don't matter.
    """
    places = stored(places.select("owner", "lng", "lat").distinct().withColumns(_on_sphere()), "places")
    start = F.least(F.greatest(F.floor(-F.log(4.0, "chord")), F.lit(0)), F.lit(FINEST)).cast("int")
    points = stored(points.filter("reach_m > 0").select(*POINT).distinct().withColumns(_on_sphere())
                    .withColumns({"chord": _chord("reach_m"), "sure": _chord("sure_m")})
                    .withColumn("level", start), "points")
    carried = [*POINT, *AXES, "chord", "sure"]

    def touching(level: int) -> DataFrame:
        """Each point that starts at this level with every box it can touch."""
        at = points.filter(F.col("level") == level)
        for a in AXES:
            # A box is as wide as the sphere, so its ends and middle name every box.
            marks = [_index(F.col(a) + side * (F.col("chord") + SLACK), level) for side in (-1, 0, 1)]
            at = at.withColumn(f"box_{a}", F.explode(F.array_distinct(F.array(*marks))))
        return at.select(*carried, _number(*[F.col(f"box_{a}") for a in AXES]).alias("box"))

    def squares(gap) -> Column:
        return F.sqrt(sum((F.pow(gap(F.col(a), F.col(f"lo_{a}"), F.col(f"hi_{a}")), 2) for a in AXES), F.lit(0.0)))

    nearest = squares(lambda p, lo, hi: F.greatest(lo - p, p - hi, F.lit(0.0)))
    farthest = squares(lambda p, lo, hi: F.greatest(p - lo, hi - p))
    first = points.agg(F.min("level")).first()[0]
    rivals = "array<struct<lng:double,lat:double>>"
    found, still_open = points.limit(0).select(*POINT, F.lit(None).cast(rivals).alias("rivals")), None
    for level in range(FINEST + 1 if first is None else first, FINEST + 1):
        at = touching(level)
        at = at if still_open is None else at.unionByName(still_open)
        met = (at.join(_boxes(places, level), "box")
               .filter("first_owner != owner or last_owner != owner").filter(nearest < F.col("chord") + SLACK))
        state = stored(met.groupBy(*carried).agg(F.bool_or(farthest < F.col("sure") - SLACK).alias("settled"),
                                                 F.flatten(F.collect_list("parts")).alias("parts")), "open")
        found = found.unionByName(state.filter("settled").select(*POINT, F.lit(None).cast(rivals).alias("rivals")))
        still_open = state.filter("not settled").select(*carried, F.explode("parts").alias("box"))
    if still_open is None:
        return found
    last = places.select(_box(FINEST).alias("box"), F.col("owner").alias("other"),
                         F.col("lng").alias("to_lng"), F.col("lat").alias("to_lat"))
    near = (still_open.select(*POINT, "box").join(last, "box").filter("owner != other")
            .withColumn("metres", haversine_m("lng", "lat", "to_lng", "to_lat")).filter("metres < reach_m"))
    return found.unionByName(near.groupBy(*POINT).agg(
        F.when(F.min("metres") >= F.col("sure_m"), F.collect_list(F.struct(
            F.col("to_lng").alias("lng"), F.col("to_lat").alias("lat")))).alias("rivals")))
