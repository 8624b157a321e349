"""Geographic column expressions: great-circle distance, rounding, boxes
and the display-map datum conversion.

All functions take and return ``Column`` objects built from Spark's own
math functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius used for every distance of the application, in kilometres.
EARTH_RADIUS_KM = 6371.393
EARTH_RADIUS_M = EARTH_RADIUS_KM * 1000.0

# Neighbour search radius in metres.
NEIGHBOR_RADIUS_M = 300.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_m(lng1, lat1, lng2, lat2) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    def half_turn(start, end) -> Column:
        return F.pow(F.sin(F.radians(_col(end) - _col(start)) / 2), 2)

    across = half_turn(lng1, lng2) * F.cos(F.radians(_col(lat1))) * F.cos(F.radians(_col(lat2)))
    return F.asin(F.sqrt(half_turn(lat1, lat2) + across)) * (2 * EARTH_RADIUS_M)


def distance_label(distance_m) -> Column:
    """Distance text such as ``143.4米``.

    The distance is first taken to whole centimetres (half up), then shown
    with one decimal, again half up, so that the text does not depend on
    binary floating-point ties.
    """
    cm = F.floor(_col(distance_m) * 100 + F.lit(0.5)).cast("long")
    dm = F.floor((cm + F.lit(5)) / 10).cast("long")
    whole = F.floor(dm / 10).cast("long")
    frac = dm - whole * 10
    return F.concat(whole.cast("string"), F.lit("."), frac.cast("string"), F.lit("米"))


def legacy_box_half_width(lat, radius_km: float = NEIGHBOR_RADIUS_M / 1000.0) -> Column:
    """Longitude half-width of the historical bounding-box prefilter.

    It passes the latitude in degrees to the cosine as if it were radians,
    so the box is wrong almost everywhere; it exists only to compare old
    results with the corrected search.  Returns null where the arcsine is
    undefined, which makes every comparison with it false.
    """
    arg = F.lit(math.sin(radius_km / (2 * EARTH_RADIUS_KM))) / F.cos(_col(lat))
    return F.when(F.abs(arg) <= 1, F.degrees(F.lit(2.0) * F.asin(arg)))


def legacy_box_half_height(radius_km: float = NEIGHBOR_RADIUS_M / 1000.0) -> float:
    """Latitude half-height of the historical bounding-box prefilter."""
    return math.degrees(radius_km / EARTH_RADIUS_KM)


# --- display-map datum -------------------------------------------------------
# The map front end plots in the BD-09 datum.  The published closed-form
# WGS-84 -> GCJ-02 -> BD-09 approximation is used; it is approximate by
# nature (metres), and points outside China are conventionally left as is.

# Krasovsky ellipsoid semi-major axis and eccentricity squared used by GCJ-02.
GCJ_A = 6378245.0
GCJ_EE = 0.00669342162296594323
# BD-09 offset constant.
BD_X_PI = math.pi * 3000.0 / 180.0


def _gcj_dlat(x: Column, y: Column) -> Column:
    pi = math.pi
    ret = (F.lit(-100.0) + 2.0 * x + 3.0 * y + 0.2 * y * y + 0.1 * x * y
           + 0.2 * F.sqrt(F.abs(x)))
    ret = ret + (20.0 * F.sin(6.0 * x * pi) + 20.0 * F.sin(2.0 * x * pi)) * 2.0 / 3.0
    ret = ret + (20.0 * F.sin(y * pi) + 40.0 * F.sin(y / 3.0 * pi)) * 2.0 / 3.0
    ret = ret + (160.0 * F.sin(y / 12.0 * pi) + 320.0 * F.sin(y * pi / 30.0)) * 2.0 / 3.0
    return ret


def _gcj_dlng(x: Column, y: Column) -> Column:
    pi = math.pi
    ret = (F.lit(300.0) + x + 2.0 * y + 0.1 * x * x + 0.1 * x * y
           + 0.1 * F.sqrt(F.abs(x)))
    ret = ret + (20.0 * F.sin(6.0 * x * pi) + 20.0 * F.sin(2.0 * x * pi)) * 2.0 / 3.0
    ret = ret + (20.0 * F.sin(x * pi) + 40.0 * F.sin(x / 3.0 * pi)) * 2.0 / 3.0
    ret = ret + (150.0 * F.sin(x / 12.0 * pi) + 300.0 * F.sin(x / 30.0 * pi)) * 2.0 / 3.0
    return ret


def in_china(lng, lat) -> Column:
    lng, lat = _col(lng), _col(lat)
    return lng.between(72.004, 137.8347) & lat.between(0.8293, 55.8271)


def wgs84_to_gcj02(lng, lat) -> tuple[Column, Column]:
    lng, lat = _col(lng), _col(lat)
    dlat = _gcj_dlat(lng - 105.0, lat - 35.0)
    dlng = _gcj_dlng(lng - 105.0, lat - 35.0)
    radlat = lat / 180.0 * math.pi
    magic = F.lit(1.0) - F.lit(GCJ_EE) * F.sin(radlat) * F.sin(radlat)
    sqrtmagic = F.sqrt(magic)
    dlat = (dlat * 180.0) / ((GCJ_A * (1 - GCJ_EE)) / (magic * sqrtmagic) * math.pi)
    dlng = (dlng * 180.0) / (GCJ_A / sqrtmagic * F.cos(radlat) * math.pi)
    inside = in_china(lng, lat)
    return (F.when(inside, lng + dlng).otherwise(lng),
            F.when(inside, lat + dlat).otherwise(lat))


def gcj02_to_bd09(lng, lat) -> tuple[Column, Column]:
    x, y = _col(lng), _col(lat)
    z = F.sqrt(x * x + y * y) + 0.00002 * F.sin(y * BD_X_PI)
    theta = F.atan2(y, x) + 0.000003 * F.cos(x * BD_X_PI)
    return z * F.cos(theta) + 0.0065, z * F.sin(theta) + 0.006


def wgs84_to_bd09(lng, lat) -> tuple[Column, Column]:
    """WGS-84 degrees to the BD-09 display datum (published approximation)."""
    g_lng, g_lat = wgs84_to_gcj02(lng, lat)
    return gcj02_to_bd09(g_lng, g_lat)
