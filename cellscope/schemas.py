"""Declared schemas of the application's tables and the fixed periods."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import types as T

CELLS = T.StructType([
    T.StructField("enbid", T.IntegerType()),
    T.StructField("cellid", T.IntegerType()),
    T.StructField("cellname", T.StringType()),
    T.StructField("freq_id", T.IntegerType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("scene", T.StringType()),
    T.StructField("indoor", T.StringType()),
])

CELL_LOAD = T.StructType([
    T.StructField("enbid", T.IntegerType()),
    T.StructField("cellid", T.IntegerType()),
    T.StructField("pdcp_up_flow", T.DoubleType()),
    T.StructField("pdcp_down_flow", T.DoubleType()),
    T.StructField("prb_percent", T.DoubleType()),
])

HISTORY = T.StructType([
    T.StructField("row_index", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("enbid", T.IntegerType()),
    T.StructField("cellid", T.IntegerType()),
    T.StructField("cellname", T.StringType()),
    T.StructField("freq_id", T.IntegerType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("scene", T.StringType()),
    T.StructField("indoor", T.StringType()),
    T.StructField("result", T.StringType()),
    T.StructField("n_cell", T.StringType()),
    T.StructField("finish_time", T.TimestampNTZType()),
])
HISTORY_COLUMNS = [f.name for f in HISTORY.fields]

CATALOG = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("enbid", T.IntegerType()),
    T.StructField("cellid", T.IntegerType()),
    T.StructField("cellname", T.StringType()),
    T.StructField("freq_id", T.IntegerType()),
    T.StructField("scene", T.StringType()),
    T.StructField("indoor", T.StringType()),
])
CATALOG_COLUMNS = [f.name for f in CATALOG.fields]

REQUEST_ROWS = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("uploaded_at", T.TimestampNTZType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("row_no", T.LongType()),
    T.StructField("values", T.ArrayType(T.StringType())),
])

# Required header names of an uploaded busy-cell list, in reporting order.
REQUIRED_COLUMNS = ["province", "city", "enbid", "cellid", "cellname"]

CELL_KEY = ["enbid", "cellid"]
CELL_ATTRS = ["cellname", "freq_id", "lng", "lat", "scene", "indoor"]


@dataclass(frozen=True)
class Period:
    """A slice of the hour-partitioned sample table (``hour=None``: whole day)."""
    year: int
    month: int
    day: int
    hour: int | None = None


# The batch diagnosis reads one busy hour; the drill-down one whole day.
BATCH_PERIOD = Period(2018, 8, 1, 11)
DRILLDOWN_PERIOD = Period(2018, 8, 2, None)

# Density clustering parameters: eps in degrees and the minimum number of
# samples around a core point, for the batch and the drill-down.
BATCH_EPS = 0.003
BATCH_MIN_SAMPLES = 200
DRILLDOWN_EPS = 0.003
DRILLDOWN_MIN_SAMPLES = 100

# Default "as of" instants used by reports when the caller gives none.
DEFAULT_AS_OF = dt.datetime(2018, 10, 1)
