"""Load classification of a cell from its traffic counters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Thresholds of a highly loaded cell: uplink traffic, downlink traffic and
# radio-resource use, each strictly exceeded.
UP_THRESHOLD = 20.0
DOWN_THRESHOLD = 80.0
PRB_THRESHOLD = 7.0


def is_high_load(up="pdcp_up_flow", down="pdcp_down_flow", prb="prb_percent",
                 up_min: float = UP_THRESHOLD, down_min: float = DOWN_THRESHOLD,
                 prb_min: float = PRB_THRESHOLD) -> Column:
    """True when all three measures exceed their thresholds.

    Null or NaN in any measure makes the result false, never null (Spark
    orders NaN above every number, so NaN is tested explicitly).
    """
    def ok(c, t):
        x = F.col(c) if isinstance(c, str) else c
        return x.isNotNull() & ~F.isnan(x) & (x > F.lit(t))
    return F.coalesce(ok(up, up_min) & ok(down, down_min) & ok(prb, prb_min), F.lit(False))
