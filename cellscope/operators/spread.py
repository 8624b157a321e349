"""Joins of a large, uneven table to a small one on the same keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

SLOTS = 32


def spread_join(rows: DataFrame, small: DataFrame, keys: list[str], by: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys``, with the rows of one key spread over ``SLOTS`` tasks by
    the columns ``by``.  Each row of ``small`` is repeated once for every slot.

    One cell can hold a large part of all samples; a join on its key alone
    would leave it, and every aggregation after it, to a single task.
    """
    copies = small.withColumn("_slot", F.explode(F.array(*map(F.lit, range(SLOTS)))))
    slotted = rows.withColumn("_slot", F.pmod(F.hash(*by), F.lit(SLOTS)))
    return slotted.join(copies, [*keys, "_slot"], how).drop("_slot")
