"""Bounded samples for fitting models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def bounded_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """At most ``size`` rows, the same ones on every run: those whose key has
    the least hash.  Larger tables are thinned by the hash first, so that no
    task sorts more than a few times ``size`` rows."""
    rows = df.count()
    if rows > 4 * size:
        df = df.filter(F.pmod(F.xxhash64(key, F.lit(1)), F.lit(rows // (2 * size))) == 0)
    return df.orderBy(F.xxhash64(key), key).limit(size)


def remainder(key: str, divisor: int):
    """The CRC-32 of the key's decimal text, modulo ``divisor``: splits rows
    into folds that don't depend on their order."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor
