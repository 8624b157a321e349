"""Readers of the input tables, conformed to the declared schemas.

Every reader selects its columns by name, so a wider source never breaks a
job, and Catalyst prunes the Parquet scan to those columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope import schemas
from cellscope.functions.values import cell_no_to_int, empty_to_null, finite_or_null


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def stream_path(base: str, name: str) -> str:
    """A pattern that only the table's path matches.  A file stream can read a
    table stored as a single file only through a pattern."""
    return table_path(base, name)[:-1] + "[t]"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet``."""
    return spark.read.parquet(table_path(base, name))


def _conform(df: DataFrame, schema) -> DataFrame:
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def conform_cells(raw: DataFrame) -> DataFrame:
    """Cell inventory in the declared schema with missing values normalised.

    ``freqID`` (the spreadsheet spelling) is accepted for ``freq_id``.
    Values that do not fit their type become null; NaN and infinite
    coordinates become null; empty strings become null.  Rows are kept as
    they are, repeats included.
    """
    if "freq_id" not in raw.columns and "freqID" in raw.columns:
        raw = raw.withColumnRenamed("freqID", "freq_id")
    df = _conform(raw, schemas.CELLS)
    return df.select(
        "enbid", "cellid",
        empty_to_null(F.col("cellname")).alias("cellname"),
        "freq_id",
        finite_or_null(F.col("lng")).alias("lng"),
        finite_or_null(F.col("lat")).alias("lat"),
        empty_to_null(F.col("scene")).alias("scene"),
        empty_to_null(F.col("indoor")).alias("indoor"),
    )


def read_export(spark: SparkSession, path: str, encoding: str = "GBK") -> DataFrame:
    """A CSV export with a header line, all columns as text.

    Quoted fields may hold commas, line breaks and doubled quotes; spaces at
    the ends of a field belong to it.
    """
    if encoding.upper() not in ("UTF-8", "UTF8"):
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    return spark.read.options(header=True, encoding=encoding, multiLine=True, quote='"', escape='"').csv(path)


def load_cells_from(spark: SparkSession, path: str, encoding: str = "GBK") -> DataFrame:
    """The cell inventory of a CSV export."""
    return conform_cells(read_export(spark, path, encoding))


def conform_cell_load(raw: DataFrame) -> DataFrame:
    """Load counters by name: the key and three measures, NaN as null."""
    df = _conform(raw, schemas.CELL_LOAD)
    return df.select(
        "enbid", "cellid",
        *[finite_or_null(F.col(c)).alias(c)
          for c in ("pdcp_up_flow", "pdcp_down_flow", "prb_percent")])


def load_cell_load_from(spark: SparkSession, path: str, encoding: str = "GBK") -> DataFrame:
    """The load counters of a CSV export."""
    return conform_cell_load(read_export(spark, path, encoding))


def period_filter(period: schemas.Period) -> Column:
    """Storage-partition predicate of a period (pushed to the scan)."""
    cond = ((F.col("year") == period.year) & (F.col("month") == period.month)
            & (F.col("day") == period.day))
    if period.hour is not None:
        cond = cond & (F.col("hour") == period.hour)
    return cond


def scan_mr(mr_raw: DataFrame, period: schemas.Period | None, fix: str = "first",
            keep_unlocated: bool = False) -> DataFrame:
    """Located samples of a period, with integer cell keys and one position.

    ``fix='first'`` takes (longitude, latitude), the position used by the
    batch diagnosis; ``fix='second'`` takes (mr_longitude, mr_latitude), the
    drill-down's fix.  The period filter compares the storage partition
    columns directly so that partition pruning and Parquet pushdown apply.
    """
    lng, lat = ("longitude", "latitude") if fix == "first" else ("mr_longitude", "mr_latitude")
    df = mr_raw
    if period is not None:
        df = df.filter(period_filter(period))
    if not keep_unlocated:
        df = df.filter(F.col(lng).isNotNull() & F.col(lat).isNotNull())
    return df.select(
        F.col("enb_id").alias("enbid"),
        cell_no_to_int(F.col("cell_no")).alias("cellid"),
        "start_time",
        F.col(lng).alias("lng"),
        F.col(lat).alias("lat"),
    )
