"""Validation of uploaded busy-cell lists.

Input is a table of raw request rows (``file, uploaded_at, header, row_no,
values``), one row per data row of an upload, any number of files.  A file
is accepted when its header holds the five required names and every value
of its ``enbid`` and ``cellid`` columns is decimal text.  All checks are
column expressions plus one grouping by file; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.schemas import REQUIRED_COLUMNS
from cellscope.functions.values import (
    is_blank, is_decimal_text, parse_decimal, parse_whole_key)

KEY_COLUMNS = ["enbid", "cellid"]

# Notes appended to bad key values in an upload preview.
EMPTY_NOTE = "(该值不能为空！)"
NOT_NUMERIC_NOTE = " (不合法数据类型！)"


def column_value(name: str) -> Column:
    """Value of the first header column called ``name`` (null when absent or
    when the row is shorter than the header)."""
    pos = F.array_position(F.col("header"), F.lit(name))
    return F.when(pos > 0, F.try_element_at(F.col("values"), pos.cast("int")))


def has_column(name: str) -> Column:
    return F.array_contains(F.col("header"), F.lit(name))


def missing_names() -> Column:
    """Required names absent from the header, in the fixed reporting order."""
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    return F.filter(required, lambda r: ~F.array_contains(F.col("header"), r))


def bad_reason(value: Column) -> Column:
    """'empty', 'not_numeric' or null for a key value."""
    return (F.when(is_blank(value), F.lit("empty"))
            .when(~is_decimal_text(value), F.lit("not_numeric")))


def invalid_values(raw: DataFrame) -> DataFrame:
    """One row per bad enbid or cellid value with an ``R<row>C<col>`` reference.

    Every header column named exactly ``enbid`` or ``cellid`` is checked.
    """
    cells = (raw.select("file", "row_no", "values",
                        F.posexplode("header").alias("col_idx", "name"))
             .filter(F.col("name").isin(*KEY_COLUMNS))
             .withColumn("col_no", (F.col("col_idx") + 1).cast("int"))
             .withColumn("value", F.try_element_at(F.col("values"), F.col("col_no")))
             .withColumn("reason", bad_reason(F.col("value"))))
    return (cells.filter(F.col("reason").isNotNull())
            .select("file", "row_no", "col_no",
                    F.format_string("R%dC%d", F.col("row_no"), F.col("col_no")).alias("ref"),
                    "reason"))


def missing_columns(raw: DataFrame) -> DataFrame:
    """Files whose header lacks a required name, with the missing names."""
    per_file = raw.groupBy("file").agg(F.first("header").alias("header"))
    return (per_file.select("file", missing_names().alias("missing"))
            .filter(F.size("missing") > 0))


def row_bad_count() -> Column:
    """Number of bad key values in a row, over every enbid/cellid column."""
    flags = F.transform(
        F.col("header"),
        lambda name, i: F.when(
            name.isin(*KEY_COLUMNS)
            & bad_reason(F.try_element_at(F.col("values"), (i + 1).cast("int"))).isNotNull(),
            F.lit(1)).otherwise(F.lit(0)))
    return F.aggregate(flags, F.lit(0), lambda acc, x: acc + x)


def validation_summary(raw: DataFrame) -> DataFrame:
    """One row per file: row count, missing names, bad values and status.

    ``error_rows`` lists the row of each bad value, so a row with two bad
    values appears twice.  ``status`` is 1 for a rejected file, else 0.
    """
    rows = raw.select("file", "row_no", "header", "values",
                      row_bad_count().alias("n_bad"))
    per_file = rows.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.first("header").alias("header"),
        F.sum("n_bad").cast("long").alias("n_errors"),
        F.array_sort(F.flatten(F.collect_list(
            F.when(F.col("n_bad") > 0, F.array_repeat(F.col("row_no"), F.col("n_bad")))
        ))).alias("error_rows"),
    )
    return per_file.select(
        "file", "n_rows",
        missing_names().alias("missing"),
        "n_errors",
        F.coalesce(F.col("error_rows"), F.array().cast("array<bigint>")).alias("error_rows"),
        F.when((F.size(missing_names()) > 0) | (F.col("n_errors") > 0), F.lit(1))
         .otherwise(F.lit(0)).alias("status"),
    )


def accepted_files(raw: DataFrame) -> DataFrame:
    """Names of accepted files (a small table: one row per file)."""
    return validation_summary(raw).filter(F.col("status") == 0).select("file")


def accepted_requests(raw: DataFrame, *extra: str, files: DataFrame | None = None) -> DataFrame:
    """Typed busy-cell requests of accepted files, one row per data row, with
    the columns of ``raw`` named in ``extra``.  ``files`` names the accepted
    files if they are known already.

    Whole decimal keys become INT (``12.0`` gives 12); a fractional key is
    null so that it matches no cell.  Text columns are kept as written.
    """
    ok = accepted_files(raw) if files is None else files
    rows = raw.join(ok, "file", "left_semi")
    return rows.select(
        "file", "row_no",
        column_value("province").alias("province"),
        column_value("city").alias("city"),
        parse_whole_key(column_value("enbid")).alias("enbid"),
        parse_whole_key(column_value("cellid")).alias("cellid"),
        column_value("cellname").alias("cellname"), *extra,
    )


def annotate_errors(raw: DataFrame) -> DataFrame:
    """Every row of files with a bad key value, bad values marked with notes."""
    bad_files = invalid_values(raw).select("file").distinct()

    def marked(name: str) -> Column:
        v = column_value(name)
        reason = bad_reason(v)
        out = (F.when(reason == "empty", F.lit(EMPTY_NOTE))
               .when(reason == "not_numeric", F.concat(v, F.lit(NOT_NUMERIC_NOTE)))
               .otherwise(v))
        return F.when(has_column(name), out)

    return (raw.join(bad_files, "file", "left_semi")
            .select("file", "row_no", marked("enbid").alias("enbid_text"),
                    marked("cellid").alias("cellid_text")))


def valid_rows(raw: DataFrame) -> DataFrame:
    """Rows of any file whose enbid and cellid are both decimal text."""
    e, c = column_value("enbid"), column_value("cellid")
    return (raw.filter(has_column("enbid") & has_column("cellid")
                       & is_decimal_text(e) & is_decimal_text(c))
            .select("file", "row_no", parse_decimal(e).alias("enbid"),
                    parse_decimal(c).alias("cellid")))


def null_rows(raw: DataFrame) -> DataFrame:
    """Rows with an empty province, city, enbid or cellid (absent = empty)."""
    names = ["province", "city", "enbid", "cellid"]
    flags = F.array(*[F.when(is_blank(column_value(n)), F.lit(n)) for n in names])
    return (raw.select("file", "row_no", F.filter(flags, lambda x: x.isNotNull()).alias("empty_columns"))
            .filter(F.size("empty_columns") > 0))
