"""Jobs over uploaded busy-cell lists: validation, typed requests, staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.functions.values import strip_spaces
from cellscope.session import scratch_path, stored
from cellscope.operators import validation as V
from cellscope.plans import inputs


def with_attributes(requests: DataFrame, cells: DataFrame) -> DataFrame:
    """Each request with each distinct inventory row of its key.

    A request whose key is unknown (or null) survives once with null
    attributes and ``cell_found`` false.
    """
    inv = cells.distinct().withColumn("cell_found", F.lit(True))
    out = requests.drop("cellname").join(inv, ["enbid", "cellid"], "left")
    return out.withColumn("cell_found", F.coalesce(F.col("cell_found"), F.lit(False)))


def validate_request_files(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Accept or reject each upload file, with its header and key errors.

    ``root``, by default a fresh folder, gets the typed rows of accepted files in
    ``accepted``, the rejected files in ``rejected`` and each of their bad
    values in ``errors``.
    """
    raw, root = inputs.request_rows(spark, base), root or scratch_path(spark, "validation")
    summary = stored(V.validation_summary(raw), "summary")
    good, bad = summary.filter("status = 0").select("file"), summary.filter("status = 1")
    V.accepted_requests(raw, files=good).write.mode("overwrite").parquet(f"{root}/accepted")
    bad.write.mode("overwrite").parquet(f"{root}/rejected")
    V.invalid_values(raw.join(bad, "file", "left_semi")).write.mode("overwrite").parquet(f"{root}/errors")
    return summary


def accepted_requests(spark: SparkSession, base: str) -> DataFrame:
    """Typed busy-cell requests of the accepted upload files."""
    return V.accepted_requests(inputs.request_rows(spark, base))


def request_missing_columns(spark: SparkSession, base: str) -> DataFrame:
    return V.missing_columns(inputs.request_rows(spark, base))


def request_invalid_values(spark: SparkSession, base: str) -> DataFrame:
    return V.invalid_values(inputs.request_rows(spark, base))


def request_annotated_errors(spark: SparkSession, base: str) -> DataFrame:
    return V.annotate_errors(inputs.request_rows(spark, base))


def request_valid_rows(spark: SparkSession, base: str) -> DataFrame:
    return V.valid_rows(inputs.request_rows(spark, base))


def request_null_rows(spark: SparkSession, base: str) -> DataFrame:
    return V.null_rows(inputs.request_rows(spark, base))


def requests_with_attributes(spark: SparkSession, base: str) -> DataFrame:
    """Every accepted request with its inventory attributes and a found flag."""
    req = V.accepted_requests(inputs.request_rows(spark, base))
    out = with_attributes(req, inputs.cells(spark, base))
    return out.select("file", "row_no", "province", "city", "enbid", "cellid", "cellname",
                      "freq_id", "lng", "lat", "scene", "indoor", "cell_found")


def unknown_requested_cells(spark: SparkSession, base: str) -> DataFrame:
    """Requested keys the inventory does not know, with request and file counts."""
    req = V.accepted_requests(inputs.request_rows(spark, base))
    known = inputs.cells(spark, base).select("enbid", "cellid").distinct()
    unknown = req.join(known, ["enbid", "cellid"], "left_anti")
    return unknown.groupBy("enbid", "cellid").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.countDistinct("file").alias("n_files"))


def stage_requests(requests: DataFrame, table: str) -> None:
    """Replace a table with the current request list."""
    (requests.select("province", "city", "enbid", "cellid")
     .write.mode("overwrite").option("path", scratch_path(requests.sparkSession, table)).saveAsTable(table))


def stage_request_table(spark: SparkSession, base: str, table: str = "busy_cell_requests") -> DataFrame:
    """Stage the request list for sample scans (province, city, typed keys)."""
    stage_requests(V.accepted_requests(inputs.request_rows(spark, base)), table)
    return spark.table(table)


def repeat_share_by_city(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Per city: how many requested cells were diagnosed before a request for
    them came in.  ``requests`` carries ``uploaded_at``.

    A cell's first diagnosis and a city's last request for it decide, so both
    tables shrink to a row per cell before they meet.
    """
    city = F.nullif(strip_spaces("city"), F.lit(""))
    asked = (requests.filter("enbid is not null and cellid is not null")
             .groupBy(city.alias("city"), "enbid", "cellid").agg(F.max("uploaded_at").alias("last_asked")))
    known = history.groupBy("enbid", "cellid").agg(F.min("finish_time").alias("first_diagnosed"))
    n_repeat = F.count_if(F.col("first_diagnosed") < F.col("last_asked"))
    return asked.join(known, ["enbid", "cellid"], "left").groupBy("city").agg(
        F.count("*").alias("n_cells"), n_repeat.alias("n_repeat_cells"),
        (n_repeat / F.count("*")).alias("repeat_share"))


def busy_cell_recurrence_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Share of each city's requested busy cells that an earlier run had diagnosed."""
    requests = V.accepted_requests(inputs.request_rows(spark, base), "uploaded_at")
    return repeat_share_by_city(requests, inputs.history(spark, base))
