"""Loading the application's tables from one folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellscope.sources.tables import conform_cell_load, conform_cells, read_table


def cells(spark: SparkSession, base: str) -> DataFrame:
    return conform_cells(read_table(spark, base, "cells"))


def cell_load(spark: SparkSession, base: str) -> DataFrame:
    return conform_cell_load(read_table(spark, base, "cell_load"))


def cell_load_daily(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "cell_load_daily")


def mr_samples(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "mr_samples")


def request_rows(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "request_rows")


def history(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "diagnosis_history")


def catalog(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "cell_catalog")


def runs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "runs")


def run_state(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "run_state")
