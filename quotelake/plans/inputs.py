"""Loading the input tables of a folder and the layers derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators.indicators import build_silver
from quotelake.operators.snapshot import latest_from_bronze
from quotelake.sources.tables import read_table


def bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bronze_quotes")


def responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "quote_responses")


def fetch_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fetch_runs")


def fetch_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fetch_requests")


def watchlists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "watchlists")


def silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver built from the whole bronze history of the folder."""
    return build_silver(bronze(spark, tables_dir))


def snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest silver quote per ticker, from each ticker's last 60 clean rows.

    Equal to the latest row of the full silver build, without computing
    rolling frames over the whole history.
    """
    return latest_from_bronze(bronze(spark, tables_dir))
