"""Queries of the cleaning step: conforming, validating and deduplicating
the appended bronze history, and the rows each step removes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import clean as cleaning
from quotelake.operators.ingest import conform_quotes as conform
from quotelake.operators.ingest import conform_rejections
from quotelake.plans import inputs

log = logging.getLogger("quotelake.cleaning")

VALID_QUOTES_SQL = """
SELECT * FROM bronze_quotes WHERE price > 0 AND volume >= 0
"""

INVALID_QUOTES_SQL = """
SELECT *, CASE WHEN price IS NULL THEN 'price_null'
               WHEN price <= 0 THEN 'price_not_positive'
               WHEN volume IS NULL THEN 'volume_null'
               ELSE 'volume_negative' END AS reason
FROM bronze_quotes
WHERE NOT coalesce(price > 0 AND volume >= 0, false)
"""

# Survivor of each (symbol, timestamp): earliest ingestion, then the other
# columns ascending, NULL change first (NaN orders last in both engines).
DEDUPED_QUOTES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
      PARTITION BY symbol, "timestamp"
      ORDER BY ingestion_timestamp, price, volume, change_percent NULLS FIRST, source, ingestion_date) AS rn
  FROM bronze_quotes WHERE price > 0 AND volume >= 0)
WHERE rn = 1
"""

DUPLICATE_QUOTES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
      PARTITION BY symbol, "timestamp"
      ORDER BY ingestion_timestamp, price, volume, change_percent NULLS FIRST, source, ingestion_date) AS rn
  FROM bronze_quotes WHERE price > 0 AND volume >= 0)
WHERE rn > 1
"""

CONFORMED_QUOTES_SQL = """
SELECT symbol, price, volume, "timestamp", change_percent FROM bronze_quotes
WHERE symbol IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL AND "timestamp" IS NOT NULL
"""

CLEANING_FUNNEL_SQL = f"""
WITH valid AS ({VALID_QUOTES_SQL}), deduped AS ({DEDUPED_QUOTES_SQL})
SELECT b.bronze_rows, v.valid_rows, d.silver_rows,
       b.bronze_rows - v.valid_rows AS rejected_rows,
       v.valid_rows - d.silver_rows AS duplicate_rows,
       b.bronze_symbols, d.silver_symbols
FROM (SELECT count(*) AS bronze_rows, count(DISTINCT symbol) AS bronze_symbols FROM bronze_quotes) b,
     (SELECT count(*) AS valid_rows FROM valid) v,
     (SELECT count(*) AS silver_rows, count(DISTINCT symbol) AS silver_symbols FROM deduped) d
"""


def validate_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows with a positive price and a non-negative volume."""
    return cleaning.validate(inputs.bronze(spark, tables_dir))


def invalid_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows that fail validation, with the first failing reason."""
    return cleaning.invalid_quotes(inputs.bronze(spark, tables_dir))


def dedupe_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One valid quote per ticker and fetch time, earliest ingestion first."""
    return cleaning.clean(inputs.bronze(spark, tables_dir))


def duplicate_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows that deduplication removes, as a multiset."""
    return cleaning.duplicates(cleaning.validate(inputs.bronze(spark, tables_dir)))


def conform_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bronze history projected onto the five quote columns.

    Rows missing a required field are dropped, and their number is logged.
    """
    bronze = inputs.bronze(spark, tables_dir)
    log.info("conform quotes: %s rows rejected", conform_rejections(bronze).first()["rejected"])
    return conform(bronze)


def cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: appended, valid and unique quote counts and tickers.

    Counted in two partial aggregations over one scan: per
    ``(symbol, timestamp)`` (a key is unique after cleaning when it has a
    valid row), then per ticker, then overall. No distinct aggregate and no
    second pass over bronze are needed.
    """
    bronze = inputs.bronze(spark, tables_dir)
    per_key = bronze.groupBy("symbol", "timestamp").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(cleaning.is_valid()).alias("valid")
    )
    per_symbol = per_key.groupBy("symbol").agg(
        F.sum("rows").alias("rows"),
        F.sum("valid").alias("valid"),
        F.count_if(F.col("valid") > 0).alias("unique"),
    )
    return per_symbol.agg(
        F.sum("rows").cast("long").alias("bronze_rows"),
        F.coalesce(F.sum("valid"), F.lit(0)).cast("long").alias("valid_rows"),
        F.coalesce(F.sum("unique"), F.lit(0)).cast("long").alias("silver_rows"),
        F.count(F.lit(1)).alias("bronze_symbols"),
        F.count_if(F.col("unique") > 0).alias("silver_symbols"),
    ).select(
        F.coalesce("bronze_rows", F.lit(0)).alias("bronze_rows"),
        "valid_rows",
        "silver_rows",
        (F.coalesce("bronze_rows", F.lit(0)) - F.col("valid_rows")).alias("rejected_rows"),
        (F.col("valid_rows") - F.col("silver_rows")).alias("duplicate_rows"),
        "bronze_symbols",
        "silver_symbols",
    )

