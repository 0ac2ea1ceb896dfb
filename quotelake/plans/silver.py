"""Queries of the silver layer: rolling indicators, volatility, quality
scores, and the enriched rows themselves."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.operators import clean as cleaning
from quotelake.operators.incremental import enriched_after
from quotelake.operators.ranking import top_n_with_position
from quotelake.operators.snapshot import newest_clean, newest_silver_rows
from quotelake.plans import inputs, params
from quotelake.plans.cleaning import DEDUPED_QUOTES_SQL

# Silver in DuckDB. Each frame's values are collected in timestamp order and
# folded left to right, the order in which Spark's sliding frames add them,
# so means and deviations agree to the last bit: a running sum for means and
# Welford's update for the sample deviation.
SILVER_QUOTES_SQL = f"""
WITH deduped AS ({DEDUPED_QUOTES_SQL}),
framed AS (
  SELECT *,
    list(price) OVER (PARTITION BY symbol ORDER BY "timestamp" ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS p5,
    list(price) OVER (PARTITION BY symbol ORDER BY "timestamp" ROWS BETWEEN 14 PRECEDING AND CURRENT ROW) AS p15,
    list(price) OVER (PARTITION BY symbol ORDER BY "timestamp" ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS p60,
    list(volume::DOUBLE) OVER (PARTITION BY symbol ORDER BY "timestamp" ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS v60
  FROM deduped),
stats AS (
  SELECT *,
    list_reduce(p5, lambda a, x: a + x) / len(p5) AS ma_5min,
    list_reduce(p15, lambda a, x: a + x) / len(p15) AS ma_15min,
    list_reduce(p60, lambda a, x: a + x) / len(p60) AS ma_1hr,
    list_reduce(v60, lambda a, x: a + x) / len(v60) AS volume_avg_1hr,
    list_reduce(p60, lambda acc, x: {{
        'n': acc.n + 1,
        'avg': acc.avg + (x - acc.avg) / (acc.n + 1),
        'm2': acc.m2 + (x - acc.avg) * ((x - acc.avg) - (x - acc.avg) / (acc.n + 1))}},
      {{'n': 0::DOUBLE, 'avg': 0::DOUBLE, 'm2': 0::DOUBLE}}) AS w
  FROM framed),
rolled AS (
  SELECT symbol, price, volume, "timestamp", change_percent, ingestion_timestamp, ingestion_date, source,
         ma_5min, ma_15min, ma_1hr, volume_avg_1hr,
         CASE WHEN len(p60) > 1 THEN sqrt(w.m2 / (w.n - 1)) END AS price_stddev_1hr
  FROM stats),
volatile AS (
  SELECT *, CASE WHEN ma_1hr > 0 THEN price_stddev_1hr / ma_1hr * 100 ELSE 0 END AS volatility FROM rolled)
SELECT *,
  CASE WHEN price IS NOT NULL AND volume > 0 AND volatility < 50 THEN 100
       WHEN price IS NOT NULL AND volume > 0 THEN 80 ELSE 50 END::INTEGER AS data_quality_score
FROM volatile
"""

MOVING_AVERAGES_SQL = f"""
SELECT symbol, "timestamp", price, volume, ma_5min, ma_15min, ma_1hr, volume_avg_1hr
FROM ({SILVER_QUOTES_SQL})
"""

ROLLING_VOLATILITY_SQL = f"""
SELECT symbol, "timestamp", price, ma_1hr, price_stddev_1hr, volatility FROM ({SILVER_QUOTES_SQL})
"""

QUALITY_SCORES_SQL = f"""
SELECT symbol, "timestamp", price, volume, volatility, data_quality_score FROM ({SILVER_QUOTES_SQL})
"""

QUALITY_SCORE_COUNTS_SQL = f"""
SELECT data_quality_score, count(*) AS rows FROM ({SILVER_QUOTES_SQL}) GROUP BY data_quality_score
"""

SILVER_PARTITION_SIZES_SQL = f"""
SELECT ingestion_date, symbol, count(*) AS rows FROM ({SILVER_QUOTES_SQL}) GROUP BY ingestion_date, symbol
"""

SILVER_SLICE_SQL = f"""
SELECT * FROM ({SILVER_QUOTES_SQL})
WHERE CAST(timezone('UTC', "timestamp") AS DATE) BETWEEN DATE '{params.SLICE_FROM}' AND DATE '{params.SLICE_TO}'
"""

SILVER_PROFILE_SQL = f"""
SELECT count(*) AS rows, count(DISTINCT symbol) AS symbols,
       avg(volatility) AS avg_volatility, avg(data_quality_score) AS avg_quality_score
FROM ({SILVER_QUOTES_SQL})
"""

RECENT_SILVER_QUOTES_SQL = f"""
SELECT *, row_number() OVER (ORDER BY "timestamp" DESC, symbol)::INTEGER AS position
FROM ({SILVER_QUOTES_SQL})
ORDER BY "timestamp" DESC, symbol LIMIT {params.RECENT_ROWS}
"""


def silver_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned, enriched quote layer over the whole bronze history."""
    return inputs.silver(spark, tables_dir)


def moving_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 5-, 15- and 60-row mean price and 60-row mean volume per ticker."""
    return inputs.silver(spark, tables_dir).select(
        "symbol", "timestamp", "price", "volume", "ma_5min", "ma_15min", "ma_1hr", "volume_avg_1hr"
    )


def rolling_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """60-row sample deviation of price and volatility in percent."""
    return inputs.silver(spark, tables_dir).select(
        "symbol", "timestamp", "price", "ma_1hr", "price_stddev_1hr", "volatility"
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each clean quote."""
    return inputs.silver(spark, tables_dir).select(
        "symbol", "timestamp", "price", "volume", "volatility", "data_quality_score"
    )


def quality_score_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows per quality score."""
    return inputs.silver(spark, tables_dir).groupBy("data_quality_score").agg(F.count(F.lit(1)).alias("rows"))


def silver_partition_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows per stored partition, that is per ingestion date and ticker.

    Silver has one row per clean quote, so the rolling work is left out.
    """
    return (
        cleaning.clean(inputs.bronze(spark, tables_dir))
        .groupBy("ingestion_date", "symbol")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def silver_between(bronze: DataFrame, first: date, last: date) -> DataFrame:
    """Silver rows whose UTC fetch date lies in ``[first, last]``.

    Frames are trailing, so rows fetched after ``last`` change no row in range.
    Of the history before ``first``, each ticker's newest clean rows are kept,
    as many as its first frame in range can reach.
    """
    begin, end = (datetime.combine(day, time.min, timezone.utc) for day in (first, last + timedelta(days=1)))
    within = bronze.where((F.col("timestamp") >= F.lit(begin)) & (F.col("timestamp") < F.lit(end)))  # reaches the scan
    return enriched_after(cleaning.clean(within), newest_clean(bronze.where(F.col("timestamp") < F.lit(begin)), 59), within)


def silver_slice(
    spark: SparkSession,
    tables_dir: str,
    first: date = params.SLICE_FROM,
    last: date = params.SLICE_TO,
) -> DataFrame:
    """Silver rows for a date range, indicators over each ticker's full history."""
    return silver_between(inputs.bronze(spark, tables_dir), first, last)


def silver_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: silver rows, tickers, mean volatility and mean quality score."""
    return inputs.silver(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("symbol").alias("symbols"),
        F.avg("volatility").alias("avg_volatility"),
        F.avg("data_quality_score").alias("avg_quality_score"),
    )


def recent_silver_quotes(spark: SparkSession, tables_dir: str, n: int = params.RECENT_ROWS) -> DataFrame:
    """The ``n`` newest silver rows across all tickers, with positions.

    Only the tickers among the newest rows are enriched, over their newest
    ``n + 59`` clean rows; the values equal the full build's.
    """
    order = [F.col("timestamp").desc(), F.col("symbol").asc()]
    newest = newest_silver_rows(inputs.bronze(spark, tables_dir), n)
    return top_n_with_position(newest, order, n).select(
        *schemas.SILVER_COLUMNS, "position"
    )

