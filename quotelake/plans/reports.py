"""Reports over the layers: profiles, counts, previews and the watchlist
views of the gold marts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.functions.classify import alert_condition
from quotelake.operators import marts, profiles
from quotelake.functions.timeutil import lag_seconds
from quotelake.operators.clean import clean, is_valid
from quotelake.operators.clean import validate as cleaning_validate
from quotelake.operators.ranking import top_n_with_position
from quotelake.operators.snapshot import latest_from_clean
from quotelake.plans import inputs, params
from quotelake.plans.gold import PRICE_ALERTS_SQL, TOP_MOVERS_SQL, VOLATILITY_LEADERS_SQL
from quotelake.plans.silver import SILVER_QUOTES_SQL

BRONZE_PROFILE_SQL = """
SELECT count(*) AS rows, count(DISTINCT symbol) AS symbols,
       min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp FROM bronze_quotes
"""

BRONZE_TIME_RANGE_SQL = """
SELECT min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp FROM bronze_quotes
"""

DISTINCT_SYMBOLS_SQL = f"""
SELECT 'bronze' AS layer, count(DISTINCT symbol) AS symbols FROM bronze_quotes
UNION ALL
SELECT 'silver', count(DISTINCT symbol) FROM ({SILVER_QUOTES_SQL})
"""

DAILY_BRONZE_COUNTS_SQL = """
SELECT ingestion_date, count(*) AS rows, count(DISTINCT symbol) AS symbols,
       min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp,
       count(*) FILTER (WHERE CAST(timezone('UTC', "timestamp") AS DATE) < ingestion_date) AS late_rows
FROM bronze_quotes GROUP BY ingestion_date
"""

INGEST_LAG_PROFILE_SQL = """
SELECT ingestion_date, count(*) AS rows,
       min(lag) AS min_lag_seconds, avg(lag) AS avg_lag_seconds, max(lag) AS max_lag_seconds
FROM (SELECT ingestion_date,
             (epoch_us(ingestion_timestamp) - epoch_us("timestamp")) / 1000000.0 AS lag FROM bronze_quotes)
GROUP BY ingestion_date
"""

INGEST_THROUGHPUT_SQL = """
SELECT date_trunc('minute', ingestion_timestamp) AS minute, count(*) AS rows
FROM bronze_quotes GROUP BY 1
"""

RECENT_BRONZE_QUOTES_SQL = f"""
SELECT *, row_number() OVER (ORDER BY "timestamp" DESC, symbol NULLS FIRST, ingestion_timestamp NULLS FIRST,
           price NULLS FIRST, volume NULLS FIRST, change_percent NULLS FIRST, source NULLS FIRST)::INTEGER AS position
FROM bronze_quotes
ORDER BY position LIMIT {params.RECENT_ROWS}
"""

LAYER_COUNTS_SQL = f"""
SELECT 'bronze' AS layer, count(*) AS rows FROM bronze_quotes
UNION ALL SELECT 'silver', count(*) FROM ({SILVER_QUOTES_SQL})
UNION ALL SELECT 'top_movers', count(*) FROM ({TOP_MOVERS_SQL})
UNION ALL SELECT 'volatility', count(*) FROM ({VOLATILITY_LEADERS_SQL})
UNION ALL SELECT 'alerts', count(*) FROM ({PRICE_ALERTS_SQL})
"""

SYMBOL_PROFILE_SQL = f"""
WITH b AS (
  SELECT symbol, count(*) AS bronze_rows,
         count(*) FILTER (WHERE price > 0 AND volume >= 0) AS valid_rows,
         min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
  FROM bronze_quotes GROUP BY symbol),
s AS (
  SELECT symbol, count(*) AS silver_rows, avg(volatility) AS avg_volatility, avg(data_quality_score) AS avg_quality_score
  FROM ({SILVER_QUOTES_SQL}) GROUP BY symbol)
SELECT b.symbol, b.bronze_rows, b.valid_rows, coalesce(s.silver_rows, 0) AS silver_rows,
       b.first_timestamp, b.last_timestamp, s.avg_volatility, s.avg_quality_score
FROM b LEFT JOIN s ON b.symbol = s.symbol
"""

WATCHLIST_MOVERS_SQL = f"""
SELECT w.watchlist_id, w.position, m.* FROM watchlists w JOIN ({TOP_MOVERS_SQL}) m ON w.symbol = m.symbol
"""

WATCHLIST_ALERTS_SQL = f"""
SELECT w.watchlist_id, w.position, a.* FROM watchlists w JOIN ({PRICE_ALERTS_SQL}) a ON w.symbol = a.symbol
"""


_REPORT_TIME_SQL = "TIMESTAMPTZ '" + params.REPORT_TIME.strftime("%Y-%m-%d %H:%M:%S") + "+00'"

QUOTE_FRESHNESS_SQL = f"""
SELECT symbol, max("timestamp") AS last_timestamp,
       (epoch_us({_REPORT_TIME_SQL}) - epoch_us(max("timestamp"))) / 1000000.0 AS age_seconds
FROM bronze_quotes WHERE price > 0 AND volume >= 0 GROUP BY symbol
"""


def quote_freshness(spark: SparkSession, tables_dir: str, as_of: datetime = params.REPORT_TIME) -> DataFrame:
    """Per ticker with clean quotes: the fetch time of its latest clean quote
    and its age in seconds at ``as_of``.

    The gold snapshot uses a ticker's latest valid quote however old; this
    report shows how old that is. Silver holds one row per valid
    ``(symbol, timestamp)``, so the latest silver time is the latest valid
    bronze time: one partial aggregation of bronze, no rolling work.
    """
    latest = cleaning_validate(inputs.bronze(spark, tables_dir)).groupBy("symbol").agg(
        F.max("timestamp").alias("last_timestamp")
    )
    return latest.select(
        "symbol", "last_timestamp", lag_seconds(F.lit(as_of), F.col("last_timestamp")).alias("age_seconds")
    )


def bronze_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: appended rows, tickers and fetch-time range."""
    return profiles.bronze_profile(inputs.bronze(spark, tables_dir))


def bronze_time_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: earliest and latest fetch time in bronze."""
    return profiles.time_range(inputs.bronze(spark, tables_dir))


def distinct_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct tickers in bronze and in silver.

    A ticker is in silver exactly when it has a valid bronze row, so both
    counts come from one per-ticker aggregate of bronze, without building
    the rolling indicators.
    """
    per_symbol = inputs.bronze(spark, tables_dir).groupBy("symbol").agg(F.count_if(is_valid()).alias("valid"))
    counts = per_symbol.agg(
        F.count(F.lit(1)).alias("bronze"), F.count_if(F.col("valid") > 0).alias("silver")
    )
    return counts.select(F.expr("stack(2, 'bronze', bronze, 'silver', silver) AS (layer, symbols)"))


def daily_bronze_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ingestion date: rows, tickers, fetch-time range and late rows."""
    return profiles.daily_counts(inputs.bronze(spark, tables_dir))


def ingest_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ingestion date: seconds from fetch to append."""
    return profiles.ingest_lag(inputs.bronze(spark, tables_dir))


def ingest_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appended quotes per UTC minute."""
    return profiles.throughput(inputs.bronze(spark, tables_dir))


def approx_distinct_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct tickers per ingestion date (1% standard error)."""
    return profiles.approx_daily_symbols(inputs.bronze(spark, tables_dir))


def recent_bronze_quotes(spark: SparkSession, tables_dir: str, n: int = params.RECENT_ROWS) -> DataFrame:
    """The ``n`` newest appended quotes by fetch time, with positions."""
    order = [F.col("timestamp").desc()] + [
        F.col(c).asc_nulls_first()
        for c in ("symbol", "ingestion_timestamp", "price", "volume", "change_percent", "source")
    ]
    return top_n_with_position(inputs.bronze(spark, tables_dir), order, n).select(*schemas.BRONZE_COLUMNS, "position")


def layer_counts(spark: SparkSession, tables_dir: str, alert_time: datetime = params.ALERT_TIME) -> DataFrame:
    """Rows per layer: bronze, silver and the three gold tables.

    Silver has one row per valid ``(symbol, timestamp)``, so its count is
    the deduplicated count; the gold counts come from the snapshot of each
    ticker's last 60 clean rows. No rolling frames over the history.
    """
    bronze = inputs.bronze(spark, tables_dir)
    bronze_rows = bronze.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("bronze").alias("layer"), "rows")
    deduped = clean(bronze)
    silver_rows = deduped.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("silver").alias("layer"), "rows")
    change, vol = F.col("change_percent"), F.col("volatility")
    gold = latest_from_clean(deduped).agg(
        F.count(F.lit(1)).alias("top_movers"),
        F.count_if(vol.isNotNull()).alias("volatility"),
        F.count_if(F.coalesce(alert_condition(change, vol), F.lit(False))).alias("alerts"),
    ).select(F.expr("stack(3, 'top_movers', top_movers, 'volatility', volatility, 'alerts', alerts) AS (layer, rows)"))
    return bronze_rows.unionByName(silver_rows).unionByName(gold)


def symbol_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bronze ticker: row counts through the layers, time range, mean indicators."""
    bronze = inputs.bronze(spark, tables_dir)
    return profiles.symbol_profile(bronze, inputs.silver(spark, tables_dir))


def watchlist_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movement classes of each watchlist's tickers."""
    movers = marts.movers(inputs.snapshot(spark, tables_dir))
    entries = inputs.watchlists(spark, tables_dir).select("watchlist_id", "position", "symbol")
    return entries.join(movers, "symbol", "inner").select("watchlist_id", "position", *schemas.MOVER_COLUMNS)


def watchlist_alerts(spark: SparkSession, tables_dir: str, alert_time: datetime = params.ALERT_TIME) -> DataFrame:
    """Current alerts of each watchlist's tickers."""
    alerts = marts.alerts(inputs.snapshot(spark, tables_dir), alert_time)
    entries = inputs.watchlists(spark, tables_dir).select("watchlist_id", "position", "symbol")
    return entries.join(alerts, "symbol", "inner").select("watchlist_id", "position", *schemas.ALERT_COLUMNS)

