"""Queries of the gold layer: the latest quote per ticker and the marts
built from it (movers, volatility leaders, alerts) with their summaries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import marts
from quotelake.operators.snapshot import latest_from_bronze
from quotelake.plans import inputs, params
from quotelake.plans.silver import SILVER_QUOTES_SQL

_ALERT_TIME_SQL = "TIMESTAMPTZ '" + params.ALERT_TIME.strftime("%Y-%m-%d %H:%M:%S") + "+00'"
_AS_OF_SQL = "TIMESTAMPTZ '" + params.AS_OF.strftime("%Y-%m-%d %H:%M:%S") + "+00'"

LATEST_QUOTES_SQL = f"""
SELECT symbol, price, change_percent, volume, ma_1hr, volatility, "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC) AS rn
  FROM ({SILVER_QUOTES_SQL})) WHERE rn = 1
"""

LATEST_QUOTES_AS_OF_SQL = f"""
SELECT symbol, price, change_percent, volume, ma_1hr, volatility, "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC) AS rn
  FROM ({SILVER_QUOTES_SQL}) WHERE "timestamp" <= {_AS_OF_SQL}) WHERE rn = 1
"""

MOVEMENT_TYPE_SQL = """CASE WHEN change_percent > 2 THEN 'Strong Gainer' WHEN change_percent > 0 THEN 'Gainer'
       WHEN change_percent < -2 THEN 'Strong Loser' WHEN change_percent < 0 THEN 'Loser'
       ELSE 'Neutral' END"""

ALERT_TYPE_SQL = """CASE WHEN change_percent > 3 THEN 'SPIKE' WHEN change_percent < -3 THEN 'DROP'
       WHEN volatility > 5 THEN 'HIGH_VOLATILITY' ELSE 'NORMAL' END"""

ALERT_RULE_SQL = "(abs(change_percent) > 3 OR volatility > 5)"

TOP_MOVERS_SQL = f"""
SELECT *, {MOVEMENT_TYPE_SQL} AS movement_type FROM ({LATEST_QUOTES_SQL})
"""

MOVERS_RANKED_SQL = f"""
SELECT *, row_number() OVER (ORDER BY change_percent DESC NULLS LAST, symbol)::INTEGER AS position
FROM ({TOP_MOVERS_SQL})
"""

VOLATILITY_LEADERS_SQL = f"""
SELECT symbol, price, round(volatility, 2) AS volatility_pct, volume
FROM ({LATEST_QUOTES_SQL}) WHERE volatility IS NOT NULL
"""

LEADERS_RANKED_SQL = f"""
SELECT symbol, price, round(volatility, 2) AS volatility_pct, volume,
       row_number() OVER (ORDER BY volatility DESC, symbol)::INTEGER AS position
FROM ({LATEST_QUOTES_SQL}) WHERE volatility IS NOT NULL
"""

PRICE_ALERTS_SQL = f"""
SELECT *, {ALERT_TYPE_SQL} AS alert_type, {_ALERT_TIME_SQL} AS alert_timestamp
FROM ({LATEST_QUOTES_SQL}) WHERE abs(change_percent) > 3 OR volatility > 5
"""

GOLD_SUMMARY_SQL = f"""
SELECT count(*) AS movers,
       count(*) FILTER (WHERE volatility IS NOT NULL AND round(volatility, 2) > {params.HIGH_VOLATILITY}) AS high_volatility,
       count(*) FILTER (WHERE abs(change_percent) > 3 OR volatility > 5) AS active_alerts
FROM ({LATEST_QUOTES_SQL})
"""

MOVEMENT_CLASS_COUNTS_SQL = f"""
SELECT movement_type, count(*) AS tickers FROM ({TOP_MOVERS_SQL}) GROUP BY movement_type
"""

ALERT_TYPE_COUNTS_SQL = f"""
SELECT alert_type, count(*) AS alerts FROM ({PRICE_ALERTS_SQL}) GROUP BY alert_type
"""

GOLD_ROWS_SQL = f"""
SELECT *, {MOVEMENT_TYPE_SQL} AS movement_type,
       CASE WHEN volatility IS NOT NULL THEN round(volatility, 2) END AS volatility_pct,
       CASE WHEN abs(change_percent) > 3 OR volatility > 5 THEN {ALERT_TYPE_SQL} END AS alert_type,
       CASE WHEN abs(change_percent) > 3 OR volatility > 5 THEN {_ALERT_TIME_SQL} END AS alert_timestamp
FROM ({LATEST_QUOTES_SQL})
"""


def latest_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest clean quote per ticker with its 60-row mean and volatility."""
    return inputs.snapshot(spark, tables_dir)


def latest_quotes_as_of(spark: SparkSession, tables_dir: str, as_of: datetime = params.AS_OF) -> DataFrame:
    """Latest clean quote per ticker as it stood at ``as_of``.

    Silver rows depend only on rows at or before them (trailing frames,
    per-key deduplication), so bronze rows fetched after ``as_of`` are
    filtered out at the scan before any silver work.
    """
    bronze = inputs.bronze(spark, tables_dir).where(F.col("timestamp") <= F.lit(as_of))
    return latest_from_bronze(bronze)


def top_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ticker's latest quote with its movement class."""
    return marts.movers(inputs.snapshot(spark, tables_dir))


def movers_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top movers with their display position."""
    return marts.movers_ranked(marts.movers(inputs.snapshot(spark, tables_dir)))


def volatility_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers with a known volatility, rounded to two places."""
    return marts.leaders(inputs.snapshot(spark, tables_dir))


def leaders_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volatility leaders with their display position."""
    return marts.leaders_ranked(inputs.snapshot(spark, tables_dir))


def price_alerts(spark: SparkSession, tables_dir: str, alert_time: datetime = params.ALERT_TIME) -> DataFrame:
    """Current alerts: moves beyond 3 percent or volatility above 5."""
    return marts.alerts(inputs.snapshot(spark, tables_dir), alert_time)


def gold_summary(spark: SparkSession, tables_dir: str, high: float = params.HIGH_VOLATILITY) -> DataFrame:
    """One row: movers, leaders above a rounded threshold, active alerts."""
    return marts.gold_summary(inputs.snapshot(spark, tables_dir), high)


def movement_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers per movement class."""
    return marts.class_counts(top_movers(spark, tables_dir), "movement_type", "tickers")


def alert_type_counts(spark: SparkSession, tables_dir: str, alert_time: datetime = params.ALERT_TIME) -> DataFrame:
    """Current alerts per type."""
    return marts.class_counts(price_alerts(spark, tables_dir, alert_time), "alert_type", "alerts")


def gold_rows(spark: SparkSession, tables_dir: str, alert_time: datetime = params.ALERT_TIME) -> DataFrame:
    """All three marts side by side, one row per ticker."""
    return marts.gold_rows(inputs.snapshot(spark, tables_dir), alert_time)
