"""Studies of the whole quote history: price bars, alert episodes, signal
returns, price forecasts and silver revisions. Bars, episodes and the forecast
model are stored as tables."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import forecast
from quotelake.operators.bars import price_bars
from quotelake.operators.clean import clean
from quotelake.operators.revisions import silver_revisions
from quotelake.operators.signals import alert_episodes, signal_returns
from quotelake.plans import inputs, params
from quotelake.plans.cleaning import DEDUPED_QUOTES_SQL
from quotelake.plans.gold import ALERT_RULE_SQL, ALERT_TYPE_SQL, MOVEMENT_TYPE_SQL
from quotelake.plans.silver import SILVER_QUOTES_SQL
from quotelake.session import checkpoint_dir, scratch_folder
from quotelake.sources.layers import read_layer, write_layer

log = logging.getLogger("quotelake.history")

PRICE_BARS_SQL = f"""
SELECT symbol, m::INTEGER AS bar_minutes, make_timestamptz(epoch_us("timestamp") // (m * 60000000) * (m * 60000000)) AS bar_start,
       arg_min(price, "timestamp") AS open, max(price) AS high, min(price) AS low, arg_max(price, "timestamp") AS close,
       arg_max(volume, "timestamp") AS volume, count(*) AS quotes
FROM ({DEDUPED_QUOTES_SQL}), (VALUES (5::BIGINT), (15), (60)) AS lengths(m)
GROUP BY ALL
"""

ALERT_EPISODES_SQL = f"""
WITH typed AS (
  SELECT *, CASE WHEN {ALERT_RULE_SQL} THEN {ALERT_TYPE_SQL} END AS alert_type FROM ({SILVER_QUOTES_SQL})),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY "timestamp")
            - row_number() OVER (PARTITION BY symbol, alert_type ORDER BY "timestamp") AS run,
         "timestamp" = max("timestamp") OVER (PARTITION BY symbol) AS newest
  FROM typed)
SELECT symbol, alert_type, min("timestamp") AS started_at, max("timestamp") AS ended_at, count(*) AS quotes,
       CASE WHEN isnan(max(change_percent)) OR max(change_percent) >= -min(change_percent)
            THEN max(change_percent) ELSE min(change_percent) END AS peak_change,
       max(volatility) AS peak_volatility, bool_or(newest) AS is_open
FROM numbered WHERE alert_type IS NOT NULL GROUP BY symbol, alert_type, run
"""

SIGNAL_RETURNS_SQL = f"""
WITH quotes AS MATERIALIZED (SELECT *, epoch_us("timestamp") AS micros FROM ({SILVER_QUOTES_SQL})),
outcomes AS (
  SELECT s.*, q.price AS outcome, isfinite(s.price) AND isfinite(q.price) AS fine
  FROM (SELECT *, micros + {params.HORIZON // timedelta(microseconds=1)} AS due FROM quotes) s
  ASOF LEFT JOIN (SELECT symbol, micros, price FROM quotes) q ON s.symbol = q.symbol AND s.due <= q.micros),
signals AS (
  SELECT 'movement' AS kind, {MOVEMENT_TYPE_SQL} AS signal, price, outcome, fine FROM outcomes
  UNION ALL
  SELECT 'alert', {ALERT_TYPE_SQL}, price, outcome, fine FROM outcomes WHERE {ALERT_RULE_SQL})
SELECT kind, signal, count(*) AS signals, count(*) FILTER (WHERE fine) AS resolved,
       avg((outcome / price - 1) * 100) FILTER (WHERE fine) AS mean_return_pct,
       avg((outcome > price)::INTEGER) FILTER (WHERE fine) AS up_share
FROM signals GROUP BY kind, signal
"""


def _silver_as_of(instant: datetime) -> str:
    bound = f"TIMESTAMPTZ '{instant:%Y-%m-%d %H:%M:%S}+00'"
    return SILVER_QUOTES_SQL.replace("FROM bronze_quotes", f"FROM (SELECT * FROM bronze_quotes WHERE ingestion_timestamp <= {bound})")


SILVER_REVISIONS_SQL = f"""
WITH old AS ({_silver_as_of(params.REVISED_FROM)}),
compared AS (
  SELECT n.*, o.symbol IS NULL AS added, o.ma_1hr AS old_ma, o.volatility AS old_vol
  FROM ({_silver_as_of(params.REVISED_TO)}) n LEFT JOIN old o ON n.symbol = o.symbol AND n."timestamp" = o."timestamp"),
framed AS (
  SELECT *, bool_or(added) OVER (PARTITION BY symbol ORDER BY "timestamp" ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS revised
  FROM compared)
SELECT symbol, "timestamp", CASE WHEN added THEN 'added' ELSE 'changed' END AS change_kind, price,
       old_ma AS old_ma_1hr, ma_1hr AS new_ma_1hr, old_vol AS old_volatility, volatility AS new_volatility
FROM framed WHERE revised
"""


def stored(spark: SparkSession, rows: DataFrame, layer: str, path: str | None) -> DataFrame:
    """Replace the table at ``path`` (by default a new scratch folder) and read it back."""
    path = path or scratch_folder(spark, layer)
    write_layer(rows, path, layer, "overwrite")
    return read_layer(spark, path, layer)


def price_bars_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Open, high, low and close per ticker over 5, 15 and 60 minutes, for charts and studies."""
    return stored(spark, price_bars(clean(inputs.bronze(spark, tables_dir))), "price_bars", path)


def alert_history_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Every alert episode of the history, since the alerts table keeps only the present."""
    return stored(spark, alert_episodes(inputs.silver(spark, tables_dir)), "alert_episodes", path)


def signal_backtest_job(spark: SparkSession, tables_dir: str, horizon: timedelta = params.HORIZON) -> DataFrame:
    """How prices moved after each movement class and alert type."""
    return signal_returns(inputs.silver(spark, tables_dir), horizon)


def price_forecast_job(
    spark: SparkSession,
    tables_dir: str,
    cutoff: datetime = params.FORECAST_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """The forecast next price of every silver row from ``cutoff`` on, by a model of the rows before it.

    The model's weights are stored at ``model_path`` (by default a new scratch
    folder); its error and that of repeating the current price are logged.
    """
    checkpoint_dir(spark)
    bronze = inputs.bronze(spark, tables_dir)
    pairs = forecast.with_next_price(inputs.silver(spark, tables_dir), sized_by=bronze).checkpoint(eager=True)
    weights = forecast.fit(pairs.where(F.col("next_at") < F.lit(cutoff)))
    path = model_path or scratch_folder(spark, "forecast-model")
    model = [(mean, weight, cutoff) for mean, weight in zip(forecast.MEANS, weights, strict=True)]
    spark.createDataFrame(model, "mean string, weight double, cutoff timestamp").coalesce(1).write.mode("overwrite").parquet(path)
    later = pairs.where(F.col("timestamp") >= F.lit(cutoff)).withColumn("predicted_price", forecast.predicted_price(weights))
    log.info("forecast model in %s: %s", path, forecast.mean_errors(later).first())
    return later.select("symbol", "timestamp", "price", "next_price", "predicted_price")


def silver_revision_job(
    spark: SparkSession,
    tables_dir: str,
    earlier: datetime = params.REVISED_FROM,
    later: datetime = params.REVISED_TO,
) -> DataFrame:
    """Silver rows that appends between two instants added or changed, to explain why figures moved."""
    return silver_revisions(inputs.bronze(spark, tables_dir), earlier, later)
