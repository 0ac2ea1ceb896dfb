"""Polling the vendor: the audit of past requests and the plan of the next round."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import polling
from quotelake.operators.board import current_quotes
from quotelake.operators.decode import decode_responses
from quotelake.plans import inputs, params
from quotelake.plans.board import CURRENT_QUOTES_SQL

REQUEST_AUDIT_SQL = """
WITH asked AS (
  SELECT run_id, unnest(range(len(requested)))::INTEGER AS position, unnest(requested) AS symbol FROM fetch_runs),
tries AS (
  SELECT a.run_id, a.position, t.*  EXCLUDE (run_id, position),
         EXISTS (FROM quote_responses r WHERE r.run_id = a.run_id AND r.symbol = a.symbol AND r.fetched_at = t.replied_at) AS landed
  FROM asked a JOIN (SELECT DISTINCT * FROM fetch_requests) t ON a.run_id = t.run_id AND a.position = t.position),
ended AS (
  SELECT run_id, position, count(*) AS tries, bool_or(landed) AS landed, count(replied_at) > 0 AS replied,
         list(error ORDER BY sent_at DESC, request_id DESC)[1] AS last_error
  FROM tries GROUP BY ALL)
SELECT a.run_id, a.position, a.symbol, coalesce(e.tries, 0) AS tries,
       CASE WHEN e.landed THEN 'landed' WHEN e.replied THEN 'lost' WHEN e.tries > 0 THEN 'no_reply' ELSE 'never_sent' END AS outcome,
       e.last_error
FROM asked a LEFT JOIN ended e ON a.run_id = e.run_id AND a.position = e.position
"""

POLLING_PLAN_SQL = f"""
WITH planned AS (
  SELECT w.symbol, count(DISTINCT w.watchlist_id) AS watchlists, any_value(c."timestamp") AS last_quote_at,
         row_number() OVER (ORDER BY any_value(c."timestamp") NULLS FIRST, count(DISTINCT w.watchlist_id) DESC, w.symbol) AS call_number
  FROM watchlists w LEFT JOIN ({CURRENT_QUOTES_SQL}) c ON w.symbol = c.symbol GROUP BY w.symbol)
SELECT *, TIMESTAMPTZ '{params.POLLING_START:%Y-%m-%d %H:%M:%S}+00'
          + to_hours(24 * ((call_number - 1) // {params.CALLS_PER_DAY}))
          + to_seconds({params.CALL_SECONDS} * ((call_number - 1) % {params.CALLS_PER_DAY})) AS call_at
FROM planned
"""


def request_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every requested ticker of every fetch run."""
    return polling.request_audit(
        inputs.fetch_runs(spark, tables_dir), inputs.fetch_requests(spark, tables_dir), inputs.responses(spark, tables_dir)
    )


def polling_plan_job(
    spark: SparkSession,
    tables_dir: str,
    start: datetime = params.POLLING_START,
    call_seconds: int = params.CALL_SECONDS,
    calls_per_day: int = params.CALLS_PER_DAY,
) -> DataFrame:
    """When to ask for each listed ticker next, within the vendor's limits, those with the oldest quotes first."""
    current = current_quotes(decode_responses(inputs.responses(spark, tables_dir)))
    return polling.polling_plan(current, inputs.watchlists(spark, tables_dir), start, call_seconds, calls_per_day)
