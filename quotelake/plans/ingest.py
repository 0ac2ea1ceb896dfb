"""Queries of the ingestion step: landed responses to decoded quotes, their
outcomes, and decoded quotes to stamped bronze rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import decode, ingest
from quotelake.plans import inputs, params

# DuckDB's reading of the decode rules, for comparison. A field's JSON type
# decides how it is read; strings must match the decimal (or integer)
# pattern before they are cast.
_DECIMAL_RE = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_SPECIAL_RE = r"^\s*[+-]?(nan|inf|infinity)\s*$"
_INTEGER_RE = r"^\s*[+-]?[0-9]+\s*$"


def _decimal_sql(text: str) -> str:
    return f"""CASE WHEN regexp_matches({text}, '{_DECIMAL_RE}') THEN TRY_CAST(trim({text}) AS DOUBLE)
            WHEN regexp_matches(lower({text}), '{_SPECIAL_RE}') THEN
              CASE WHEN regexp_replace(lower(trim({text})), '^[+-]', '') = 'nan' THEN 'NaN'::DOUBLE
                   WHEN starts_with(trim({text}), '-') THEN '-Infinity'::DOUBLE ELSE 'Infinity'::DOUBLE END
       END"""


DECODED_RESPONSES_SQL = f"""
WITH parsed AS (
  SELECT response_id, run_id, symbol, fetched_at, body,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) END AS top_type,
         CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
              THEN json_extract(body, '$."Global Quote"') END AS gq
  FROM quote_responses),
fields AS (
  SELECT *, json_type(gq) AS gq_type,
    json_type(gq, '$."05. price"') AS p_type, json_extract_string(gq, '$."05. price"') AS p_text,
    json_type(gq, '$."06. volume"') AS v_type, json_extract_string(gq, '$."06. volume"') AS v_text,
    json_type(gq, '$."10. change percent"') AS c_type,
    regexp_replace(json_extract_string(gq, '$."10. change percent"'), '%+$', '') AS c_text
  FROM parsed),
decoded AS (
  SELECT *,
    CASE WHEN p_type IS NULL THEN 0.0
         WHEN p_type = 'VARCHAR' THEN {_decimal_sql('p_text')}
         WHEN p_type IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN TRY_CAST(p_text AS DOUBLE) END AS price,
    CASE WHEN v_type IS NULL THEN 0::BIGINT
         WHEN v_type = 'VARCHAR' THEN CASE WHEN regexp_matches(v_text, '{_INTEGER_RE}') THEN TRY_CAST(trim(v_text) AS BIGINT) END
         WHEN v_type IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN TRY_CAST(v_text AS BIGINT)
         WHEN v_type = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST(v_text AS DOUBLE)) AS BIGINT) END AS volume,
    CASE WHEN c_type IS NULL THEN 0.0
         WHEN c_type = 'VARCHAR' THEN {_decimal_sql('c_text')} END AS change_percent
  FROM fields),
outcomes AS (
  SELECT *, CASE WHEN top_type IS NULL OR top_type <> 'OBJECT' THEN 'not_json'
                 WHEN gq IS NULL THEN 'no_quote'
                 WHEN gq_type <> 'OBJECT' OR price IS NULL OR volume IS NULL OR change_percent IS NULL THEN 'bad_quote'
                 ELSE 'accepted' END AS outcome
  FROM decoded)
SELECT * FROM outcomes
"""

DECODE_QUOTE_RESPONSES_SQL = f"""
SELECT response_id, run_id, symbol, price, volume, fetched_at AS "timestamp", change_percent
FROM ({DECODED_RESPONSES_SQL}) WHERE outcome = 'accepted'
"""

RESPONSE_OUTCOMES_SQL = f"""
SELECT outcome, count(DISTINCT response_id) AS responses FROM ({DECODED_RESPONSES_SQL}) GROUP BY outcome
"""

LOAD_LANDED_RESPONSES_SQL = """
SELECT response_id, run_id, symbol, fetched_at, body FROM quote_responses
"""

_RUN_CLOCK_SQL = "TIMESTAMPTZ '" + params.RUN_CLOCK.strftime("%Y-%m-%d %H:%M:%S") + "+00'"

STAMP_BRONZE_SQL = f"""
SELECT symbol, price, volume, "timestamp", change_percent,
       {_RUN_CLOCK_SQL} AS ingestion_timestamp, DATE '{params.RUN_CLOCK.date()}' AS ingestion_date,
       '{params.SOURCE_TAG}' AS source
FROM ({DECODE_QUOTE_RESPONSES_SQL})
"""

WATCHLIST_QUOTES_SQL = f"""
SELECT * FROM ({DECODE_QUOTE_RESPONSES_SQL}) d
WHERE d.symbol IN (SELECT symbol FROM watchlists WHERE watchlist_id = {params.WATCHLIST_ID})
"""


def decode_quote_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted landed responses as typed quotes, copies included."""
    return decode.decode_responses(inputs.responses(spark, tables_dir))


def response_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct landed responses per decode outcome."""
    return decode.response_outcomes(inputs.responses(spark, tables_dir))


def load_landed_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed responses exactly as delivered, read with the envelope schema."""
    return inputs.responses(spark, tables_dir)


def stamp_bronze(
    spark: SparkSession,
    tables_dir: str,
    run_clock: datetime = params.RUN_CLOCK,
    source: str = params.SOURCE_TAG,
) -> DataFrame:
    """Decoded quotes with ingestion metadata: the bronze layout."""
    return ingest.stamp(decode_quote_responses(spark, tables_dir), source, run_clock)


def watchlist_quotes(spark: SparkSession, tables_dir: str, watchlist_id: int = params.WATCHLIST_ID) -> DataFrame:
    """Decoded quotes for the tickers of one watchlist."""
    entries = inputs.watchlists(spark, tables_dir).where(F.col("watchlist_id") == watchlist_id)
    return ingest.for_watchlist(decode_quote_responses(spark, tables_dir), entries).select(
        "response_id", "run_id", "symbol", "price", "volume", "timestamp", "change_percent"
    )
