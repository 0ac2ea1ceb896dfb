"""Fetch runs: how each polling pass over a list of tickers ended."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.timeutil import utc_seconds_text
from quotelake.operators.decode import ACCEPTED, BAD_QUOTE, NO_QUOTE, NOT_JSON, with_outcome


def outcomes_per_run(responses: DataFrame) -> DataFrame:
    """Per run: distinct landed responses and distinct responses per outcome.

    Copies of a response share its id and outcome, so they collapse in a
    first (partial) aggregation on ``(run_id, response_id)``; the second
    aggregation counts per run.
    """
    per_response = with_outcome(responses).select("run_id", "response_id", "outcome").distinct()
    return per_response.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("landed"),
        *[F.count_if(F.col("outcome") == o).alias(o) for o in (ACCEPTED, NOT_JSON, NO_QUOTE, BAD_QUOTE)],
    )


def run_outcomes(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Every run with requested, landed and outcome counts and missing requests.

    Runs without responses get zeros; missing = requested - landed counts
    requests that failed before any response.
    """
    per_run = outcomes_per_run(responses)
    counts = ["landed", ACCEPTED, NOT_JSON, NO_QUOTE, BAD_QUOTE]
    joined = runs.select("run_id", F.size("requested").alias("requested")).join(per_run, "run_id", "left")
    filled = joined.select("run_id", "requested", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])
    return filled.withColumn("missing", (F.col("requested") - F.col("landed")).cast("long"))


def fetch_coverage(runs: DataFrame, responses: DataFrame, as_of: datetime) -> DataFrame:
    """Per run: tickers requested, distinct accepted responses, report time."""
    return run_outcomes(runs, responses).select(
        "run_id",
        "requested",
        F.col(ACCEPTED).alias("fetched"),
        F.lit(utc_seconds_text(as_of)).alias("as_of"),
    )
