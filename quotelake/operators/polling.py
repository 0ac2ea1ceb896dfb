"""Polling the vendor: what became of every request, and which tickers to ask for next."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.timeutil import MICROS_PER_DAY
from quotelake.operators.ranking import with_position


def request_audit(runs: DataFrame, requests: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per requested place of every run: its tries, how they ended, and the last try's error.

    ``landed`` if a try's reply is among the stored responses, ``lost`` if a
    reply came but was not stored, ``no_reply`` if none came, ``never_sent``
    if there was no try. A response belongs to the try that noted its arrival
    at the same instant. Log lines and responses written twice count once.
    """
    asked = runs.select("run_id", F.posexplode("requested").alias("position", "symbol"))
    tries = requests.distinct()
    landed = responses.select("run_id", "symbol", F.col("fetched_at").alias("replied_at")).distinct().withColumn("__landed", F.lit(True))
    traced = asked.join(tries, ["run_id", "position"], "left").join(landed, ["run_id", "symbol", "replied_at"], "left")
    outcome = (
        F.when(F.max("__landed"), F.lit("landed"))
        .when(F.max("replied_at").isNotNull(), F.lit("lost"))
        .when(F.count("request_id") > 0, F.lit("no_reply"))
        .otherwise(F.lit("never_sent"))
    )
    return traced.groupBy("run_id", "position", "symbol").agg(
        F.count("request_id").alias("tries"),
        outcome.alias("outcome"),
        F.max(F.struct("sent_at", "request_id", "error"))["error"].alias("last_error"),
    )


def polling_plan(current: DataFrame, watchlists: DataFrame, start: datetime, call_seconds: int, calls_per_day: int) -> DataFrame:
    """Every listed ticker with its place and time in the next polling round.

    Tickers without a current quote go first, then those with the oldest one;
    of equals, the one on more watchlists. Calls go out ``call_seconds`` apart,
    ``calls_per_day`` at most in 24 hours from ``start`` on.
    """
    listed = watchlists.groupBy("symbol").agg(F.countDistinct("watchlist_id").alias("watchlists"))
    quoted = listed.join(current.select("symbol", F.col("timestamp").alias("last_quote_at")), "symbol", "left")
    order = [F.col("last_quote_at").asc_nulls_first(), F.col("watchlists").desc(), F.col("symbol").asc()]
    call = F.col("call_number").cast("long") - 1  # a day of calls is more microseconds than an int holds
    waited = F.floor(call / calls_per_day) * MICROS_PER_DAY + call % calls_per_day * (call_seconds * 1_000_000)
    return with_position(quoted, order, "call_number").select(
        "symbol",
        "watchlists",
        "last_quote_at",
        F.col("call_number").cast("long").alias("call_number"),
        F.timestamp_micros(F.unix_micros(F.lit(start)) + waited).alias("call_at"),
    )
