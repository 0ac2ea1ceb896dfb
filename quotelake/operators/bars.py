"""Price bars per ticker over real time intervals.

Quotes are first reduced to bars of the greatest common length; the longer
bars are built from those, so the history is read and shuffled once whatever
the number of lengths, and a busy ticker is collapsed before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BAR_MINUTES = (5, 15, 60)


def interval_start(at: Column, minutes: Column) -> Column:
    """Start of the interval that holds ``at``; intervals count from midnight UTC."""
    micros = F.unix_micros(at)
    return F.timestamp_micros(micros - F.pmod(micros, minutes.cast("long") * 60_000_000))


def price_bars(quotes: DataFrame, lengths: Sequence[int] = BAR_MINUTES) -> DataFrame:
    """One row per ticker, length and interval with at least one of the deduplicated ``quotes``.

    Lengths are minutes that divide a day. Quotes carry the day's running
    volume, so a bar has that of its latest quote. A NaN price counts as
    greater than every number.
    """
    short = quotes.groupBy("symbol", interval_start(F.col("timestamp"), F.lit(gcd(*lengths))).alias("at")).agg(
        F.min_by("price", "timestamp").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", "timestamp").alias("close"),
        F.max_by("volume", "timestamp").alias("volume"),
        F.count(F.lit(1)).alias("quotes"),
    )
    each = short.withColumn("bar_minutes", F.explode(F.array(*map(F.lit, lengths))))
    return each.groupBy("symbol", "bar_minutes", interval_start(F.col("at"), F.col("bar_minutes")).alias("bar_start")).agg(
        F.min_by("open", "at").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "at").alias("close"),
        F.max_by("volume", "at").alias("volume"),
        F.sum("quotes").alias("quotes"),
    )
