"""Classification rules of the silver and gold layers.

Every rule is a searched CASE whose first matching branch wins, evaluated in
SQL's three-valued logic: a NULL comparison is not true, and NaN orders
above every number, so a NaN volatility is not below 50 but is above 5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Movement classes of a percent change, strongest first.
STRONG_GAINER = "Strong Gainer"
GAINER = "Gainer"
STRONG_LOSER = "Strong Loser"
LOSER = "Loser"
NEUTRAL = "Neutral"

# Alert types, in the order they are tested.
SPIKE = "SPIKE"
DROP = "DROP"
HIGH_VOLATILITY = "HIGH_VOLATILITY"
NORMAL = "NORMAL"


def volatility_percent(stddev: Column, mean: Column) -> Column:
    """Deviation over mean in percent when the mean is positive, else 0.

    A coefficient of variation of price levels, not of returns. A NULL
    deviation (a one-row frame) stays NULL.
    """
    return F.when(mean > 0, stddev / mean * 100).otherwise(F.lit(0.0))


def quality_score(price: Column, volume: Column, volatility: Column, ceiling: float = 50) -> Column:
    """100 for a priced, traded, calm quote; 80 if priced and traded; else 50."""
    priced_and_traded = price.isNotNull() & (volume > 0)
    return (
        F.when(priced_and_traded & (volatility < ceiling), F.lit(100))
        .when(priced_and_traded, F.lit(80))
        .otherwise(F.lit(50))
    )


def movement_class(change: Column, strong: float = 2.0) -> Column:
    """Strict thresholds: exactly +strong is a plain gainer; 0 and NULL are neutral."""
    return (
        F.when(change > strong, F.lit(STRONG_GAINER))
        .when(change > 0, F.lit(GAINER))
        .when(change < -strong, F.lit(STRONG_LOSER))
        .when(change < 0, F.lit(LOSER))
        .otherwise(F.lit(NEUTRAL))
    )


def alert_condition(change: Column, volatility: Column, move: float = 3.0, volatile: float = 5.0) -> Column:
    """True when the change exceeds ``move`` either way or volatility exceeds ``volatile``."""
    return (F.abs(change) > move) | (volatility > volatile)


def alert_class(change: Column, volatility: Column, move: float = 3.0, volatile: float = 5.0) -> Column:
    """Spikes and drops outrank high volatility."""
    return (
        F.when(change > move, F.lit(SPIKE))
        .when(change < -move, F.lit(DROP))
        .when(volatility > volatile, F.lit(HIGH_VOLATILITY))
        .otherwise(F.lit(NORMAL))
    )
