"""Forecasts of each ticker's next price, learned from its past quotes.

Quotes scatter around a slower price, so the next one tends back toward the
recent means. The model says how far: the logarithm of the next price over the
current one is a weighted sum of the pulls, the logarithms of the three moving
means over the current price. Weights minimise the mean absolute error, which a
few wild quotes do not sway, by repeated weighted least squares. Each pass adds
up a handful of sums over all training rows, so only those reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.operators.rolling import trailing_frames

MEANS = ("ma_5min", "ma_15min", "ma_1hr")
STEEPEST = 1.0  # largest forecast change of the logarithm of a price
NEAR = 1e-4  # errors below it weigh alike
LARGEST, SMALLEST = 1.7976931348623157e308, 4.9e-324


def is_finite(value: Column) -> Column:
    """NaN orders above infinity, so one comparison rules out both."""
    return value.isNotNull() & (F.abs(value) < float("inf"))


def with_next_price(silver: DataFrame, sized_by: DataFrame | None = None) -> DataFrame:
    """``symbol``, ``timestamp``, ``price``, ``pulls``, and the time (``next_at``) and price of the ticker's next row, for rows that have one.

    A pull that is not finite counts as none. ``sized_by`` is that of ``trailing_frames``.
    """
    pulls = [F.log(F.col(mean) / F.col("price")) for mean in MEANS]
    row = F.struct("timestamp", "price", F.array(*(F.when(is_finite(p), p).otherwise(0.0) for p in pulls)).alias("pulls"))
    rows = silver.select("symbol", "timestamp", "price", row.alias("row"))
    # Every row looks back at the one before it, whose next price it holds.
    frames = {"before": (2, lambda w: F.first("row").over(w)), "held": (2, lambda w: F.count(F.lit(1)).over(w))}
    pairs = trailing_frames(rows, frames, sized_by).where("held = 2")
    return pairs.select("symbol", "before.*", F.col("timestamp").alias("next_at"), F.col("price").alias("next_price"))


def log_ratio(upper: str, lower: str) -> Column:
    return F.log(F.col(upper)) - F.log(F.col(lower))


def fit(pairs: DataFrame, passes: int = 12) -> list[float]:
    """Weights of the pulls, from ``pairs`` with finite prices; all 0 where there are none."""
    known = pairs.where(is_finite(F.col("price")) & is_finite(F.col("next_price")))
    n, weights, change = len(MEANS), np.zeros(len(MEANS)), log_ratio("next_price", "price")
    for _ in range(passes):
        share = 1 / F.greatest(F.abs(change - pulled(weights)), F.lit(NEAR))
        terms = [F.col("pulls")[i] for i in range(n)] + [change]
        sums = known.agg(*(F.coalesce(F.sum(share * terms[i] * terms[j]), F.lit(0.0)) for i in range(n) for j in range(n + 1))).first()
        sums = np.array(sums, float).reshape(n, n + 1)
        weights = np.linalg.lstsq(sums[:, :n], sums[:, n], rcond=None)[0]
    return weights.tolist()


def pulled(weights: Sequence[float]) -> Column:
    return reduce(add, (F.lit(float(w)) * F.col("pulls")[i] for i, w in enumerate(weights)))


def predicted_price(weights: Sequence[float]) -> Column:
    """The forecast from ``price`` and ``pulls``; positive and finite for every finite price."""
    change = F.greatest(F.lit(-STEEPEST), F.least(F.lit(STEEPEST), pulled(weights)))
    forecast = F.greatest(F.lit(SMALLEST), F.least(F.lit(LARGEST), F.col("price") * F.exp(change)))
    return F.when(is_finite(F.col("price")), forecast).otherwise(F.col("price"))


def mean_errors(forecasts: DataFrame) -> DataFrame:
    """One row: mean absolute logarithmic error of the forecast and of repeating the current price, over finite prices."""
    known = forecasts.where(is_finite(F.col("price")) & is_finite(F.col("next_price")))
    return known.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(log_ratio("predicted_price", "next_price"))).alias("forecast_error"),
        F.avg(F.abs(log_ratio("price", "next_price"))).alias("repeat_error"),
    )
