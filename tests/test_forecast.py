"""Price forecasts: what they learn, what they may not see, and odd prices."""

import math
import random
from datetime import datetime, timedelta, timezone

import pytest

from quotelake import schemas
from quotelake.operators import forecast
from quotelake.operators.indicators import build_silver
from quotelake.plans import history, params

START = datetime(2025, 3, 3, tzinfo=timezone.utc)


def pairs(spark, rows):
    made = [(s, p, 1, START + timedelta(minutes=m), 0.0, START, START.date(), "backfill") for s, m, p in rows]
    return forecast.with_next_price(build_silver(spark.createDataFrame(made, schemas.BRONZE)))


def scattered(symbol, n, seed):
    """Quotes scattered around a steady price."""
    draw = random.Random(seed)
    return [(symbol, m, 100 * math.exp(draw.gauss(0, 0.01))) for m in range(n)]


def test_learns_to_return_to_the_mean(spark):
    weights = forecast.fit(pairs(spark, scattered("A", 600, 1)))
    assert sum(weights) == pytest.approx(1, abs=0.2)
    unseen = pairs(spark, scattered("B", 300, 2)).withColumn("predicted_price", forecast.predicted_price(weights))
    errors = forecast.mean_errors(unseen).first()
    assert errors.rows == 299 and errors.forecast_error < 0.8 * errors.repeat_error
    assert forecast.fit(pairs(spark, [("A", 0, 1.0)])) == [0.0, 0.0, 0.0]


def test_each_row_meets_its_next_one(spark):
    rows = [("A", 0, 1.0), ("A", 9, math.nan), ("A", 5, 2.0), ("A", 20, math.inf), ("A", 21, 3.0), ("B", 1, 7.0), ("C", 0, 1.7e308), ("C", 1, 5e-324), ("C", 2, 1.0)]
    found = pairs(spark, rows).withColumn("predicted_price", forecast.predicted_price([9.0, 9.0, 9.0])).collect()
    assert [(r.price, r.next_price) for r in sorted(found, key=lambda r: (r.symbol, r.timestamp))][:2] == [(1.0, 2.0), (2.0, pytest.approx(math.nan, nan_ok=True))]
    assert len(found) == 6
    assert all(r.predicted_price > 0 and math.isfinite(r.predicted_price) for r in found if math.isfinite(r.price))


def test_later_prices_do_not_change_a_forecast(spark, tmp_path):
    rows = scattered("A", 200, 3) + scattered("NEW", 30, 4)
    cutoff = START + timedelta(minutes=150)

    def forecasts(rows, name):
        made = [(s, p, 1, START + timedelta(minutes=m + 155 * (s == "NEW")), 0.0, START, START.date(), "backfill") for s, m, p in rows]
        spark.createDataFrame(made, schemas.BRONZE).write.parquet(str(tmp_path / name / "bronze_quotes.parquet"))
        found = history.price_forecast_job(spark, str(tmp_path / name), cutoff, str(tmp_path / f"{name}-model")).collect()
        return {(r.symbol, r.timestamp): r.predicted_price for r in found}

    before = forecasts(rows, "plain")
    after = forecasts([(s, m, p if m < 170 else 9 * p) for s, m, p in rows], "altered")
    early = [k for k in before if k[0] == "NEW" or k[1].astimezone(timezone.utc) < START + timedelta(minutes=170)]
    assert len(before) == 49 + 29 and [before[k] for k in early] == [after[k] for k in early]
    assert {r["mean"] for r in spark.read.parquet(str(tmp_path / "plain-model")).collect()} == set(forecast.MEANS)


def test_beats_repeating_the_current_price(spark, sf001):
    errors = forecast.mean_errors(history.price_forecast_job(spark, sf001, params.FORECAST_CUTOFF)).first()
    assert errors.rows > 5000 and errors.forecast_error < 0.9 * errors.repeat_error
