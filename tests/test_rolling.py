"""Rolling indicators: hand-computed values, frame edges, and equality of the
blocked computation with a single-partition window under skew."""

import math
import random
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.operators.indicators import enrich
from quotelake.operators.rolling import trailing_frames, with_positions
from tests.support import spark_rows

T = datetime(2025, 3, 3, tzinfo=timezone.utc)


def quotes(spark, prices, volumes=None, symbol="ABCD", step=timedelta(days=1)):
    volumes = volumes or [100] * len(prices)
    rows = [
        (symbol, p, v, T + i * step, 0.0, T + i * step, date(2025, 3, 3), "vendor_rest")
        for i, (p, v) in enumerate(zip(prices, volumes))
    ]
    return spark.createDataFrame(rows, schemas.BRONZE)


def test_hand_computed_indicators(spark):
    # One ticker, rows a day apart, so a time-based frame would fail.
    df = enrich(quotes(spark, [10.0, 20.0, 30.0, 40.0, 50.0, 60.0], [100, 100, 100, 0, 100, 100]))
    rows = df.orderBy("timestamp").collect()
    expected = [
        (10, 10, 100, None, None, 80),
        (15, 15, 100, 7.0711, 47.1405, 100),
        (20, 20, 100, 10.0, 50.0, 80),
        (25, 25, 75, 12.9099, 51.6398, 50),
        (30, 30, 80, 15.8114, 52.7046, 80),
        (40, 35, 83.3333, 18.7083, 53.4522, 80),
    ]
    for r, (ma5, ma60, vol, sd, volat, score) in zip(rows, expected):
        assert r.ma_5min == pytest.approx(ma5, abs=1e-4)
        assert r.ma_15min == pytest.approx(ma60, abs=1e-4)
        assert r.ma_1hr == pytest.approx(ma60, abs=1e-4)
        assert r.volume_avg_1hr == pytest.approx(vol, abs=1e-4)
        assert (r.price_stddev_1hr is None) if sd is None else r.price_stddev_1hr == pytest.approx(sd, abs=1e-4)
        assert (r.volatility is None) if volat is None else r.volatility == pytest.approx(volat, abs=1e-4)
        assert r.data_quality_score == score


def test_frame_edges(spark):
    last = enrich(quotes(spark, [float(p) for p in range(1, 62)])).orderBy(F.desc("timestamp")).first()
    assert (last.ma_5min, last.ma_15min, last.ma_1hr) == (59.0, 54.0, 31.5)
    assert last.price_stddev_1hr == pytest.approx(17.4642, abs=1e-4)
    assert last.volatility == pytest.approx(55.4421, abs=1e-4)


def test_nan_taints_its_frames(spark):
    prices = [1.0, 2.0, math.nan] + [3.0] * 70
    rows = enrich(quotes(spark, prices)).orderBy("timestamp").collect()
    assert math.isnan(rows[2].ma_5min) and math.isnan(rows[61].ma_1hr)
    assert not math.isnan(rows[62].ma_1hr) and not math.isnan(rows[7].ma_5min)


def _skewed(spark, n_hot=900, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n_hot):
        # Bursts: many quotes inside the same second for the hot ticker.
        rows.append(("HOT", 100 + rnd.random(), rnd.randint(0, 10**6), T + timedelta(microseconds=rnd.randint(0, 5_000_000))))
    for s in range(30):
        for i in range(rnd.randint(1, 80)):
            rows.append((f"T{s:02d}", rnd.choice([0.01, 1.0, 5000.0]) * (1 + rnd.random()), rnd.randint(0, 1000),
                         T + timedelta(seconds=rnd.randint(0, 10**6), microseconds=rnd.randint(0, 999_999))))
    rows = list({(r[0], r[3]): r for r in rows}.values())
    return spark.createDataFrame(rows, "symbol string, price double, volume long, timestamp timestamp")


FRAMES = {
    "m5": (5, lambda w: F.avg("price").over(w)),
    "m60": (60, lambda w: F.avg("price").over(w)),
    "v60": (60, lambda w: F.avg("volume").over(w)),
    "s60": (60, lambda w: F.stddev_samp("price").over(w)),
}


@pytest.mark.parametrize("slices", [1, 5, 60, 2000])  # from one window for all to slices shorter than a frame
def test_sliced_frames_equal_one_window(spark, slices):
    df = _skewed(spark)
    w = Window.partitionBy("symbol").orderBy("timestamp")
    naive = df.select("*", *[fn(w.rowsBetween(-(n - 1), 0)).alias(name) for name, (n, fn) in FRAMES.items()])
    sliced = trailing_frames(df, FRAMES, slices=slices)
    assert sorted(spark_rows(sliced.select(*naive.columns)), key=repr) == sorted(spark_rows(naive), key=repr)


def test_positions_are_dense_per_ticker(spark):
    df = _skewed(spark)
    got = with_positions(df, bucket_seconds=1).groupBy("symbol").agg(
        F.min("__pos").alias("lo"), F.max("__pos").alias("hi"), F.count(F.lit(1)).alias("n"),
        F.count_distinct("__pos").alias("d"))
    for r in got.collect():
        assert r.lo == 0 and r.hi == r.n - 1 and r.d == r.n


def test_result_ignores_input_order_and_partitioning(spark):
    df = quotes(spark, [float(i % 17) + 1 for i in range(200)], step=timedelta(minutes=1))
    a = spark_rows(enrich(df))
    b = spark_rows(enrich(df.repartition(7).orderBy(F.rand(3))))
    assert sorted(a, key=repr) == sorted(b, key=repr)
