"""Validation, deduplication and the rows each removes."""

import math
from collections import Counter
from datetime import date, datetime, timedelta, timezone

from quotelake import schemas
from quotelake.operators.clean import clean, dedupe, duplicates, invalid_quotes, validate
from quotelake.operators.expand import expand_counts
from tests.support import spark_rows

T = datetime(2025, 3, 3, 12, 0, tzinfo=timezone.utc)
D = date(2025, 3, 3)


def bronze(spark, rows):
    return spark.createDataFrame(rows, schemas.BRONZE)


def row(symbol="ABCD", price=10.0, volume=100, ts=T, change=1.0, ingested=None, source="vendor_rest"):
    return (symbol, price, volume, ts, change, ingested or T + timedelta(hours=1), D, source)


def test_validation_edges(spark):
    rows = [
        row(price=0.0), row(price=-1.0), row(price=None), row(volume=-1), row(volume=None),
        row(volume=0), row(price=math.nan), row(price=5.0),
    ]
    kept = validate(bronze(spark, rows)).collect()
    assert sorted((str(r.price), r.volume) for r in kept) == [("10.0", 0), ("5.0", 100), ("nan", 100)]
    reasons = Counter(r.reason for r in invalid_quotes(bronze(spark, rows)).collect())
    assert reasons == {"price_not_positive": 2, "price_null": 1, "volume_negative": 1, "volume_null": 1}
    assert len(kept) + sum(reasons.values()) == len(rows)


def test_finite_only_drops_nan(spark):
    df = bronze(spark, [row(price=math.nan), row(price=float("inf")), row(price=1.0)])
    assert validate(df, finite_only=True).count() == 1


def test_earliest_ingestion_survives(spark):
    early, late = T + timedelta(minutes=5), T + timedelta(hours=5)
    rows = [row(price=2.0, ingested=late), row(price=1.0, ingested=early), row(symbol="WXYZ", price=3.0)]
    got = {(r.symbol, r.price) for r in dedupe(bronze(spark, rows)).collect()}
    assert got == {("ABCD", 1.0), ("WXYZ", 3.0)}


def test_invalid_copy_never_displaces_valid(spark):
    rows = [row(price=0.0, ingested=T), row(price=7.0, ingested=T + timedelta(days=1))]
    assert [r.price for r in clean(bronze(spark, rows)).collect()] == [7.0]


def test_tie_break_is_fixed(spark):
    rows = [row(price=2.0, change=None), row(price=2.0, change=-1.0), row(price=math.nan), row(price=1.5, source="backfill")]
    survivor = clean(bronze(spark, rows)).collect()
    assert len(survivor) == 1 and survivor[0].price == 1.5
    rows = [row(price=2.0, change=1.0), row(price=2.0, change=None)]
    assert clean(bronze(spark, rows)).collect()[0].change_percent is None


def test_case_and_space_are_distinct_tickers(spark):
    rows = [row(symbol="ABCD"), row(symbol="abcd"), row(symbol="ABCD ")]
    assert clean(bronze(spark, rows)).count() == 3


def test_duplicates_are_the_multiset_difference(spark):
    rows = [row(price=1.0)] * 4 + [row(price=2.0, ingested=T + timedelta(days=1))] * 2 + [row(symbol="ONCE")]
    df = bronze(spark, rows)
    kept = spark_rows(clean(df))
    removed = spark_rows(duplicates(validate(df), chunk_rows=2))
    assert Counter(kept) + Counter(removed) == Counter(spark_rows(validate(df)))
    assert len(removed) == 5


def test_expand_counts_splits_hot_rows(spark):
    counted = spark.createDataFrame([("hot", 1000), ("one", 1), ("none", 0)], "k string, n long")
    out = expand_counts(counted, "n", chunk_rows=7)
    assert Counter(r.k for r in out.collect()) == {"hot": 1000, "one": 1}
