"""Alert digests and price correlations, on small hand-written rows."""

from datetime import datetime, timedelta, timezone

import pytest

from quotelake import schemas
from quotelake.operators.digest import alert_digests

MIDNIGHT = datetime(2025, 3, 3, tzinfo=timezone.utc)
NAN = float("nan")


def quotes(spark, rows):
    """Bronze rows from ``(symbol, hour, price, change[, hour stored])``."""
    made = []
    for symbol, hour, price, change, *late in rows:
        stored = MIDNIGHT + timedelta(hours=late[0] if late else hour)
        made.append((symbol, price, 1, MIDNIGHT + timedelta(hours=hour), change, stored, stored.date(), "vendor_rest"))
    return spark.createDataFrame(made, schemas.BRONZE)


def listed(spark, *entries):
    return spark.createDataFrame([(w, i, s, None) for i, (w, s) in enumerate(entries)], schemas.WATCHLISTS)


def told(digests):
    days = lambda r: (r.digest_at.astimezone(timezone.utc) - MIDNIGHT).days
    return sorted((days(r), r.watchlist_id, r.symbol, r.alert_type, r.previous_type, r.change_percent) for r in digests.collect())


def test_alert_is_told_once_until_it_ends_or_turns(spark):
    changes = {1: 4.0, 26: 5.0, 50: -4.0, 74: 0.0, 170: -6.0}
    rows = [("A", hour, 1.0, change) for hour, change in changes.items()] + [("B", 1, 1.0, 9.0)]
    found = told(alert_digests(quotes(spark, rows), listed(spark, (1, "A"), (1, "A"), (2, "A"), (2, "C"))))
    expected = [(1, "SPIKE", None, 4.0), (3, "DROP", "SPIKE", -4.0), (8, "DROP", None, -6.0)]
    assert found == sorted((day, w, "A", *rest) for day, *rest in expected for w in (1, 2))


def test_late_quote_counts_from_the_first_digest_after_it_was_stored(spark):
    rows = [("A", 1, 1.0, 0.0), ("A", 2, 1.0, 7.0, 24), ("A", 2, 1.0, 0.0, 60), ("A", 0, 1.0, 9.0, 100)]
    assert told(alert_digests(quotes(spark, rows), listed(spark, (1, "A")))) == [(2, 1, "A", "SPIKE", None, 7.0)]


def test_late_quote_can_raise_the_volatility_of_the_latest_one(spark):
    steady = [("A", hour / 10, 1.0, 0.0) for hour in range(70)]
    early, recent = ("A", 0.05, 9.0, 0.0, 30), ("A", 6.85, 9.0, 0.0, 60)
    found = told(alert_digests(quotes(spark, [*steady, early, recent]), listed(spark, (1, "A"))))
    assert found == [(3, 1, "A", "HIGH_VOLATILITY", None, 0.0)]
