"""Studies of the quote history, on small hand-written rows."""

from datetime import date, datetime, timedelta, timezone

import pytest

from quotelake import schemas
from quotelake.operators.bars import price_bars
from quotelake.operators.indicators import build_silver
from quotelake.operators.revisions import silver_revisions
from quotelake.operators.signals import alert_episodes, signal_returns

START = datetime(2025, 3, 3, 10, 0, tzinfo=timezone.utc)
NAN = float("nan")


def quotes(spark, rows):
    """Bronze rows from ``(symbol, minute, price, change[, ingested minute])``."""
    made = []
    for symbol, minute, price, change, *late in rows:
        at = START + timedelta(minutes=minute)
        ingested = START + timedelta(minutes=late[0]) if late else at
        made.append((symbol, price, 100 + int(minute), at, change, ingested, ingested.date(), "vendor_rest"))
    return spark.createDataFrame(made, schemas.BRONZE)


def test_bars_cut_at_whole_intervals_and_add_up(spark):
    rows = [("A", 0, 5.0, 0.0), ("A", 4.99, 7.0, 0.0), ("A", 5, 6.0, 0.0), ("A", 59, NAN, 0.0), ("A", 60, 2.0, 0.0)]
    bars = {(b.bar_minutes, (b.bar_start.astimezone(timezone.utc) - START).seconds // 60): b for b in price_bars(quotes(spark, rows)).collect()}
    assert sorted(bars) == [(5, 0), (5, 5), (5, 55), (5, 60), (15, 0), (15, 45), (15, 60), (60, 0), (60, 60)]
    first, hour = bars[5, 0], bars[60, 0]
    assert (first.open, first.high, first.low, first.close, first.volume, first.quotes) == (5.0, 7.0, 5.0, 7.0, 104, 2)
    assert (hour.open, hour.low, hour.quotes, hour.volume) == (5.0, 5.0, 4, 159)
    assert hour.high != hour.high and hour.close != hour.close  # NaN is greatest


@pytest.mark.parametrize("block_rows", [2, 3, 5, 100])
def test_episodes_do_not_depend_on_blocks(spark, block_rows):
    changes = [4.0, 5.0, 3.5, 3.1, -4.0, -9.0, 0.0, 4.0, None, 3.2, 8.0]
    rows = [("A", i, 1.0, c) for i, c in enumerate(changes)] + [("B", 0, 1.0, -3.5), ("B", 900, 1.0, -3.6)]
    found = alert_episodes(build_silver(quotes(spark, rows)), block_rows=block_rows).collect()
    found = {(e.symbol, (e.started_at.astimezone(timezone.utc) - START).seconds // 60): (e.alert_type, e.quotes, e.peak_change, e.is_open) for e in found}
    assert found == {
        ("A", 0): ("SPIKE", 4, 5.0, False),
        ("A", 4): ("DROP", 2, -9.0, False),
        ("A", 7): ("SPIKE", 1, 4.0, False),
        ("A", 9): ("SPIKE", 2, 8.0, True),
        ("B", 0): ("DROP", 2, -3.6, True),
    }


def test_outcome_is_the_first_quote_at_or_after_the_horizon(spark):
    rows = [("A", 0, 10.0, 1.0), ("A", 9, 99.0, 0.0), ("A", 10, 11.0, 0.0), ("A", 500, NAN, 0.0), ("B", 10, 50.0, 1.0)]
    found = {(r.kind, r.signal): r for r in signal_returns(build_silver(quotes(spark, rows)), timedelta(minutes=10)).collect()}
    gain, flat = found["movement", "Gainer"], found["movement", "Neutral"]
    assert (gain.signals, gain.resolved, gain.up_share) == (2, 1, 1.0)
    assert gain.mean_return_pct == pytest.approx(10)
    assert (flat.signals, flat.resolved, flat.mean_return_pct) == (3, 0, None)


def test_late_copy_adds_a_row_and_changes_those_after_it(spark):
    rows = [("A", 0, 1.0, 0.0), ("A", 2, 3.0, 0.0), ("A", 1, 8.0, 0.0, 100), ("A", 2, 9.0, 0.0, 100), ("B", 0, 1.0, 0.0)]
    bronze = quotes(spark, rows)
    before, after = START + timedelta(minutes=50), START + timedelta(minutes=150)
    found = sorted((r.change_kind, r.price, r.old_ma_1hr, r.new_ma_1hr) for r in silver_revisions(bronze, before, after).collect())
    assert found == [("added", 8.0, None, 4.5), ("changed", 3.0, 2.0, 4.0)]
    assert silver_revisions(bronze, before, before).count() == 0


def test_horizon_does_not_follow_clock_changes(spark):
    """A day later is 24 hours later, also where the session's clocks go forward in between."""
    start, zone = datetime(2025, 3, 8, 20, tzinfo=timezone.utc), spark.conf.get("spark.sql.session.timeZone")
    prices = {0: 10.0, 23: 11.0, 24: 50.0}
    rows = [("A", p, 1, start + timedelta(hours=h), 3.0, start, start.date(), "backfill") for h, p in prices.items()]
    silver = build_silver(spark.createDataFrame(rows, schemas.BRONZE))
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        found = {r.kind: r.mean_return_pct for r in signal_returns(silver).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found["movement"] == pytest.approx(400)
