"""Request audits and polling plans, on small hand-written rows."""

from datetime import datetime, timedelta, timezone

from quotelake import schemas
from quotelake.operators.polling import polling_plan, request_audit

START = datetime(2025, 3, 3, 10, 0, tzinfo=timezone.utc)


def at(seconds):
    return None if seconds is None else START + timedelta(seconds=seconds)


def test_every_requested_place_is_traced_to_its_own_end(spark):
    runs = spark.createDataFrame([(1, 1, START, ["A", "B", "A", "C", "D"], 15, "app"), (2, 1, START, [], 15, "app")], schemas.FETCH_RUNS)
    tries = [
        (10, 1, 0, 0, 1, None),
        (11, 1, 1, 15, None, "timeout"),
        (12, 1, 1, 20, 21, None),
        (13, 1, 2, 30, 31, "odd reply"),
        (14, 1, 3, 45, None, "reset"),
        (14, 1, 3, 45, None, "reset"),
        (15, 1, 9, 60, 61, None),
        (16, 7, 0, 60, 61, None),
    ]
    requests = spark.createDataFrame([(i, r, p, at(s), at(e), x) for i, r, p, s, e, x in tries], schemas.FETCH_REQUESTS)
    stored = [(1, 1, "A", at(1), None), (1, 1, "A", at(1), None), (2, 1, "b", at(21), "{}"), (3, 2, "A", at(31), "{}")]
    audit = request_audit(runs, requests, spark.createDataFrame(stored, schemas.RESPONSES))
    assert sorted(tuple(r) for r in audit.select("position", "symbol", "tries", "outcome", "last_error").collect()) == [
        (0, "A", 1, "landed", None),
        (1, "B", 2, "lost", None),
        (2, "A", 1, "lost", "odd reply"),
        (3, "C", 1, "no_reply", "reset"),
        (4, "D", 0, "never_sent", None),
    ]


def test_round_goes_on_the_next_day_once_the_calls_are_used_up(spark):
    lists = [(1, 0, "new"), (1, 1, "old"), (2, 0, "old"), (2, 1, "late"), (2, 2, "late"), (1, 2, "also"), (2, 3, "Also")]
    watchlists = spark.createDataFrame([(*entry, None) for entry in lists], schemas.WATCHLISTS)
    current = spark.createDataFrame([("old", at(5)), ("late", at(9)), ("also", at(5)), ("unlisted", at(0))], "symbol string, timestamp timestamp")
    plan = polling_plan(current, watchlists, START, call_seconds=15, calls_per_day=2).orderBy("call_number").collect()
    assert [(r.symbol, r.watchlists, r.call_number) for r in plan] == [("Also", 1, 1), ("new", 1, 2), ("old", 2, 3), ("also", 1, 4), ("late", 1, 5)]
    waits = [r.call_at.astimezone(timezone.utc) - START for r in plan]
    assert waits == [timedelta(days=d, seconds=s) for d, s in [(0, 0), (0, 15), (1, 0), (1, 15), (2, 0)]]


def test_calls_late_in_a_day_keep_their_distance(spark):
    listed = spark.range(502).selectExpr("1 AS watchlist_id", "CAST(id AS int) AS position", "format_string('%03d', id) AS symbol")
    current = spark.createDataFrame([], "symbol string, timestamp timestamp")
    plan = polling_plan(current, listed, START, call_seconds=15, calls_per_day=500).orderBy("call_number").collect()
    waits = [r.call_at.astimezone(timezone.utc) - START for r in plan]
    assert waits == [timedelta(days=n // 500, seconds=15 * (n % 500)) for n in range(502)]
