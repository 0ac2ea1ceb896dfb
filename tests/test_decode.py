"""Decoding vendor responses: hand-written bodies, and a plain-Python reading
of the same rules checked against Spark over every landed response."""

import json
import math
import re
from datetime import datetime, timezone

import pytest

from quotelake import schemas
from quotelake.operators.decode import decode_responses, response_outcomes, with_outcome
from quotelake.sources.tables import read_table

T0 = datetime(2025, 3, 3, 12, 0, tzinfo=timezone.utc)


def quote(**fields):
    names = {"price": "05. price", "volume": "06. volume", "change": "10. change percent"}
    return json.dumps({"Global Quote": {names[k]: v for k, v in fields.items()}})


# Bodies below are made up for the test.
BODIES = [
    (quote(price="150.2500", volume="1200", change="-1.2500%"), (150.25, 1200, -1.25)),
    ('{"Global Quote": {}}', (0.0, 0, 0.0)),
    (quote(price="10"), (10.0, 0, 0.0)),
    (quote(change="1.5%%"), (0.0, 0, 1.5)),
    (quote(price=" 12.5 ", volume=" +7 "), (12.5, 7, 0.0)),
    (quote(price="1e2"), (100.0, 0, 0.0)),
    (quote(price="NaN"), (math.nan, 0, 0.0)),
    (quote(price="-Infinity"), (-math.inf, 0, 0.0)),
    (quote(price=150.25, volume=7.9), (150.25, 7, 0.0)),
    (quote(volume=-7.9), (0.0, -7, 0.0)),
    (quote(change=" -2.5%"), (0.0, 0, -2.5)),
    (quote(price="abc"), None),
    (quote(price=""), None),
    (quote(price=None), None),
    (quote(price="n/a"), None),
    (quote(price="1d"), None),
    (quote(price="0x1p3"), None),
    (quote(price=True), None),
    (quote(volume="1.5"), None),
    (quote(volume="1,000"), None),
    (quote(volume="12.5"), None),
    (quote(change=1.5), None),
    (quote(change="1.5% "), None),
    (quote(change=None), None),
    ('{"Global Quote": null}', None),
    ('{"Global Quote": "x"}', None),
    ('{"Global Quote": [1, 2]}', None),
    ('{"Note": "rate limit"}', None),
    ("<html><body>error</body></html>", None),
    ('{"Global Quote": {"05. price": "1', None),
    ("[1, 2]", None),
    ("null", None),
    (None, None),
]


def _frame(spark, bodies):
    rows = [(i, 1, "ABCD", T0, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.RESPONSES)


def test_hand_written_bodies(spark):
    decoded = {r.response_id: r for r in decode_responses(_frame(spark, [b for b, _ in BODIES])).collect()}
    for i, (body, expected) in enumerate(BODIES):
        if expected is None:
            assert i not in decoded, body
            continue
        row = decoded[i]
        got = (row.price, row.volume, row.change_percent)
        for g, e in zip(got, expected):
            assert (math.isnan(g) and math.isnan(e)) if isinstance(e, float) and math.isnan(e) else g == e, (body, got)
        assert row.symbol == "ABCD"


def test_outcome_order(spark):
    bodies = [None, "<html>", "[1]", '{"Note": 1}', '{"Global Quote": null}', quote(price="x"), quote(price="1")]
    got = {r.response_id: r.outcome for r in with_outcome(_frame(spark, bodies)).collect()}
    assert [got[i] for i in range(len(bodies))] == [
        "not_json", "not_json", "not_json", "no_quote", "bad_quote", "bad_quote", "accepted"
    ]


DECIMAL = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
SPECIAL = re.compile(r"^\s*[+-]?(nan|inf|infinity)\s*$", re.IGNORECASE)
INTEGER = re.compile(r"^\s*[+-]?[0-9]+\s*$")


def _decimal(text):
    if DECIMAL.match(text) or SPECIAL.match(text):
        return float(text.strip())
    return None


def python_decode(body):
    """A plain-Python reading of the decode rules, one body at a time."""
    if body is None:
        return "not_json", None
    try:
        data = json.loads(body, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "not_json", None
    if not isinstance(data, dict):
        return "not_json", None
    if "Global Quote" not in data:
        return "no_quote", None
    q = data["Global Quote"]
    if not isinstance(q, dict):
        return "bad_quote", None
    price = q.get("05. price", 0.0)
    if isinstance(price, str):
        price = _decimal(price)
    elif isinstance(price, bool) or not isinstance(price, (int, float)):
        price = None
    else:
        price = float(price)
    volume = q.get("06. volume", 0)
    if isinstance(volume, str):
        volume = int(volume.strip()) if INTEGER.match(volume) else None
    elif isinstance(volume, bool) or not isinstance(volume, (int, float)):
        volume = None
    else:
        volume = int(volume)
    change = q.get("10. change percent", "0")
    change = _decimal(change.rstrip("%")) if isinstance(change, str) else None
    if price is None or volume is None or change is None:
        return "bad_quote", None
    return "accepted", (price, volume, change)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_plain_python_reading(spark, data_root, folder):
    responses = read_table(spark, f"{data_root}/{folder}", "quote_responses")
    expected = {}
    for r in responses.collect():
        expected[r.response_id] = python_decode(r.body)
    got = {r.response_id: r for r in with_outcome(responses).collect()}
    assert got.keys() == expected.keys()
    for rid, (outcome, values) in expected.items():
        row = got[rid]
        assert row.outcome == outcome, (rid, outcome, row)
        if values:
            for g, e in zip((row.price, row.volume, row.change_percent), values):
                assert g == e or (math.isnan(g) and math.isnan(e)), (rid, values, row)
    counts = {r.outcome: r.responses for r in response_outcomes(responses).collect()}
    for outcome in set(o for o, _ in expected.values()):
        assert counts[outcome] == sum(1 for o, _ in expected.values() if o == outcome)


QUOTE = '{"Global Quote": {"05. price": "2", "06. volume": %s, "10. change percent": %s}}'


@pytest.mark.parametrize(
    ("body", "expected"),
    [  # Bodies are made up for the test.
        (QUOTE % ("7.99999999999", '"1%%"'), (2.0, 7, 1.0)),
        ("\n\t" + QUOTE % ("7", '"1"'), (2.0, 7, 1.0)),
        (QUOTE % ("7", '"1%\\n"'), None),
        (QUOTE % ("7", '"1"') + " oops", None),
        (QUOTE % ("7", '"1"') + "{}", None),
        (QUOTE % ("7", '"1"') + "}", None),
        (QUOTE % ("7", '"1"') + ', "~end~"', None),
        ('{"Global Quote": {"06. volume": 1, "06. volume": 3}}', (0.0, 3, 0.0)),
    ],
)
def test_whole_body_must_be_one_object(spark, body, expected):
    row = (1, 1, "AAAA", datetime(2025, 3, 10, tzinfo=timezone.utc), body)
    rows = decode_responses(spark.createDataFrame([row], schemas.RESPONSES)).collect()
    assert [(r.price, r.volume, r.change_percent) for r in rows] == ([expected] if expected else [])


def test_repeated_keys_are_accepted_in_any_session(spark):
    plain = spark.newSession()
    plain.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    body = '{"Global Quote": {"05. price": "1"}, "Global Quote": {"05. price": "2"}}'  # made up for the test
    responses = plain.createDataFrame([(1, 1, "A", T0, body)], schemas.RESPONSES)
    assert [(r.outcome, r.price) for r in with_outcome(responses).collect()] == [("accepted", 2.0)]
