"""Column functions: number parsing, display text and UTC helpers."""

import math
from datetime import datetime, timezone

from pyspark.sql import functions as F

from quotelake.functions import (
    decimal_text_to_double,
    integer_text_to_long,
    utc_date,
    utc_minute,
)


def test_decimal_text(spark):
    cases = {" 1.5 ": 1.5, "+.5": 0.5, "5.": 5.0, "1e3": 1000.0, "-2E-1": -0.2, "NaN": math.nan, "-nan": math.nan,
             "inf": math.inf, "-Infinity": -math.inf, "1d": None, "0x1p3": None, "1_000": None, "": None, "abc": None,
             "1,234": None, "1.2.3": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.d for r in df.select("s", decimal_text_to_double(F.col("s")).alias("d")).collect()}
    for k, v in cases.items():
        assert (got[k] is None) if v is None else (math.isnan(got[k]) if math.isnan(v) else got[k] == v), k


def test_integer_text(spark):
    cases = {" +7 ": 7, "-12": -12, "12.5": None, "1,000": None, "": None, "99999999999999999999": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.n for r in df.select("s", integer_text_to_long(F.col("s")).alias("n")).collect()}
    assert got == cases


def test_utc_helpers_ignore_session_zone(spark):
    instant = datetime(2025, 3, 3, 23, 59, 30, 123456, tzinfo=timezone.utc)
    df = spark.createDataFrame([(instant,)], "t timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        r = df.select(utc_date(F.col("t")).cast("string").alias("d"), F.unix_micros(utc_minute(F.col("t"))).alias("m")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert r.d == "2025-03-03"
    assert r.m == int(datetime(2025, 3, 3, 23, 59, tzinfo=timezone.utc).timestamp()) * 1_000_000
