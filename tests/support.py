"""Helpers shared by the tests: collecting Spark and DuckDB results as
comparable rows."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
INPUT_TABLES = ("bronze_quotes", "quote_responses", "fetch_runs", "fetch_requests", "watchlists")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the input tables of a folder as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    return con


def _value(v):
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return ("ts", (v - EPOCH) // timedelta(microseconds=1))
    if isinstance(v, date):
        return ("date", v.isoformat())
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    """Rows of ``df`` with instants as UTC microseconds and dates as text."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.TimestampType):
            cols.append(F.unix_micros(c).alias(field.name))
        elif isinstance(field.dataType, T.DateType):
            cols.append(c.cast("string").alias(field.name))
        else:
            cols.append(c)
    out = []
    for row in df.select(*cols).collect():
        values = []
        for field, v in zip(df.schema.fields, row):
            if v is not None and isinstance(field.dataType, T.TimestampType):
                values.append(("ts", v))
            elif v is not None and isinstance(field.dataType, T.DateType):
                values.append(("date", v))
            else:
                values.append(_value(v))
        out.append(tuple(values))
    return out


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_value(v) for v in row) for row in cur.fetchall()]


def _key(row):
    def one(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{v:.9e}")
        return (2, repr(v))

    return tuple(one(v) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return float(a) == float(b)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], context: str = "") -> None:
    """Equal as multisets; doubles compared to nine significant digits."""
    assert len(actual) == len(expected), f"{context}: {len(actual)} rows, expected {len(expected)}"
    a, b = sorted(actual, key=_key), sorted(expected, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y), f"{context}: row width {len(x)} vs {len(y)}"
        if not all(_close(u, v) for u, v in zip(x, y)):
            raise AssertionError(f"{context}: row {i} differs:\n  got      {x}\n  expected {y}")


def assert_matches_sql(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, context: str = "") -> None:
    names, expected = duck_rows(con, sql)
    assert df.columns == names, f"{context}: columns {df.columns} != {names}"
    assert_same_rows(spark_rows(df), expected, context)
