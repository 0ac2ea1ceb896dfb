"""Layer storage: appends accumulate, overwrites replace, reads keep the
declared schema, ticker strings and column order."""

import os
from collections import Counter
from datetime import date, datetime, timezone

from quotelake import schemas
from quotelake.operators.indicators import build_silver
from quotelake.sources.layers import (
    append_bronze,
    overwrite_silver,
    publish_gold,
    read_layer,
    replace_silver_partitions,
)
from tests.support import spark_rows

T = datetime(2025, 3, 3, 12, tzinfo=timezone.utc)


def bronze(spark, symbols, day=date(2025, 3, 3)):
    rows = [(s, 1.0 + i, 10, T.replace(minute=i), 0.5, T, day, "vendor_rest") for i, s in enumerate(symbols)]
    return spark.createDataFrame(rows, schemas.BRONZE)


def test_append_accumulates_and_keeps_ticker_strings(spark, scratch):
    path = f"{scratch}/bronze"
    batch = bronze(spark, ["000857", "abcd ", " ABCD"])
    append_bronze(batch, path)
    append_bronze(batch, path)
    append_bronze(bronze(spark, ["0700"], date(2025, 3, 4)), path)
    back = read_layer(spark, path, "bronze")
    assert back.columns == schemas.BRONZE_COLUMNS
    assert back.schema == schemas.BRONZE
    assert Counter(r.symbol for r in back.collect()) == {"000857": 2, "abcd ": 2, " ABCD": 2, "0700": 1}
    assert {"ingestion_date=2025-03-03", "ingestion_date=2025-03-04"} <= set(os.listdir(path))


def test_empty_and_missing_tables_read_as_zero_rows(spark, scratch):
    assert read_layer(spark, f"{scratch}/nothing", "silver").count() == 0
    os.makedirs(f"{scratch}/empty")
    empty = read_layer(spark, f"{scratch}/empty", "bronze")
    assert empty.count() == 0 and empty.schema == schemas.BRONZE


def test_silver_overwrite_removes_stale_partitions(spark, scratch):
    path = f"{scratch}/silver"
    overwrite_silver(build_silver(bronze(spark, ["AAAA", "000857"])), path)
    overwrite_silver(build_silver(bronze(spark, ["BBBB"])), path)
    back = read_layer(spark, path, "silver")
    assert back.columns == schemas.SILVER_COLUMNS
    assert {r.symbol for r in back.collect()} == {"BBBB"}
    first = spark_rows(back)
    overwrite_silver(build_silver(bronze(spark, ["BBBB"])), path)
    assert spark_rows(read_layer(spark, path, "silver")) == first


def test_partition_replacement_keeps_other_partitions(spark, scratch):
    path = f"{scratch}/silver"
    overwrite_silver(build_silver(bronze(spark, ["AAAA", "0700"])), path)
    replacement = build_silver(bronze(spark, ["0700"]))
    replace_silver_partitions(replacement, path)
    got = {(r.symbol, r.timestamp.minute) for r in read_layer(spark, path, "silver").collect()}
    assert got == {("AAAA", 0), ("0700", 0)}


def test_gold_tables_are_overwritten(spark, scratch):
    snap_schema = schemas.TOP_MOVERS
    movers = spark.createDataFrame([("A", 1.0, 1.0, 1, 1.0, None, T, "Gainer")], snap_schema)
    leaders = spark.createDataFrame([], schemas.VOLATILITY_LEADERS)
    alerts = spark.createDataFrame([], schemas.ALERTS)
    paths = publish_gold({"top_movers": movers, "volatility": leaders, "alerts": alerts}, scratch)
    publish_gold({"top_movers": movers.limit(0), "volatility": leaders, "alerts": alerts}, scratch)
    assert read_layer(spark, paths["top_movers"], "top_movers").count() == 0
