"""Declared schemas of every table the library reads or writes.

Files are always read with these schemas, never with inference: inference
would turn a ticker such as ``000857`` stored as a partition value into the
integer 857 and would fail on an empty partitioned folder.
"""

from __future__ import annotations

from pyspark.sql import types as T

QUOTE_COLUMNS = ["symbol", "price", "volume", "timestamp", "change_percent"]

QUOTE = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("change_percent", T.DoubleType()),
    ]
)

BRONZE = T.StructType(
    QUOTE.fields
    + [
        T.StructField("ingestion_timestamp", T.TimestampType()),
        T.StructField("ingestion_date", T.DateType()),
        T.StructField("source", T.StringType()),
    ]
)
BRONZE_COLUMNS = BRONZE.fieldNames()

INDICATOR_COLUMNS = [
    "ma_5min",
    "ma_15min",
    "ma_1hr",
    "volume_avg_1hr",
    "price_stddev_1hr",
    "volatility",
]

SILVER = T.StructType(
    BRONZE.fields
    + [T.StructField(name, T.DoubleType()) for name in INDICATOR_COLUMNS]
    + [T.StructField("data_quality_score", T.IntegerType())]
)
SILVER_COLUMNS = SILVER.fieldNames()

RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)
RESPONSE_COLUMNS = RESPONSES.fieldNames()

DECODED = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
    ]
    + QUOTE.fields
)
DECODED_COLUMNS = DECODED.fieldNames()

FETCH_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("watchlist_id", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("requested", T.ArrayType(T.StringType())),
        T.StructField("interval_seconds", T.IntegerType()),
        T.StructField("origin", T.StringType()),
    ]
)

FETCH_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("replied_at", T.TimestampType()),
        T.StructField("error", T.StringType()),
    ]
)

WATCHLISTS = T.StructType(
    [
        T.StructField("watchlist_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

SNAPSHOT_COLUMNS = [
    "symbol",
    "price",
    "change_percent",
    "volume",
    "ma_1hr",
    "volatility",
    "timestamp",
]

MOVER_COLUMNS = SNAPSHOT_COLUMNS + ["movement_type"]
LEADER_COLUMNS = ["symbol", "price", "volatility_pct", "volume"]
ALERT_COLUMNS = SNAPSHOT_COLUMNS + ["alert_type", "alert_timestamp"]
GOLD_ROW_COLUMNS = SNAPSHOT_COLUMNS + [
    "movement_type",
    "volatility_pct",
    "alert_type",
    "alert_timestamp",
]

TOP_MOVERS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("change_percent", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("ma_1hr", T.DoubleType()),
        T.StructField("volatility", T.DoubleType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("movement_type", T.StringType()),
    ]
)

VOLATILITY_LEADERS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("volatility_pct", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

ALERTS = T.StructType(
    TOP_MOVERS.fields[:7]
    + [
        T.StructField("alert_type", T.StringType()),
        T.StructField("alert_timestamp", T.TimestampType()),
    ]
)

PRICE_BARS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("bar_minutes", T.IntegerType()),
        T.StructField("bar_start", T.TimestampType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("quotes", T.LongType()),
    ]
)

ALERT_EPISODES = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("alert_type", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("quotes", T.LongType()),
        T.StructField("peak_change", T.DoubleType()),
        T.StructField("peak_volatility", T.DoubleType()),
        T.StructField("is_open", T.BooleanType()),
    ]
)

ALERT_DIGESTS = T.StructType(
    [
        T.StructField("digest_at", T.TimestampType()),
        T.StructField("watchlist_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("alert_type", T.StringType()),
        T.StructField("previous_type", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("change_percent", T.DoubleType()),
        T.StructField("volatility", T.DoubleType()),
    ]
)

BOARD = T.StructType(
    [
        T.StructField("watchlist_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("change_percent", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("price_text", T.StringType()),
        T.StructField("change_text", T.StringType()),
        T.StructField("signed_change_text", T.StringType()),
        T.StructField("volume_text", T.StringType()),
    ]
)

COVERAGE = T.StructType(
    [
        T.StructField("watchlist_id", T.LongType()),
        T.StructField("entries", T.LongType()),
        T.StructField("quoted", T.LongType()),
        T.StructField("as_of", T.StringType()),
    ]
)

# Stored layer tables: schema and partition columns of each.
LAYER_SCHEMAS = {
    "bronze": BRONZE,
    "silver": SILVER,
    "top_movers": TOP_MOVERS,
    "volatility": VOLATILITY_LEADERS,
    "alerts": ALERTS,
    "price_bars": PRICE_BARS,
    "alert_episodes": ALERT_EPISODES,
    "alert_digests": ALERT_DIGESTS,
    "board": BOARD,
    "coverage": COVERAGE,
}
LAYER_PARTITIONS = {
    "bronze": ["ingestion_date"],
    "silver": ["ingestion_date", "symbol"],
    "top_movers": [],
    "volatility": [],
    "alerts": [],
    "price_bars": ["bar_minutes"],
    "alert_episodes": [],
    "alert_digests": [],
    "board": [],
    "coverage": [],
}

# The input tables a deployment lands, by name.
INPUT_SCHEMAS = {
    "bronze_quotes": BRONZE,
    "quote_responses": RESPONSES,
    "fetch_runs": FETCH_RUNS,
    "fetch_requests": FETCH_REQUESTS,
    "watchlists": WATCHLISTS,
}
