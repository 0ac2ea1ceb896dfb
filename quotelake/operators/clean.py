"""Validation and deduplication of the bronze history.

Validation comes first, so an invalid copy of a quote never displaces a
valid one. Symbols are compared exactly: ``ABCD``, ``abcd`` and ``ABCD ``
are three tickers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.operators.expand import expand_counts

# Rejection reasons, in the order they are tested.
PRICE_NULL = "price_null"
PRICE_NOT_POSITIVE = "price_not_positive"
VOLUME_NULL = "volume_null"
VOLUME_NEGATIVE = "volume_negative"

DEDUPE_KEYS = ["symbol", "timestamp"]
# Survivor preference after the key: earliest ingestion first, then the
# remaining columns ascending (NULL change first, NaN price last).
SURVIVOR_ORDER = ["ingestion_timestamp", "price", "volume", "change_percent", "source", "ingestion_date"]


def is_valid(finite_only: bool = False):
    """Positive price and non-negative volume; NULL in either is not true.

    A NaN price passes unless ``finite_only`` is set. It is asked for by name
    although NaN orders above every number: Parquet statistics leave NaN out,
    so a scan given only ``price > 0`` may skip the row groups that hold it.
    """
    traded = F.col("volume") >= 0
    if finite_only:
        return (F.col("price") > 0) & traded & ~F.isnan("price") & (F.col("price") != float("inf"))
    return ((F.col("price") > 0) | F.isnan("price")) & traded


def validate(bronze: DataFrame, finite_only: bool = False) -> DataFrame:
    """Rows with a positive price and a non-negative volume; repeats stay."""
    return bronze.where(is_valid(finite_only))


def rejection_reason():
    """Why a row fails validation, first match; NULL for a valid row."""
    price, volume = F.col("price"), F.col("volume")
    return (
        F.when(price.isNull(), F.lit(PRICE_NULL))
        .when(price <= 0, F.lit(PRICE_NOT_POSITIVE))
        .when(volume.isNull(), F.lit(VOLUME_NULL))
        .when(volume < 0, F.lit(VOLUME_NEGATIVE))
    )


def invalid_quotes(bronze: DataFrame) -> DataFrame:
    """Rows that validation drops, each with its ``reason``."""
    failed = ~F.coalesce(is_valid(), F.lit(False))
    return bronze.where(failed).select(*schemas.BRONZE_COLUMNS, rejection_reason().alias("reason"))


def dedupe(valid: DataFrame) -> DataFrame:
    """One row per ``(symbol, timestamp)``: the earliest-ingested copy.

    Ties are broken by the remaining columns, so the survivor is fixed.
    An aggregate of the minimum struct, not a window: the partial
    aggregation collapses copies map-side, so a key repeated a billion times
    costs no more shuffle than one repeated twice.
    """
    survivor = F.min(F.struct(*SURVIVOR_ORDER)).alias("__s")
    return valid.groupBy(*DEDUPE_KEYS).agg(survivor).select(
        *[F.col(c) if c in DEDUPE_KEYS else F.col("__s." + c).alias(c) for c in schemas.BRONZE_COLUMNS]
    )


def duplicates(valid: DataFrame, chunk_rows: int | None = None) -> DataFrame:
    """Valid rows that ``dedupe`` drops, as a multiset.

    A key with k valid copies contributes k - 1 rows; copies identical to the
    survivor still appear. Identical rows are counted, the survivor's count
    is lowered by one, and the counts are expanded back into rows.
    """
    counted = valid.groupBy(*schemas.BRONZE_COLUMNS).agg(F.count(F.lit(1)).alias("__count"))
    order = F.struct(*SURVIVOR_ORDER)
    survivors = valid.groupBy(*DEDUPE_KEYS).agg(F.min(order).alias("__survivor"))
    remaining = counted.join(survivors, DEDUPE_KEYS, "inner").select(
        *schemas.BRONZE_COLUMNS,
        (F.col("__count") - F.when(order.eqNullSafe(F.col("__survivor")), 1).otherwise(0)).alias("__count"),
    )
    kwargs = {"chunk_rows": chunk_rows} if chunk_rows else {}
    return expand_counts(remaining, "__count", **kwargs).select(*schemas.BRONZE_COLUMNS)


def clean(bronze: DataFrame, finite_only: bool = False) -> DataFrame:
    """Validate, then deduplicate."""
    return dedupe(validate(bronze, finite_only))
