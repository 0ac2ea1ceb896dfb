"""Trailing row-count frames per ticker, exact and safe under skew.

A frame such as "the current row and up to 59 preceding rows of its ticker,
by timestamp" is a window function, but ``Window.partitionBy("symbol")``
sends every row of a ticker to one task: with one ticker holding a third of
the history, a third of the table would be sorted and scanned by one core.

So tickers that hold more than their share of the rows are cut into slices of
time, and windows run per ``(symbol, slice)``. Only a slice's first rows then
lack some of their predecessors. Their frames are computed from the slices'
edges alone: the first and last rows of every slice, in order, hold all rows
that such a frame can reach. There are never more slices than a small multiple
of the shuffle partitions, so the edges stay few however long the history is.
All rows are shuffled once, and both parts read that shuffle. The result equals
the single-partition window row for row, including the order in which each
frame's values are added.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Slices for each shuffle partition, so that uneven ones even out.
SLICES_PER_PARTITION = 4
# Width of the time buckets used to number a ticker's rows in parallel: one
# ticker's quotes within one bucket are numbered by one task.
DEFAULT_BUCKET_SECONDS = 60

FrameFunction = Callable[[Window], Column]


def with_positions(
    df: DataFrame,
    key: str = "symbol",
    order: str = "timestamp",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``__pos``, the 0-based place of each row within its ``key``.

    ``order`` must be unique within a key (as after deduplication).
    """
    bucket_micros = bucket_seconds * 1_000_000
    bucketed = df.withColumn("__bucket", F.floor(F.unix_micros(order) / bucket_micros))
    in_bucket = Window.partitionBy(key, "__bucket").orderBy(order)
    numbered = bucketed.withColumn("__rn", F.row_number().over(in_bucket))
    sizes = numbered.groupBy(key, "__bucket").agg(F.max("__rn").alias("__size"))
    earlier = Window.partitionBy(key).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        key, "__bucket", F.coalesce(F.sum("__size").over(earlier), F.lit(0)).alias("__offset")
    )
    return (
        numbered.join(offsets, [key, "__bucket"], "inner")
        .withColumn("__pos", F.col("__offset") + F.col("__rn") - 1)
        .drop("__bucket", "__rn", "__offset")
    )


def busy_spans(rows: DataFrame, key: str, order: str, slices: int) -> list[tuple]:
    """Keys with more than one in ``slices`` of the ``rows``: key, first instant and width of a slice, both in microseconds.

    At most ``slices`` keys can qualify, so no more reach the driver.
    """
    counts = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"), F.min(F.unix_micros(order)).alias("first"), F.max(F.unix_micros(order)).alias("last")
    )
    share = counts.agg(F.sum("rows") / slices).scalar()
    busy = counts.withColumn("share", share).where(F.col("rows") > F.col("share")).collect()
    return [(r[key], r["first"], (r["last"] - r["first"]) // ceil(r["rows"] / r["share"]) + 1) for r in busy]


def trailing_frames(
    df: DataFrame,
    frames: Mapping[str, tuple[int, FrameFunction]],
    sized_by: DataFrame | None = None,
    key: str = "symbol",
    order: str = "timestamp",
    slices: int | None = None,
) -> DataFrame:
    """Add one column per entry of ``frames``: ``name -> (rows, function)``.

    ``function(window)`` builds the aggregate over a window spanning the
    current row and up to ``rows - 1`` preceding rows of the same ``key``,
    ordered by ``order``, which must be unique within a key. A short history
    gives a shorter frame. Rows per key are counted in ``sized_by``, where that
    is cheaper to read than ``df``; it decides how the work is spread, not the
    result. ``slices`` is about how many equal parts the rows are cut into.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    busy = busy_spans(df if sized_by is None else sized_by, key, order, slices or SLICES_PER_PARTITION * partitions)
    lookback = max(rows for rows, _ in frames.values()) - 1

    def over(window: WindowSpec) -> dict[str, Column]:
        return {name: fn(window.rowsBetween(-(rows - 1), 0)) for name, (rows, fn) in frames.items()}

    # The frames cost far more CPU per byte than a shuffle normally carries; an
    # explicit partition count keeps adaptive execution from coalescing a small
    # table into one task.
    whole = Window.partitionBy(key).orderBy(order)
    if not busy:
        return df.repartition(partitions, key).withColumns(over(whole))
    spans = df.sparkSession.createDataFrame(busy, T.StructType([df.schema[key], T.StructField("__first", T.LongType()), T.StructField("__width", T.LongType())]))
    place = F.floor((F.unix_micros(order) - F.col("__first")) / F.col("__width"))
    sliced = df.join(F.broadcast(spans), key, "left").withColumn("__slice", place).select(*df.columns, "__slice")
    by_slice = Window.partitionBy(key, "__slice").orderBy(order)
    edges = {"__place": F.row_number().over(by_slice), "__ahead": F.lead(F.lit(True), max(lookback, 1)).over(by_slice)}
    rows = sliced.repartition(partitions, key, "__slice").withColumns(over(by_slice) | edges)

    # CASE keeps the optimizer from pushing half of a condition below the
    # shuffle, which the two parts could then no longer share.
    is_head = F.when(F.col("__place") <= lookback, F.col("__slice").isNotNull()).otherwise(F.lit(False))
    at_edge = F.when((F.col("__place") <= lookback) | F.col("__ahead").isNull(), F.col("__slice").isNotNull()).otherwise(F.lit(False))
    heads = rows.where(at_edge).select(*df.columns, is_head.alias("__head")).withColumns(over(whole)).where("__head")
    columns = [*df.columns, *frames]
    return rows.where(~is_head).select(*columns).unionByName(heads.select(*columns))
