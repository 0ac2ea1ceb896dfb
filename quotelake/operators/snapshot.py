"""The latest quote per ticker straight from bronze, without full-history frames.

A ticker's latest silver row depends only on its last ``long`` clean rows:
its 60-row mean and deviation are taken over exactly those. So the snapshot
keeps, per ticker, the newest ``long`` deduplicated rows (a row-number
filter that Spark applies inside each task before the shuffle, so a ticker
with a third of the table sends at most ``long`` rows per task), collects
them in timestamp order (a bounded list of at most ``long`` entries) and
folds them the way Spark's sliding frame does: a running sum from 0.0 for
the mean, and Welford's update for the sample deviation. The values equal
those of the latest silver row exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.functions.classify import volatility_percent
from quotelake.operators.clean import dedupe, validate
from quotelake.operators.indicators import enrich


def _mean(values: Column) -> Column:
    total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
    return total / F.size(values).cast("double")


def _sample_stddev(values: Column) -> Column:
    zero = F.struct(F.lit(0.0).alias("n"), F.lit(0.0).alias("avg"), F.lit(0.0).alias("m2"))

    def step(acc: Column, x: Column) -> Column:
        n = acc["n"] + 1.0
        delta = x - acc["avg"]
        delta_n = delta / n
        return F.struct(n.alias("n"), (acc["avg"] + delta_n).alias("avg"), (acc["m2"] + delta * (delta - delta_n)).alias("m2"))

    moments = F.aggregate(values, zero, step)
    return F.when(moments["n"] > 1.0, F.sqrt(moments["m2"] / (moments["n"] - 1.0)))


def latest_from_clean(deduped: DataFrame, long: int = 60, per: Sequence[str] = ()) -> DataFrame:
    """Snapshot columns of each ticker's latest row, from deduplicated rows.

    With ``per`` columns, one row per ticker and value of these, kept last.
    """
    newest_first = Window.partitionBy("symbol", *per).orderBy(F.col("timestamp").desc())
    recent = deduped.withColumn("__rn", F.row_number().over(newest_first)).where(F.col("__rn") <= long)
    frames = recent.groupBy("symbol", *per).agg(
        F.sort_array(F.collect_list(F.struct("timestamp", "price", "change_percent", "volume"))).alias("__frame")
    )
    last = F.element_at("__frame", -1)
    prices = F.col("__frame.price")
    with_stats = frames.select(
        "symbol",
        last["price"].alias("price"),
        last["change_percent"].alias("change_percent"),
        last["volume"].alias("volume"),
        _mean(prices).alias("ma_1hr"),
        _sample_stddev(prices).alias("__stddev"),
        last["timestamp"].alias("timestamp"),
        *per,
    )
    return with_stats.select(
        "symbol",
        "price",
        "change_percent",
        "volume",
        "ma_1hr",
        volatility_percent(F.col("__stddev"), F.col("ma_1hr")).alias("volatility"),
        "timestamp",
        *per,
    ).select(*schemas.SNAPSHOT_COLUMNS, *per)


def latest_from_bronze(bronze: DataFrame, long: int = 60, finite_only: bool = False) -> DataFrame:
    """Validate, deduplicate, and take each ticker's latest snapshot row."""
    return latest_from_clean(newest_clean(bronze, long, finite_only), long)


def newest_clean(bronze: DataFrame, n: int, finite_only: bool = False, per: Sequence[Column] = ()) -> DataFrame:
    """The clean rows at each ticker's newest ``n`` fetch times; older rows are dropped inside each task, before the shuffle.

    With ``per``, the newest ``n`` for each value of these expressions.
    """
    newest_first = Window.partitionBy("symbol", *per).orderBy(F.col("timestamp").desc())
    valid = validate(bronze, finite_only).withColumn("__time", F.dense_rank().over(newest_first))
    return dedupe(valid.where(F.col("__time") <= n))


def newest_silver_rows(bronze: DataFrame, n: int, long: int = 60) -> DataFrame:
    """The ``n`` newest silver rows across all tickers, by fetch time then ticker.

    The newest keys come from valid rows alone: each task passes on a ticker's
    newest ``n`` fetch times at most. The tickers among them, ``n`` at most,
    then filter the scan, and only their newest ``n + long - 1`` clean rows,
    enough for full frames, are enriched.
    """
    newest_first = Window.partitionBy("symbol").orderBy(F.col("timestamp").desc())
    valid = validate(bronze)
    recent = valid.select("symbol", "timestamp").withColumn("__time", F.dense_rank().over(newest_first)).where(F.col("__time") <= n)
    top = recent.select("symbol", "timestamp").distinct().orderBy(F.col("timestamp").desc(), F.col("symbol").asc()).limit(n).collect()
    if not top:
        return enrich(dedupe(valid), long=long).limit(0)
    kept = newest_clean(bronze.where(F.col("symbol").isin(sorted({r.symbol for r in top}))), n + long - 1)
    # All of a ticker's rows down to its oldest one among the newest are among them too.
    oldest = min(r.timestamp for r in top)
    return enrich(kept, long=long, sized_by=kept).where(F.col("timestamp") >= F.lit(oldest)).select(*schemas.SILVER_COLUMNS)
