"""Movement classes and alerts over the whole silver history: how long alerts
lasted, and how prices moved after each kind of signal.

Both need a ticker's rows in order, yet neither puts a ticker into one task:
rows are handled in blocks or time buckets of bounded size, and only one or
two small rows of each are compared across a ticker's whole history.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.classify import alert_class, alert_condition, movement_class
from quotelake.operators.rolling import DEFAULT_BUCKET_SECONDS, with_positions
from quotelake.session import checkpoint_dir


def _alert_type():
    change, volatility = F.col("change_percent"), F.col("volatility")
    return F.when(alert_condition(change, volatility), alert_class(change, volatility))


BLOCK_ROWS = 5_000  # of a ticker, compared by one task


def alert_episodes(silver: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Unbroken runs of a ticker's rows that alert with the same type.

    A row that does not alert, or alerts with another type, ends a run; a gap
    in time does not. Runs are found in each block of ``block_rows`` rows, then
    those that touch a block's edge are joined with their continuation.
    """
    checkpoint_dir(silver.sparkSession)
    narrow = silver.select("symbol", "timestamp", "change_percent", "volatility", _alert_type().alias("alert_type"))
    rows = with_positions(narrow.checkpoint(eager=True))  # numbering reads the rows twice
    rows = rows.withColumn("block", F.floor(F.col("__pos") / block_rows))
    in_block = Window.partitionBy("symbol", "block").orderBy("__pos")
    rows = rows.withColumn("begins", (~F.col("alert_type").eqNullSafe(F.lag("alert_type").over(in_block))).cast("int"))
    runs = rows.withColumn("run", F.sum("begins").over(in_block)).groupBy("symbol", "block", "run").agg(
        F.max("alert_type").alias("alert_type"),
        F.min("__pos").alias("first"),
        F.max("__pos").alias("last"),
        F.min("timestamp").alias("started_at"),
        F.max("timestamp").alias("ended_at"),
        F.count(F.lit(1)).alias("quotes"),
        F.max("change_percent").alias("highest"),
        F.min("change_percent").alias("lowest"),
        F.max("volatility").alias("peak_volatility"),
    )
    runs = runs.checkpoint(eager=True)
    newest = runs.groupBy("symbol").agg(F.max("last").alias("last")).withColumn("newest", F.lit(True))
    runs = runs.where("alert_type IS NOT NULL").join(newest, ["symbol", "last"], "left").withColumn("is_open", F.coalesce("newest", F.lit(False)))

    at_edge = (F.col("first") % block_rows == 0) | (F.col("last") % block_rows == block_rows - 1)
    by_place = Window.partitionBy("symbol").orderBy("first")  # two rows of a block at most
    goes_on = (F.lag("last").over(by_place) == F.col("first") - 1) & (F.lag("alert_type").over(by_place) == F.col("alert_type"))
    edges = runs.where(at_edge).withColumn("begins", F.when(goes_on, 0).otherwise(1))
    joined = edges.withColumn("episode", F.sum("begins").over(by_place)).groupBy("symbol", "episode").agg(
        F.max("alert_type").alias("alert_type"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("quotes").alias("quotes"),
        F.max("highest").alias("highest"),
        F.min("lowest").alias("lowest"),
        F.max("peak_volatility").alias("peak_volatility"),
        F.max("is_open").alias("is_open"),
    )
    high, low = F.col("highest"), F.col("lowest")
    peak = F.when(F.isnan(high) | (high >= -low), high).otherwise(low)
    return runs.where(~at_edge).select(*joined.drop("episode").columns).unionByName(joined.drop("episode")).select(
        "symbol", "alert_type", "started_at", "ended_at", "quotes", peak.alias("peak_change"), "peak_volatility", "is_open"
    )


def with_outcomes(silver: DataFrame, horizon: timedelta, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each row's price, change and volatility with ``outcome``, the ticker's first price ``horizon`` or more later.

    A row looks for its outcome in the time bucket where the horizon ends. If
    no quote follows there, the first quote of the next bucket that has one is
    the outcome; buckets are small rows, at most one for each step of time.
    """
    checkpoint_dir(silver.sparkSession)
    stored = silver.select("symbol", "timestamp", "price", "change_percent", "volatility").checkpoint(eager=True)
    quote = F.struct(F.col("timestamp").alias("at"), F.lit(True).alias("is_quote"))
    # Adding an interval to a timestamp follows the session's clock changes; microseconds do not.
    due_at = F.timestamp_micros(F.unix_micros("timestamp") + F.lit(horizon // timedelta(microseconds=1)))
    due = F.struct(due_at.alias("at"), F.lit(False).alias("is_quote"))
    events = stored.withColumn("event", F.explode(F.array(quote, due))).select("*", "event.*")
    events = events.withColumn("bucket", F.floor(F.unix_micros("at") / (bucket_seconds * 1_000_000))).withColumn("quoted", F.when(F.col("is_quote"), F.col("price")))

    backwards = Window.partitionBy("symbol", "bucket").orderBy(F.desc("at"), F.desc("is_quote")).rowsBetween(Window.unboundedPreceding, 0)
    found = events.withColumn("found", F.last("quoted", ignorenulls=True).over(backwards)).where(~F.col("is_quote"))
    firsts = events.groupBy("symbol", "bucket").agg(F.min_by("quoted", F.when(F.col("is_quote"), F.col("at"))).alias("first"))
    later = Window.partitionBy("symbol").orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    firsts = firsts.select("symbol", "bucket", F.last("first", ignorenulls=True).over(later).alias("next"))
    return found.join(firsts, ["symbol", "bucket"]).select(
        "symbol", "timestamp", "price", "change_percent", "volatility", F.coalesce("found", "next").alias("outcome")
    )


def signal_returns(silver: DataFrame, horizon: timedelta = timedelta(hours=24)) -> DataFrame:
    """For each movement class and alert type, how prices moved over the ``horizon`` after it.

    A signal is resolved if a later price exists and both prices are finite.
    """
    movement = F.struct(F.lit("movement").alias("kind"), movement_class(F.col("change_percent")).alias("signal"))
    alert = F.struct(F.lit("alert").alias("kind"), _alert_type().alias("signal"))
    signals = with_outcomes(silver, horizon).withColumn("__s", F.explode(F.array(movement, alert))).where("__s.signal IS NOT NULL")
    price, outcome = F.col("price"), F.col("outcome")
    # NaN orders above infinity, so one comparison rules out both.
    resolved = (price < float("inf")) & (outcome < float("inf"))
    return signals.groupBy("__s.kind", "__s.signal").agg(
        F.count(F.lit(1)).alias("signals"),
        F.count_if(resolved).alias("resolved"),
        F.avg(F.when(resolved, (outcome / price - 1) * 100)).alias("mean_return_pct"),
        F.avg(F.when(resolved, (outcome > price).cast("double"))).alias("up_share"),
    )
