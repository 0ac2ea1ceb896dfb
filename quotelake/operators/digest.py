"""Daily alert digests: which tickers newly alert at each midnight, judged by
the quotes stored by then.

A ticker's alert can only change at a midnight before which new quotes of it
were stored. Its state there rests on the newest 60 clean rows stored by then,
so of each day's new rows only the newest 60 are kept, and each of these goes
only to the midnights at which it can still be among the newest. No snapshot
of the whole history is taken for each day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.functions.classify import alert_class, alert_condition
from quotelake.functions.timeutil import MICROS_PER_DAY
from quotelake.operators.snapshot import latest_from_clean, newest_clean
from quotelake.session import checkpoint_dir


def snapshots_by_digest(bronze: DataFrame, long: int = 60) -> DataFrame:
    """The latest quote per ticker as of every midnight that follows new quotes of it, with ``digest`` numbering these midnights."""
    checkpoint_dir(bronze.sparkSession)
    # Rows stored at midnight itself belong to the next digest.
    due = F.floor(F.unix_micros("ingestion_timestamp") / MICROS_PER_DAY) + 1
    by_time = Window.partitionBy("symbol").orderBy("timestamp")
    newer = by_time.rowsBetween(1, long)
    rows = newest_clean(bronze, long, per=[due]).withColumn("due", due)
    numbered = rows.withColumn("first", F.dense_rank().over(Window.partitionBy("symbol").orderBy("due")))
    # Once ``long`` newer rows are stored, a row plays no further part.
    last = F.when(F.count(F.lit(1)).over(newer) == long, F.max("first").over(newer) - 1).otherwise(
        F.max("first").over(Window.partitionBy("symbol"))
    )
    spans = numbered.withColumn("last", last).checkpoint(eager=True)
    midnights = spans.groupBy("symbol", F.col("first").alias("digest")).agg(
        F.timestamp_micros(F.max("due") * MICROS_PER_DAY).alias("digest_at")
    )
    shown = spans.where("first <= last").withColumn("digest", F.explode(F.sequence("first", "last")))
    return latest_from_clean(shown, long, per=["digest"]).join(midnights, ["symbol", "digest"])


def alert_digests(bronze: DataFrame, watchlists: DataFrame) -> DataFrame:
    """One row per midnight, watchlist and listed ticker that alerts there and did not alert for the same reason a day before."""
    change, volatility = F.col("change_percent"), F.col("volatility")
    alert_type = F.when(alert_condition(change, volatility), alert_class(change, volatility))
    before = F.lag("alert_type").over(Window.partitionBy("symbol").orderBy("digest"))
    typed = snapshots_by_digest(bronze).withColumn("alert_type", alert_type).withColumn("previous_type", before)
    news = typed.where(F.col("alert_type").isNotNull() & ~F.col("alert_type").eqNullSafe(F.col("previous_type")))
    listed = watchlists.select("watchlist_id", "symbol").distinct()
    return news.join(listed, "symbol").select(*schemas.ALERT_DIGESTS.fieldNames())
