"""Which silver rows late or repeated appends added or changed.

The earliest ingested copy of a quote survives deduplication. So a surviving
row was absent at an earlier instant exactly if it was ingested after it, and
a row's frame has changed exactly if it holds such a row.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.clean import clean
from quotelake.operators.indicators import with_volatility
from quotelake.operators.rolling import trailing_frames
from quotelake.session import checkpoint_dir

ROWS = 60  # of the longest silver frame
FRAMES = {
    "ma_1hr": (ROWS, lambda w: F.avg("price").over(w)),
    "price_stddev_1hr": (ROWS, lambda w: F.stddev_samp("price").over(w)),
}


def silver_revisions(bronze: DataFrame, earlier: datetime, later: datetime) -> DataFrame:
    """Silver rows as of ``later`` that are ``added`` or ``changed`` since ``earlier``, with old and new values.

    Only tickers that gained a row between the two instants are computed.
    """
    checkpoint_dir(bronze.sparkSession)
    known = clean(bronze.where(F.col("ingestion_timestamp") <= F.lit(later)))
    is_new = F.col("ingestion_timestamp") > F.lit(earlier)
    appended = bronze.where(is_new & (F.col("ingestion_timestamp") <= F.lit(later)))
    rows = known.join(appended.select("symbol").distinct(), "symbol", "left_semi").select("symbol", "timestamp", "price", "ingestion_timestamp")
    rows = rows.checkpoint(eager=True)

    newest = {"newest": (ROWS, lambda w: F.max("ingestion_timestamp").over(w))}
    now = with_volatility(trailing_frames(rows, FRAMES | newest)).where(F.col("newest") > F.lit(earlier))
    before = with_volatility(trailing_frames(rows.where(~is_new), FRAMES))
    before = before.select("symbol", "timestamp", F.col("ma_1hr").alias("old_ma_1hr"), F.col("volatility").alias("old_volatility"))
    return now.join(before, ["symbol", "timestamp"], "left").select(
        "symbol",
        "timestamp",
        F.when(is_new, "added").otherwise("changed").alias("change_kind"),
        "price",
        "old_ma_1hr",
        F.col("ma_1hr").alias("new_ma_1hr"),
        "old_volatility",
        F.col("volatility").alias("new_volatility"),
    )
