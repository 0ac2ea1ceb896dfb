"""The silver layer: rolling indicators, volatility and a quality score.

Frames count rows, not time: ``ma_5min``, ``ma_15min`` and ``ma_1hr`` are
means over the current row and up to 4, 14 and 59 preceding rows of the
ticker (the names recall one quote per minute). They cross day boundaries
and have no minimum length. A ticker's first row has a NULL deviation and
so a NULL volatility, never 0. Late rows take their place in timestamp order
and change the frames of up to 59 later rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.functions.classify import quality_score, volatility_percent
from quotelake.operators.clean import clean
from quotelake.operators.rolling import trailing_frames


def rolling_indicators(
    quotes: DataFrame,
    short: int = 5,
    medium: int = 15,
    long: int = 60,
    sized_by: DataFrame | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Add the five rolling columns to deduplicated quotes.

    All five share one window specification, so Spark computes them in one
    pass. ``sized_by`` and ``slices`` are those of ``trailing_frames``.
    """
    frames = {
        "ma_5min": (short, lambda w: F.avg("price").over(w)),
        "ma_15min": (medium, lambda w: F.avg("price").over(w)),
        "ma_1hr": (long, lambda w: F.avg("price").over(w)),
        "volume_avg_1hr": (long, lambda w: F.avg("volume").over(w)),
        "price_stddev_1hr": (long, lambda w: F.stddev_samp("price").over(w)),
    }
    return trailing_frames(quotes, frames, sized_by, slices=slices)


def with_volatility(df: DataFrame) -> DataFrame:
    """Deviation over the 60-row mean, in percent (see ``volatility_percent``)."""
    return df.withColumn("volatility", volatility_percent(F.col("price_stddev_1hr"), F.col("ma_1hr")))


def with_quality_score(df: DataFrame, ceiling: float = 50) -> DataFrame:
    """100, 80 or 50 by price presence, positive volume and calm volatility."""
    return df.withColumn(
        "data_quality_score", quality_score(F.col("price"), F.col("volume"), F.col("volatility"), ceiling)
    )


def enrich(
    deduped: DataFrame,
    short: int = 5,
    medium: int = 15,
    long: int = 60,
    ceiling: float = 50,
    sized_by: DataFrame | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Deduplicated bronze rows to silver rows, in the silver column order."""
    rolled = rolling_indicators(deduped, short, medium, long, sized_by, slices)
    return with_quality_score(with_volatility(rolled), ceiling).select(*schemas.SILVER_COLUMNS)


def build_silver(
    bronze: DataFrame,
    finite_only: bool = False,
    slices: int | None = None,
) -> DataFrame:
    """Validate, deduplicate and enrich the whole bronze history."""
    return enrich(clean(bronze, finite_only), sized_by=bronze, slices=slices)
