"""Turning counted rows back into rows, without one task per hot group.

A multiset is often easiest to compute as distinct rows with a count (a
partial aggregation collapses copies before any shuffle). Expanding a count
of, say, a third of the table in one task would put that third through one
core, so counts are first split into chunks of at most ``chunk_rows``,
spread over the cluster by a shuffle on (row, chunk), and only then
expanded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK_ROWS = 100_000


def expand_counts(counted: DataFrame, count_col: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Each row repeated ``count_col`` times (rows with count <= 0 vanish)."""
    columns = [c for c in counted.columns if c != count_col]
    n = F.col(count_col)
    chunks = counted.where(n > 0).select(
        *columns,
        n.alias("__n"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk_rows).cast("long"))).alias("__chunk"),
    )
    sized = chunks.select(
        *columns,
        F.least(F.lit(chunk_rows).cast("long"), F.col("__n") - F.col("__chunk") * chunk_rows).alias("__rows"),
        F.col("__chunk"),
    )
    # Chunks of one hot row land in different tasks, so no task expands
    # more than chunk_rows copies of any one row.
    spread = sized.repartition("__chunk", *columns)
    return spread.select(
        *columns, F.explode(F.sequence(F.lit(1).cast("long"), F.col("__rows"))).alias("__copy")
    ).drop("__copy")
