"""Search a set of query vectors against all vectors, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CANDIDATES, QUERIES = 8192, 2048  # rows of a block at most, on average


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``embedding`` and its length ``dims``, without vectors that are null, empty or hold a null or non-finite component."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select("vec_id", "embedding", F.size("embedding").alias("dims")).where("vec_id IS NOT NULL AND dims > 0").where(~bad)


def few_copies(vectors: DataFrame, keep: int) -> DataFrame:
    """``vectors`` with only the ``keep`` smallest ids of each set of equal ones.

    Ties go to smaller ids, so the other copies can never be among a query's
    first ``keep`` - 1 results. Of repeated rows one is kept. Each task drops
    what it can before the copies meet, so a common vector crowds none.
    """
    order = Window.partitionBy("embedding").orderBy("vec_id")
    numbered = vectors.distinct().withColumn("copy", F.row_number().over(order))
    return numbered.where(F.col("copy") <= keep).drop("copy")


def search_blocks(candidates: DataFrame, queries: DataFrame, keys: list[str], search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """What ``search`` finds between candidates and queries with equal ``keys``.

    A key that many rows share is cut into slices of candidates and blocks of
    queries; each slice meets each block in a group of its own. Queries can
    have a column ``least``, which is passed on.
    """
    sizes = (
        candidates.select(*keys, F.lit(1).alias("c"), F.lit(0).alias("q"))
        .unionByName(queries.select(*keys, F.lit(0).alias("c"), F.lit(1).alias("q")))
        .groupBy(*keys)
        .agg(F.ceil(F.sum("c") / CANDIDATES).cast("int").alias("slices"), F.ceil(F.sum("q") / QUERIES).cast("int").alias("blocks"))
        .where("slices > 0 AND blocks > 0")
    )

    def numbered(count: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.col(count)).cast("int")

    def each(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    left = candidates.join(sizes, keys).withColumn("slice", numbered("slices")).withColumn("block", each("blocks"))
    right = queries.join(sizes, keys).withColumn("block", numbered("blocks")).withColumn("slice", each("slices"))
    group, columns = [*keys, "slice", "block"], ["vec_id", "embedding", "least"]
    left, right = (side.select(*(F.col(c).alias(c) for c in (*group, *columns) if c in side.columns)).groupBy(*group) for side in (left, right))
    return left.cogroup(right).applyInArrow(search, schema)


def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a block, in double precision."""
    ids, vectors = table.column("vec_id").to_numpy(), table.column("embedding").combine_chunks()
    return ids, vectors.flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)


def first_k(query: np.ndarray, score: np.ndarray, vec: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's ``k`` entries with the lowest score, ties to the smaller id."""
    order = np.lexsort((vec, score, query))
    place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
    return order[place < k]


def ranked(found: DataFrame, k: int, descending: bool) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's first ``k`` distinct results."""
    score = F.col("score").desc() if descending else F.col("score").asc()
    order = Window.partitionBy("query_id").orderBy(score, "vec_id")
    best = F.max if descending else F.min
    distinct = found.groupBy("query_id", "vec_id").agg(best("score").alias("score"))
    return distinct.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
