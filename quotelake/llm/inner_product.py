"""Exact top-k inner products over norm-sorted, rotated vectors.

Vectors are scaled to integers, so scores are exact. A block of vectors is
rotated onto its singular directions, which gathers most of the length in the
leading coordinates, and processed by descending length. For a query with
k results in hand, the lengths bound every later score by Cauchy-Schwarz; once
the next length cannot reach the k-th score the query is finished. Before
that, partial sums over the leading coordinates plus the product of the
residual lengths rule out single vectors. Only what remains is multiplied in
full.

The search goes through bands of length, the longest first. What a query has
found in one band is its threshold in the next; once no vector of a band can
reach it, that query is done, and a band without open queries ends the search.

Vectors that are null, empty or hold null or non-finite components take no
part; vectors of different length are never compared. Rows that share an id
are never each other's results. Repeated rows count once. An empty table gives
no results.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.blocks import few_copies, first_k, matrix, ranked, search_blocks, usable
from quotelake.llm.text import checkpointed

BANDS = 0.95, 0.7  # shares of the vectors that are shorter than each band
STEP = 1024  # vectors compared at once
SLACK = 1e-9  # of the product of lengths, for rounding in the bounds


def largest_products(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int, known: np.ndarray | float = -np.inf) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query positions, ids and scores of each query's ``k`` largest inner products; all inputs hold whole numbers.

    Scores below ``known``, the k-th that each query has found elsewhere, may be left out.
    """
    lengths = np.sqrt((vectors**2).sum(axis=1))
    order = np.lexsort((ids, -lengths))
    vectors, ids, lengths = vectors[order], ids[order], lengths[order]
    _, directions = np.linalg.eigh(vectors.T @ vectors)
    lead = max(1, vectors.shape[1] // 2)
    turned, asked = vectors @ directions[:, ::-1], queries @ directions[:, ::-1]
    rest = np.sqrt((turned[:, lead:] ** 2).sum(axis=1)), np.sqrt((asked[:, lead:] ** 2).sum(axis=1))
    sizes = np.sqrt((queries**2).sum(axis=1))
    known = np.broadcast_to(known, len(queries))
    least = known  # each query's k-th score so far
    query, vec, score = np.array([], np.int64), np.array([], ids.dtype), np.array([])
    for at in range(0, len(ids), STEP):
        open_ = np.flatnonzero(sizes * lengths[at] * (1 + SLACK) >= least)
        if not len(open_):
            break
        part = slice(at, at + STEP)
        bound = asked[open_, :lead] @ turned[part, :lead].T + np.outer(rest[1][open_], rest[0][part])
        bound += SLACK * np.outer(sizes[open_], lengths[part])
        possible = bound >= least[open_, None]
        rows, columns = possible.any(axis=1), np.flatnonzero(possible.any(axis=0))
        open_ = open_[rows]
        full = queries[open_] @ vectors[at + columns].T
        full[(query_ids[open_, None] == ids[at + columns]) | ~possible[rows][:, columns]] = -np.inf
        if full.shape[1] > k:
            floor = -np.partition(-full, k - 1, axis=1)[:, k - 1]
        else:
            floor = np.full(len(open_), -np.inf)
        i, j = np.nonzero((full >= np.maximum(floor, least[open_])[:, None]) & (full > -np.inf))
        query, vec, score = np.append(query, open_[i]), np.append(vec, ids[at + columns[j]]), np.append(score, full[i, j])
        kept = first_k(query, -score, vec, k)
        query, vec, score = query[kept], vec[kept], score[kept]
        held = np.bincount(query, minlength=len(queries)) == k
        lowest = np.full(len(queries), np.inf)
        np.minimum.at(lowest, query, score)
        least = np.maximum(np.where(held, lowest, -np.inf), known)
    return query, vec, score


def top_products(vectors: DataFrame, is_query: Column, k: int, scale: float) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` largest integer inner products of each query.

    Components count as floor(``scale`` * x). ``is_query`` is a condition on
    ``vec_id``; every other vector is a candidate.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    length = F.sqrt(F.aggregate(whole, F.lit(0.0), lambda total, x: total + x * x))
    vectors = usable(vectors).withColumn("length", length)
    candidates, queries = checkpointed(few_copies(vectors, k + 1)), checkpointed(vectors.where(is_query))
    cuts = candidates.agg(F.percentile_approx("length", list(BANDS)), F.max("length")).first()

    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        found = [], [], []
        if len(candidates) and len(queries):
            (ids, rows), (query_ids, asked) = matrix(candidates), matrix(queries)
            known = queries.column("least").to_numpy()
            query, vec, score = largest_products(np.floor(rows * scale), ids, np.floor(asked * scale), query_ids, k, known)
            found = query_ids[query], vec, score.astype(np.int64)
        return pa.table([pa.array(x, pa.int64()) for x in found], names=["query_id", "vec_id", "score"])

    schema = "query_id long, vec_id long, score long"
    found, upper = vectors.sparkSession.createDataFrame([], schema), cuts[1]
    for lower in (*(cuts[0] or ()), -1.0):  # no length is below 0
        full = found.groupBy(F.col("query_id").alias("vec_id")).agg(F.count(F.lit(1)).alias("n"), F.min("score").cast("double").alias("least")).where(F.col("n") >= k)
        asking = queries.join(full.drop("n"), "vec_id", "left").fillna(float("-inf"), "least")
        asking = asking.where(F.col("length") * F.lit(upper) * (1 + SLACK) >= F.col("least"))
        if asking.isEmpty():
            break
        band = candidates.where((F.col("length") > lower) & (F.col("length") <= F.lit(upper)))
        hits = search_blocks(band, asking, ["dims"], search, schema)
        found = checkpointed(ranked(found.unionByName(hits), k, descending=True)).select("query_id", "vec_id", "score")
        upper = lower
    return ranked(found, k, descending=True)
