"""Approximate nearest neighbours by cross-polytope hashing.

A table turns each vector, scaled to length one, by a pseudo-random rotation
(three rounds of random signs and a fast Hadamard transform) and files it
under the nearest of the signed coordinate axes. A query looks into the
buckets of its ``probes`` nearest axes in each of ``tables`` tables. The
vectors found there are ranked by their exact Euclidean distance in double
precision. A query that finds fewer than ``k`` vectors is compared with all.

Vectors that are null, empty, zero or hold null or non-finite components take
no part; vectors of different length are never compared. Rows that share an
id are never each other's results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.blocks import few_copies, first_k, matrix, ranked, search_blocks, usable
from quotelake.llm.text import checkpointed

TABLES, PROBES = 12, 8  # find 98 % of the ten nearest among 10,000 to 50,000 random 64-dimensional vectors
SEED = 7
CLOSE = 1e-9  # squared distances from a matrix product are at least so exact, relative to the lengths


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The orthonormal Hadamard transform of each row; the row length must be a power of two."""
    n, width, half = *rows.shape, 1
    while half < width:
        pairs = rows.reshape(n, -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        half *= 2
    return rows / np.sqrt(width)


def nearest_axes(rows: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The numbers of each row's nearest signed axes in a table, nearest first."""
    width = 1 << max(0, rows.shape[1] - 1).bit_length()
    turned = np.pad(rows, ((0, 0), (0, width - rows.shape[1])))
    signs = np.random.default_rng([SEED, table])
    for _ in range(3):
        turned = hadamard(turned * signs.choice([-1.0, 1.0], width))
    return np.argsort(-np.concatenate([turned, -turned], axis=1), axis=1, kind="stable")[:, :probes]


def filed(vectors: DataFrame, tables: int, probes: int) -> DataFrame:
    """Each vector under the ``bucket`` of its nearest axes, once for each table and probe."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column("dims").to_numpy()
            buckets: list = [None] * len(dims)
            for size in np.unique(dims):
                at = np.flatnonzero(dims == size)
                _, rows = matrix(pa.Table.from_batches([batch.take(pa.array(at))]))
                rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that no square under- or overflows
                rows /= np.sqrt((rows**2).sum(axis=1, keepdims=True))
                axes = np.hstack([nearest_axes(rows, t, probes) + t * 4 * rows.shape[1] for t in range(tables)])
                for i, found in zip(at, axes, strict=True):
                    buckets[i] = found
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(buckets, pa.list_(pa.int32()))], names=[*batch.schema.names, "buckets"])

    schema = ", ".join([*(f"{name} {kind}" for name, kind in vectors.dtypes), "buckets array<int>"])
    return vectors.mapInArrow(run, schema).withColumn("bucket", F.explode("buckets")).drop("buckets")


def nearest(rows: np.ndarray, ids: np.ndarray, asked: np.ndarray, query_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query positions, ids and Euclidean distances of each query's ``k`` nearest rows."""
    sizes = (asked**2).sum(axis=1)[:, None] + (rows**2).sum(axis=1)
    rough = sizes - 2 * (asked @ rows.T)
    rough[query_ids[:, None] == ids] = np.inf
    slack = CLOSE * sizes
    limit = np.partition(rough + slack, k - 1, axis=1)[:, k - 1] if len(ids) > k else np.full(len(asked), np.inf)
    query, row = np.nonzero((rough - slack <= limit[:, None]) & (rough < np.inf))
    away = asked[query] - rows[row]
    distance = np.sqrt((away * away).sum(axis=1))
    kept = first_k(query, distance, ids[row], k)
    return query[kept], ids[row[kept]], distance[kept]


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (the distance) of the ``k`` nearest vectors found for each query.

    ``is_query`` is a condition on ``vec_id``; every other vector is a
    candidate.
    """
    vectors = usable(vectors).where(F.exists("embedding", lambda x: x != 0))
    candidates, queries = few_copies(vectors, k + 1), vectors.where(is_query)

    def search(found: pa.Table, asking: pa.Table) -> pa.Table:
        columns = [], [], []
        if len(found) and len(asking):
            (ids, rows), (query_ids, asked) = matrix(found), matrix(asking)
            query, vec, distance = nearest(rows, ids, asked, query_ids, k)
            columns = query_ids[query], vec, distance
        kinds = pa.int64(), pa.int64(), pa.float64()
        return pa.table([pa.array(x, t) for x, t in zip(columns, kinds, strict=True)], names=["query_id", "vec_id", "score"])

    schema = "query_id long, vec_id long, score double"
    hits = search_blocks(filed(candidates, tables, 1), filed(queries, tables, probes), ["dims", "bucket"], search, schema)
    result = checkpointed(ranked(hits, k, descending=False))
    full = result.groupBy("query_id").count().where(F.col("count") >= k)
    short = checkpointed(queries.join(full, queries["vec_id"] == full["query_id"], "left_anti"))
    if short.isEmpty():
        return result
    rest = ranked(search_blocks(candidates, short, ["dims"], search, schema), k, descending=False)
    return result.join(short, result["query_id"] == short["vec_id"], "left_anti").unionByName(rest)
