"""The documents that match each of many queries best, by weighted terms.

A first pass over the texts keeps, for every document, its length and the terms
it shares with the queries. Tasks then search that index in blocks. In a block,
each term has a bitmap of the documents holding it. Intersecting a query's
bitmaps term by term groups the documents by the mask of terms they hold, and
every mask has a highest possible score. Masks are followed from the highest
down, so most are never told apart: a search ends once no open mask can reach
the scores found. The first results of all blocks are then ranked together.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII,
with A to Z lower-cased. Texts that are null or hold no term match nothing and
count for no statistic. Repeated documents are results of their own. Query rows
with equal ids are one query with the terms of all its distinct texts. Equal
scores rank by ascending document id, null last. Without queries or documents
there are no results.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from math import ceil, floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.text import checkpointed

QUERY_BYTES = 8_000_000  # of query text searched for in one pass over the documents, about
STRATUM = 512  # documents of like length, whose terms weigh alike
FEW = 4  # documents of a mask that are scored without telling their masks further apart
UNIT = 10**9
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    return text.encode("utf-8").translate(TERM_BYTES).split() if text else []


def matched_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, the number ``n`` of all terms, and the ``terms`` with a number in ``numbers`` with their ``counts``."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            lengths, found, counts = [], [], []
            for text in batch.column(1).to_pylist():
                all_terms = terms(text)
                held = [(known[t], c) for t, c in Counter(all_terms).items() if t in known]
                lengths.append(len(all_terms))
                found.append([t for t, _ in held])
                counts.append([c for _, c in held])
            columns = [pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n", "terms", "counts"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n long, terms array<int>, counts array<int>")


class Block:
    """Some documents of the index, in ascending order of length, and what each term adds to their scores."""

    def __init__(self, batch: pa.RecordBatch, n_docs: int, n_terms: int):
        lengths = batch.column("n").to_numpy()
        order = np.argsort(lengths, kind="stable")
        self.ids = [batch.column("doc_id")[int(i)].as_py() for i in order]
        batch = batch.take(pa.array(order))
        # Exact whatever the corpus size: the product can pass 64 bits.
        norm = np.array([25 + 75 * n * n_docs // n_terms for n in lengths[order].tolist()], np.int64)
        held = batch.column("terms")
        self.ends = np.append(0, np.cumsum(pa.compute.list_value_length(held).to_numpy(zero_copy_only=False))).astype(int)
        self.terms = held.flatten().to_numpy()
        counts = batch.column("counts").flatten().to_numpy().astype(np.int64)
        place = np.repeat(np.arange(len(order)), np.diff(self.ends))
        self.impacts = UNIT * counts // (1000 * counts + 8 * norm[place])
        by_term = np.argsort(self.terms, kind="stable")
        found, first = np.unique(self.terms[by_term], return_index=True)
        self.strata = ceil(len(order) / STRATUM)
        self.bitmaps, self.highest = {}, {}
        for term, at in zip(found.tolist(), np.split(by_term, first[1:]), strict=True):
            held_by = np.zeros(len(order), np.uint8)
            held_by[place[at]] = 1
            self.bitmaps[term] = int.from_bytes(np.packbits(held_by, bitorder="little").tobytes(), "little")
            top = np.zeros(self.strata, np.int64)
            np.maximum.at(top, place[at] // STRATUM, self.impacts[at])
            self.highest[term] = top

    def search(self, weights: dict[int, int], dense: np.ndarray, best: list[tuple], k: int) -> None:
        """Add to the heap ``best`` what this block holds of the ``k`` best documents; ``dense`` gives every term's weight."""
        held = [t for t, w in weights.items() if w > 0 and t in self.bitmaps]
        if not held:
            return
        bounds = np.stack([weights[t] * self.highest[t] for t in held])
        held = [held[i] for i in np.argsort(-bounds.max(axis=1), kind="stable")]
        highest = [(weights[t] * self.highest[t]).tolist() for t in held]
        whole = (1 << STRATUM) - 1
        size = len(self.ids)
        # Open masks: the highest score possible, documents, how many terms are decided, and the stratum.
        masks = [(-sum(h[s] for h in highest), whole << s * STRATUM & (1 << size) - 1, 0, s) for s in range(self.strata)]
        heapq.heapify(masks)
        while masks:
            bound, group, decided, stratum = heapq.heappop(masks)
            if bound == 0 or len(best) == k and -bound < best[0][0]:
                return
            if decided < len(held) and group.bit_count() > FEW:
                with_term = group & self.bitmaps[held[decided]]
                without = group ^ with_term
                if with_term:
                    heapq.heappush(masks, (bound, with_term, decided + 1, stratum))
                if without:
                    heapq.heappush(masks, (bound + highest[decided][stratum], without, decided + 1, stratum))
                continue
            while group:
                doc = group.bit_length() - 1
                group ^= 1 << doc
                part = slice(self.ends[doc], self.ends[doc + 1])
                score, doc_id = int(dense[self.terms[part]] @ self.impacts[part]), self.ids[doc]
                entry = score, doc_id is not None, -(doc_id or 0)
                if score > 0 and (len(best) < k or entry > best[0]):
                    (heapq.heappush if len(best) < k else heapq.heapreplace)(best, entry)


def best_documents(index: DataFrame, queries: list[tuple[int, dict[int, int]]], n_docs: int, n_terms: int, k: int) -> DataFrame:
    """``query``, ``doc_id`` and ``score`` of each partition's ``k`` best documents for every query (number, weight of each term)."""
    shared = index.sparkSession.sparkContext.broadcast(queries)
    size = 1 + max((t for _, weights in queries for t in weights), default=0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in shared.value]
        for batch in batches:
            if batch.num_rows:
                block = Block(batch, n_docs, n_terms)
                for (_, weights), found in zip(shared.value, best, strict=True):
                    dense = np.zeros(size, np.int64)
                    dense[list(weights)] = list(weights.values())
                    block.search(weights, dense, found, k)
        rows = [(query, -negative if known else None, score) for (query, _), found in zip(shared.value, best, strict=True) for score, known, negative in found]
        columns = [pa.array(c, pa.int64()) for c in (zip(*rows, strict=True) if rows else ((), (), ()))]
        yield pa.RecordBatch.from_arrays(columns, names=["query", "doc_id", "score"])

    return index.mapInArrow(run, "query long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = 10, query_id: str = "item_id") -> DataFrame:
    """``query_id``, ``rank``, ``doc_id`` and ``score`` of the ``k`` best documents with a score above 0 for every query.

    ``docs`` has integer ``doc_id`` and ``text``, ``queries`` has ``query_id``
    and ``text``. Queries are searched for in passes of ``QUERY_BYTES`` of
    text, so that their terms stay few enough to travel with the tasks.
    """
    wanted = queries.select(F.col(query_id).alias("id"), "text").distinct()
    size = wanted.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = size // QUERY_BYTES + 1
    found = [searched(docs, wanted.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == n), k) for n in range(passes)]
    order = Window.partitionBy("id").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    ranked = found[0]
    for more in found[1:]:
        ranked = ranked.unionByName(more)
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(F.col("id").alias(query_id), "rank", "doc_id", "score")


def searched(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``id``, ``doc_id`` and ``score`` of the candidates for one pass's queries."""
    counted: dict = {}
    for row in queries.collect():
        counted.setdefault(row.id, Counter()).update(terms(row.text))
    numbers = {term: n for n, term in enumerate(sorted(set(chain.from_iterable(counted.values()))))}
    index = checkpointed(matched_terms(docs, numbers))
    n_docs, n_terms = index.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    held_by = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas().itertuples(index=False, name=None))
    weight = {term: floor(1000 * log((2 * n_docs + 2) / (2 * held_by.get(n, 0) + 1))) for term, n in numbers.items()}
    weighted = [(place, {numbers[t]: times * weight[t] for t, times in found.items()}) for place, found in enumerate(counted.values())]
    ids = queries.sparkSession.createDataFrame(list(enumerate(counted)), f"query long, id {queries.schema['id'].dataType.simpleString()}")
    return best_documents(index, weighted, n_docs, n_terms, k).join(F.broadcast(ids), "query").select("id", "doc_id", "score")
