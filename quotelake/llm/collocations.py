"""Phrases whose words occur together far more often than apart.

Tasks turn their texts into weighted de Bruijn graphs. An edge is a phrase of
the greatest length and joins two nodes, the phrases without its last and
without its first word, which overlap in all others. Shorter phrases are not
counted again: as often as a node occurs, it is left along an edge or its piece
of text ends there, so its count is the flow out of it plus a correction for
ends. The graphs' counts are then summed over the corpus, and every phrase
arrives at most once from each graph, however common it is.

A node is compacted into a longer phrase where most of its flow runs along one
unbranched path: the longer phrase then says all.

Words end at blanks and tabs, pieces at line breaks and ``.,;:!?``; A to Z are
lower-cased. Null languages count as ``und``. Null, blank and empty texts have
no words. Repeated rows count as often as they occur. A text of any length is
read in full. An empty table gives no phrases.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.text import checkpointed

CHUNK = 2_000_000  # words of a graph, about; a longer text has one of its own
SHARES = 8192  # of the phrases; each graph sends one row for every share, whatever the size of the corpus
TASK_BYTES = 6_000_000  # of text whose phrases one task sums, about, while there are shares enough
END = b"\xff"  # marks the end of a piece; no UTF-8 text holds this byte
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else 255 if chr(b) in ".,;:!?\n\v\f\r" else b for b in range(256))


class Graph:
    """The phrases of some texts in one language."""

    def __init__(self) -> None:
        self.numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
        self.numbers[END]  # has number 0
        self.texts: list[np.ndarray] = []
        self.size = 0

    def add(self, text: str | None) -> None:
        tokens = (text or "").encode("utf-8").translate(WORD_BYTES).replace(END, b" \xff ").split()
        tokens.append(END)
        self.texts.append(np.fromiter(map(self.numbers.__getitem__, tokens), np.int64, len(tokens)))
        self.size += len(tokens)

    def phrases(self, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The word numbers and counts of all phrases, those of ``longest`` words first."""
        row = np.concatenate([*self.texts, np.zeros(longest, np.int64)])
        starts = np.flatnonzero(row)
        # A phrase begins at every word; where its piece ends earlier, zeros fill it up.
        words = np.zeros((len(starts), longest), np.int64)
        going = np.ones(len(starts), bool)
        for n in range(longest):
            going &= row[starts + n] > 0
            words[:, n] = np.where(going, row[starts + n], 0)
        bits = len(self.numbers).bit_length()
        packed = bits * longest < 64  # one number can then stand for a phrase, which sorts faster
        order = np.argsort(reduce(lambda key, n: key << bits | n, words.T)) if packed else np.lexsort(words.T[::-1])
        words, flow = words[order], np.ones(len(order), np.int64)
        for length in range(longest, 0, -1):
            words = words[:, :length]
            new = np.append(True, (words[1:] != words[:-1]).any(axis=1))[: len(words)]
            first = np.flatnonzero(new)
            if not len(first):
                return
            words, flow = words[first], np.add.reduceat(flow, first)
            full = words[:, -1] > 0
            yield words[full], flow[full]


def counted(docs: DataFrame, longest: int) -> DataFrame:
    """``share``, ``lang``, ``phrases`` (a line each) and ``counts`` of every task's graphs; a phrase has the same share everywhere."""

    def packed(lang: str, graph: Graph) -> Iterator[pa.RecordBatch]:
        words = pa.array(graph.numbers, pa.binary())
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, graph.numbers), np.uint64, len(graph.numbers))
        for numbers, counts in graph.phrases(longest):
            mixed = reduce(lambda h, n: (h * np.uint64(0x9E3779B97F4A7C15)) ^ hashes[n], numbers.T, np.uint64(0))
            share = ((mixed ^ mixed >> np.uint64(32)) % np.uint64(SHARES)).astype(np.int64)
            order = np.argsort(share, kind="stable")
            lines = pc.binary_join_element_wise(*(words.take(pa.array(n[order])) for n in numbers.T), b" ")
            found, first = np.unique(share[order], return_index=True)
            ends = pa.array(np.append(first, len(order)), pa.int32())
            text = pc.binary_join(pa.ListArray.from_arrays(ends, lines), b"\n").cast(pa.string())
            yield rows_of(lang, found, text, pa.ListArray.from_arrays(ends, pa.array(counts[order])))
            if numbers.shape[1] == 1:  # the phrase of no words occurs as often as there are words
                yield rows_of(lang, np.zeros(1, np.int64), pa.array([""]), pa.array([[counts.sum()]], pa.list_(pa.int64())))

    def rows_of(lang: str, share: np.ndarray, phrases: pa.Array, counts: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(share), pa.array([lang] * len(share), pa.string()), phrases, counts], names=["share", "lang", "phrases", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graphs: defaultdict[str, Graph] = defaultdict(Graph)
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                graphs[lang].add(text)
                if sum(g.size for g in graphs.values()) >= CHUNK:
                    for known, graph in graphs.items():
                        yield from packed(known, graph)
                    graphs.clear()
        for known, graph in graphs.items():
            yield from packed(known, graph)

    rows = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    return rows.mapInArrow(run, "share long, lang string, phrases string, counts array<long>")


def frequent_phrases(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang``, ``phrase``, its number of ``words`` and ``count`` of all phrases with at least ``least`` occurrences.

    The phrase of no words stands for all words of a language.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    rows = counted(docs, longest).repartition(min(size // TASK_BYTES + 1, SHARES // 4), "share")
    each = rows.select("share", "lang", F.inline(F.arrays_zip(F.split("phrases", "\n").alias("phrase"), F.col("counts").alias("count"))))
    sums = each.groupBy("share", "lang", "phrase").agg(F.sum("count").alias("count")).where((F.col("count") >= least) | (F.col("phrase") == ""))
    words = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return sums.select("lang", "phrase", words.alias("words"), "count")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, absorbed: int = 50, limit: int = 2000) -> DataFrame:
    """The ``limit`` best phrases of 2 to ``longest`` words for each language, with ``rank``, counts and ``score``.

    A phrase that occurs ``a`` times, ``least`` at least, is scored at each cut
    into two parts: a million times ``a`` squared over the product of how often
    the parts occur (``l`` and ``r``). Its lowest score counts, and of equal
    ones that of the shortest first part. ``n`` is the number of words of the
    language. A phrase is absorbed if a longer one that holds it occurs in at
    least ``absorbed`` percent of its places. Equal scores rank by ``a``, then
    by the phrase.
    """
    return ranked_phrases(checkpointed(frequent_phrases(docs, longest, least)), absorbed, limit)


def ranked_phrases(known: DataFrame, absorbed: int, limit: int) -> DataFrame:
    """``collocations`` from their ``frequent_phrases``."""
    phrases = known.where("words > 1").withColumnRenamed("count", "a")
    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cut = cut.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substring_index(phrase, ' ', k - words)"))
    lefts = known.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l"))
    rights = known.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r"))
    exact = "CAST(1000000 * CAST(a AS DECIMAL(15, 0)) * a DIV (CAST(l AS DECIMAL(15, 0)) * r) AS LONG)"
    scored = cut.join(lefts, ["lang", "first"]).join(rights, ["lang", "rest"]).withColumn("score", F.expr(exact))
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")).select("lang", "phrase", "cut.*")

    parts = F.expr("flatten(transform(sequence(2, words - 1), n -> transform(sequence(1, words - n + 1), at -> array_join(slice(split(phrase, ' '), at, n), ' '))))")
    longer = phrases.where("words > 2").select("lang", F.explode(parts).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("along"))
    kept = lowest.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("along") < absorbed * F.col("a"), F.lit(True)))

    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= limit)
    totals = known.where("words = 0").groupBy("lang").agg(F.sum("count").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
