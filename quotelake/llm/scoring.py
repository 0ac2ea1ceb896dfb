"""Language-model scores of documents, beside a word-frequency baseline.

``language_model`` trains the attention model on all training documents: their
ids and pairs of classes are counted, then the attention is fitted in steps,
each by the summed gradients of a share of the documents, so that together the
steps take every document ``PASSES`` times. ``word_counts`` counts every word of all of them.
``score`` then gives each document its log10 probability under the model and,
as a baseline, under smoothed word frequencies. Subword ids are found once and
stored compressed for all of these passes.

Words that make up more than ``COMMON`` of the corpus are at most 1 / COMMON
many, so their counts travel with the tasks. The other words of a document,
about a quarter, are joined with the counts, where no word is frequent enough
to crowd a task.

Texts are lower-cased from A to Z. Null and empty texts consist of their end
alone. Rows with equal ``doc_id`` and text are scored as one and returned as
often as they occur. Without training documents the baseline has one unseen
token, of probability 1.
"""

from __future__ import annotations

import base64
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import lru_cache, partial
from itertools import chain
from math import ceil, fsum, isqrt, log10

import numpy as np
import pyarrow as pa
import tiktoken
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.llm import attention
from quotelake.llm.bpe import vocabulary
from quotelake.llm.text import checkpointed, words

COMMON = 2e-6
PASSES = 1  # training steps that each document takes part in, whatever the size of the corpus
TASK_IDS = 10_000_000  # for each training task, about
END = b""  # no word is empty
# How the vocabulary's publisher splits text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BLANKS = 50_000
LONG_BLANK = re.compile(rf"\s{{{BLANKS}}}")


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``count`` over all rows; the end of a text counts as the empty word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(words(text))
            counts[END] += batch.num_rows
            if len(counts) > 500_000:
                yield packed(counts)
                counts.clear()
        yield packed(counts)

    def packed(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "count"])

    return docs.select("text").mapInArrow(run, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count")).where("count > 0")


@lru_cache(maxsize=1)
def subword_library(ranks: bytes) -> tiktoken.Encoding:
    """Built once in each worker from the content of a rank file."""
    known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    return tiktoken.Encoding("subwords", pat_str=SPLIT, mergeable_ranks=known, special_tokens={})


def subwords(texts: list[str | None], ranks: bytes, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the texts, ``lower``-cased if asked, one after another, and how many each has.

    The library's pattern engine fails on very long runs of white space; texts
    with one go through the package's own encoder, which gives equal ids.
    """
    library, found = subword_library(ranks), []
    for text in texts:
        text = text or ""
        if lower:
            text = text.encode("utf-8").lower().decode("utf-8")
        if len(text) > BLANKS and LONG_BLANK.search(text):
            found.append(vocabulary(ranks).encode([text])[0].as_py())
        else:
            found.append(library.encode_ordinary(text))
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    return np.fromiter(chain.from_iterable(found), np.int32, int(lengths.sum())), lengths


def encoded(docs: DataFrame, training: Column, ranks: bytes) -> DataFrame:
    """``doc_id``, ``text_hash``, ``learned`` (whether ``training`` holds) and the ``n_ids`` compressed ``ids`` of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", 1)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = part.column(2).to_pylist()
                ids, lengths = subwords(texts, ranks)
                packed = [codec.compress(x.tobytes(), asbytes=True) for x in np.split(ids, lengths.cumsum()[:-1])]
                columns = [part.column(0), pa.array([hash_of(t) for t in texts], pa.int64()), part.column(1), pa.array(lengths), pa.array(packed, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_hash", "learned", "n_ids", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.coalesce(training, F.lit(False)).alias("learned"), "text")
    return rows.mapInArrow(run, f"doc_id {kind}, text_hash long, learned boolean, n_ids long, ids binary")


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """A few rows of ``encoded`` at a time, with their ids one after another and how many each has."""
    codec = pa.Codec("zstd")
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            lengths = part.column("n_ids").to_numpy()
            raw = [codec.decompress(x, 4 * n, asbytes=True) for x, n in zip(part.column("ids").to_pylist(), lengths.tolist(), strict=True) if n]
            yield part, np.frombuffer(b"".join(raw), np.int32), lengths


def totals(rows: DataFrame, count: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum over all rows of the ``size`` whole numbers that ``count`` finds, mostly zeros."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for _, ids, lengths in unpacked(batches):
            total += count(ids, lengths)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["at", "count"])

    found = rows.mapInArrow(run, "at long, count long").groupBy("at").agg(F.sum("count").alias("count")).toArrow()
    total = np.zeros(size, np.int64)
    total[found.column("at").to_numpy()] = found.column("count").to_numpy()
    return total


def summed_gradients(rows: DataFrame, tasks: int, model: attention.LanguageModel) -> np.ndarray:
    """``attention.gradients`` over all rows. Tasks add up most vectors, so that few reach the driver."""
    shared = rows.sparkSession.sparkContext.broadcast(model)
    size = sum(table.size for table in model.tables.values()) + 1

    def packed(total: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([total.astype(np.float32).tobytes()], pa.binary())], names=["slopes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for _, ids, lengths in unpacked(batches):
            total += attention.gradients(shared.value, ids, lengths)
        if total[-1]:
            yield packed(total)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for slopes in batch.column(0).to_pylist():
                total += np.frombuffer(slopes, np.float32)
        if total[-1]:
            yield packed(total)

    parts = rows.mapInArrow(run, "slopes binary").repartition(isqrt(tasks)).mapInArrow(add, "slopes binary").collect()
    shared.destroy()
    return sum((np.frombuffer(r.slopes, np.float32).astype(float) for r in parts), np.zeros(size))


def language_model(rows: DataFrame, size: int) -> attention.LanguageModel:
    """Train on all ``rows`` of ``encoded``, whose ids are below ``size``."""
    n_ids = rows.agg(F.coalesce(F.sum("n_ids"), F.lit(0))).first()[0]
    tasks = ceil((n_ids + 1) / TASK_IDS)
    rows = rows.coalesce(max(tasks, 8))
    model = attention.with_classes(totals(rows, lambda ids, lengths: np.bincount(ids, minlength=size), size))
    model = attention.with_tables(model, totals(rows, partial(attention.class_pairs, model), attention.CLASSES**2))

    steps = attention.STEPS

    def summed(now: attention.LanguageModel, step: int) -> np.ndarray:
        chosen = F.pmod(F.xxhash64("doc_id", "text_hash") - step, F.lit(steps)) < PASSES
        return summed_gradients(rows.where(chosen), tasks, now)

    nothing = np.zeros(0)  # the gradients need neither of the two large tables
    return replace(model, tables=attention.fit(replace(model, within=nothing, member=nothing), summed, steps).tables)


def model_scores(rows: DataFrame, model: attention.LanguageModel) -> DataFrame:
    """``doc_id``, ``text_hash`` and the log10 probability under the model for every row of ``encoded``."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ids, lengths in unpacked(batches):
            scores = pa.array(shared.value.scores(ids, lengths), pa.float64())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text_hash"), scores], names=["doc_id", "text_hash", "score"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "text_hash", "n_ids", "ids").mapInArrow(run, f"doc_id {kind}, text_hash long, score double")


def score(docs: DataFrame, counts: DataFrame, by_model: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for every row.

    ``by_model`` holds the ``model_scores`` of the same rows.
    """
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    common = dict(counts.where(F.col("count") > F.lit(COMMON * total)).toPandas().itertuples(index=False, name=None))
    common = {bytes(word): count for word, count in common.items()}
    shared = docs.sparkSession.sparkContext.broadcast(common)
    below = float(np.log10(total + distinct + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chance = {word: log10(count + 1) - below for word, count in shared.value.items()}
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = part.column(1).to_pylist()
                rows: list[list] = [[], [], []]
                rare: list[list[bytes]] = []
                for text in texts:
                    tokens = [*words(text), END]
                    found = [c for c in map(chance.get, tokens) if c is not None]
                    rare.append([t for t in tokens if t not in chance])
                    for column, value in zip(rows, (len(tokens), len(found), fsum(found)), strict=True):
                        column.append(value)
                kinds = pa.int64(), pa.int64(), pa.float64()
                columns = [pa.array(c, k) for c, k in zip(rows, kinds, strict=True)]
                key = pa.array([hash_of(t) for t in texts], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), key, *columns, pa.array(rare, pa.list_(pa.binary()))], names=names)

    names = ["doc_id", "text_hash", "n_tokens", "n_common", "common_score", "rare"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, text_hash long, n_tokens long, n_common long, common_score double, rare array<binary>")
    # The row's own entry has a word that no text holds, so that it meets no count and no other row.
    own = F.concat(F.lit(" "), F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(" "), F.col("text_hash").cast("string")).cast("binary")
    entries = scored.withColumn("word", F.explode(F.concat(F.array(own), "rare"))).withColumn("own", F.col("word") == own)
    entries = entries.select("doc_id", "text_hash", "word", *(F.when(F.col("own"), F.col(c)).alias(c) for c in names[2:5]))
    joined = entries.join(counts, "word", "left")
    unseen = F.when(F.col("n_tokens").isNull(), F.log10(F.coalesce("count", F.lit(0)) + 1) - below)
    found = joined.select("doc_id", "text_hash", *names[2:5], "count", unseen.alias("unseen"))
    rows = found.unionByName(by_model, allowMissingColumns=True).groupBy("doc_id", "text_hash").agg(
        F.count("n_tokens").alias("copies"),
        F.max("n_tokens").alias("n_tokens"),
        F.max("n_common").alias("n_common"),
        F.max("common_score").alias("common_score"),
        F.max("score").alias("score"),
        F.count("count").alias("n_rare"),
        F.coalesce(F.sum("unseen"), F.lit(0.0)).alias("rare_score"),
    )
    rows = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return rows.select(
        "doc_id",
        "n_tokens",
        (F.col("n_common") + (F.col("n_rare") / F.col("copies")).cast("long")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("common_score") + F.col("rare_score") / F.col("copies")).alias("base_score"),
        "score",
    )


def hash_of(text: str | None) -> int:
    return int.from_bytes(xxhash.xxh64_digest((text or "").encode("utf-8")), "big", signed=True)


def trained_scores(docs: DataFrame, training: Column, ranks: bytes) -> DataFrame:
    """Scores of all rows, learned from those where ``training`` holds."""
    rows = checkpointed(encoded(docs, training, ranks))
    model = language_model(rows.where("learned"), subword_library(ranks).max_token_value + 1)
    return score(docs, checkpointed(word_counts(docs.where(training))), model_scores(rows, model))
