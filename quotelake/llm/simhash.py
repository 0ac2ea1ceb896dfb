"""Near-duplicate documents by SimHash fingerprints, compared bit-sliced.

A fingerprint has 64 bits: bit i is set if it is set in more than half of the
XXH64 hashes of the text's word shingles. Documents whose fingerprints differ
in at most ``radius`` bits are linked, and linked documents form groups.

Finding all links takes no all-pairs comparison. Cut into radius + 2 blocks,
two fingerprints within the radius agree in at least two blocks, so each
distinct fingerprint is filed under every pair of its blocks, and only
fingerprints filed together are compared. Within a file they are stored
vertically: one word holds the same bit of 64 fingerprints. A carry-save
counter over such words updates 64 distances at once, and a word of
candidates is abandoned as soon as all its distances exceed the radius. Equal
fingerprints are one entry from the start, and a file that many near copies
share is compared in bounded slices, each pair of slices in a task of its own.

Null, empty and blank texts have fingerprint zero and are linked like any
other. Rows that share a ``doc_id`` are separate documents under one id.
Texts are read whole, whatever their length. An empty table has no groups.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.llm.components import connected_components
from quotelake.llm.text import checkpointed, score_texts, words

SEED = 42
SLICE = 1024  # fingerprints of one file compared at once, twice over
CHUNK = 1 << 16  # rows a task holds while it compares
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit fingerprint as a signed integer."""
    found = words(text)
    if not found:
        return 0
    runs = [found[i:] for i in range(shingle)] if len(found) >= shingle else [[w] for w in found]
    hashes = b"".join([xxhash.xxh64_digest(b" ".join(run), SEED) for run in zip(*runs, strict=False)])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    majority = np.packbits(bits.sum(axis=0, dtype=np.int64) * 2 > len(bits))
    return int.from_bytes(majority.tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``keys`` and ``bits`` (the fingerprint as a long) for every row."""
    return score_texts(docs, lambda texts: [[fingerprint(t, shingle) for t in texts]], [T.StructField("bits", T.LongType())], keys)


def within(groups: np.ndarray, bits: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (i, j), j < i, of equal group and at most ``radius`` differing bits.

    ``groups`` must be sorted.
    """
    n = len(bits)
    first = np.searchsorted(groups, groups)
    row = np.arange(n)
    counts = np.where(row > first, (row - 1) // 64 - first // 64 + 1, 0)
    who = np.repeat(row, counts)
    if not len(who):
        return who, who
    at = np.arange(len(who)) - np.repeat(counts.cumsum() - counts, counts) + first[who] // 64
    vertical = np.unpackbits(bits.astype(">u8").view(np.uint8).reshape(n, 8), axis=1).T
    vertical = np.packbits(np.pad(vertical, ((0, 0), (0, -n % 64))), axis=1, bitorder="little")
    vertical = np.ascontiguousarray(vertical).view("<u8")
    inverse = np.uint64(0) - ((bits[:, None] >> np.arange(63, -1, -1, dtype=np.uint64)) & np.uint64(1)).T
    low, high = np.clip(first[who] - at * 64, 0, 64), np.clip(who - at * 64, 0, 64)
    ones = np.append((np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1), ALL)
    over = ~(ones[high] & ~ones[low])  # lanes of other groups, and of the row itself, count as too far
    digits = max(1, radius.bit_length())
    start = (1 << digits) - 1 - radius  # so that a lane overflows at radius + 1
    counter = [np.full(len(who), ALL if start >> d & 1 else 0, np.uint64) for d in range(digits)]
    for plane in range(64):
        carry = vertical[plane][at] ^ inverse[plane][who]
        for d in range(digits):
            counter[d], carry = counter[d] ^ carry, counter[d] & carry
        over |= carry
        if plane % 8 == 7:
            live = over != ALL
            who, at, over, counter = who[live], at[live], over[live], [c[live] for c in counter]
    lanes = np.unpackbits((~over).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    task, lane = lanes.nonzero()
    return who[task], at[task] * 64 + lane


def spanning(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes, the smallest node it is connected to."""
    label = np.arange(n)
    while True:
        new = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new[label]


def filed(classes: DataFrame, radius: int) -> DataFrame:
    """``bits`` and ``id`` under a ``file`` for every pair of the fingerprint's blocks."""
    cuts = np.linspace(0, 64, radius + 3).round().astype(int).tolist()
    blocks = [F.shiftrightunsigned("bits", lo).bitwiseAND((1 << hi - lo) - 1) for lo, hi in zip(cuts, cuts[1:], strict=False)]
    widths = [hi - lo for lo, hi in zip(cuts, cuts[1:], strict=False)]

    def key(number: int, i: int, j: int) -> Column:
        return F.lit(number << widths[i] + widths[j]).bitwiseOR(F.shiftleft(blocks[i], widths[j])).bitwiseOR(blocks[j])

    keys = [F.struct(F.lit(k).alias("kind"), key(k, i, j).alias("key")) for k, (i, j) in enumerate(combinations(range(radius + 2), 2))]
    return classes.select("bits", "id", F.explode(F.array(*keys)).alias("file")).select("bits", "id", "file.kind", "file.key")


def links(classes: DataFrame, radius: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect all ids whose fingerprints lie within ``radius``.

    ``classes`` has distinct ``bits`` with an ``id`` each. A task sends one
    edge for each linked fingerprint of a file, not every pair.
    """
    entries = filed(classes, radius)
    crowded = entries.groupBy("kind", "key").count().where(F.col("count") > 2 * SLICE)
    crowded = crowded.select("kind", "key", F.ceil(F.col("count") / SLICE).cast("int").alias("slices"))
    slices = F.coalesce("slices", F.lit(1))
    own = F.pmod(F.xxhash64("bits"), slices).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("slices") - 1), lambda k: k != F.col("own"))
    meetings = F.transform(others, lambda k: F.least("own", k) * F.col("slices") + F.greatest("own", k))
    placed = entries.join(crowded, ["kind", "key"], "left").withColumn("own", own).withColumn("slices", slices)
    placed = placed.withColumn("meeting", F.explode(F.when(F.col("slices") > 1, meetings).otherwise(F.array(F.lit(0)))))
    placed = placed.select(F.xxhash64("kind", "key", "meeting").alias("place"), "bits", "id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.array([], np.int64)] * 3
        for batch in (*batches, None):
            if batch is not None:
                kept = [np.concatenate([x, c.to_numpy(zero_copy_only=False)]) for x, c in zip(kept, batch.columns, strict=True)]
                if len(kept[0]) < CHUNK:
                    continue
            place, bits, ids = kept
            end = len(place) if batch is None else np.searchsorted(place, place[-1])  # the last place may go on
            kept = [x[end:] for x in kept]
            place, bits, ids = place[:end], bits[:end].view(np.uint64), ids[:end]
            same = place[1:] == place[:-1]
            shared = np.append(same, False) | np.insert(same, 0, False) if end else np.array([], bool)
            place, bits, ids = place[shared], bits[shared], ids[shared]
            root = spanning(len(ids), *within(place, bits, radius))
            linked = root != np.arange(len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], names=["a", "b"])

    return placed.repartition("place").sortWithinPartitions("place").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, radius: int = 3, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row.

    ``component_id`` is the smallest ``doc_id`` that a chain of links reaches.
    """
    found = grouped(docs, radius, shingle)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def grouped(docs: DataFrame, radius: int, shingle: int, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``keys``, ``bits`` and ``component_id`` for every row."""
    prints = checkpointed(fingerprints(docs, shingle, keys))
    classes = checkpointed(prints.groupBy("bits").agg(F.min("doc_id").alias("id")))
    groups = connected_components(links(classes.where("id IS NOT NULL"), radius))
    classes = classes.join(groups, classes["id"] == groups["node"], "left").select("bits", F.coalesce("component", "id").alias("component_id"))
    return prints.join(classes, "bits").select(*keys, "bits", "component_id")


def one_of_each(docs: DataFrame, radius: int = 3, shingle: int = 3) -> DataFrame:
    """The rows of ``docs``, unchanged, that stand for their group: those with its smallest ``doc_id``.

    Where texts share an id, each is judged by its own group. Rows without a
    ``doc_id`` cannot stand for a group and stay only if their group has no
    other.
    """
    content = F.xxhash64("text")
    groups = grouped(docs.select("doc_id", "text", content.alias("content")), radius, shingle, ("doc_id", "content"))
    dropped = groups.where("doc_id <> component_id OR doc_id IS NULL AND component_id IS NOT NULL").select("doc_id", "content").distinct()
    return docs.join(dropped, docs["doc_id"].eqNullSafe(dropped["doc_id"]) & (content == dropped["content"]), "left_anti")
