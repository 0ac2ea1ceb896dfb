"""Byte-level BPE encoding and decoding with a two-tier vocabulary lookup.

A split pattern cuts the text into pre-tokens. A minimal perfect hash finds
the id of a pre-token that is itself in the vocabulary. Any other pre-token
starts as a linked list of its bytes, and a heap yields the adjacent pair with
the lowest merge rank until no pair is in the vocabulary. Workers remember the
ids of pre-tokens they have met.

Ids depend on the text alone: special tokens are ordinary text. Decoding the
ids of a text gives its UTF-8 bytes back. Null and empty texts have no ids.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.llm.text import score_texts

RANKS = "byte_bpe_50k.tiktoken"
MEMO = 600_000  # distinct pre-tokens a worker remembers before it starts afresh
MEMO_PAIRS = 200_000


@lru_cache(maxsize=2)
def splitter(last: int) -> re.Pattern:
    """Contractions, then runs of letters, digits or other signs with a blank before, then white space.

    The classes are spelled out up to code point ``last`` for the standard
    ``re`` module, which matches them faster than a module that knows Unicode
    properties.
    """
    signs = "".join(chr(c) for c in range(last + 1) if not 0xD800 <= c < 0xE000)

    def ranges(prop: str) -> str:
        runs = regex.findall(rf"\p{{{prop}}}+", signs)
        return "".join(re.escape(r[0]) + (f"-{re.escape(r[-1])}" if len(r) > 1 else "") for r in runs)

    letter, number, space = ranges("L"), ranges("N"), ranges("White_Space")
    return re.compile(
        rf"'(?:[stmd]|re|ve|ll)| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+"
    )


def pretokens(text: str) -> list[str]:
    """The text cut into pre-tokens; classes without the rare high planes are faster to rule out."""
    low = text.isascii() or len(text.encode("utf-16-le")) == 2 * len(text)
    return splitter(0xFFFF if low else 0x10FFFF).findall(text)


class PerfectHash:
    """Maps each of n distinct keys to its own slot among n, and every other key to no slot.

    Keys are hashed into buckets. A bucket of several keys stores a seed that
    sends them all to free slots; a bucket of one key stores its slot.
    """

    def __init__(self, keys: list[bytes]):
        n = len(keys)
        self.buckets = max(1, n // 4)
        filed: list[list[bytes]] = [[] for _ in range(self.buckets)]
        for key in keys:
            filed[xxhash.xxh32_intdigest(key) % self.buckets].append(key)
        self.seeds = [0] * self.buckets
        self.keys: list[bytes | None] = [None] * n
        order = sorted(range(self.buckets), key=lambda b: -len(filed[b]))
        several = [b for b in order if len(filed[b]) > 1]
        for bucket in several:
            seed = 1
            while True:
                slots = {xxhash.xxh32_intdigest(key, seed) % n for key in filed[bucket]}
                if len(slots) == len(filed[bucket]) and all(self.keys[s] is None for s in slots):
                    break
                seed += 1
            self.seeds[bucket] = seed
            for key in filed[bucket]:
                self.keys[xxhash.xxh32_intdigest(key, seed) % n] = key
        free = [slot for slot in range(n) if self.keys[slot] is None]
        single = [b for b in order[len(several) :] if filed[b]]
        for bucket, slot in zip(single, free, strict=True):
            self.seeds[bucket] = -slot
            self.keys[slot] = filed[bucket][0]

    def slot(self, key: bytes) -> int:
        """The key's slot, or -1."""
        seed = self.seeds[xxhash.xxh32_intdigest(key) % self.buckets]
        slot = xxhash.xxh32_intdigest(key, seed) % len(self.keys) if seed > 0 else -seed
        return slot if self.keys[slot] == key else -1


class Vocabulary:
    def __init__(self, ranks: dict[bytes, int]):
        self.hash = PerfectHash(list(ranks))
        self.ids = [ranks[key] for key in self.hash.keys]
        self.tokens = {i: key for key, i in ranks.items()}
        self.bytes = [ranks[bytes([b])] for b in range(256)]
        self.known: dict[str, bytes] = {}
        self.merged: dict[tuple[int, int], int] = {}

    def id_of(self, piece: bytes) -> int:
        slot = self.hash.slot(piece)
        return self.ids[slot] if slot >= 0 else -1

    def merge(self, pair: tuple[int, int]) -> int:
        """The id of two tokens joined, which is also the rank of that merge, or -1."""
        if len(self.merged) > MEMO_PAIRS:
            self.merged.clear()
        found = self.merged[pair] = self.id_of(self.tokens[pair[0]] + self.tokens[pair[1]])
        return found

    def pieces(self, pretoken: bytes) -> list[int]:
        """The ids of a pre-token."""
        whole = self.id_of(pretoken)
        if whole >= 0:
            return [whole]
        ids, merged, merge = [self.bytes[b] for b in pretoken], self.merged, self.merge
        n, heap = len(ids), []
        for i, pair in enumerate(zip(ids, ids[1:], strict=False)):
            rank = merged[pair] if pair in merged else merge(pair)
            if rank >= 0:
                heap.append((rank, i, pair))
        heapq.heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while heap:
            rank, i, pair = heapq.heappop(heap)
            j = after[i]
            if j >= n or ids[i] != pair[0] or ids[j] != pair[1]:
                continue  # one of the two has been merged since
            ids[i], ids[j], after[i] = rank, -1, after[j]
            j, h = after[j], before[i]
            if j < n:
                before[j] = i
                pair = rank, ids[j]
                joined = merged[pair] if pair in merged else merge(pair)
                if joined >= 0:
                    heapq.heappush(heap, (joined, i, pair))
            if h >= 0:
                pair = ids[h], rank
                joined = merged[pair] if pair in merged else merge(pair)
                if joined >= 0:
                    heapq.heappush(heap, (joined, h, pair))
        return [i for i in ids if i >= 0]

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """The ids of each text."""
        known, out = self.known, []
        for text in texts:
            if len(known) > MEMO:
                known.clear()
            cut = pretokens(text or "")
            for new in set(cut).difference(known):
                known[new] = array("i", self.pieces(new.encode())).tobytes()
            out.append(b"".join(map(known.__getitem__, cut)))
        ends = np.cumsum([0, *map(len, out)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(out), np.int32)))


def read_ranks(folder: str | None = None, name: str = RANKS) -> bytes:
    """A rank file (base64 token and rank on each line) from ``folder``, by default ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def vocabulary(ranks: bytes) -> Vocabulary:
    """Built once in each worker from the file's content, which the tasks carry."""
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token})


def encode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id`` and ``ids`` for every row."""
    return score_texts(docs, lambda texts: [vocabulary(ranks).encode(texts)], [T.StructField("ids", T.ArrayType(T.IntegerType()))])


@lru_cache(maxsize=2)
def token_table(ranks: bytes) -> pa.BinaryArray:
    """Each token's bytes at the place of its id; null where no token has the id."""
    tokens = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())


def joined_tokens(ids: pa.ListArray, tokens: pa.BinaryArray) -> pa.BinaryArray:
    """The bytes of each list of ids.

    The tokens of all lists are gathered one after another, so a list's bytes
    already lie together and only the places where lists end are needed.
    """
    pieces = tokens.take(ids.flatten())
    if pieces.null_count:
        raise ValueError("an id has no token")
    ends = np.append(0, pc.binary_length(pieces).to_numpy(zero_copy_only=False).cumsum(dtype=np.int64))
    lists = np.append(0, pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False).cumsum(dtype=np.int64))
    places = pa.py_buffer(ends[lists].astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, places, pieces.buffers()[2] or pa.py_buffer(b"")])


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """All columns of ``encoded`` and ``decoded``, the bytes that its ``ids`` stand for; null ids give no bytes."""
    at = encoded.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = joined_tokens(batch.column(at), token_table(ranks))
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema, T.StructField("decoded", T.BinaryType())]))


def digests(decoded: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens`` and SHA-256 digests of the ids as decimal text and of the decoded bytes."""
    listed = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
