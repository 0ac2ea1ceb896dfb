"""Documents packed into token sequences of one length, by concatenating and cutting.

Every text is encoded and closed with an end id. Laid one after another, all
ids form one long row, which is cut into windows of equal length; only the last
window can be shorter. Two passes of prefix sums place each document in that
row: tasks add up the ids before each document within their partition, and the
few partition totals are then added up in order. A window that lies within one
partition is cut there; parts of windows on the borders are put together by a
shuffle that carries nothing else.

Null and empty texts consist of their end id alone. Repeated documents are
packed as often as they occur. Without documents there are no sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.scoring import subwords
from quotelake.llm.text import checkpointed

LENGTH = 1024
PIECE = "struct<at: int, length: int, start: long, doc_tokens: long, doc_id: {}>"


def encoded(docs: DataFrame, ranks: bytes, end: int) -> DataFrame:
    """``doc_id``, compressed ``ids`` with the ``end`` id, how many there are (``n``), ``part`` and how many ids of that partition come ``before``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, part, total = pa.Codec("zstd", 1), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                ids, lengths = subwords(rows.column(1).to_pylist(), ranks, lower=False)
                closed = [np.append(x, np.int32(end)) for x in np.split(ids, lengths.cumsum()[:-1])]
                before = total + np.cumsum(lengths + 1) - lengths - 1
                total += int((lengths + 1).sum())
                packed = pa.array([codec.compress(x.tobytes(), asbytes=True) for x in closed], pa.binary())
                columns = [rows.column(0), packed, pa.array(lengths + 1), pa.array([part] * len(rows), pa.int32()), pa.array(before)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "n", "part", "before"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids binary, n long, part int, before long")


def windows(rows: DataFrame, length: int, within: bool) -> DataFrame:
    """``sequence_id``, ``at``, ``ids`` and ``pieces`` of the windows that lie ``within`` a partition, or of the parts of all others.

    ``rows`` has the first place ``first`` and the place after the last, ``last``,
    of its partition in the row of all ids, and the place of each document. A
    partition's documents come in order.
    """
    kind = rows.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, made, pieces, ids, open_window = pa.Codec("zstd"), [], [], [], -1

        def close() -> None:
            if pieces:
                made.append((open_window, pieces[0]["at"], b"".join(ids), pieces.copy()))
                pieces.clear()
                ids.clear()

        def packed() -> pa.RecordBatch:
            columns = zip(*made, strict=True) if made else ((), (), (), ())
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["sequence_id", "at", "ids", "pieces"])
            made.clear()
            return batch

        for batch in batches:
            piece = pa.struct({"at": pa.int32(), "length": pa.int32(), "start": pa.int64(), "doc_tokens": pa.int64(), "doc_id": batch.schema.field("doc_id").type})
            types = pa.int64(), pa.int32(), pa.binary(), pa.list_(piece)
            for row in batch.to_pylist():
                raw, place, n = codec.decompress(row["ids"], 4 * row["n"], asbytes=True), row["place"], row["n"]
                start = 0
                while start < n:
                    window, at = divmod(place + start, length)
                    size = min(length - at, n - start)
                    if within == (row["first"] <= window * length and (window + 1) * length <= row["last"]):
                        if window != open_window:
                            close()
                            open_window = window
                        pieces.append({"at": at, "length": size, "start": start, "doc_tokens": n, "doc_id": row["doc_id"]})
                        ids.append(raw[4 * start : 4 * (start + size)])
                    start += size
                if len(made) >= 2000:
                    yield packed()
            if made:
                yield packed()
        close()
        if made:
            yield packed()

    return rows.mapInArrow(run, f"sequence_id long, at int, ids binary, pieces array<{PIECE.format(kind)}>")


def pack(docs: DataFrame, ranks: bytes, length: int = LENGTH, end: int = 0) -> DataFrame:
    """Sequences of ``length`` ids: ``sequence_id`` from 0, ``ids`` as little-endian 32-bit numbers, and their ``pieces``.

    A piece says where in the sequence (``at``) it begins, its ``length``, how
    many ids of its document come before it (``start``), and that document's
    ``doc_id`` and ``doc_tokens``. The last sequence is as short as its ids;
    pad it where a trainer asks for full ones.
    """
    rows = checkpointed(encoded(docs, ranks, end))
    totals = sorted(rows.groupBy("part").agg(F.sum("n")).collect())
    borders = [0, *accumulate(total for _, total in totals)]
    placed = docs.sparkSession.createDataFrame(
        [(part, first, last) for (part, _), first, last in zip(totals, borders, borders[1:], strict=False)], "part int, first long, last long"
    )
    rows = rows.join(F.broadcast(placed), "part").withColumn("place", F.col("first") + F.col("before"))

    def up(place: Column) -> Column:
        return F.ceil(place / length) * length

    first_whole, last_whole = up(F.col("first")), F.floor(F.col("last") / length) * length
    last_place = F.col("place") + F.col("n")
    inner = windows(rows.where((last_place > first_whole) & (F.col("place") < last_whole)), length, True)
    parts = windows(rows.where((F.col("place") < first_whole) | (last_place > last_whole)), length, False)
    in_order = F.array_sort(F.collect_list(F.struct("at", "ids", "pieces")))
    joined = parts.groupBy("sequence_id").agg(in_order.alias("parts"))
    whole = joined.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda before, ids: F.concat(before, ids)).alias("ids"),
        F.flatten("parts.pieces").alias("pieces"),
    )
    return inner.select("sequence_id", "ids", "pieces").unionByName(whole)
