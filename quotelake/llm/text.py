"""Shared ways to cut and pass through document text.

A word is a run of bytes other than the six ASCII white-space characters
(0x20 and 0x09 to 0x0D), after lower-casing A to Z only. Python's ``bytes``
methods follow exactly that rule, whatever the locale or Unicode version.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"


def words(text: str | None) -> list[bytes]:
    """The words of a text in order; none for null or blank text."""
    return text.encode("utf-8").lower().split() if text else []


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id's decimal text leaves ``fold`` when divided by ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` stored in the session's shared checkpoint folder, so that a lost executor costs no recomputation."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def score_texts(
    docs: DataFrame,
    score: Callable[[list[str | None]], Sequence[Sequence]],
    fields: list[T.StructField],
    keys: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """``keys`` of every row with the ``fields`` that ``score`` derives from its whole text.

    ``score`` gets a batch's texts and returns one sequence or Arrow array for
    each field.
    Other columns of ``docs`` are neither read nor returned.
    """
    source = docs.select(*keys, text)
    schema = T.StructType([*(source.schema[k] for k in keys), *fields])
    n_keys = len(keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = score(batch.column(n_keys).to_pylist())
            columns = [x if isinstance(x, pa.Array) else pa.array(x, type=ARROW[f.dataType.simpleString()]) for x, f in zip(made, fields, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:n_keys], *columns], names=schema.names)

    return source.mapInArrow(run, schema)


def keep_texts(docs: DataFrame, keep: Callable[[list[str | None]], Sequence[bool]], text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text ``keep`` accepts."""
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(keep(batch.column(at).to_pylist()), type=pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


ARROW = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<int>": pa.list_(pa.int32()),
    "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
}


def sampled_labels(labels: DataFrame, label: Column, limit: int, usable: Column) -> DataFrame:
    """``doc_id`` and ``label`` of about ``limit`` labelled documents, the same ones on every run.

    Ids are picked by hash, so the sample needs no sort and its size does not
    grow with the table. Null labels never enter it.
    """
    known = labels.where(usable & label.isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", label.alias("label"))
    share = min(1.0, limit / max(1, known.count()))
    return known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
