"""From raw documents to token ids: filter, deduplicate, mix and encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` are the documents
that the stage before kept and ``sf_dir`` is the folder of input tables with
the labels. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import bpe, quality, simhash, toxicity
from quotelake.llm.queries import GRADE, mixed_sources
from quotelake.llm.text import table
from quotelake.session import remove_scratch, scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents less likely toxic than not."""
    return toxicity.without_toxic(docs, toxicity.learn(docs, table(spark, sf_dir, "labels")))


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are sound more likely than not."""
    return quality.select_at_least(docs, quality.learn(docs, table(spark, sf_dir, "labels"), F.expr(GRADE)), least=1)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each near-duplicate group."""
    return simhash.one_of_each(docs, radius=3, shingle=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it; the copies are rows of their own."""
    copies = mixed_sources(docs, table(spark, sf_dir, "labels")).groupBy("doc_id").agg(F.max("copies").alias("__copies"))
    taken = docs.join(copies.where("__copies > 0").withColumnRenamed("doc_id", "__id"), F.col("doc_id").eqNullSafe(F.col("__id")))
    return taken.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, token ``ids`` and their number for every row of the mix."""
    return bpe.encode(docs, bpe.read_ranks()).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table.

    Each stage's rows are stored under the session's checkpoint folder and read
    back by the next one; a stage's files go once the next stage has been stored.
    """
    docs, stored = table(spark, sf_dir, "documents"), None
    for name, stage in STAGES[:-1]:
        folder = scratch_folder(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        if stored:
            remove_scratch(spark, stored)
        docs, stored = spark.read.parquet(folder), folder
    return STAGES[-1][1](spark, docs, sf_dir)
