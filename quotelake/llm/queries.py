"""The operators applied to the whole tables of a folder, with production parameters.

Each function takes ``(spark, tables_dir)`` and returns one row per document,
page or match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import bpe, collocations, cross_polytope, inner_product, lexical_search, mixing, packing, quality, scoring, simhash, toxicity, urls, warc
from quotelake.llm.text import checkpointed, in_fold, table
from quotelake.session import remove_scratch, scratch_folder


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = table(spark, tables_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    model = toxicity.learn(docs, table(spark, tables_dir, "labels"), usable=~held_out)
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


GRADE = "quality * (2 - toxic)"  # 0: poor, 1: sound but toxic, 2: sound


def quality_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade and tail probabilities of every document, learned from four fifths of the labels."""
    docs = table(spark, tables_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    model = quality.learn(docs, table(spark, tables_dir, "labels"), F.expr(GRADE), usable=~held_out)
    tails = F.col("tails")
    return quality.grade(docs, model).select(
        "doc_id", held_out.alias("held_out"), "expected_grade", tails[0].alias("p_sound"), tails[1].alias("p_best"), (tails[0] >= 0.5).alias("selected")
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by fingerprints over three-word shingles."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents"), radius=3, shingle=3)


SOURCE_WEIGHTS = [5, 2, 1]
QUALITY_WEIGHT = "CASE quality WHEN 1 THEN 2.0D WHEN 0 THEN 0.5D ELSE 1.0D END"


def mixed_sources(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A mix of one and a half times the documents, where those rated good are drawn first."""
    sizes = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    ratings = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    rated = sizes.join(ratings, "doc_id", "left").withColumn("quality", F.expr(QUALITY_WEIGHT))
    return mixing.mix(rated, SOURCE_WEIGHTS, share=1.5, max_epochs=2)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    mixed = mixed_sources(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def byte_pair_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    ranks = bpe.read_ranks()
    return bpe.digests(bpe.decode(bpe.encode(table(spark, tables_dir, "documents"), ranks), ranks))


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector."""
    return cross_polytope.nearest_neighbours(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def largest_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector, in steps of 1/256 of a component."""
    return inner_product.top_products(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256)


URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep every page, by its URL."""
    return urls.judge(table(spark, tables_dir, "pages"), URL_RULES)


def warc_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its archives give it back: payload digest, and the page whose payload it repeats."""
    folder = scratch_folder(spark, "archives")
    warc.write_archives(table(spark, tables_dir, "pages"), folder, date="2025-03-01T00:00:00Z")
    found = warc.captures(warc.read_records(spark, folder, keep_payload=False))
    of_page = F.regexp_extract("response.refers_to", "^<urn:capture:(-?[0-9]+):", 1)
    result = checkpointed(
        found.select(
            F.regexp_extract(F.col("metadata.content").cast("string"), "page-id: (-?[0-9]+)", 1).try_cast("long").alias("page_id"),
            "response.payload_bytes",
            "response.payload_digest",
            F.col("response.type").alias("record_type"),
            of_page.try_cast("long").alias("refers_to"),
        )
    )
    remove_scratch(spark, folder)
    return result


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of every document, learned from six sevenths of them."""
    held_out = in_fold(F.col("doc_id"), 7, 2)
    scores = scoring.trained_scores(table(spark, tables_dir, "documents"), ~held_out, bpe.read_ranks())
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find leaked items."""
    return lexical_search.search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), k=10)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every part of every document lies in training sequences of 1024 tokens."""
    packed = packing.pack(table(spark, tables_dir, "documents"), bpe.read_ranks(), length=1024)
    return packed.select("sequence_id", "ids", F.inline("pieces")).select(
        "doc_id",
        "start",
        F.col("length").cast("long").alias("length"),
        F.expr("crc32(substring(ids, 4 * at + 1, 4 * length))").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.col("at").cast("long").alias("offset"),
    )


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of two or three words that stick together most, for each language."""
    return collocations.collocations(table(spark, tables_dir, "documents"), longest=3, least=10, absorbed=50, limit=2000)
