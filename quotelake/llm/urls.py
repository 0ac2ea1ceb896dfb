"""URL verdicts from listed rules, and from association rules mined where those are silent.

A listed rule names a host, with all its subdomains, and the beginning of a
path; the longest rule that fits decides. URLs that no rule fits are judged by
what the decided ones have in common: FP-growth mines the combinations of host
and path tokens that go with a verdict, rules with enough support and
confidence are kept, and an inverted index, read for each URL where it lies,
finds those whose tokens it holds. The most confident one decides, then the one with more support, then
``allow``. A URL that no mined rule fits is allowed.

A null URL, or one without ``://``, has an empty host and path. Repeated rows
get equal verdicts, URLs count in full length, and an empty table gives none.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.text import checkpointed

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_SUPPORT, MIN_CONFIDENCE = 0.01, 0.7
VERDICTS = ("allow", "block")


def host(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(url, URL, 1), UPPER, LOWER), F.lit(""))


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def listed_rule(rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest (verdict, host, path) rule that fits ``host`` and ``path``, as text, and its verdict."""
    ordered = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))

    def first(value) -> Column:
        fits = [((F.col("host") == name) | F.col("host").endswith(f".{name}")) & F.col("path").startswith(start) for _, name, start in ordered]
        return reduce(lambda rest, case: F.when(case[0], value(case[1])).otherwise(rest), reversed(list(zip(fits, ordered, strict=True))), F.lit(None).cast("string"))

    return first(lambda r: F.lit(r[1] + r[2])), first(lambda r: F.lit(r[0]))


def tokens() -> Column:
    """Host labels and path segments, numbers as ``#``, each once."""
    labels = F.transform(F.split("host", r"\."), lambda x: F.concat(F.lit("host:"), x))
    segments = F.transform(F.split(F.regexp_replace("path", r"[0-9]+", "#"), "/"), lambda x: F.concat(F.lit("path:"), x))
    return F.array_sort(F.array_distinct(F.filter(F.concat(labels, segments), lambda x: ~x.isin("host:", "path:"))))


def mined_rules(decided: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """``antecedent`` tokens, ``verdict``, ``confidence`` and ``support``, each under its rarest token, ``key``.

    A combination takes up at least ``min_support`` of the URLs and a URL holds
    a number of combinations that depends on its tokens alone, so there are
    never more rules than that number, on average, over ``min_support``.
    """
    baskets = decided.select(F.concat("tokens", F.array(F.concat(F.lit("verdict:"), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    verdict = F.regexp_extract(F.col("consequent")[0], "^verdict:(.*)", 1)
    rules = model.associationRules.select("antecedent", verdict.alias("verdict"), "confidence", "support").where(F.col("verdict").isin(*VERDICTS))
    rules = rules.where(~F.exists("antecedent", lambda x: x.startswith("verdict:")))
    common = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    keyed = rules.withColumn("token", F.explode("antecedent")).join(common, "token")
    return keyed.groupBy("antecedent", "verdict", "confidence", "support").agg(F.min_by("token", F.struct("freq", "token")).alias("key"))


def by_mined_rules(urls: DataFrame, mined: DataFrame) -> DataFrame:
    """``urls`` without their ``tokens``, where null verdicts are filled in, with the ``confidence`` of the rule that decided."""
    index: dict[str, list[tuple]] = {}
    for rule in mined.collect():
        index.setdefault(rule.key, []).append((-rule.confidence, -rule.support, rule.verdict, frozenset(rule.antecedent)))
    shared = urls.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = shared.value

        @lru_cache(maxsize=50_000)
        def decide(held: tuple[str, ...]) -> tuple[str, float | None]:
            fits = [rule[:3] for token in held for rule in rules.get(token, ()) if rule[3].issubset(held)]
            unsure, _, verdict = min(fits, default=(None, None, VERDICTS[0]))
            return verdict, None if unsure is None else -unsure

        for batch in batches:
            known, tokens = batch.column("verdict").to_pylist(), batch.column("tokens").to_pylist()
            found = [(v, 1.0) if v else decide(tuple(t)) for v, t in zip(known, tokens, strict=True)]
            verdicts, sure = pa.array([v for v, _ in found], pa.string()), pa.array([c for _, c in found], pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), verdicts, sure], names=[*kept, "verdict", "confidence"])

    kept = [c for c in urls.columns if c not in ("verdict", "tokens")]
    kinds = dict(urls.dtypes)
    return urls.mapInArrow(run, ", ".join([*(f"{c} {kinds[c]}" for c in kept), "verdict string", "confidence double"]))


def judge(pages: DataFrame, rules: list[tuple[str, str, str]], min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` and ``confidence`` for every row."""
    rule, verdict = listed_rule(rules)
    urls = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    urls = checkpointed(urls.withColumn("rule", rule).withColumn("verdict", verdict).withColumn("tokens", tokens()))
    return by_mined_rules(urls, mined_rules(urls.where("verdict IS NOT NULL"), min_support, min_confidence))
