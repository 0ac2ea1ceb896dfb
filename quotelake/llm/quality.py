"""Document quality as an ordinal grade, from one set of hashed-text weights.

A cumulative-link model reads graded ratings 0, 1, ... K-1. One weighted sum
``s`` over hashed features of the text serves all grades, and ordered
thresholds cut it: P(grade > k) = logistic(s - threshold[k]). That gives the
expected grade for ranking and tail probabilities for selection.

Features are hashed words, hashed word shapes (``MORE!!`` is ``A!!``) and
words that repeat the one before; each counts by the square root of its share
of the text, so a junk passage still shows in a long document. Texts are read
whole, whatever their length; a long word, such as a text without blanks, has
the shape of each of its pieces.

Null and empty texts have no features and get the thresholds' own
probabilities. Repeated rows get equal grades. Without rated examples every
grade is equally likely.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.llm.text import keep_texts, sampled_labels, score_texts

FEATURES = 1 << 14
TRAINING_ROWS = 8_000
REPEATED = crc32(b"word repeats") % FEATURES
PIECE = 24  # letters of a word that make one shape; longer words have several
MEMO = 150_000  # distinct words a worker remembers before it starts afresh


def shape(word: str) -> str:
    """Upper case as A, other letters as a, digits as 0, runs of these shortened to one."""
    out = []
    for c in word:
        kind = "A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c
        if kind not in "Aa0" or out[-1:] != [kind]:
            out.append(kind)
    return "".join(out)


@lru_cache(maxsize=1)
def memo() -> dict[str, tuple[int, ...]]:
    return {}


def word_features(word: str) -> tuple[int, ...]:
    """The feature numbers of a word and of the shape of each of its pieces."""
    shapes = (shape(word[at : at + PIECE]) for at in range(0, len(word), PIECE))
    return (crc32(word.lower().encode()) % FEATURES, *(crc32(b"shape " + s.encode()) % FEATURES for s in shapes))


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and their values."""
    tokens, known = (text or "").split(), memo()
    if len(known) > MEMO:
        known.clear()
    new = set(tokens).difference(known)
    known.update((token, word_features(token)) for token in new)
    counts = Counter(chain.from_iterable(map(known.__getitem__, tokens)))
    pieces = counts.total() - len(tokens)
    for token in new:
        if len(token) > PIECE:  # rarely met again, and too long to keep
            del known[token]
    if repeats := sum(map(str.__eq__, tokens, tokens[1:])):
        counts[REPEATED] += repeats
    at = np.fromiter(counts.keys(), np.int32, len(counts))
    return at, np.sqrt(np.fromiter(counts.values(), float, len(counts)) / max(1, pieces))


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: list[str | None]) -> np.ndarray:
        """P(grade > k) for each text (rows) and k (columns)."""
        sums = np.array([self.weights[at] @ value for at, value in map(features, texts)]).reshape(-1, 1)
        return 1 / (1 + np.exp(-np.clip(sums - self.thresholds, -40, 40)))


def fit(texts: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, levels: int, steps: int = 80, rate: float = 0.5, l2: float = 1e-4) -> OrdinalModel:
    """Maximum likelihood by full-batch adaptive gradient steps."""
    n, cut = len(texts), np.arange(levels - 1)
    rows = np.repeat(np.arange(n), [len(at) for at, _ in texts])
    at, value = np.concatenate([x for x, _ in texts]), np.concatenate([x for _, x in texts])
    above = (np.bincount(grades, minlength=levels)[::-1].cumsum()[::-1][1:] + 0.5) / (n + 1)
    weights, thresholds = np.zeros(FEATURES), -np.log(above / (1 - above))
    seen_w, seen_t = np.full(FEATURES, 1e-6), np.full(levels - 1, 1e-6)
    each = np.arange(n)
    for _ in range(steps):
        tail = 1 / (1 + np.exp(-np.clip(np.bincount(rows, value * weights[at], n)[:, None] - thresholds, -40, 40)))
        edges = np.column_stack([np.ones(n), tail, np.zeros(n)])
        slopes = edges * (1 - edges)
        chance = np.maximum(edges[each, grades] - edges[each, grades + 1], 1e-9)
        by_sum = (slopes[each, grades] - slopes[each, grades + 1]) / chance
        by_cut = (((grades[:, None] == cut).astype(float) - (grades[:, None] == cut + 1)) * slopes[:, 1:-1] / chance[:, None]).mean(axis=0)
        by_weight = np.bincount(at, value * by_sum[rows], FEATURES) / n - l2 * weights
        seen_w += by_weight**2
        seen_t += by_cut**2
        weights += rate * by_weight / np.sqrt(seen_w)
        thresholds = np.sort(thresholds + rate * by_cut / np.sqrt(seen_t))
    return OrdinalModel(weights, thresholds)


def learn(docs: DataFrame, labels: DataFrame, grade: Column, levels: int = 3, usable: Column | None = None, limit: int = TRAINING_ROWS) -> OrdinalModel:
    """Learn from about ``limit`` rated documents.

    ``grade`` rates a row of ``labels`` (with ``doc_id``) from 0 to
    ``levels`` - 1; rows where it is null, and those that ``usable`` excludes,
    are left out.
    """
    chosen = sampled_labels(labels, grade.cast("int"), limit, F.lit(True) if usable is None else usable)
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    fields = [T.StructField("at", T.ArrayType(T.IntegerType())), T.StructField("value", T.ArrayType(T.DoubleType()))]
    rows = score_texts(examples, lambda texts: list(zip(*map(features, texts), strict=True)) or [[], []], fields, keys=("doc_id", "label")).toPandas()
    if rows.empty:
        return OrdinalModel(np.zeros(FEATURES), -np.log(np.arange(levels - 1, 0, -1) / np.arange(1, levels)))
    rows = rows.sort_values("doc_id")
    texts = [(np.asarray(a, dtype=np.int32), np.asarray(v, dtype=float)) for a, v in zip(rows["at"], rows["value"], strict=True)]
    return fit(texts, rows["label"].clip(0, levels - 1).to_numpy(dtype=int), levels)


def grade(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """``doc_id``, ``expected_grade`` and ``tails`` (P(grade > 0), P(grade > 1), ...) for every row."""
    fields = [T.StructField("expected_grade", T.DoubleType()), T.StructField("tails", T.ArrayType(T.DoubleType()))]

    def run(texts: list[str | None]) -> list[list]:
        tails = model.tails(texts)
        return [tails.sum(axis=1).tolist(), tails.tolist()]

    return score_texts(docs, run, fields)


def select_at_least(docs: DataFrame, model: OrdinalModel, least: int = 1, chance: float = 0.5) -> DataFrame:
    """The rows of ``docs``, unchanged, that reach grade ``least`` with at least that chance."""
    return keep_texts(docs, lambda texts: (model.tails(texts)[:, least - 1] >= chance).tolist())
