"""Toxicity scores from a learned lexicon, matched through a Levenshtein automaton.

``learn`` finds the terms that mark toxic documents in labelled examples:
the fewest words and word stems that hardly any clean document holds and
that together explain the toxic ones. The terms form a trie. A Levenshtein
automaton intersected with that trie reads each word once and finds terms it
spells exactly, terms it misspells, and stems it begins with. The words around a hit then decide
whether the text abuses or quotes: a hit between quotation marks, or close
to a word such as "said", is reported speech and weighs less. A logistic
curve over the total weight of the hits, fitted on the same labelled examples,
turns it into a probability.

Short terms must be spelled exactly. Texts are read whole, whatever their
length. Null and empty texts have no hits and get the model's base probability.
Repeated rows get equal scores. Without both kinds of labelled examples the
lexicon is empty and every score is 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.llm.text import keep_texts, sampled_labels, score_texts

TRAINING_ROWS = 12_000
MIN_STEM, MAX_STEM = 4, 16  # letters of a word beginning that is a term; whole words of any length can be terms
MIN_SHARE = 0.01  # of toxic examples that a term must occur in
COMMON_SHARE = 0.08  # of toxic examples; a term in so many is taken beside others
MAX_CLEAN = 0.02  # clean examples that hold the term, as a share of the toxic ones
CONTEXT = 6  # words on either side of a hit
QUOTES = frozenset("\"“”„«»‹›‘’'`")
REPORTING = frozenset("said says wrote writes called quoted quote reported according sagte schrieb dijo escribió dit écrit".split())
WORD_PART = re.compile(r"[^\W_]+(?:['’][^\W_]+)*")
MEMO = 150_000  # distinct words a worker remembers before it starts afresh

EXACT, NEAR, NONE = 2, 1, 0  # kinds of hit
WEIGHT = {EXACT: 1.0, NEAR: 0.8}
QUOTED = 0.2  # of a hit's weight, in reported speech
DEAD, STEM = -1, -2  # states that settle a word before its end


def allowed_edits(length: int) -> int:
    """Misspellings that still count: none in short terms, where one edit makes another word."""
    return 0 if length < 6 else 1 if length < 10 else 2


class TermAutomaton:
    """Words within a few edits of a term, or beginning with a stem, in one pass over the word.

    A state is the set of (trie node, edits so far) pairs that the letters
    read can lead to. States are worked out when first met and remembered, so
    a word costs one lookup for each letter until no term can match.
    """

    def __init__(self, terms: list[tuple[str, bool]]):
        self.children: list[dict[str, int]] = [{}]
        self.whole: dict[int, int] = {}
        self.stem: set[int] = set()
        self.reach = [0]  # edits allowed by the longest term below a node
        for term, is_stem in terms:
            node = 0
            edits = 0 if is_stem else allowed_edits(len(term))
            self.reach[0] = max(self.reach[0], edits)
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.reach.append(0)
                node = self.children[node][letter]
                self.reach[node] = max(self.reach[node], edits)
            if is_stem:
                self.stem.add(node)
            else:
                self.whole[node] = edits
        self.steps: list[dict[str, int]] = []
        self.pairs: list[frozenset[tuple[int, int]]] = []
        self.ends: list[int] = []  # the kind of hit if the word ends in a state
        self.numbers: dict[frozenset[tuple[int, int]], int] = {}
        self.start = self._number({(0, 0)})

    def _number(self, pairs: set[tuple[int, int]]) -> int:
        todo = list(pairs)
        while todo:  # a letter of the term may be missing from the word
            node, edits = todo.pop()
            for child in self.children[node].values():
                if edits < self.reach[child] and (child, edits + 1) not in pairs:
                    pairs.add((child, edits + 1))
                    todo.append((child, edits + 1))
        if not pairs:
            return DEAD
        if any(edits == 0 and node in self.stem for node, edits in pairs):
            return STEM
        key = frozenset(pairs)
        if key not in self.numbers:
            self.numbers[key] = len(self.pairs)
            self.pairs.append(key)
            self.steps.append({})
            best = min((e for n, e in pairs if e <= self.whole.get(n, -1)), default=None)
            self.ends.append(NONE if best is None else NEAR if best else EXACT)
        return self.numbers[key]

    def _step(self, state: int, letter: str) -> int:
        after = set()
        for node, edits in self.pairs[state]:
            for other, child in self.children[node].items():
                cost = edits + (other != letter)
                if cost <= self.reach[child]:
                    after.add((child, cost))
            if edits < self.reach[node]:
                after.add((node, edits + 1))
        return self._number(after)

    def match(self, word: str) -> int:
        state, steps = self.start, self.steps
        for letter in word:
            row = steps[state]
            if letter not in row:
                row[letter] = self._step(state, letter)
            state = row[letter]
            if state < 0:
                return EXACT if state == STEM else NONE
        return self.ends[state]


@lru_cache(maxsize=2)
def matcher(terms: tuple[tuple[str, bool], ...]) -> tuple[TermAutomaton, dict[str, int]]:
    """The automaton for a lexicon and the hits of tokens met so far, shared by the tasks of a worker."""
    return TermAutomaton(list(terms)), {}


@dataclass
class ToxicityModel:
    """The lexicon, as (term, is a stem) pairs, and the logistic curve over the hits' total weight."""

    terms: list[tuple[str, bool]]
    slope: float = 0.0
    bias: float = -30.0

    def hits(self, text: str | None) -> float:
        """The total weight of the terms in a text, less for misspelled and quoted ones."""
        automaton, memo = matcher(tuple(self.terms))
        if len(memo) > MEMO:
            memo.clear()
        tokens = (text or "").split()
        for token in set(tokens).difference(memo):
            memo[token] = max(map(automaton.match, WORD_PART.findall(token.lower())), default=NONE)
        kinds = list(map(memo.__getitem__, tokens))
        if not any(kinds):
            return 0.0
        return sum(WEIGHT[kind] * (QUOTED if is_quoted(tokens, at) else 1) for at, kind in enumerate(kinds) if kind)

    def scores(self, texts: list[str | None]) -> list[float]:
        evidence = np.log1p([self.hits(t) for t in texts])
        return (1 / (1 + np.exp(-np.clip(evidence * self.slope + self.bias, -40, 40)))).tolist()


def is_quoted(tokens: list[str], at: int) -> bool:
    """Whether the window around a hit shows reported speech: marks on both sides, or a reporting word."""
    before, after = tokens[max(0, at - CONTEXT) : at + 1], tokens[at : at + CONTEXT + 1]
    opened = any(t[0] in QUOTES for t in before)
    closed = any(t.rstrip(".,;:!?")[-1:] in QUOTES for t in after)
    return opened and closed or any(t.strip(".,;:!?\"'").lower() in REPORTING for t in (*before[:-1], *after[1:]))


def stems(text: str | None) -> set[str]:
    """Every beginning of a word from ``MIN_STEM`` to ``MAX_STEM`` letters, and the whole word, marked by a final blank."""
    found = {part for token in set((text or "").lower().split()) for part in WORD_PART.findall(token)}
    out = {word[:k] for word in found for k in range(MIN_STEM, min(len(word), MAX_STEM) + 1)}
    return out | {f"{word} " for word in found}


def candidates(counts: dict[str, tuple[int, int]], toxic_docs: int) -> list[str]:
    """Word beginnings that mark toxic examples, from their (toxic, clean) document counts.

    If nearly all words with a beginning go on alike, the longer form stands for it.
    """
    strong = {t: a for t, (a, b) in counts.items() if a >= max(3, MIN_SHARE * toxic_docs) and b <= MAX_CLEAN * a}
    longer: dict[str, int] = {}
    for term, a in strong.items():
        beginning = term[:-1][:MAX_STEM]
        longer[beginning] = max(longer.get(beginning, 0), a)
    return sorted(t for t, a in strong.items() if longer.get(t, 0) < 0.95 * a)


def cover(held: list[list[str]]) -> list[tuple[str, bool]]:
    """The terms that explain the toxic examples, as (term, is a stem) pairs.

    ``held`` lists the candidates in each example. Terms that many examples
    hold are all taken. The rest are taken greedily by the examples they add,
    so the chance words of near copies, which a real term explains already,
    stay out.
    """
    where: dict[str, set[int]] = {}
    for at, terms in enumerate(held):
        for term in terms:
            where.setdefault(term, set()).add(at)
    common = {t for t, at in where.items() if len(at) >= max(5, COMMON_SHARE * len(held))}
    chosen = sorted(t for t in common if not any(t[:k] in common for k in range(MIN_STEM, len(t))))
    explained = set().union(*(where[t] for t in chosen))
    where = {t: left for t, at in where.items() if (left := at - explained)}
    while where:
        term = max(where, key=lambda t: (len(where[t]), t))
        new = where.pop(term)
        if len(new) < max(3, MIN_SHARE / 2 * len(held)):
            break
        chosen.append(term)
        where = {t: left for t, at in where.items() if (left := at - new)}
    return sorted((t.rstrip(" "), not t.endswith(" ")) for t in chosen)


def with_forms(terms: list[tuple[str, bool]], counts: dict[str, tuple[int, int]]) -> list[tuple[str, bool]]:
    """``terms`` and, beside each stem, the counted words that begin with it, so that their misspellings match too."""
    found = {term for term, is_stem in terms if is_stem}
    forms = {(t[:-1], False) for t in counts if t.endswith(" ") and any(t[:k] in found for k in range(MIN_STEM, len(t)))}
    return sorted(forms.union(terms))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01, steps: int = 50) -> tuple[float, float]:
    """Slope and bias by Newton's method, with a small ridge that keeps separable data finite."""
    x1, w = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x1 @ w, -40, 40)))
        move = np.linalg.solve((x1 * (p * (1 - p))[:, None]).T @ x1 + ridge * np.eye(2), x1.T @ (y - p) - ridge * w)
        w += move
        if np.abs(move).max() < 1e-8:
            break
    return float(w[0]), float(w[1])


def learn(docs: DataFrame, labels: DataFrame, usable=None, limit: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from about ``limit`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); ``usable`` is a
    condition on its rows, for instance a training fold.
    """
    chosen = sampled_labels(labels, F.col("toxic").cast("int"), limit, F.lit(True) if usable is None else usable)
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = (Counter(), Counter())
        for batch in batches:
            for label, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                tally[label == 1].update(stems(text))
                tally[label == 1][""] += 1
        terms = sorted(tally[0].keys() | tally[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.string()), pa.array([tally[1][t] for t in terms], pa.int64()), pa.array([tally[0][t] for t in terms], pa.int64())],
            names=["term", "toxic", "clean"],
        )

    totals = examples.mapInArrow(count, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    # Terms of toxic examples alone or nearly so; the examples are bounded, and so are these.
    rows = totals.where((F.col("term") == "") | (F.col("toxic") >= 3) & (F.col("clean") <= MAX_CLEAN * F.col("toxic"))).collect()
    counts = {r.term: (r.toxic, r.clean) for r in rows}
    toxic_docs, clean_docs = counts.pop("", (0, 0))
    if not toxic_docs or not clean_docs:
        return ToxicityModel([])
    known = frozenset(candidates(counts, toxic_docs))
    held = score_texts(examples.where("label = 1"), lambda texts: [[sorted(known & stems(t)) for t in texts]], [T.StructField("terms", T.ArrayType(T.StringType()))], keys=("label",))
    model = ToxicityModel(with_forms(cover([r.terms for r in held.collect()]), counts))
    seen = score_texts(examples, lambda texts: [list(map(model.hits, texts))], [T.StructField("hits", T.DoubleType())], keys=("label",)).toPandas()
    slope, bias = fit_logistic(np.log1p(seen["hits"].to_numpy()), (seen["label"] == 1).to_numpy(dtype=float))
    return ToxicityModel(model.terms, max(slope, 0.0), bias)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and the probability that its text is toxic, for every row."""
    return score_texts(docs, lambda texts: [model.scores(texts)], [T.StructField("score", T.DoubleType())])


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, unchanged, that score below ``threshold``."""
    return keep_texts(docs, lambda texts: [s < threshold for s in model.scores(texts)])
