"""Lexical search, packing and collocations against plain computations over small rows made up for the test."""

import os
import re
import zlib
from collections import Counter, defaultdict
from math import floor, log

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from quotelake.llm import bpe, collocations, lexical_search, packing

RNG = np.random.default_rng(11)
WORDS = ["river", "stone", "Cloud", "maple", "train", "quiet", "lamp", "orbit", "seven", "winter", "été", "x-ray"]
DOCS = "doc_id long, text string, lang string, score double, rank string, n long"  # the last three: names that the operators use too
CLASHING = (0.5, "r", 7)


def prose(n, marks=" "):
    return "".join(w + str(RNG.choice(list(marks))) for w in RNG.choice(WORDS, n, p=np.arange(12, 0, -1) / 78))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [prose(int(RNG.integers(1, 60)), "   .,\n\t") for _ in range(1500)]
    texts += [texts[0], texts[1], prose(6000), None, "", " .\n", "!?", "\x1cA\x1cb a\x0bb", "日本語 日本語 x <|endoftext|>"]
    rows = [(i, t, (None, "en", "de")[i % 3], *CLASHING) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], rows[5], (None, texts[7], "en", *CLASHING)], DOCS).repartition(7, "text").cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def found_terms(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def best(rows, query, k):
    """All documents scored one by one."""
    held = [Counter(found_terms(r.text)) for r in rows]
    n_docs, n_terms = sum(map(bool, held)), sum(map(Counter.total, held))
    scores = []
    for row, counts in zip(rows, held, strict=True):
        score = 0
        for term in found_terms(query):
            weight = floor(1000 * log((2 * n_docs + 2) / (2 * sum(term in h for h in held) + 1)))
            norm = 100 - 75 + 75 * counts.total() * n_docs // n_terms
            score += weight * (10**9 * counts[term] // (1000 * counts[term] + 8 * norm))
        if score > 0:
            scores.append((-score, row.doc_id is None, row.doc_id or 0))
    return [(None if unknown else doc, -score) for score, unknown, doc in sorted(scores)[:k]]


def test_search_equals_scoring_every_document(spark, docs, none, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 60)  # several passes
    wanted = [(1, "winter LAMP orbit lamp"), (2, "river"), (3, "unheard of"), (4, None), (5, "été x 日本語"), (6, prose(12)), (6, "seven")]
    queries = spark.createDataFrame([*wanted, wanted[0]], "item_id long, text string")
    rows, found = docs.collect(), defaultdict(list)
    for r in lexical_search.search(docs, queries, k=10).orderBy("item_id", "rank").collect():
        assert r.rank == len(found[r.item_id]) + 1
        found[r.item_id].append((r.doc_id, r.score))
    assert found == {q: best(rows, text, 10) for q, text in [*wanted[:2], wanted[4], (6, f"{wanted[5][1]} seven")]}
    assert lexical_search.search(none, queries).count() == lexical_search.search(docs, queries.limit(0)).count() == 0


def test_search_passes_over_most_masks(spark, docs):
    """Documents that hold a rare passage leave the others' masks untold."""
    batch = lexical_search.matched_terms(docs.where("doc_id < 1500").coalesce(1), {w.lower().encode(): i for i, w in enumerate(WORDS)}).toArrow().combine_chunks().to_batches()[0]
    block, told, heap = lexical_search.Block(batch, 1500, 45_000), 0, []

    class Counted(dict):
        def __getitem__(self, term):
            nonlocal told
            told += 1
            return super().__getitem__(term)

    block.bitmaps = Counted(block.bitmaps)
    weights = {i: 100 * 3**i for i in range(10)}
    block.search(weights, np.array([weights.get(i, 0) for i in range(12)]), heap, 10)
    assert len(heap) == 10 and told < 300


def test_packed_sequences_hold_every_id_once(docs, none):
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    rows = packing.pack(docs, bpe.read_ranks(), length=64).orderBy("sequence_id").collect()
    assert [r.sequence_id for r in rows] == list(range(len(rows))) and {len(r.ids) for r in rows[:-1]} == {256}
    pieces = defaultdict(list)
    for r in rows:
        ids, end = np.frombuffer(r.ids, np.uint32).tolist(), 0
        for p in r.pieces:
            assert p.at == end
            end += p.length
            pieces[r.sequence_id * 64 + p.at - p.start, p.doc_id, p.doc_tokens].append((p.start, ids[p.at : end]))
        assert end == len(ids)
    packed = Counter((doc, tuple(i for _, part in sorted(parts) for i in part), n) for (_, doc, n), parts in pieces.items())
    wanted = [(r.doc_id, (*library.encode(r.text or "", add_special_tokens=False).ids, 0)) for r in docs.collect()]
    assert packed == Counter((doc, ids, len(ids)) for doc, ids in wanted)
    assert packing.pack(none, bpe.read_ranks()).count() == 0


def test_windows_longer_than_partitions(docs):
    rows = packing.pack(docs.repartition(40), bpe.read_ranks(), length=5000).orderBy("sequence_id").collect()
    assert {len(r.ids) for r in rows[:-1]} == {20_000} and sum(len(r.pieces) for r in rows) == docs.count() + len(rows) - 1


def plain_collocations(rows, longest, least, absorbed, limit):
    counts = defaultdict(Counter)
    for row in rows:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in row.text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[row.lang or "und"].update(tuple(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    for lang, f in counts.items():
        total, out = sum(c for p, c in f.items() if len(p) == 1), []
        for phrase, a in f.items():
            holders = [c for p, c in f.items() if c >= least and len(p) > len(phrase) and any(p[i : i + len(phrase)] == phrase for i in range(len(p)))]
            if len(phrase) > 1 and a >= least and 100 * max(holders, default=0) < absorbed * a:
                score, k = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
                out.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(out)[:limit]):
            yield lang, rank + 1, phrase.decode(), -a, left, right, total, -score


@pytest.mark.parametrize("longest, limit", [(3, 40), (4, 1000)])
def test_collocations_equal_plain_counts(docs, none, monkeypatch, longest, limit):
    monkeypatch.setattr(collocations, "CHUNK", 3000)  # many graphs
    some = docs.where("doc_id % 4 = 0 OR doc_id > 1490 OR doc_id IS NULL")
    found = {tuple(r) for r in collocations.collocations(some, longest=longest, least=6, limit=limit).collect()}
    assert found == set(plain_collocations(some.collect(), longest, 6, 50, limit)) and len(found) > 60
    assert collocations.collocations(none).count() == 0


def test_scores_stay_exact_beyond_64_bits(spark):
    big = spark.createDataFrame([("en", "a b", 2, 3 * 10**12), ("en", "a", 1, 4 * 10**12), ("en", "b", 1, 3 * 10**12 + 1), ("en", "", 0, 10**13)], "lang string, phrase string, words int, count long")
    row = collocations.ranked_phrases(big, absorbed=50, limit=5).first()
    assert row.score == 10**6 * 9 * 10**24 // (4 * 10**12 * (3 * 10**12 + 1))
