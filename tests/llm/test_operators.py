"""Every operator against a plain computation over small rows made up for the test, odd ones among them."""

import base64
import hashlib
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from quotelake.llm import attention, bpe, cross_polytope, inner_product, mixing, quality, scoring, simhash, toxicity, urls, warc
from quotelake.llm.components import connected_components

DOCS = "doc_id long, text string, source string, score double"  # score: a column whose name an operator also uses
RNG = np.random.default_rng(3)
WORDS = ["river", "stone", "cloud", "maple", "train", "quiet", "lamp", "orbit", "seven", "winter"]


def prose(n):
    return " ".join(RNG.choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    long = prose(3000)
    texts = [prose(40) for _ in range(60)] + [long, long, long + " end", None, "", " \n", "one", "é\u00a0ß \U0001f600 12", "x\x1cy"]
    return spark.createDataFrame([(i, t, None if i % 7 == 0 else f"s{i % 5}", 1.0) for i, t in enumerate(texts)], DOCS).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(90, 80), (80, 90), (5, 5), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert all(found.get(i, i) == 0 for i in range(41)) and found[90] == 80


def test_fingerprint_links_equal_brute_force():
    bits = RNG.integers(0, 1 << 63, 300, dtype=np.uint64)
    near = [b ^ np.uint64(sum(1 << int(i) for i in RNG.choice(64, n, replace=False))) for n in (1, 3, 4, 5) for b in bits[:40]]
    bits = np.append(bits, np.array(near, np.uint64))
    groups = np.sort(RNG.integers(0, 3, len(bits)))
    expected = {(i, j) for i in range(len(bits)) for j in range(i) if groups[i] == groups[j] and int(bits[i] ^ bits[j]).bit_count() <= 3}
    assert expected and set(zip(*map(np.ndarray.tolist, simhash.within(groups, bits, 3)), strict=True)) == expected


def test_near_duplicates(docs, none):
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert len(rows) == docs.count() and rows[61].component_id == rows[62].component_id == 60
    assert {rows[i].fingerprint for i in (63, 64, 65)} == {"0" * 16} and rows[65].component_id <= 63
    assert rows[66].fingerprint == f"{xxhash.xxh64_intdigest(b'one', 42):016x}"
    kept = {r.doc_id for r in simhash.one_of_each(docs).collect()}
    assert kept == {r.component_id for r in rows.values()}
    assert simhash.near_duplicates(none).count() == 0


def test_every_group_keeps_a_row(spark):
    """Ids that stand for two texts lose only the one that another row stands for."""
    first, second = prose(40), prose(40)
    table = spark.createDataFrame([(i, t, "s", 0.0) for i, t in ((1, first), (5, first), (5, second), (9, second), (9, None))], DOCS)
    kept = {(r.doc_id, r.text) for r in simhash.one_of_each(table).collect()}
    assert kept == {(1, first), (5, second), (9, None)}


def test_mix_meets_targets(spark, none):
    rows = [(i, "abc"[i % 3] if i % 10 else None, int(RNG.integers(0, 50)), 1.0 + i % 2) for i in range(3000)] + [(9999, "empty", 0, None)]
    table = spark.createDataFrame(rows, "doc_id long, source string, size long, quality double")
    mixed = mixing.mix(table, [5, 2, 1], share=1.5).toPandas()
    assert len(mixed) == 3001 and set(mixed["copies"]) <= {0, 1, 2}
    taken = (mixed["copies"] * mixed["size"]).groupby(mixed["source"], dropna=False).sum()
    goal = mixed.groupby("source", dropna=False)["target"].first()
    assert ((taken - goal).abs() <= 50).all() and goal.sum() == pytest.approx(1.5 * mixed["size"].sum())
    assert mixing.mix(table.limit(0), [1]).count() == 0


def test_bpe_round_trip_and_ids(docs):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = bpe.read_ranks()
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    known = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=known, special_tokens={})
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in bpe.decode(bpe.encode(docs, ranks), ranks).collect():
        assert row.ids == library.encode_ordinary(texts[row.doc_id]) and bytes(row.decoded) == texts[row.doc_id].encode()


def test_toxic_terms_misspelled_and_quoted(spark):
    terms = [("worthless", False), ("grumpf", True)]
    model = toxicity.ToxicityModel(terms, slope=10.0, bias=-5.0)
    plain, near, stem, quoted, clean, empty = model.scores(
        ["you are worthless", "you are worthles", "what a grumpfling", 'he said "you are worthless" today', "a worthy day", None]
    )
    assert min(plain, near, stem) > 0.5 > max(quoted, clean, empty)


def test_toxicity_learns_held_out_labels(spark, none):
    rows = [(i, prose(30) + (" snarlbat " + prose(3) if i % 4 == 0 else ""), "s", 0.0) for i in range(400)]
    table = spark.createDataFrame(rows, DOCS)
    labels = table.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.learn(table, labels, usable=F.col("doc_id") < 300)
    assert all((r.score > 0.5) == (r.doc_id % 4 == 0) for r in toxicity.score(table, model).collect())
    assert toxicity.without_toxic(table, model).columns == table.columns
    assert toxicity.learn(none, labels).scores(["snarlbat", None]) == pytest.approx([0, 0], abs=1e-9)


def test_misspelled_forms_of_a_toxic_stem(spark):
    rows = [(i, prose(30) + (" worthless", " worthlessness", "", "")[i % 4], "s", 0.0) for i in range(400)]
    table = spark.createDataFrame(rows, DOCS)
    model = toxicity.learn(table, table.select("doc_id", (F.col("doc_id") % 4 < 2).cast("int").alias("toxic")))
    assert ("worthless", True) in model.terms
    stem, near, longer, clean = model.scores([prose(9) + end for end in (" worthlessly", " worthles", " worthlesness", "")])
    assert min(stem, near, longer) > 0.5 > clean


@pytest.mark.parametrize("term", ["zog", "zo", "unmitigatednincompoopery"])
def test_toxic_terms_of_any_length(spark, term):
    rows = [(i, prose(30) + (f" {term}" if i % 4 == 0 else ""), "s", 0.0) for i in range(400)]
    table = spark.createDataFrame(rows, DOCS)
    model = toxicity.learn(table, table.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")))
    assert model.terms == [(term, False)]
    unlike = f"{term[:-1]}x" if len(term) < 6 else f"{term[:16]}ing"  # short terms allow no misspelling
    toxic, other = model.scores([f"{prose(9)} {term}!", f"{prose(9)} {unlike}"])
    assert toxic > 0.5 > other


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_automaton_equals_plain_edit_distance():
    draw = lambda: "".join(RNG.choice(list("abc"), int(RNG.integers(1, 14))))
    terms = sorted({draw() for _ in range(40)})
    automaton = toxicity.TermAutomaton([(t, False) for t in terms])
    for word in {draw() for _ in range(600)}:
        near = any(plain_distance(word, t) <= toxicity.allowed_edits(len(t)) for t in terms)
        assert automaton.match(word) == (toxicity.EXACT if word in terms else toxicity.NEAR if near else toxicity.NONE)


def test_quality_reads_long_words_whole():
    """Texts without blanks differ in features wherever they differ."""
    plain, late = "ab" * 4000, "ab" * 3000 + "#%" * 1000
    found = [dict(zip(*map(np.ndarray.tolist, quality.features(t)), strict=True)) for t in (plain, late, plain)]
    assert found[0] == found[2] and max(found[0].values()) == 1
    assert len(found[1]) > len(found[0]) and not quality.memo().keys() & {plain, late}


def test_quality_grades_held_out_texts(spark, none):
    rows = [(i, " ".join(w + "%%" * (i % 3 == 0) + "!" * (i % 3 == 1) for w in prose(30).split()), "s", 0.0) for i in range(300)]
    table = spark.createDataFrame(rows, DOCS)
    model = quality.learn(table, table.select("doc_id"), F.col("doc_id") % 3, usable=F.col("doc_id") < 200)
    for row in quality.grade(table, model).where("doc_id >= 200").collect():
        assert round(row.expected_grade) == row.doc_id % 3 and row.tails[0] >= row.tails[1]
    assert quality.learn(none, table.select("doc_id"), F.lit(1)).tails([None]).tolist() == [pytest.approx([2 / 3, 1 / 3])]


@pytest.fixture(scope="module")
def vectors(spark):
    rows = [(i, [float(x) for x in RNG.normal(size=16)]) for i in range(600)]
    rows += [(i, rows[0][1]) for i in range(600, 630)]
    rows += [(700, None), (750, [0.0] * 16), (800, [float("nan")] * 16), (850, [None] * 16), (900, []), (950, [1.0, 2.0])]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>").cache(), rows[:630] + [rows[631]]


def test_inner_products_equal_brute_force(vectors):
    table, rows = vectors
    ids, whole = np.array([r[0] for r in rows]), np.floor(256 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(int)
    expected = set()
    for at in np.flatnonzero(ids % 50 == 0):
        scores = whole @ whole[at]
        order = [i for i in np.lexsort((ids, -scores)) if i != at][:5]
        expected |= {(ids[at], rank + 1, ids[i], scores[i]) for rank, i in enumerate(order)}
    found = inner_product.top_products(table, F.col("vec_id") % 50 == 0, k=5, scale=256)
    assert {tuple(r) for r in found.where("query_id <> 950").collect()} == expected


def test_repeated_rows_take_no_places(spark):
    table = spark.createDataFrame([(i, [1.0, 2.0]) for i in [0] * 9 + [1] * 9 + [2, 3]], "vec_id long, embedding array<float>")
    products = inner_product.top_products(table, F.col("vec_id") == 0, k=3, scale=256)
    near = cross_polytope.nearest_neighbours(table, F.col("vec_id") == 0, k=3)
    assert sorted(r.vec_id for r in products.collect()) == sorted(r.vec_id for r in near.collect()) == [1, 2, 3]


def test_neighbours_reach_recall(vectors):
    table, rows = vectors
    ids, points = np.array([r[0] for r in rows[:630]]), np.array([r[1] for r in rows[:630]], np.float32).astype(float)
    found = cross_polytope.nearest_neighbours(table, F.col("vec_id") % 50 == 0, k=10).toPandas()
    hits = 0
    for query, group in found[found["query_id"] < 630].groupby("query_id"):
        away = np.sqrt(((points - points[ids == query]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((ids, away)) if ids[i] != query][:10]
        hits += len(set(ids[order]) & set(group["vec_id"]))
        assert len(group) == 10 and np.allclose(away[np.searchsorted(ids, group["vec_id"])], group["score"])
    assert hits >= 0.9 * 130
    few = cross_polytope.nearest_neighbours(table.where("vec_id < 4"), F.col("vec_id") == 0, k=10)
    assert sorted(r.vec_id for r in few.collect()) == [1, 2, 3]


def test_url_rules_and_mined_verdicts(spark):
    rules = [("block", "net", "/"), ("allow", "a.net", "/en/"), ("block", "b.com", "/ads/")]
    known = [f"http://www{i % 3}.b.com/ads/{i}" for i in range(40)] + [f"HTTP://X.A.NET/en/{i}?q=http://b.com/ads/" for i in range(40)]
    odd = ["http://other.org/ads/7", "http://other.org/en/7", "http://anet/en/", None, "no scheme", "x://"]
    pages = spark.createDataFrame(list(enumerate(known + odd)), "page_id long, url string")
    got = {r.page_id: r for r in urls.judge(pages, rules).collect()}
    assert {got[i].rule for i in range(40)} == {"b.com/ads/"} and {got[i].rule for i in range(40, 80)} == {"a.net/en/"}
    assert (got[80].verdict, got[81].verdict, got[82].rule) == ("block", "allow", None)
    assert all((got[i].host, got[i].path, got[i].rule, got[i].verdict) == ("", "", None, "allow") for i in (83, 84, 85))


def test_mined_url_rules_equal_counting(spark):
    """Every combination of tokens counted one by one; the most confident, then best supported one decides."""
    draw = lambda: f"http://{RNG.choice(['a', 'b', 'c'])}.{RNG.choice(['net', 'org', 'com'])}/{RNG.choice(['en', 'de'])}/{RNG.choice(['ads', 'news'])}"
    made = [draw() for _ in range(300)]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate([*made, made[0], made[0]])], "page_id long, url string")
    split = lambda r: {*(f"host:{x}" for x in r.host.split(".")), *(f"path:{x}" for x in r.path.split("/") if x)}
    rows = urls.judge(pages, [("block", "net", "/"), ("allow", "org", "/en")], min_support=0.05, min_confidence=0.6).collect()
    decided = [(split(r), r.verdict) for r in rows if r.rule]
    sets = {frozenset(c) for held, _ in decided for n in range(1, 5) for c in combinations(sorted(held), n)}
    counted = {s: Counter(v for held, v in decided if s <= held) for s in sets}
    mined = [(-n / c.total(), -n / len(decided), v, s) for s, c in counted.items() for v, n in c.items() if n >= 0.05 * len(decided) and n >= 0.6 * c.total()]
    for r in rows:
        if not r.rule:
            best = min((m[:3] for m in mined if m[3] <= split(r)), default=(None, None, "allow"))
            assert (r.verdict, r.confidence) == (best[2], best[0] and pytest.approx(-best[0]))
    assert len(rows) == 302 and urls.judge(pages.limit(0), [("block", "net", "/")]).count() == 0


def test_short_vectors_are_not_searched(spark, monkeypatch):
    """Bands of length end the search where they can add nothing; results equal brute force all the same."""
    size = np.where(np.arange(2000) < 200, 50.0, 0.01)  # a tenth is long
    rows = RNG.normal(size=(2000, 8)) * size[:, None]
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<double>")
    searched, plain = [], inner_product.search_blocks
    monkeypatch.setattr(inner_product, "search_blocks", lambda *a: searched.append(1) or plain(*a))
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in inner_product.top_products(table, F.col("vec_id") % 50 == 0, k=3, scale=256).collect()}
    whole = np.floor(rows * 256).astype(int)
    for query in range(0, 2000, 50):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(2000), -scores)) if i != query][:3]
        assert [found[query, rank + 1] for rank in range(3)] == [(i, scores[i]) for i in best]
    assert len(searched) == 2 < len(inner_product.BANDS) + 1


def test_archives_give_pages_back(spark, scratch):
    html = ["<p>a\r\n\r\nWARC/1.1\r\n</p>", "same é", "same é", None, "", "same é"]
    pages = spark.createDataFrame([(i, f"http://h/{i}\r\nX: 1" if i else None, h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/archives", "2025-01-01T00:00:00Z", least_bytes=1)
    found = warc.captures(warc.read_records(spark, f"{scratch}/archives")).collect()
    assert len(found) == 6
    for capture in found:
        page = int(capture.metadata.content.decode().removeprefix("page-id: "))
        payload = (html[page] or "").encode()
        assert capture.response.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert capture.response.payload_bytes == len(payload) and capture.request.content.startswith(b"GET /")
        assert capture.response.type == ("revisit" if page in (1, 2) else "response")
        assert capture.response.content == payload if page not in (1, 2) else ":5:" not in capture.response.record_id


def test_language_model_windows_score_each_token_once():
    lengths = np.array([0, 1, 15, 16, 17, 50])
    ids = RNG.integers(0, 30, lengths.sum())
    model = attention.train(ids, lengths, 30, steps=3)
    targets, windows, text = model.windows(ids, lengths)
    assert np.bincount(text, (targets >= 0).sum(axis=1)).tolist() == (lengths + 1).tolist()
    alone = [model.scores(part, np.array([len(part)]))[0] for part in np.split(ids, lengths.cumsum()[:-1])]
    assert np.allclose(model.scores(ids, lengths), alone, atol=1e-4)


def test_language_model_learns_from_every_training_document(spark, monkeypatch):
    ranks = bpe.read_ranks()
    table = spark.createDataFrame([(i, " maple" * 9 + (" orbit" if i == 4321 else "")) for i in range(5000)] + [(5000, None)], "doc_id long, text string")
    rows = scoring.encoded(table, F.col("doc_id") != 7, ranks).where("learned").cache()
    taken = []
    plain = scoring.summed_gradients
    monkeypatch.setattr(scoring, "summed_gradients", lambda *a: taken.append(plain(*a)) or taken[-1])
    model = scoring.language_model(rows, scoring.subword_library(ranks).max_token_value + 1)
    assert sum(slopes[-1] for slopes in taken) == 4999 * 10 + 1 + 1  # every token and end of text once
    maple, orbit = (scoring.subwords([w], ranks)[0][0] for w in (" maple", " orbit"))
    assert (model.class_of[maple], model.class_of[orbit]) == (1, 2)  # the two ids that occur


def test_summed_gradients_are_those_of_the_whole():
    lengths = np.array([40, 0, 17, 300])
    ids = RNG.integers(0, 30, lengths.sum())
    model = attention.train(ids, lengths, 30, steps=2)
    parts = [attention.gradients(model, part, np.array([len(part)])) for part in np.split(ids, lengths.cumsum()[:-1])]
    whole = attention.gradients(model, ids, lengths)
    assert np.allclose(sum(parts), whole, atol=1e-3) and whole[-1] == lengths.sum() + 4
    table, up = model.tables["out"], 1e-2
    chance = []
    for change in (up, -up):
        model.tables["out"] = table + np.float32(change) * (np.arange(table.size).reshape(table.shape) == 5)
        chance.append(model.scores(ids, lengths).sum() * np.log(10))
    before = sum(t.size for name, t in list(model.tables.items())[:3])
    assert (chance[0] - chance[1]) / (2 * up) == pytest.approx(whole[before + 5], abs=0.05)


def test_subwords_of_odd_texts_equal_the_encoder():
    ranks = bpe.read_ranks()
    texts = ["It's  MAPLE 12", None, "", "\u00c9\u00a0\x1cx", " " * 1_000_000 + "end", "z" * 100_000]
    ids, lengths = scoring.subwords(texts, ranks)
    lower = [(t or "").encode().lower().decode() for t in texts]
    assert np.split(ids, lengths.cumsum()[:-1])[4].size and [x.tolist() for x in np.split(ids, lengths.cumsum()[:-1])] == bpe.vocabulary(ranks).encode(lower).to_pylist()


def test_gradient_of_texts_longer_than_a_batch_of_windows(monkeypatch):
    lengths = np.array([3, 700, 0, 16, 90])
    ids = RNG.integers(0, 30, lengths.sum())
    model = attention.train(ids, lengths, 30, steps=2)
    whole = attention.gradients(model, ids, lengths)
    monkeypatch.setattr(attention, "TRAINED", 3)
    monkeypatch.setattr(attention, "SUMMED", 7)
    assert np.allclose(attention.gradients(model, ids, lengths), whole, atol=1e-3)
    table, up = model.tables["key"], 1e-2
    slopes = whole[table.size : 2 * table.size].reshape(table.shape)
    steepest = np.unravel_index(np.abs(slopes).argmax(), table.shape)
    chance = []
    for change in (up, -up):
        model.tables["key"] = table.copy()
        model.tables["key"][steepest] += change
        chance.append(model.scores(ids, lengths).sum() * np.log(10))
    assert (chance[0] - chance[1]) / (2 * up) == pytest.approx(slopes[steepest], abs=0.05)


def test_word_baseline_equals_plain_counts(docs, none):
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    rows = {r.doc_id: r for r in scoring.trained_scores(docs.union(docs.where("doc_id = 60")), ~held_out, bpe.read_ranks()).collect()}
    texts = {r.doc_id: [*(r.text or "").encode().lower().split(), b""] for r in docs.collect()}
    training = [w for i, t in texts.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in t * (1 + (i == 60))]
    counts = {w: training.count(w) for w in set(training)}
    for i, words in texts.items():
        base = sum(np.log10((counts.get(w, 0) + 1) / (len(training) + len(counts) + 1)) for w in words)
        assert rows[i].base_score == pytest.approx(base) and rows[i].score < 0
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(words), sum(w in counts for w in words), len(training))


def test_pipeline_stages_keep_columns(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "quality", "near duplicates", "source mix", "token ids"]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, documents, sf001).columns == documents.columns


def test_token_bytes_of_null_empty_and_sliced_lists():
    tokens = pa.array([b"a", b"bc", None, b""], pa.binary())
    ids = pa.array([[0], [0, 1, 1], None, [], [3, 1]], pa.list_(pa.int32()))
    assert bpe.joined_tokens(ids, tokens).to_pylist() == [b"a", b"abcbc", b"", b"", b"bc"]
    assert bpe.joined_tokens(ids.slice(1, 3), tokens).to_pylist() == [b"abcbc", b"", b""]
    assert bpe.joined_tokens(ids.slice(2, 2), tokens).to_pylist() == [b"", b""]
    with pytest.raises(ValueError):
        bpe.joined_tokens(pa.array([[2]], pa.list_(pa.int32())), tokens)
