"""Searches over texts and vectors against brute force, on small tables with odd rows; all texts are made up."""

import itertools
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from revwell.llm import decontamination, hard_negatives, hilbert, phrase_index, ranked_search, terms


def words(text):
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(11)
    vocabulary = ["in", "the", "été", "Garden", "x1", "日本", "river", "stone", "of", "7"]
    rows = [(i, " ".join(rng.choice(vocabulary, int(rng.integers(1, 60))))) for i in range(150)]
    rows += [(200, None), (201, ""), (202, " .,\n"), (203, rows[3][1]), (203, rows[3][1]), (None, rows[4][1]), (204, "THE-river." * 3000)]
    return rows


@pytest.fixture(scope="module")
def items(texts):
    cut = [" ".join(texts[i][1].split()[2:25]) for i in range(0, 40, 4)]
    return [*enumerate(cut), (50, "the garden"), (51, "unheard words"), (52, None), (53, "!"), (50, "river stone of"), (None, "7 x1 7")]


def tables(spark, texts, items):
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in texts], "doc_id long, text string, items string, n_words int").repartition(3)
    return docs, spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, doc_id int")


@pytest.mark.parametrize("portion", [terms.PORTION, 300])
def test_overlaps_against_brute_force(spark, texts, items, portion, monkeypatch):
    monkeypatch.setattr(terms.portions, "__defaults__", (portion,))
    docs, wanted = tables(spark, texts, items)
    phrases = {}
    for i, t in items:
        found = words(t)
        for at in range(max(1, len(found) - 5) if found else 0):
            phrases.setdefault(tuple(found[at : at + 6]), set()).add(str(i))
    expected = Counter()
    for i, t in texts:
        found, hit, own = words(t), set(), set()
        for size in {len(p) for p in phrases}:
            for at in range(len(found) - size + 1):
                if tuple(found[at : at + size]) in phrases:
                    hit |= set(range(at, at + size))
                    own |= phrases[tuple(found[at : at + size])]
        expected[i, t, len(found), tuple(sorted(hit)), tuple(sorted(own))] += 1
    rows = decontamination.overlaps(docs, wanted, window=6).collect()
    got = Counter((r.doc_id, r.text, r.n_words, tuple(n for s in r.spans for n in range(s.start, s.end)), tuple(r["items"])) for r in rows)
    assert got == expected
    assert all(a.end < b.start for r in rows for a, b in itertools.pairwise(r.spans))


def test_spans_are_cut_out_with_what_is_between(spark):
    docs, items = tables(spark, [(1, "Été: one, TWO - three; four"), (2, "one two"), (3, None)], [(1, "one two three")])
    got = {r.doc_id: r.text for r in decontamination.drop_overlaps(docs, items).collect()}
    assert got == {1: "Été: ; four", 2: "one two", 3: None}
    assert decontamination.overlaps(docs.limit(0), items).count() == 0
    assert decontamination.overlaps(docs, items.limit(0)).where("n_words > 0 and size(spans) = 0").count() == 2


def test_phrase_index_finds_all_places():
    rng = np.random.default_rng(2)
    for size in (1, 2, 9, 40, 300):
        symbols = np.append(rng.integers(0, 4, size), 0).astype(np.int32)
        index = phrase_index.PhraseIndex(symbols)
        for length in (1, 2, 5):
            phrases = np.array(list(itertools.product([1, 2, 3, 4], repeat=length))[:300], np.int32)
            which, at = index.find(phrases)
            places = [(p, i) for p, own in enumerate(phrases) for i in range(size + 2 - length) if (symbols[i : i + length] == own).all()]
            assert sorted(zip(which.tolist(), at.tolist(), strict=True)) == places


def test_ranked_search_against_brute_force(spark, texts, items):
    docs, wanted = tables(spark, texts, items)
    counts = [(i, len(words(t)), Counter(words(t))) for i, t in texts]
    with_terms, total = sum(n > 0 for _, n, _ in counts), sum(n for _, n, _ in counts)
    held = Counter(w for _, _, own in counts for w in own)
    terms_of = {}
    for i, t in items:
        terms_of.setdefault(i, set()).update(words(t))
    expected = []
    for item, own in terms_of.items():
        scores = []
        for i, n, found in counts:
            spread = 10 + 90 * n * with_terms // total
            gains = [
                math.floor(1000 * math.log((2 * with_terms + 2) / (2 * held[w] + 1))) * (10**9 * found[w] // (1000 * found[w] + 8 * spread))
                for w in own & found.keys()
            ]
            if sum(gains):
                scores.append((-sum(gains), i is None, i))
        expected += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:4], 1)]
    got = ranked_search.search(docs, wanted, k=4).collect()
    assert Counter(map(tuple, got)) == Counter(expected)
    assert ranked_search.search(docs.limit(0), wanted).count() == ranked_search.search(docs, wanted.limit(0)).count() == 0


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 1), (2, 4), (3, 2), (4, 2)])
def test_neighbours_on_the_curve_are_neighbours(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = [k.tobytes() for k in hilbert.curve_keys(cells, bits)]
    along = cells[sorted(range(len(keys)), key=keys.__getitem__)]
    assert len(set(keys)) == len(keys) and (np.abs(np.diff(along, axis=0)).sum(1) == 1).all()


def test_hard_negatives_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "REGION", 60)
    monkeypatch.setattr(hard_negatives, "BLOCK", 16)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 6)) * 3
    labels = rng.integers(0, 5, 400)
    points = centres[labels] + rng.normal(size=(400, 6))
    points[100:180] = points[100]  # many equal vectors
    labels[::9] = 1
    rows = [(i, p.tolist(), int(n), "x") for i, (p, n) in enumerate(zip(points, labels, strict=True))]
    rows += [(1000, None, 1, ""), (1001, [float("nan")] * 6, 1, ""), (1002, [None] * 6, 1, ""), (1003, [1.0], 1, ""), (1004, [1.0] * 6, None, "")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, mark string").repartition(3)
    whole, ids = np.floor(points * 16).astype(int), np.arange(400)
    expected = []
    for anchor in range(0, 400, 20):
        score = whole @ whole[anchor]
        order = [i for i in np.lexsort((ids, -score)) if i != anchor]
        for positive in [i for i in order if labels[i] == labels[anchor]][:5]:
            fits = [i for i in order if labels[i] != labels[anchor] and 50 * score[positive] <= 100 * score[i] <= 95 * score[positive]]
            expected += [(anchor, positive, rank, i, score[positive], score[i]) for rank, i in enumerate(fits[:3], 1)]
    got = hard_negatives.mine(vectors, F.col("vec_id") % 20 == 0, scale=16).collect()
    assert len(expected) > 100 and sorted(map(tuple, got)) == sorted(expected)
    assert hard_negatives.mine(vectors.limit(0), F.lit(True)).count() == 0
