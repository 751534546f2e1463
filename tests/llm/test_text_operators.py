"""Text operators on small, odd tables against plain Python or the tokenizers library; all texts are made up."""

import hashlib
import os
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revwell.llm import (
    exact_dedup,
    line_templates,
    near_duplicates,
    packing,
    sharding,
    storage,
    token_files,
    toxicity,
    url_rules,
    vector_search,
    word_bpe,
)

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

ODD = [
    (1, "The quick brown fox"),
    (2, None),
    (3, ""),
    (4, "  two  spaces\n\n and\ttabs "),
    (5, "don't STOP 1234 été Σίσυφος 日本語 😀"),
    (6, "a<|endoftext|>b <|startoftext|> \x1c c"),
    (7, "long text " * 3000),
    (8, "The quick brown fox"),
    (8, "The quick brown fox"),
    (None, "no id"),
]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, with extra columns whose names the operators use themselves."""
    rows = [(i, t, 0, "x") for i, t in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, shard int, digest string").repartition(3)


def ids_of(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def test_packing_places_every_id_once(spark, odd):
    rows = packing.pack_documents(odd, BYTES, window=64).collect()
    seen, used = {}, {}
    for r in sorted(rows, key=lambda r: r.start):
        seen.setdefault(r.doc_id, []).extend(np.frombuffer(r.token_ids, "<u4").tolist())
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert all(sorted(seen[i]) == sorted((ids_of(BYTES, t) + [1]) * (2 if i == 8 else 1)) for i, t in ODD)
    assert seen[5] == ids_of(BYTES, ODD[4][1]) + [1]
    for pieces in used.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64
    assert packing.pack_documents(odd.limit(0), BYTES).count() == 0


def test_best_fit_takes_the_tightest_window():
    windows = packing.OpenWindows(10)
    assert [windows.place(n) for n in (7, 6, 3, 4, 1)] == [(0, 0), (1, 0), (0, 7), (1, 6), (2, 0)]


def test_token_files_round_trip(spark, odd):
    path = storage.shared_folder(spark)
    token_files.write_token_files(odd, path, BYTES)
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 4, 5, 6, 7, 8, 8]
    texts, start = dict(ODD), 0
    for r in rows:
        ids = np.frombuffer(r.token_ids, "<u4").tolist()
        assert ids == ids_of(BYTES, texts[r.doc_id]) + [2] and (r.start, r.n_tokens) == (start, len(ids))
        start += len(ids)


@pytest.mark.parametrize("symbols", [1, 2, 3, 5000])
def test_code_is_short_and_limited(symbols):
    ids = np.random.default_rng(symbols).zipf(1.3, 20_000) % symbols
    lengths = token_files.code_lengths(np.bincount(ids))
    code = token_files.Code(lengths)
    docs = [ids[:1], ids[1:257], ids[257:], ids[:0]]
    decoded = code.decode([(len(d), *x) for d, x in zip(docs, code.encode(docs), strict=True)])
    assert all((a == b).all() for a, b in zip(docs, decoded, strict=True))
    assert lengths.max() <= token_files.MAX_BITS and (0.5 ** lengths[lengths > 0]).sum() <= 1


def test_word_bpe_matches_the_library(spark, odd):
    library = Tokenizer.from_file(WORDS)
    rows = word_bpe.encode_words(odd, WORDS, decode=True).collect()
    assert sorted(map(str, rows)) == sorted(map(str, word_bpe.decode_words(word_bpe.encode_words(odd, WORDS), WORDS).collect()))
    texts = dict(ODD)
    assert len(rows) == len(ODD)
    for r in rows:
        ids = ids_of(WORDS, texts[r.doc_id])
        assert r.token_ids == ids and r.decoded == library.decode(ids, skip_special_tokens=False)


def test_word_bpe_forgets_without_loss(monkeypatch):
    """Caches that overflow all the time, and parts too long for them."""
    monkeypatch.setattr(word_bpe, "CACHED", 3)
    monkeypatch.setattr(word_bpe, "LONGEST", 4)
    with open(WORDS, encoding="utf-8") as f:
        bpe = word_bpe.WordBpe(f.read())
    for _ in range(3):
        for _, text in ODD:
            assert np.frombuffer(bpe.encode([text, "quick été", text])[0], "<i4").tolist() == ids_of(WORDS, text)
            assert len(bpe._ids) < 40 and len(bpe.trie._follows) < 4000


def test_shards_are_contiguous_and_balanced(spark):
    rows = spark.range(1000).selectExpr("id AS k", "1 + id % 97 AS size", "'x' AS slot")
    got = sorted(sharding.assign_shards(rows, "size", ["k"], 7).collect(), key=lambda r: r.k)
    assert [r.shard for r in got] == sorted(r.shard for r in got)
    sums = [sum(r["size"] for r in got if r.shard == s) for s in range(7)]
    assert max(sums) - min(sums) <= 2 * 97
    for s in range(7):
        assert [r.slot for r in got if r.shard == s] == list(range(sum(r.shard == s for r in got)))
    assert sharding.assign_shards(rows.limit(0), "size", ["k"], 7).count() == 0


def test_exact_duplicates_with_few_counters(spark, odd):
    texts = ODD + [(i, f"copy{' ' * (i % 3 + 1)}me") for i in range(20, 60)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    rows = exact_dedup.exact_duplicates(docs, counters=2).collect()
    groups = {}
    for i, t in texts:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    expected = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    assert len(rows) == len(texts)
    for r in rows:
        ids = expected[r.text_sha256]
        assert r.group_size == len(ids) and r.keep_id == min((i for i in ids if i is not None), default=None)
    assert sum(r.kept for r in rows) == len(groups)
    left = exact_dedup.drop_exact_duplicates(docs, counters=2)
    assert left.count() == len(groups) and left.columns == docs.columns


def test_recurring_templates_stay_in_the_first_document_only(spark):
    own = "nothing like this line stands anywhere else {} at all"
    texts = [(i, f"{own.format(w)}\nVisit counter says {i * 37} people were here today\nshort line") for i, w in enumerate("abc")]
    docs = spark.createDataFrame([*texts, (9, None), (10, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in line_templates.drop_recurring_lines(docs, agreement=1.0).collect()}
    assert got[0].text == texts[0][1] and got[0].dropped == []
    assert got[1].dropped == [1] and got[1].text == f"{own.format('b')}\nshort line"
    assert got[9].text is None and got[10].text == ""


def test_a_leaf_holds_several_templates(spark):
    lines = [
        "Read more about gardens in spring and summer on our pages",
        "Read more about gardens in spring and winter on other pages",
        "Read more about how engines burn their fuel without much smoke",
        "Read more about how engines burn their oil with thick smoke",
        "Read more about nothing that any of those others ever said",
    ]
    docs = spark.createDataFrame([*enumerate(lines), (None, "a line that only a text without id has")], "doc_id long, text string")
    got = {r.doc_id: r.dropped for r in line_templates.drop_recurring_lines(docs).collect()}
    assert got == {0: [], 1: [0], 2: [], 3: [0], 4: [], None: []}


def test_unrelated_short_lines_with_the_same_lead_stay(spark):
    lines = ["this is a good book", "this is a red car", "this is a red book", "this is a very old house", "this is a rather new car", "this is a red car"]
    docs = spark.createDataFrame([*enumerate(lines)], "doc_id long, text string")
    got = {r.doc_id: r.dropped for r in line_templates.drop_recurring_lines(docs).collect()}
    assert got == {0: [], 1: [], 2: [], 3: [], 4: [], 5: [0]}


def test_short_lines_go_where_chance_does_not_explain_them(spark):
    rng = np.random.default_rng(5)
    texts = []
    for i in range(60):
        lines = [" ".join(["The", *("".join(rng.choice(list("abcdefgh"), 6)) for _ in range(9))]) for _ in range(6)]
        texts.append("\n".join([*lines, *(["All rights reserved."] if i % 4 == 1 else ["The."] if i % 4 == 2 else ["}", "", "17"])]))
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.dropped for r in line_templates.drop_recurring_lines(docs).collect()}
    assert got == {i: [6] if i % 4 == 1 and i > 1 else [] for i in range(60)}


def test_url_rules(spark):
    urls = [f"https://a{i % 5}.Example.{t}/{p}/{i}?q=1" for i, (t, p) in enumerate([("net", "en"), ("net", "de"), ("com", "de"), ("org", "fr")] * 20)]
    urls += ["https://x.com/de/1", "nonsense", None, "http://net", "http://Planet/", "ftp://sub.net/#x"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    rules = [url_rules.ListedRule(*r) for r in [("block", "net", "/"), ("allow", "example.net", "/en/"), ("allow", "org", "/fr/")]]
    got = {r.url: r for r in url_rules.filter_urls(pages, rules).collect()}
    assert (got[urls[0]].rule, got[urls[0]].verdict) == ("example.net/en/", "allow")
    assert (got[urls[1]].rule, got[urls[1]].verdict) == ("net/", "block")
    assert (got["https://x.com/de/1"].rule, got["https://x.com/de/1"].verdict) == (None, "block")  # as other German pages
    assert (got[None].host, got[None].path, got["nonsense"].host) == ("", "", "")
    assert got["http://net"].rule is None and got["http://Planet/"].host == "planet" and got["http://Planet/"].rule is None
    assert got["ftp://sub.net/#x"].rule == "net/"


def test_long_urls_of_one_make_are_mined_fast(spark):
    """Every twentieth URL has the same 40 query keys; others share them with the other verdict."""
    query = "&".join(f"key{n}=1" for n in range(40))
    urls = [f"https://a{i}.{'bad' if i % 3 else 'good'}.com/x/{i}" + (f"?{query}" if i % 20 < 2 else "") for i in range(2000)]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate([*urls, "https://bad.org/new"])], "page_id long, url string")
    rules = [url_rules.ListedRule("block", "bad.com", "/"), url_rules.ListedRule("allow", "good.com", "/")]
    start = time.monotonic()
    got = {r.url: r.verdict for r in url_rules.filter_urls(pages, rules).collect()}
    assert got["https://bad.org/new"] == "block" and time.monotonic() - start < 60


def test_disguised_words_are_found(spark):
    rng = np.random.default_rng(3)
    usual = [a + b for a in ("gar", "win", "pa", "mu", "ta") for b in ("den", "dow", "per", "sic", "ble", "ter")]
    rows = []
    for i in range(400):
        words = list(rng.choice(usual, 12))
        if i % 4 == 0:
            words[int(rng.integers(12))] = "grumblesnort"
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    rows += [(900, "paper grumblesn0rt table", 0), (901, "river g r u m b l e s n o r t music", 0), (902, None, 0), (903, "", 0)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows[:300]], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, labels).collect()}
    assert all(got[i].predicted == toxic for i, _, toxic in rows[:400])
    assert got[900].predicted == got[901].predicted == 1
    assert got[902].score == got[903].score == 0
    assert toxicity.score_toxicity(docs, labels.limit(0)).where("score > 0").count() == 0


def test_copies_of_one_id_leave_room_for_other_neighbours():
    points = np.array([[0.0], *[[0.1]] * 20, [0.3], [0.2], [0.4]])
    ids = np.array([7, *[1] * 20, 1, 2, 3])
    q, p, distance = vector_search.nearest(points[:1], ids[:1], points, ids, 3)
    assert q.tolist() == [0, 0, 0] and ids[p].tolist() == [1, 2, 3] and np.allclose(distance, [0.1, 0.2, 0.4])


def test_vector_search_against_brute_force(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(600, 8)).astype("float32")
    points[50:60] = points[0]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    rows += [(1000, None), (1100, [0.0] * 8), (1200, [float("nan")] * 8), (1300, [None] * 8), (1400, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_search.search(vectors, F.col("vec_id") % 100 == 0, k=5, leaf_size=30).collect()
    hits = 0
    for q in range(0, 600, 100):
        distance = np.sqrt(((points.astype(float) - points[q].astype(float)) ** 2).sum(1))
        order = [i for i in np.lexsort((np.arange(600), distance)) if i != q][:5]
        own = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == q)
        assert [r[0] for r in own] == [1, 2, 3, 4, 5] and all(abs(distance[v] - s) < 1e-12 for _, v, s in own)
        hits += len(set(order) & {v for _, v, _ in own})
    assert hits >= 27 and len(found) == 30
    assert vector_search.search(vectors.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80), (1, 80)])
def test_linked_documents_against_brute_force(spark, words, percent):
    rng = np.random.default_rng(words)
    texts = []
    for group in range(12):
        base = [f"w{x}" for x in rng.integers(0, 300, int(rng.integers(1, 160)))]
        for _ in range(int(rng.integers(1, 9))):
            copy = list(base)
            for _ in range(int(rng.integers(0, 4))):
                copy[int(rng.integers(len(copy)))] = f"e{rng.integers(1000)}"
            texts.append(" ".join(copy))
    rows = [*enumerate(texts, 1), (500, None), (501, " \n"), (502, texts[0].upper()), (503, "lone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")

    def shingles(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()

    sets = {i: shingles(t) for i, t in rows}
    component = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((component[i], component[j]))
                component = {k: a if c == b else c for k, c in component.items()}
    got = near_duplicates.near_duplicate_groups(docs, words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), component[i]) for i in sets}
    assert near_duplicates.drop_near_duplicates(docs, words, percent).count() == len(set(component.values()))


def test_near_copies_go_row_by_row(spark):
    """Ids may repeat or be null."""
    one, other, third = (" ".join(f"{c}{n}" for n in range(60)) for c in "abc")
    rows = [(1, one), (2, one + " end"), (2, other), (3, third), (3, third + " end"), (3, third.upper())]
    rows += [(None, one + " now"), (None, "x " + " ".join(f"d{n}" for n in range(60))), (None, "y " + " ".join(f"d{n}" for n in range(60)))]
    rows += [(4, "lone words"), (4, "lone words"), (5, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = near_duplicates.drop_near_duplicates(docs).collect()
    assert sorted(r.doc_id or 0 for r in left) == [0, 0, 1, 2, 3, 4, 5]
    assert (1, one) in left and (2, other) in left and (4, "lone words") in left and (5, None) in left


def test_blocks_of_a_long_list_go_by_size(spark):
    docs = spark.createDataFrame([(i, " ".join([*(f"w{n}" for n in range(90 + i % 8)), f"e{i}"])) for i in range(2500)], "doc_id long, text string")
    sizes = {r.set_id: r.n for r in near_duplicates.document_sets(docs, 1).collect()}
    lists = {}
    for r in near_duplicates.index_lists(docs, 1, 80).where("block is not null").collect():
        lists.setdefault(r.list_id, {})[r.block] = [sizes[i] for i in r.ids]
    assert lists
    for blocks in lists.values():
        listed = [n for _, own in sorted(blocks.items()) for n in own]
        assert len(blocks) > 1 and listed == sorted(listed)


@pytest.mark.parametrize("block", [1024, 16])
def test_each_pair_of_near_copies_is_proposed_once(spark, monkeypatch, block):
    """Near copies share many index lists, cut into blocks or not; only one of these names a pair."""
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    texts = [" ".join(f"e{i}" if n in (i, i + 40) else f"w{n}" for n in range(100)) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    lists = near_duplicates.index_lists(docs, 1, 80).cache()
    sets = near_duplicates.listed_sets(docs, near_duplicates.lists_by_set(lists), 1)
    state = sets.selectExpr("set_id", "set_id as component", "set_id as anchor", "0L as apart")
    pairs = near_duplicates.proposed_pairs(lists, sets, state, 80, "all").collect()
    assert len(pairs) == len(set(pairs)) == 60 * 59 // 2


def test_columns_may_have_any_name(spark):
    names = ("_id", "_digest", "_hash", "kept_id", "Kept_Digest", "judged_id", "judged_hash", "count", "group")
    docs = spark.createDataFrame([(i, t, *names) for i, t in [(1, "a b"), (2, "a  b"), (2, "a b"), (3, "c")]], ["doc_id", "text", *names])
    for drop in (exact_dedup.drop_exact_duplicates, near_duplicates.drop_near_duplicates):
        left = drop(docs)
        assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [1, 3]


def test_copies_that_fill_all_visited_leaves(spark):
    """A query finds its 10 neighbours although 500 copies of one id are nearer than any other."""
    near = [(1, [1.0, 0.001 * (i % 7)]) for i in range(500)]
    far = [(i, [float(i), 5.0]) for i in range(2, 100)]
    vectors = spark.createDataFrame([(100, [1.0, 0.0]), *near, *far], "vec_id long, embedding array<double>")
    got = vector_search.search(vectors, F.col("vec_id") == 100, leaf_size=20).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [1, *range(2, 11)] and [r["rank"] for r in got] == list(range(1, 11))


def test_no_documents_have_no_links(spark, odd):
    assert near_duplicates.near_duplicate_groups(odd.limit(0)).count() == 0
    assert near_duplicates.near_duplicate_groups(odd).count() == len(ODD)
