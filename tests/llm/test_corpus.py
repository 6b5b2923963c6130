"""Corpus operators against brute force, exact round trips and hand-written answers.

All texts, pages and chats here are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest

from unifeed.llm import (bpe, chats, licenses, mixing, neardup, neighbours, pages, quality, repeats,
                         urls)

DOCS = "doc_id long, text string, source string, score int, digest string"


@pytest.fixture(scope="module")
def docs(spark):
    """Random texts with copies, near copies, a shared passage, and odd rows."""
    draw = random.Random(3)
    words = lambda n: [draw.choice("abcdefgh") + str(draw.randrange(400)) for _ in range(n)]
    passage, rows = words(60), []
    for i in range(30):
        rows.append(words(draw.randrange(40, 160)) + (passage if i % 3 == 0 else []))
    rows += [rows[1], rows[1]] + [r[:-1] + ["changed"] for r in rows[2:6]] + [["one"], ["ONE"], []]
    texts = [" ".join(r) for r in rows] + [None, " \n ", "x " * 5000]
    return spark.createDataFrame([(i, t, None if i % 7 == 0 else f"s{i % 4}", 0, "d")
                                  for i, t in enumerate(texts)], DOCS).cache()


def test_near_duplicates(docs):
    sets = {}
    for r in docs.collect():
        w = (r.text or "").lower().split()
        sets[r.doc_id] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * len(sets[i] | sets[j]):
                old, new = sorted((group[i], group[j]), reverse=True)
                group = {k: new if g == old else g for k, g in group.items()}
    for crowd in (16, 2):
        got = {r.doc_id: (r.n_shingles, r.component_id)
               for r in neardup.near_duplicates(docs, crowd).collect()}
        assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_repeated_passages(docs):
    texts = {r.doc_id: (r.text or "").split() for r in docs.collect()}
    first: dict[tuple, int] = {}
    want = {}
    for i, w in sorted(texts.items()):
        gone = set()
        for k in range(len(w) - 49):
            if first.setdefault(tuple(w[k:k + 50]), i) < i:
                gone |= set(range(k, k + 50))
        want[i] = len(gone)
    for crowded in (20_000, 2):
        assert {r.doc_id: r.n_removed for r in repeats.count_repeats(docs, crowded).collect()} == want


def test_mix_reaches_its_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count() and all(r.taken <= 2 * r.size for r in rows)
    for target in {r.target for r in rows}:
        assert abs(sum(r.taken for r in rows if r.target == target) - target) <= 1
    assert sorted(rows) == sorted(mixing.mix_sources(docs).collect())


def test_quality_on_odd_texts(spark, docs):
    kept = {r.doc_id: r.kept for r in quality.judge_quality(docs).collect()}
    assert kept[0] and not kept[36] and not kept[39] and not kept[41]
    junk = spark.createDataFrame([(1, " ".join(f"w{i}$$$" for i in range(90)))], "doc_id long, text string")
    assert not quality.judge_quality(docs.select("doc_id", "text").union(junk)).where(
        "doc_id = 1 and n_symbols > 0").first().kept


def test_licenses(spark):
    texts = ["x All Rights Reserved. y CC-BY", "Released under the MIT License.", None, "by cc"]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = [tuple(r)[1:7] for r in rows.orderBy("doc_id").collect()]
    assert got == [(7, 2, 1, 5, "cc-by,reserved", "cc-by,reserved"), (5, 0, None, None, "", "mit"),
                   (0, 0, None, None, "", ""), (2, 0, None, None, "", "")]


def test_tokens_equal_the_reference_library():
    tokenizers = pytest.importorskip("tokenizers")
    specification = bpe.read_vocabulary()
    reference, own = tokenizers.Tokenizer.from_str(specification.decode()), bpe.WordEncoder(specification)
    draw = random.Random(1)
    for _ in range(3000):
        text = "".join(draw.choices("abcdehlnorst'ABCÉßΣσ012!?.,<|> \n", k=draw.randrange(40)))
        text += draw.choice(["", "<|endoftext|>", "'LL"])
        ids = reference.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text.encode()), "<u4").tolist() == ids
        assert own.decode(own.encode(text.encode())).decode() == reference.decode(ids, skip_special_tokens=False)


def test_article_text(spark):
    page = ("<html><head><title>t</title></head><body><nav><ul><li><a href='/'>Home</a></ul></nav>"
            "<article><h1>A &amp; B</h1><p><b>First  line here.<br><p>Second\nline of the story.</article>"
            "<footer>&copy; someone</footer><script>x='<p>no</p>'</script>")
    rows = spark.createDataFrame([(1, "u", page), (2, None, None)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in pages.extract_text(rows).collect()} == {
        1: "A & B\nFirst line here.\nSecond line of the story.", 2: ""}


def test_neighbours_recall_and_ties(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(600, 8)).round(3)
    vectors[100:300] = vectors[0]  # one vector that a third of the rows repeat
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 8), (902, [None] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), 5).collect()
    found = 0
    for q in range(0, 600, 20):
        score = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(600), -score.round(9))) if i != q][:5]
        found += len(set(best) & {r.vec_id for r in got if r.query_id == q})
    assert found >= 0.9 * 5 * 30 and len(got) == 5 * 30


def test_chats_keep_maximal_conversations(spark):
    turn = lambda c, *texts: [(c, i, "user", t) for i, t in enumerate(texts)]
    rows = turn(1, "a", "b") + turn(2, "a", "b", "c") + turn(3, "a", "b", "c") + turn(4, "b", None)
    table = spark.createDataFrame(rows + rows[:1], "conv_id long, turn long, role string, text string")
    assert {r.conv_id: (r.n_turns, r.n_same) for r in chats.format_chats(table).collect()} == {
        2: (3, 2), 4: (2, 1)}


def test_url_rules(spark):
    links = ["https://a.Example.org/es/1?x", "http://x.org/en", "http://b.com/de/", "no url", None]
    table = spark.createDataFrame([(i, u, None) for i, u in enumerate(links)],
                                  "page_id long, url string, html string")
    got = [(r.host, r.path, r.rule, r.verdict) for r in urls.filter_urls(table).orderBy("page_id").collect()]
    assert got == [("a.example.org", "/es/1", "example.org/es/", "block"), ("x.org", "/en", "org/", "allow"),
                   ("b.com", "/de/", "com/de/", "block"), ("", "", None, "allow"), ("", "", None, "allow")]


@pytest.mark.parametrize("run", [neardup.near_duplicates, repeats.count_repeats, mixing.mix_sources,
                                 quality.judge_quality, licenses.scan_licenses])
def test_empty_tables(docs, run):
    assert run(docs.limit(0)).count() == 0
