"""Spelling groups against a comparison of every two words. All words are made up for the tests."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from unifeed.llm import spellings

ROWS = "doc_id long, text string, word string, n int, form string"


def plain_groups(texts: list[tuple], least: int, slip_every: int) -> set[tuple]:
    counts: Counter[str] = Counter()
    for doc_id, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            if slip_every and h % slip_every == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += 1
    n = {w: c for w, c in counts.items() if len(w) >= 5 and c >= least}

    def near(a: str, b: str) -> bool:
        if len(a) > len(b):
            a, b = b, a
        if a == b or len(b) - len(a) > 1:
            return False
        k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        return a[k + (len(a) == len(b)):] == b[k + 1:]

    others = {w: [v for v in n if near(w, v)] for w in n}
    form = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in others.items() if vs}
    form = {w: f for w, f in form.items() if n[f] >= 2 * n[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(others[w]), n.get(form.get(w))) for w in n}


def test_equals_every_pair_compared(spark, monkeypatch):
    draw = random.Random(8)
    parts = ["ab", "ba", "an", "ÿé", "na", "aa", "x", "Ba", "×", "ñ"]
    words = ["".join(draw.choice(parts) for _ in range(draw.randrange(1, 7))) for _ in range(300)]
    words += ["aaaaa", "aaaaaa", "aaaaaaa", "aaaaaaaaaaaaaaaaaaaa", "aaaaaaaaaaaaaaaaaaaaa"]
    texts = [(i, " ".join(draw.choices(words, weights=range(1, len(words) + 1), k=200))) for i in range(60)]
    texts += [(60, None), (61, ""), (62, "Ünder\tÜNDER,under ünder ünder"), (63, "z" * 4000)]
    rows = [(i, t, "w", 1, "f") for i, t in texts]
    want = plain_groups(texts, 3, 13)
    assert sum(f is not None for _, f, *_ in want) > 20
    for most in (50_000, 60, 1):  # every gram frequent, some, none
        monkeypatch.setattr(spellings, "frequent_grams",
                            lambda w, longest, real=spellings.frequent_grams, most=most: real(w, longest, most))
        got = spellings.group_spellings(spark.createDataFrame(rows, ROWS), slip_every=13)
        assert set(map(tuple, got.collect())) == want and got.count() == len(want)
        monkeypatch.undo()


def test_no_words(spark):
    assert spellings.group_spellings(spark.createDataFrame([], ROWS)).count() == 0
    few = spark.createDataFrame([(None, "alone alone alone", "w", 1, "f")], ROWS)
    assert [tuple(r) for r in spellings.group_spellings(few).collect()] == [("alone", None, "alone", 3, 0, None)]
