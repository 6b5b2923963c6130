"""Quality statistics against plain counts. All texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

from unifeed.llm import quality

ODD = [None, "", " \n\t", "# * $ é\n# * $ é\n\nlast", "one two three one two three", "a\x0bb\x1cc\xa0d", "x " * 3000]


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated))


def test_statistics_equal_plain_counts(spark):
    draw = random.Random(5)
    texts = ODD + ["".join(draw.choices(["a", "b", "é", "#", " ", " ", "\n", "<"], k=draw.randrange(200)))
                   for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in quality.judge_quality(docs).collect():
        want = plain_counts(texts[row.doc_id] or "")
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (row.kept and row.base_failed)


def test_texts_of_one_id_are_judged_apart(spark):
    draw = random.Random(6)
    prose = [" ".join(draw.choice("abcdefgh") + str(draw.randrange(900)) for _ in range(120)) for _ in range(30)]
    rows = [(i, text) for i, text in enumerate(prose)] + [(i, "too short") for i in range(30)] + [(None, prose[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in quality.good_documents(docs).collect()]
    assert sorted(kept, key=str) == sorted([r for r in rows if r[1] != "too short"], key=str)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert quality.judge_quality(docs).count() == quality.good_documents(docs).count() == 0
