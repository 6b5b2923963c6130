"""Order and size of the mix that documents are written in. All texts are made up."""

from __future__ import annotations

from collections import Counter

from unifeed.llm import mixing


def test_copies_follow_the_schedule(spark):
    texts = lambda n, words: [" ".join(f"w{j}" for j in range(words)) for _ in range(n)]
    rows = [("a", t) for t in texts(300, 200)] + [("b", t) for t in texts(300, 200)]
    rows += [("c", t) for t in texts(2, 30_000)] + [("c", None)]
    docs = spark.createDataFrame([(i, t, s) for i, (s, t) in enumerate(rows)],
                                 "doc_id long, text string, source string")
    got = mixing.mixed_documents(docs).collect()
    assert [r.slot for r in got] == sorted(r.slot for r in got)
    words = Counter()
    for r in got:
        words[r.source] += len(r.text.split())
        assert rows[r.doc_id][1].startswith(r.text)
    targets = {r.source: r.words for r in mixing.source_targets(mixing.sized(docs)).collect()}
    assert words == targets
    short = [r.source for r in got if r.source != "c"]
    share = short.count("a") / len(short)
    for start in range(0, len(short) - 100, 100):
        assert abs(short[start:start + 100].count("a") / 100 - share) < 0.08
