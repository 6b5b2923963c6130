"""Near-duplicates where a doc_id repeats with different texts. All texts are made up."""

from __future__ import annotations

import random

from unifeed.llm import neardup


def test_a_link_of_either_text_holds(spark):
    draw = random.Random(4)
    rows, want = [], {}
    for i in range(0, 80, 2):
        words = [draw.choice("abcdefgh") + str(draw.randrange(400)) for _ in range(120)]
        other = [None, "", "short", " ".join(draw.choices("klmnop", k=3000))][i // 2 % 4]
        texts = [" ".join(words), other]
        draw.shuffle(texts)
        rows += [(i, t) for t in texts] + [(i + 1, " ".join(words[:-1] + ["changed"])), (i + 1, None)]
        want |= {i: i, i + 1: i}
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = neardup.near_duplicates(table).collect()
    assert len(got) == len(rows)
    # the one-word texts are copies of each other, and so are their documents' groups
    short = min(i for i, t in rows if t == "short")
    shorts = {i for i, t in rows if t == "short"}
    want = {i: short if g in shorts else g for i, g in want.items()}
    assert {(r.doc_id, r.component_id) for r in got} == set(want.items())
