"""Pipeline stages keep columns that are called like their own helpers."""

from __future__ import annotations

import random

import pytest

from unifeed.llm import mixing, neardup, quality, repeats

HELPERS = ["row", "size", "taken", "part", "first", "kept_text", "cut_id", "dropped", "kept_id", "kept", "others"]


@pytest.mark.parametrize("stage", [quality.good_documents, neardup.one_of_each, repeats.remove_repeats,
                                   mixing.mixed_documents])
def test_columns_survive(spark, stage):
    draw = random.Random(1)
    texts = [" ".join(draw.choice("aeiou") + str(draw.randrange(900)) for _ in range(90)) for _ in range(20)]
    rows = [(i, *[f"{h}-{i}" for h in HELPERS], t, "s", i) for i, t in enumerate([*texts, texts[0], None])]
    schema = ", ".join(["doc_id long", *[f"{h} string" for h in HELPERS], "text string", "source string", "slot int"])
    docs = spark.createDataFrame(rows, schema)
    got = stage(docs)
    assert set(got.columns) == set(docs.columns)
    kept = got.collect()
    assert kept and all(r[h] == f"{h}-{r.doc_id}" for r in kept for h in HELPERS)
