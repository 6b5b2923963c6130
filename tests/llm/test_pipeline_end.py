"""The last stage gives ids and the text they decode to. The text is made up."""

from __future__ import annotations

import corpus_pipeline
from unifeed.llm import bpe


def test_ids_come_with_their_text(spark):
    docs = spark.createDataFrame([(1, "some words here", 5), (1, None, 9)], "doc_id long, text string, slot long")
    got = corpus_pipeline.encode(spark, docs, "").select("doc_id", "ids", "text", "slot")
    want = {r.text for r in bpe.detokenize(got, bpe.read_vocabulary()).collect()}
    assert {r.text for r in got.collect()} == want and {r.slot for r in got.collect()} == {5, 9}
