"""Licence notices in texts that use the notice's words elsewhere too. All texts are made up."""

from __future__ import annotations

from unifeed.llm import licenses


def test_rare_words_elsewhere_do_not_hide_a_notice(spark):
    texts = ["Under the MIT License. It was released in May.",
             "Permission is hereby granted, free of charge, to any person. A copy is worth obtaining.",
             "Under the MIT License."]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.labels for r in rows.collect()} == {0: "mit", 1: "mit", 2: "mit"}
