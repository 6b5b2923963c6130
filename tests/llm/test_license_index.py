"""Licence phrases against a plain search, and labels that don't depend on the corpus. Made-up texts."""

from __future__ import annotations

import random
import re

from unifeed.llm import licenses

ROWS = "doc_id long, text string, labels string"


def test_labels_do_not_depend_on_other_documents(spark):
    notices = {"mit": "Under the MIT License.", "apache-2.0": "Licensed under the Apache License, Version 2.0",
               "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted",
               "gpl": "you can redistribute it and/or modify it under the terms of the GNU General Public License "
                      "as published by the Free Software Foundation"}
    for label, text in notices.items():
        for share in (1, 50, 100):  # per cent of the corpus that carries the notice
            docs = [(i, text if i < share else f"nothing {i}", "x") for i in range(100)]
            got = licenses.scan_licenses(spark.createDataFrame(docs, ROWS)).where("labels != ''").collect()
            assert len(got) == share and all(label in r.labels.split(",") for r in got)


def test_phrases_equal_a_plain_search(spark):
    draw = random.Random(6)
    pieces = ["cc", "BY", "general", "public", "license", "All", "rights", "reserved", "-", ". ", "é", "x"]
    texts = [" ".join(draw.choices(pieces, k=draw.randrange(40))) for _ in range(150)]
    texts += [None, "", "cc by " * 30_000]
    rows = licenses.scan_licenses(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], ROWS)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in texts[r.doc_id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        hits = [(i, label) for phrase, label in licenses.PHRASES.items() for n in [len(phrase.split())]
                for i in range(len(words) - n + 1) if words[i:i + n] == phrase.split()]
        starts = [i for i, _ in hits]
        assert (r.n_words, r.n_base) == (len(words), len(hits))
        assert (r.first_word, r.last_word) == (min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in hits}))
        assert {label for _, label in hits} <= set(r.labels.split(","))
