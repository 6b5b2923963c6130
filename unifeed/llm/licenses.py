"""Licence notices in documents, found through an index of their rarest words.

Each notice has a key phrase that must stand in its place. The index lists, for every word of a key
phrase, the notices that hold it and where. Of each document, the licence words that are rarest in
the corpus are looked up first: every place of such a word proposes where a notice would begin, and
the proposals of two words are intersected. The key phrase and the share of the notice that stands
there decide. Rarity only saves work: a document's labels don't depend on other documents. Three
plain phrases are counted besides, wherever they stand.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unifeed.llm.text import documents, map_rows

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# (label, notice, key phrase that must stand in its place)
NOTICES = (
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2"),
    ("bsd", "redistribution and use in source and binary forms with or without modification "
            "are permitted", "redistribution and use in source and binary forms"),
    ("cc-by-4.0", "licensed under cc by 4 0", "cc by 4"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa"),
    ("gpl-2.0", "licensed under the gnu general public license version 2",
     "general public license version 2"),
    ("gpl-3.0", "licensed under the gnu general public license version 3",
     "general public license version 3"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy",
     "permission is hereby granted free of charge"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0",
     "mozilla public license"),
    ("reserved", "all rights reserved", "all rights reserved"),
    ("mit", "the above copyright notice and this permission notice shall be included in all copies or "
            "substantial portions of the software", "this permission notice shall be included in all copies"),
    ("apache-2.0", "unless required by applicable law or agreed to in writing software distributed under "
                   "the license is distributed on an as is basis without warranties or conditions of any kind",
     "software distributed under the license is distributed on an as is basis"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the "
            "gnu general public license as published by the free software foundation",
     "under the terms of the gnu general public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without "
            "fee is hereby granted", "distribute this software for any purpose with or without fee"),
    ("unlicense", "this is free and unencumbered software released into the public domain",
     "free and unencumbered software"),
)
MIN_SCORE = 0.6

_WORD = bytes(c if 48 <= c < 58 or 97 <= c < 123 or c > 127 else c + 32 if 65 <= c < 91 else 32
              for c in range(256))


def license_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and digits and of non-ASCII characters, A-Z lower-cased."""
    return text.translate(_WORD).split()


def places(words: list[bytes], phrase: list[bytes]) -> list[int]:
    """Every word index at which ``phrase`` starts."""
    out, at, last = [], -1, len(words) - len(phrase)
    while True:
        try:
            at = words.index(phrase[0], at + 1)
        except ValueError:
            return out
        if at <= last and words[at:at + len(phrase)] == phrase:
            out.append(at)


class NoticeIndex:
    """Postings from each word of a key phrase to the notices that hold it and its places there."""

    def __init__(self, notices, documents_with: dict[bytes, int]):
        self.notices, self.postings = [], {}
        for number, (label, notice, key) in enumerate(notices):
            words, key_words = notice.encode().split(), key.encode().split()
            key_at = places(words, key_words)[0]
            self.notices.append((label, words, key_words, key_at))
            for at, word in enumerate(key_words, key_at):
                self.postings.setdefault(word, {}).setdefault(number, []).append(at)
        # Rarest first, as documents with the word tell; equal ones in the order of the words.
        self.by_rarity = sorted(self.postings, key=lambda w: (documents_with.get(w, 0), w))

    def starts(self, words: list[bytes], present: set[bytes]) -> dict[int, set[int]]:
        """Where each notice may begin: the places on which its two rarest key words agree."""
        open_ = {n: 2 for n, (_, _, key, _) in enumerate(self.notices) if present.issuperset(key)}
        found: dict[int, set[int]] = {}
        for word in self.by_rarity if open_ else ():
            wanted = [n for n in self.postings[word] if open_.get(n)]
            at = places(words, [word]) if wanted else []
            for n in wanted:
                proposed = {place - offset for place in at for offset in self.postings[word][n]}
                found[n] = found[n] & proposed if n in found else proposed
                open_[n] -= 1
        return found

    def find(self, words: list[bytes], present: set[bytes]) -> dict[str, float]:
        """{label: greatest share of a notice's words found in place} of verified notices."""
        found: dict[str, float] = {}
        for number, starts in self.starts(words, present).items():
            label, notice, key, key_at = self.notices[number]
            for start in starts:
                at = start + key_at
                if at < 0 or words[at:at + len(key)] != key:
                    continue
                here = sum(word == words[start + i] for i, word in enumerate(notice)
                           if 0 <= start + i < len(words))
                if here >= MIN_SCORE * len(notice):
                    found[label] = max(found.get(label, 0.0), here / len(notice))
        return found


def documents_with_words(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """In how many documents each vocabulary word occurs.

    Counted over all documents; only one row per vocabulary word reaches the driver.
    """
    def count(columns):
        seen = Counter()
        for text in columns["text"]:
            seen.update(vocabulary.intersection(license_words(text)))
        yield from ((w.decode(), n) for w, n in seen.items())

    rows = (map_rows(docs.select("text"), count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).collect())
    return {r["word"].encode(): r["n"] for r in rows}


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES,
                  notices=NOTICES) -> DataFrame:
    """Licence phrases and notices of every document, one row per input row.

    A null text counts as empty: no words, no labels (empty strings), score 0. The score is
    the best-matching notice's share of words found in place, or 0.5 where only a plain
    phrase was found.
    """
    vocabulary = {w for _, _, key in notices for w in key.encode().split()}
    index = NoticeIndex(notices, documents_with_words(docs, vocabulary))
    base = [(p.encode().split(), label) for p, label in phrases.items()]

    def scan(columns):
        for doc_id, text in zip(columns["doc_id"], columns["text"]):
            words = license_words(text)
            present = set(words)
            starts, labels = [], set()
            for phrase, label in base:
                if present.issuperset(phrase) and (at := places(words, phrase)):
                    starts += at
                    labels.add(label)
            notices_found = index.find(words, present)
            score = max(notices_found.values(), default=0.5 if labels else 0.0)
            yield (doc_id, len(words), len(starts), min(starts, default=None),
                   max(starts, default=None), ",".join(sorted(labels)),
                   ",".join(sorted(labels | set(notices_found))), score)

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), scan,
                    "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, "
                    "last_word bigint, base_labels string, labels string, score double")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases, notices and a confidence score for every document in the folder."""
    return scan_licenses(documents(spark, data_dir))
