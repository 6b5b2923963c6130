"""Passages of 50 words or more that repeat across documents, found exactly and removed.

Every 50-word window has a minimiser: the smallest hash among the 8-word runs inside it. Equal
windows have equal minimisers, and neighbouring windows mostly share theirs, so a run of such
windows travels as one packed string to the bucket of its minimiser, where sorting the windows
shows which of them an earlier document holds too. Two things keep the traffic small: of equal
texts only the first is compared, and only minimisers that two texts share are sent at all.
"""

from __future__ import annotations

import hashlib
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unifeed.llm.text import (documents, map_groups, map_rows, packed, signed, unpacked, window_hashes,
                              word_hashes, written)

WINDOW = 50
ANCHOR = 8
# A minimiser in more texts than this would fill one bucket: its windows are spread out one by one.
CROWDED = 20_000
FLUSH_ROWS = 20_000
KEY = ["doc_id", "digest"]


def minimisers(hashes: np.ndarray) -> np.ndarray:
    """The minimiser of every window, in text order."""
    low, size, span = window_hashes(hashes, ANCHOR), 1, WINDOW - ANCHOR + 1
    if len(low) < span:
        return low[:0]
    n = len(low) - span + 1
    while 2 * size <= span:
        low, size = np.minimum(low[:-size], low[size:]), 2 * size
    return np.minimum(low[:n], low[span - size:span - size + n])


def runs(values: np.ndarray) -> list[tuple[int, int]]:
    """[start, end) of each stretch of equal values."""
    if not len(values):
        return []
    cuts = (np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()
    return list(zip([0, *cuts], [*cuts, len(values)]))


def keyed(docs: DataFrame) -> DataFrame:
    """doc_id, a digest of the text, and the text (null reads as empty)."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), F.md5(text).alias("digest"), text.alias("text"))


def _profile(columns):
    for doc_id, digest, text in zip(columns["doc_id"], columns["digest"], columns["text"]):
        words = text.split()
        anchors = np.unique(minimisers(word_hashes(words)))
        yield (doc_id, digest, len(words), hashlib.sha256(b" ".join(words)).hexdigest(),
               signed(anchors).tolist())


def shared_anchors(profiles: DataFrame, crowded: int) -> DataFrame:
    """(doc_id, digest, anchors, crowded): minimisers that two or more of the texts hold."""
    each = profiles.select(*KEY, F.explode("anchors").alias("anchor"))
    shared = each.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    return (each.join(shared, "anchor").groupBy(*KEY, (F.col("n") > crowded).alias("crowded"))
            .agg(F.collect_list("anchor").alias("anchors")))


def _packed(columns):
    """Runs of windows with a shared minimiser, each with the words it needs as one string."""
    for doc_id, digest, text, anchors in zip(*(columns[c] for c in (*KEY, "text", "anchors"))):
        words, wanted = text.split(), set(anchors)
        low = signed(minimisers(word_hashes(words)))
        for start, end in runs(low):
            if (anchor := int(low[start])) in wanted:
                yield anchor, doc_id, digest, start, b" ".join(words[start:end + WINDOW - 1])


def _single(columns):
    """Windows with a crowded minimiser, one row each, named by 128 bits."""
    for doc_id, digest, text, anchors in zip(*(columns[c] for c in (*KEY, "text", "anchors"))):
        hashes = word_hashes(text.split())
        low = signed(minimisers(hashes))
        one, two = (signed(window_hashes(h, WINDOW)) for h in (hashes, hashes[::-1]))
        for i in np.flatnonzero(np.isin(low, anchors)).tolist():
            yield int(one[i]), int(two[len(two) - 1 - i]), doc_id, digest, i


def _repeated_spans(columns: dict[str, list]):
    """Word spans [first, last) of the windows that a smaller doc_id in the same bucket holds."""
    words = [packed.split() for packed in columns["packed"]]
    sizes = np.array([len(w) for w in words])
    row = np.repeat(np.arange(len(words)), sizes)
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    window = window_hashes(word_hashes(list(chain.from_iterable(words))), WINDOW)
    inside = np.flatnonzero(place[:len(window)] + WINDOW <= sizes[row[:len(window)]])
    row, place, window = row[inside], place[inside], window[inside]
    doc, anchor = np.array(columns["doc_id"])[row], np.array(columns["anchor"])[row]
    order = np.lexsort((doc, window, anchor))
    new = np.ones(len(order), bool)
    new[1:] = ((window[order][1:] != window[order][:-1])
               | (anchor[order][1:] != anchor[order][:-1]))
    first = doc[order][new][np.cumsum(new) - 1]
    again = np.zeros(len(order), bool)
    again[order] = doc[order] > first
    row, place = row[again], place[again]
    for a, b in runs(row * (1 << 32) + place - np.arange(len(row))):
        i = int(row[a])
        start = columns["start"][i] + int(place[a])
        yield columns["doc_id"][i], columns["digest"][i], start, start + b - a + WINDOW - 1


def repeated_spans(docs: DataFrame, crowded: int = CROWDED) -> tuple[DataFrame, DataFrame]:
    """(profiles, spans): every document's word count and digests, and its words to remove.

    ``spans`` has doc_id, digest and arrays of [first, last) word positions. It covers texts
    that differ; ``profiles.first_id`` is the smallest doc_id with exactly the same text.
    """
    texts = keyed(docs)
    profiles = written(map_rows(texts, _profile, "doc_id bigint, digest string, n_words bigint, "
                                "words_sha256 string, anchors array<bigint>"), "profiles")
    first = profiles.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    profiles = profiles.join(first, "digest")
    lists = written(shared_anchors(
        profiles.where("doc_id = first_id and n_words >= 50").dropDuplicates(KEY), crowded), "anchors")
    sent = lambda hot: (texts.join(lists.where(F.col("crowded") == hot).drop("crowded"), KEY))
    span = "doc_id bigint, digest string, first bigint, last bigint"
    packed = map_rows(sent(False), _packed, "anchor bigint, doc_id bigint, digest string, "
                      "start bigint, packed binary")
    found = map_groups(packed.repartition("anchor").sortWithinPartitions("anchor"),
                       "anchor", _repeated_spans, span, "packed", FLUSH_ROWS)
    single = map_rows(sent(True), _single,
                      "one bigint, two bigint, doc_id bigint, digest string, first bigint")
    earliest = single.groupBy("one", "two").agg(F.min("doc_id").alias("earliest"))
    spread = (single.join(earliest, ["one", "two"]).where("earliest < doc_id")
              .select(*KEY, "first", (F.col("first") + WINDOW).alias("last")))
    return profiles, (found.unionByName(spread).groupBy(KEY)
                      .agg(F.collect_list(F.struct("first", "last")).alias("spans")))


def _cut(columns):
    for doc_id, digest, text, spans in zip(*(columns[c] for c in (*KEY, "text", "spans"))):
        words = text.split()
        keep = np.ones(len(words), bool)
        for span in spans:
            keep[span["first"]:span["last"]] = False
        kept = b" ".join(w for w, k in zip(words, keep) if k)
        yield doc_id, digest, len(words) - int(keep.sum()), kept.decode()


def cut_texts(docs: DataFrame, crowded: int = CROWDED) -> tuple[DataFrame, DataFrame]:
    """(profiles, cut): ``cut`` has the number of removed words and what is left of each text
    that loses some, its words joined by one space. Whole copies are told by ``profiles``."""
    profiles, spans = repeated_spans(docs, crowded)
    cut = map_rows(keyed(docs).join(spans, KEY), _cut,
                   "doc_id bigint, digest string, n_removed bigint, kept string")
    return profiles, cut


def count_repeats(docs: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """doc_id, n_words, n_removed and a digest of the kept words of every document.

    A word goes when a 50-word window over it also starts in a document with a smaller doc_id.
    One row per input row. A null text has no words. Rows without a doc_id, and rows that repeat
    a doc_id, lose nothing to each other.
    """
    profiles, cut = cut_texts(docs, crowded)
    cut = (cut.select(*KEY, "n_removed", F.sha2("kept", 256).alias("kept"))
           .groupBy(KEY).agg(F.max("n_removed").alias("n_removed"), F.max("kept").alias("kept")))
    copy = (F.col("doc_id") > F.col("first_id")) & (F.col("n_words") >= WINDOW)
    return (profiles.join(cut, KEY, "left")
            .select("doc_id", "n_words",
                    F.when(copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0)))
                    .alias("n_removed"),
                    F.when(copy, F.sha2(F.lit(""), 256))
                    .otherwise(F.coalesce("kept", "words_sha256")).alias("kept_sha256")))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated passages; texts that lose nothing stay as they are.

    A text that loses words is left as its kept words joined by one space. Documents of which
    nothing is left go.
    """
    columns, docs = docs.columns, packed(docs)
    profiles, cut = cut_texts(docs)
    gone = profiles.where((F.col("doc_id") > F.col("first_id")) & (F.col("n_words") >= WINDOW))
    cut = (cut.groupBy(KEY).agg(F.max("kept").alias("kept_text"))
           .unionByName(gone.select(*KEY, F.lit("").alias("kept_text")).distinct())
           .toDF("cut_id", "cut_digest", "kept_text"))
    mine = (docs["doc_id"] == F.col("cut_id")) & (F.md5(docs["text"]) == F.col("cut_digest"))
    left = docs.join(cut, mine, "left").where("kept_text is null or kept_text != ''")
    return unpacked(left.withColumn("text", F.coalesce("kept_text", "text")), columns)


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document in the folder that repeat a passage of an earlier one."""
    return count_repeats(documents(spark, data_dir))
