"""Groups words that differ by one typing slip with the spelling most texts use.

Near words are found through a variable-length gram index. Its dictionary holds the grams that are
frequent over all words; a word is cut, at each of its characters, into the shortest gram that is not
frequent. One edit affects only the grams that hold its place. From the word's own grams, rarest
first, follows how many an edit can affect before one must be left that both words share. Only the
lists of these few grams are merged, and each pair they give is verified.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unifeed.llm.text import arrow_schema, documents, text_bytes, written

WORD = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = bytes(c + 32 if 65 <= c < 91 else c for c in range(256))
SHORTEST = 5
# Most frequent grams of one length: bounds the dictionary that every task holds.
DICTIONARY = 50_000
# Words a task counts before it hands them on.
HELD = 500_000


def count_words(docs: DataFrame, slip_every: int = 97) -> DataFrame:
    """(word, n): lower-cased runs of Latin letters over all whole texts.

    ``slip_every`` plants spelling slips for tests of the grouping: a word loses one character
    in documents where that number divides the checksum of doc_id and word. 0 plants none.
    """
    target = arrow_schema(docs.sparkSession, "word string, n bigint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def held() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()),
                                               pa.array(counts.values(), pa.int64())], schema=target)

        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                for doc_id, text in zip(part.column(0).to_pylist(), text_bytes(part.column(1))):
                    found = WORD.findall(text.translate(LOWER).decode())
                    counts.update(found)
                    if slip_every:
                        _plant_slips(counts, Counter(found), doc_id, slip_every)
                if len(counts) > HELD:
                    yield held()
                    counts.clear()
        yield held()

    return (docs.select("doc_id", "text").mapInArrow(run, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _plant_slips(counts: Counter, found: Counter, doc_id: int | None, every: int) -> None:
    """Count the words of one document that get a slip under their new spelling."""
    seed = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
    for word in [w for w in found if zlib.crc32(w.encode(), seed) % every == 0]:
        at = zlib.crc32(word.encode(), seed) % len(word)
        counts[word] -= found[word]
        counts[word[:at] + word[at + 1:]] += found[word]


def frequent_grams(words: DataFrame, longest: int, most: int = DICTIONARY) -> dict[str, int]:
    """Grams shorter than ``longest`` that start more than 1 in ``most`` places of all words.

    At most ``most`` grams of each length, however many words there are.
    """
    marked = words.select(F.concat(F.lit("^"), "word", F.lit("$")).alias("w"))
    places = marked.agg(F.sum(F.length("w") - 1)).first()[0] or 0
    grams = F.flatten(F.transform(
        F.sequence(F.lit(1), F.length("w") - 1),
        lambda at: F.transform(F.sequence(F.lit(2), F.least(F.lit(longest - 1), F.length("w") - at + 1)),
                               lambda size: F.col("w").substr(at, size))))
    counts = marked.select(F.explode(grams).alias("gram")).groupBy("gram").count()
    return {r["gram"]: r["count"] for r in counts.where(F.col("count") * most > places).collect()}


class GramCutter:
    """Cuts words into variable-length grams and picks the lists to merge."""

    def __init__(self, frequent: dict[str, int], longest: int):
        self.frequent, self.longest = frequent, longest
        self.rare = min(frequent.values(), default=0)

    def grams(self, word: str) -> list[tuple[int, int]]:
        """(start, end) of the gram at every character but the last of the marked word."""
        out = []
        for start in range(len(word) - 1):
            end = start + 2
            while end < min(start + self.longest, len(word)) and word[start:end] in self.frequent:
                end += 1
            out.append((start, end))
        return out

    def rarity(self, gram: str) -> int:
        """An upper bound for the gram's frequency; the same for every word that holds it."""
        known = self.frequent.get(gram)
        return known if known else min(self.frequent.get(part, self.rare) for part in (gram[1:], gram[:-1]))

    def keys(self, word: str) -> Iterator[str]:
        """Beginnings and endings of the word, each up to one of its rarest grams.

        A gram that an edit leaves alone is shared by both words, with all that lies beyond it. The
        rarest such gram comes after grams that the edit affects, so they all hold its place: once
        they have no place in common, no further list can matter.
        """
        word = f"^{word}$"
        first, last = 0, len(word)  # between them lies the edit
        for _, gram, start in sorted((self.rarity(word[a:b]), word[a:b], a) for a, b in self.grams(word)):
            end = start + len(gram)
            if end < last:
                yield word[:end]
            if start > first:
                yield word[start:]
            first, last = max(first, start), min(last, end)
            if max(first, 1) >= min(last, len(word) - 1):
                return


def near_pairs(words: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """(word, n, near, near_n): every two words of at least ``shortest`` characters that differ by
    one inserted, deleted or replaced character, each pair once in either order.

    No gram is longer than the shortest word, so an edit always leaves one of them alone.
    """
    cutter = GramCutter(frequent_grams(words, shortest), shortest)
    schema = "key string, word string, n bigint"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(key, word, n) for word, n in zip(*(c.to_pylist() for c in batch.columns))
                    for key in cutter.keys(word)]
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], names=["key", "word", "n"])

    index = written(words.select("word", "n").mapInArrow(run, schema), "grams")
    other = index.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    slip = ((F.col("word") < F.col("near")) & (F.abs(F.length("word") - F.length("near")) <= 1)
            & (F.levenshtein("word", "near", 1) == 1))
    pairs = written(index.join(other, "key").where(slip).drop("key").distinct(), "pairs")
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"),
                                          F.col("word").alias("near"), F.col("n").alias("near_n")))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where following (word, form) from word to form ends.

    Each round doubles the steps taken. A form is at least twice as frequent as its word, so there
    are no circles and few rounds.
    """
    steps = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = written(steps.join(ahead, "root", "left")
                         .select("word", F.coalesce("next", "root").alias("root"),
                                 F.col("next").isNotNull().alias("moved")), "roots")
        steps = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return steps


def group_spellings(docs: DataFrame, least: int = 3, shortest: int = SHORTEST, slip_every: int = 0) -> DataFrame:
    """Every word of ``docs`` with its usual spelling: one row per distinct word.

    Words shorter than ``shortest`` or rarer than ``least`` are left out. ``form`` is the most
    frequent near word (ties: the smallest), if it is at least twice as frequent as the word, and
    ``root`` the end of the chain of forms, the word itself without one. A null text counts as empty
    and a null doc_id as an empty one; repeated rows count each time. No words give no rows.
    """
    words = written(count_words(docs, slip_every)
                    .where((F.length("word") >= shortest) & (F.col("n") >= least)), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = (near_pairs(words, shortest).groupBy("word", "n")
            .agg(F.count("*").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.when(-F.col("best.order") >= 2 * F.col("n"), F.struct(
                F.col("best.near").alias("form"), (-F.col("best.order")).alias("form_n"))).alias("usual"))
            .select("word", "n_near", "usual.*"))
    near = written(near, "near-words")
    roots = last_forms(near.where("form is not null"))
    return (words.join(near, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling groups of all words of the folder's documents, with slips planted in them."""
    return group_spellings(documents(spark, data_dir), slip_every=97)
