"""Document quality by weak supervision.

Each rule looks at one property of a text and votes "junk", "clean" or abstains. No rule is
trusted by itself: expectation-maximisation over the vote patterns of all documents estimates
how often each rule gives each vote on clean and on junk text, and a document is kept when its
posterior probability of being clean is at least one half. Hard limits on length and on
repetition are applied besides.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unifeed.llm.text import (SPACE, documents, map_rows, packed, unpacked, window_hashes, word_hashes,
                              written)

SYMBOLS = b"#*$%&|<>"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

STATISTICS = ("doc_id bigint, text_sha256 string, n_words bigint, word_chars bigint, n_symbols bigint, "
              "n_dup_lines bigint, n_repeat_words bigint, n_upper bigint, n_lower bigint, "
              "n_bangs bigint, n_bare bigint, n_lines bigint, n_distinct bigint")

# Rule: (numerator, denominator, junk at or above, clean at or below). Between them it abstains.
RULES = {
    "symbols": ("n_symbols", "n_words", 0.3, 0.05),
    "symbol_chars": ("n_symbols", "word_chars", 0.08, 0.01),
    "capitals": ("n_upper", "n_upper + n_lower", 0.5, 0.15),
    "exclamations": ("n_bangs", "n_words", 0.5, 0.05),
    "shouted_words": ("n_upper + n_bangs", "word_chars", 0.45, 0.15),
    "bare_punctuation": ("n_bare", "n_words", 0.2, 0.04),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.6, 0.25),
    "repeated_words": ("n_repeat_words", "n_words", 0.5, 0.3),
    "few_distinct_words": ("n_words - n_distinct", "n_words", 0.85, 0.7),
}


def _count(text: bytes, chars: bytes) -> int:
    return len(text) - len(text.translate(None, chars))


def _repeated(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more in the text."""
    windows = window_hashes(word_hashes(words), 3)
    if not len(windows):
        return 0
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    again = counts[which] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:shift + len(again)] |= again
    return int(covered.sum())


def _statistics(columns: dict[str, list]):
    for doc_id, text in zip(columns["doc_id"], columns["text"]):
        words = text.split()
        lines = [x for x in text.split(b"\n") if x and not x.isspace()]
        distinct = set(words)
        yield (doc_id, sha256(text).hexdigest(), len(words), len(text.decode()) - _count(text, SPACE),
               _count(text, SYMBOLS), len(lines) - len(set(lines)), _repeated(words),
               _count(text, UPPER), _count(text, LOWER), text.count(b"!"),
               sum(not w.isalnum() for w in words if len(w) == 1), len(lines), len(distinct))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Length, symbol and repetition counts of every whole text; a null text counts as empty."""
    return map_rows(docs.select(F.col("doc_id").cast("long"), F.col("text")),
                    _statistics, STATISTICS)


def votes() -> dict[str, Column]:
    """Each rule's vote: 1 junk, -1 clean, 0 abstains (also on an empty text)."""
    out = {}
    for name, (top, below, junk, clean) in RULES.items():
        share = F.expr(f"({top}) / nullif({below}, 0)")
        out[name] = (F.when(share >= junk, 1).when(share <= clean, -1)
                     .otherwise(0).cast("tinyint"))
    return out


def fit(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[float, np.ndarray]:
    """(log-odds of junk before any vote, log-likelihood ratio per rule and vote).

    ``patterns`` holds the distinct vote vectors and ``counts`` how many documents have each.
    The start assumes that a text with any junk vote is probably junk. Prior counts keep rules
    that rarely vote near their expected behaviour, so tiny tables give stable answers too.
    """
    if not len(patterns):
        return 0.0, np.zeros((patterns.shape[1], 3))
    one_hot = np.stack([patterns == v for v in (-1, 0, 1)], axis=2).astype(float)
    prior = {True: np.array([120.0, 40.0, 40.0]), False: np.array([180.0, 18.0, 2.0])}
    junk = np.where((patterns == 1).any(axis=1), 0.9, 0.02)
    for _ in range(rounds):
        rates = {}
        for is_junk, weight in ((True, counts * junk), (False, counts * (1 - junk))):
            seen = np.tensordot(weight, one_hot, axes=1) + prior[is_junk]
            rates[is_junk] = seen / seen.sum(axis=1, keepdims=True)
        share = (np.dot(counts, junk) + 10) / (counts.sum() + 100)
        odds = float(np.log(share / (1 - share)))
        ratio = np.log(rates[True] / rates[False])
        after = 1 / (1 + np.exp(-(odds + (one_hot * ratio).sum(axis=(1, 2)))))
        if np.abs(after - junk).max() < 1e-9:
            break
        junk = after
    return odds, ratio


def judge_quality(docs: DataFrame) -> DataFrame:
    """Statistics, hard-limit result, posterior quality and verdict of every document.

    One row per input row; other columns of ``docs`` are not read. The vote patterns brought to
    the driver number at most 3 to the power of the rule count, whatever the corpus size. An
    empty or null text fails the hard limits. An empty table gives an empty result.
    """
    table = written(text_statistics(docs), "quality")
    cast = votes()
    rows = (table.select(*(v.alias(k) for k, v in cast.items())).groupBy(*cast)
            .count().collect())
    patterns = np.array([r[:-1] for r in rows], dtype=int).reshape(-1, len(cast))
    odds, ratio = fit(patterns, np.array([r[-1] for r in rows], dtype=float))
    logit = reduce(lambda a, b: a + b, (
        F.when(v == -1, float(ratio[i, 0])).when(v == 0, float(ratio[i, 1]))
        .otherwise(float(ratio[i, 2])) for i, v in enumerate(cast.values())), F.lit(odds))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    return (table.withColumn("quality", 1 / (1 + F.exp(logit)))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("quality") >= 0.5)))


def good_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without those that :func:`judge_quality` rejects.

    Where a doc_id repeats with different texts, each text is judged by itself.
    """
    kept = judge_quality(docs).where("kept").select(F.col("doc_id").alias("kept_id"), "text_sha256")
    same_text = F.sha2(F.col("text").cast("binary"), 256) == F.col("text_sha256")
    good = packed(docs).join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")) & same_text, "left_semi")
    return unpacked(good, docs.columns)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics and the keep-or-drop verdict of every document in the folder."""
    return judge_quality(documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "quality")
