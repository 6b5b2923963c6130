"""Secrets in documents: known patterns, and random-looking strings by their entropy.

A string made of the characters of one class (hexadecimal digits, letters of one case with digits,
or base64) is a candidate where it is long enough. A window slides over it; character counts are
updated by the one that enters and the one that leaves, and with them the Shannon entropy. A
candidate with a window as random as its class demands is a secret, unless an allow-list names it.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unifeed.llm.text import documents, map_rows

# Kind and pattern of plain finds, in the order in which kinds that start together are listed.
ASSIGNED = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                      r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "entropy")
LEAST_VALUE = 6

WINDOW = 20


@dataclass(frozen=True)
class CharacterClass:
    """Characters a random string of this class consists of, and when a window of it is random.

    From one character to the next, a random window goes back and forth between ``kinds`` at least
    ``changes`` times (signs apart); names put together from words and numbers don't.
    """

    run: re.Pattern
    kinds: tuple[str, ...]
    entropy: float
    changes: int


DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
CLASSES = (
    CharacterClass(re.compile(r"(?<![0-9A-Za-z])(?:[0-9a-f]{20,}+|[0-9A-F]{20,}+)(?![0-9A-Za-z])"),
                   (DIGITS, LOWER[:6] + UPPER[:6]), 2.9, 4),
    CharacterClass(re.compile(r"(?<![0-9A-Za-z])(?:[0-9a-z]{20,}+|[0-9A-Z]{20,}+)(?![0-9A-Za-z])"),
                   (DIGITS, LOWER + UPPER), 3.5, 4),
    CharacterClass(re.compile(r"(?<![0-9A-Za-z+/_-])[0-9A-Za-z+/_-]{20,}"),
                   (DIGITS, LOWER, UPPER), 3.7, 8),
)

# Places whose strings are public: paths of links, embedded files, published checksums.
PUBLIC = re.compile(r"""https?://[^\s"'<>?#]*|data:[\w/+.-]{1,99};base64,[A-Za-z0-9+/=]*|"""
                    r"""\b(?:md5|sha(?:1|224|256|384|512))[-:=]\s?[A-Za-z0-9+/=]*""")
# Words that mark a stand-in for a secret.
STAND_INS = re.compile(r"(?i)example|sample|dummy|placeholder|change.?me|redacted|x{6}|0{12}|1234567890")


def random_window(text: str, like: CharacterClass, width: int = WINDOW) -> bool:
    """Whether a window of ``width`` characters is as random as the class demands."""
    bits = [n * math.log2(n) if n else 0.0 for n in range(width + 2)]
    kind = {c: i for i, chars in enumerate(like.kinds) for c in chars}
    kinds = list(accumulate((kind.get(c) for c in text), lambda last, k: last if k is None else k))
    most = width * (math.log2(width) - like.entropy)
    counts = dict.fromkeys(text, 0)
    repeated, changes = 0.0, 0  # repeated: sum of n * log2(n) over the window's character counts
    for at, c in enumerate(text):
        counts[c] += 1
        repeated += bits[counts[c]] - bits[counts[c] - 1]
        changes += at > 0 and kinds[at] != kinds[at - 1]
        if at >= width:
            gone = text[at - width]
            counts[gone] -= 1
            repeated += bits[counts[gone]] - bits[counts[gone] + 1]
            changes -= kinds[at - width] != kinds[at - width + 1]
        if at >= width - 1 and repeated <= most and changes >= like.changes:
            return True
    return False


def plain_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of assigned values, access keys and long hexadecimal strings."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= LEAST_VALUE]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def random_strings(text: str, classes=CLASSES, public: re.Pattern = PUBLIC,
                   stand_ins: re.Pattern = STAND_INS) -> list[tuple[int, int]]:
    """(start, end) of random-looking strings that the allow-lists don't excuse; none overlap."""
    found = [m.span() for c in classes for m in c.run.finditer(text)
             if random_window(m[0], c) and not stand_ins.search(m[0])]
    return outside(found, [m.span() for m in public.finditer(text)]) if found else []


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same places as spans in order, overlapping ones joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start < out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def outside(spans: list[tuple[int, int]], covers: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merged ``spans`` without those that lie wholly within ``covers``."""
    covers = merged(covers)
    starts = [start for start, _ in covers]

    def covered(span: tuple[int, int]) -> bool:
        at = bisect_right(starts, span[0])
        return at > 0 and covers[at - 1][1] >= span[1]

    return [span for span in merged(spans) if not covered(span)]


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every document, one row per input row.

    ``spans`` lists all finds as kind:start:end in characters, by start; ``base_sha256`` is the
    digest of the same list without those found by entropy alone. A random string that a plain find
    holds is not listed twice. A null text counts as empty: no finds. A repeated or null doc_id is
    judged by row; other columns are not read.
    """
    def scan(columns):
        for doc_id, raw in zip(columns["doc_id"], columns["text"]):
            text = raw.decode()
            plain = plain_secrets(text)
            more = outside(random_strings(text), [(start, end) for start, _, end in plain])
            every = sorted(plain + [(start, 3, end) for start, end in more])
            listed = lambda spans: ",".join(f"{KINDS[k]}:{start}:{end}" for start, k, end in spans)
            kinds = [k for _, k, _ in plain]
            yield (doc_id, kinds.count(0), kinds.count(1), kinds.count(2),
                   hashlib.sha256(listed(plain).encode()).hexdigest(), listed(every))

    return map_rows(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), scan,
                    "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, "
                    "base_sha256 string, spans string")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document in the folder."""
    return scan_secrets(documents(spark, data_dir))
