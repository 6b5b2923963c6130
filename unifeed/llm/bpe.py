"""Byte-pair encoding of whole texts with a word-end vocabulary, and decoding.

The usual encoder merges the best-ranked pair again and again. Here one Aho-Corasick pass finds
the longest token at every place of a word, and tokens are laid end to end: a token may follow
another only if the merges would leave the two apart, which a table of pairs remembers. Where no token
fits, the last one is taken back and its next shorter prefix is tried. Each place is given up at
most once, so the time is linear in the word's length and the tokens equal those of the merges.
Decoding copies each token's characters out of one buffer with an offset table.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unifeed.llm.text import documents, map_rows

VOCABULARY_FILE = "word_bpe_49k.json"
END = "\x00"  # stands for the word-end suffix; byte symbols never use it
CACHED_WORDS = 500_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    kept = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in kept else chr(next(spare)) for b in range(256)]


class WordEncoder(dict):
    """Maps a white-space separated chunk of text to its token ids as little-endian uint32.

    A dictionary that fills itself; it starts over at ``CACHED_WORDS`` entries.
    """

    def __init__(self, specification: bytes):
        spec = json.loads(specification)
        model = spec["model"]
        suffix = model["end_of_word_suffix"]
        inner = lambda token: token[:-len(suffix)] + END if token.endswith(suffix) else token
        self.ids = {inner(token): i for token, i in model["vocab"].items()}
        self.names = {i: name for name, i in self.ids.items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {(inner(a), inner(b)): rank for rank, (a, b) in enumerate(pairs)}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.added_pattern = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")")
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.symbols = byte_symbols()
        self.matcher = ahocorasick.Automaton()
        for name, i in self.ids.items():
            self.matcher.add_word(name, i)
        self.matcher.make_automaton()
        self.halves = {a + b: (a, b) for a, b in self.ranks}
        self.edges: tuple[dict, dict] = ({}, {})
        self.lengths = {i: len(name) for name, i in self.ids.items()}
        self.shorter = {i: self.longest_proper_prefix(name) for name, i in self.ids.items()}
        self.compatible: dict[int, bool] = {}
        self.encoded: dict[str, bytes] = {}
        texts = {i: name for name, i in (*model["vocab"].items(), *self.added.items())}
        stored = [texts.get(i, "").encode() + b" " for i in range(max(texts) + 1)]
        self.offsets = np.cumsum([0, *map(len, stored)])
        self.buffer = np.frombuffer(b"".join(stored), np.uint8)

    def __missing__(self, chunk: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        text = chunk.decode()
        if "<" in text and self.added_pattern.search(text):
            out = b"".join([array("I", [self.added[part]]).tobytes() if part in self.added
                            else self.part_ids(part) for part in self.added_pattern.split(text)])
        else:
            out = self.part_ids(text)
        self[chunk] = out
        return out

    def part_ids(self, text: str) -> bytes:
        """Token ids of text without added tokens."""
        known, out = self.encoded, []
        for piece in self.pieces.findall(normal(text)):
            ids = known.get(piece)
            if ids is None:
                if len(known) >= CACHED_WORDS:
                    known.clear()
                name = piece if piece.isascii() and piece.isprintable() else "".join(
                    [self.symbols[b] for b in piece.encode()])
                ids = known[piece] = array("I", self.lay_out(name + END)).tobytes()
            out.append(ids)
        return out[0] if len(out) == 1 else b"".join(out)

    def lay_out(self, name: str) -> list[int]:
        """Token ids of one word in byte symbols, ``END`` included."""
        matches, lengths, known = self.matcher.iter_long, self.lengths, self.compatible
        out, at, size, given_up = [], 0, len(name), set()
        left, token = -1, next(matches(name))[1]
        while at < size:
            while token >= 0:
                end = at + lengths[token]
                if end not in given_up:
                    fits = known.get(left << 16 | token)
                    if fits or fits is None and self.fits(left, token):
                        break
                token = self.shorter[token]
            if token >= 0:
                out.append(token)
                at, left = end, token
                if at < size:
                    token = self.ids.get(END, -1) if name[at] == END else (
                        next(matches(name, at))[1])
            else:
                given_up.add(at)
                token = out.pop()
                at -= lengths[token]
                left = out[-1] if out else -1
                token = self.shorter[token]
        return out

    def longest_proper_prefix(self, name: str) -> int:
        """The longest token that starts this one; -1 if none does."""
        return next((self.ids[name[:n]] for n in range(len(name) - 1, 0, -1)
                     if name[:n] in self.ids), -1)

    def fits(self, left: int, right: int) -> bool:
        """Whether the merges would leave these neighbours apart (left -1: whether it is a token).

        Merges happen in order of rank. While ``left`` forms, its last part grows from a single
        character to the whole token, and so does the first part of ``right``. The two mix if a
        merge of two such parts has its turn before either part has grown further; of equal
        ranks the merge further left goes first.
        """
        if left < 0:
            fits = self.merged(self.names[right]) == [self.names[right]]
        else:
            fits = not any(self.ranks.get((a, b), until) < until and self.ranks[a, b] <= until_b
                           for a, until in self.edge(left, 1)
                           for b, until_b in self.edge(right, 0))
        if len(self.compatible) >= 4 * CACHED_WORDS:
            self.compatible.clear()
        self.compatible[left << 16 | right] = fits
        return fits

    def edge(self, token: int, side: int) -> list[tuple[str, int]]:
        """The parts that stand at one side while a token forms, with the rank that ends each."""
        found = self.edges[side].get(token)
        if found is None:
            name, until, found = self.names[token], len(self.ranks), []
            while True:
                found.append((name, until))
                if name not in self.halves:
                    break
                until = self.ranks[self.halves[name]]
                name = self.halves[name][side]
            self.edges[side][token] = found
        return found

    def merged(self, name: str) -> list[str]:
        """The merge rules applied to a short run of characters, best rank first."""
        parts = list(name)
        if name.endswith(END):
            parts[-2:] = [name[-2:]]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(pair, len(self.ranks)), i)
                          for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def encode(self, text: bytes) -> bytes:
        return b"".join([self[chunk] for chunk in text.split()])

    def decode(self, ids: bytes) -> bytes:
        """The tokens' own characters, word ends spelled out, joined by one space."""
        tokens = np.frombuffer(ids, "<u4")
        starts, ends = self.offsets[tokens], self.offsets[tokens + np.uint32(1)]
        sizes = ends - starts
        shift = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
        return self.buffer[np.arange(len(shift)) + shift][:-1].tobytes()


def normal(text: str) -> str:
    """Composed characters, lower-cased one by one (a final sigma is no special case)."""
    if text.isascii():
        return text.lower()
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


@lru_cache(maxsize=2)
def encoder(specification: bytes) -> WordEncoder:
    """One encoder per worker process, kept between tasks."""
    return WordEncoder(specification)


def read_vocabulary(path: str | None = None) -> bytes:
    """The tokenizer file; by default the word vocabulary in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as f:
        return f.read()


def encode_documents(docs: DataFrame, specification: bytes, columns: str, make,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows ``make(doc_id, ids, encoder)`` for every document; a null text encodes as empty.

    ``ids`` are little-endian uint32. Columns named in ``keep`` follow unchanged. The tokenizer file, a few megabytes whatever the corpus,
    is broadcast, so executors need no copy of their own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(specification)

    def run(rows):
        own = encoder(shared.value)
        for doc_id, text, *kept in zip(rows["doc_id"], rows["text"], *(rows[c] for c in keep)):
            yield *make(doc_id, own.encode(text), own), *kept

    types = dict(docs.dtypes)
    return map_rows(docs.select(F.col("doc_id").cast("long"), "text", *keep), run,
                    ", ".join([columns, *(f"{c} {types[c]}" for c in keep)]))


def tokenize(docs: DataFrame, specification: bytes, keep: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, its token ids in order and the columns to ``keep``, one row per input row."""
    return encode_documents(docs, specification, "doc_id bigint, ids array<int>",
                            lambda doc_id, ids, own: (doc_id, np.frombuffer(ids, "<i4")), keep)


def round_trip(docs: DataFrame, specification: bytes, keep: tuple[str, ...] = ()) -> DataFrame:
    """What :func:`tokenize` gives, with the text that the ids decode to."""
    return encode_documents(
        docs, specification, "doc_id bigint, ids array<int>, text string",
        lambda doc_id, ids, own: (doc_id, np.frombuffer(ids, "<i4"), own.decode(ids).decode()), keep)


def detokenize(tokens: DataFrame, specification: bytes) -> DataFrame:
    """doc_id and text of what :func:`tokenize` gave; null ids decode to an empty text."""
    shared = tokens.sparkSession.sparkContext.broadcast(specification)

    def run(rows):
        own = encoder(shared.value)
        for doc_id, ids in zip(rows["doc_id"], rows["ids"]):
            yield doc_id, own.decode(array("I", ids or []).tobytes()).decode()

    return map_rows(tokens.select("doc_id", "ids"), run, "doc_id bigint, text string")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text for every document."""
    return encode_documents(
        documents(spark, data_dir), read_vocabulary(),
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
        lambda doc_id, ids, own: (doc_id, len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                                  hashlib.sha256(own.decode(ids)).hexdigest()))
