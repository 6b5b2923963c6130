"""Near-duplicate documents: all pairs whose word 5-grams have a Jaccard similarity of 0.8.

A document's shingles are dealt by hash to numbered pieces, and each piece keeps the exclusive
or of its shingles: a parity sketch. One shingle more or less changes one piece, so two sketches
differ in at most as many pieces as the sets differ in shingles. Similar sets of n shingles
differ in n/4 at most. Hence, of the first n/4 + 1 filled pieces one must be equal, and joining on
those finds every pair. Sizes are banded, because the number of pieces follows the size.

Boilerplate would make unrelated documents meet, so shingles common in the corpus are left out
of the sketch while enough others remain. A coarser bit sketch discards most false pairs before
the texts are compared, and only pairs whose texts pass the exact test count.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unifeed.llm.graphs import components
from unifeed.llm.text import (arrow_schema, documents, map_groups, map_rows, mixed, packed, signed,
                              text_bytes, unpacked, window_hashes, word_hashes, written)

WORDS = 5
PERCENT = 80
SKETCH_LONGS = 32
COMMON_SHARE = 0.001  # a shingle in more documents than this is left out while others remain
CROWDED = 16  # documents in one bucket beyond which only pairs with its first are tried at once
BLOCK = 2000  # documents of one bucket that are compared with each other in one task


def shingles(text: bytes) -> np.ndarray:
    """Sorted hashes of the distinct 5-word runs, A-Z lower-cased; a shorter text is one run."""
    hashes = word_hashes(text.lower().split())
    return np.unique(window_hashes(hashes, min(WORDS, len(hashes)) or 1))


def bit_sketch(items: np.ndarray, longs: int = SKETCH_LONGS) -> np.ndarray:
    """Parity of the items that fall on each of ``64 * longs`` bits."""
    bits = np.bincount((items % np.uint64(64 * longs)).astype(np.int64), minlength=64 * longs) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def fine_sketch(items: np.ndarray) -> np.ndarray:
    """A sketch of about one bit per item for sets that would fill the common one; else empty."""
    if len(items) <= 64 * SKETCH_LONGS:
        return np.zeros(0, np.int64)
    return bit_sketch(items, 1 << (len(items) // 64).bit_length())


def differing_bits(one: list[int], two: list[int]) -> int:
    """Bits in which two fine sketches differ, the larger folded to the size of the smaller."""
    one, two = sorted((np.array(one, np.int64), np.array(two, np.int64)), key=len)
    while len(two) > len(one):
        two = two[:len(two) // 2] ^ two[len(two) // 2:]
    return int(np.bitwise_count(one ^ two).sum(dtype=np.int64))


def piece_keys(items: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Keys under which this set meets every similar one.

    Three layouts are tried in turn: pieces of uncommon shingles, pieces of all, and every
    shingle as a piece of its own. The first with n/4 + 1 filled pieces ends the search. A set
    that runs out of pieces has sent them all, so it still meets those that did not run out.
    """
    n = len(items)
    needed, keys = n // 4 + 1, []
    band = n.bit_length()
    uncommon = items
    if len(common):
        near = common[np.minimum(np.searchsorted(common, items), len(common) - 1)]
        uncommon = items[near != items]
    # a similar set may be a quarter larger and so belong to the next band
    for top in {band, (n + n // 4).bit_length()}:
        pieces = np.uint64(max(1, int(0.35 * 2**top)))
        for layout, (members, count) in enumerate(((uncommon, pieces), (items, pieces), (items, 0))):
            order = mixed(members + np.uint64(layout))
            piece = order % count if count else order
            rank = np.argsort(piece, kind="stable")
            piece, members = piece[rank], members[rank]
            starts = np.flatnonzero(np.r_[True, piece[1:] != piece[:-1]][:len(piece)])
            if len(starts):
                parity = np.bitwise_xor.reduceat(mixed(members), starts)[:needed]
                keys.append(mixed(mixed(parity + piece[starts][:needed]) + np.uint64(8 * top + layout)))
            if len(starts) >= needed:
                break
    return np.concatenate(keys)


def set_profiles(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a digest of the set, its bit sketch, and per slice common shingles."""
    def profile(columns):
        sets = [shingles(text) for text in columns["text"]]
        values, counts = np.unique(np.concatenate(sets), return_counts=True)
        often = counts > max(2, COMMON_SHARE / 2 * len(sets))
        common = [{"shingle": s, "n": c} for s, c in
                  zip(signed(values[often]).tolist(), counts[often].tolist())]
        for doc_id, items in zip(columns["doc_id"], sets):
            yield (doc_id, len(items), hashlib.blake2b(items.tobytes(), digest_size=16).hexdigest(),
                   bit_sketch(items), fine_sketch(items), common)
            common = []

    return written(map_rows(docs, profile, "doc_id bigint, n_shingles bigint, digest string, "
                            "sketch array<bigint>, fine array<bigint>, common array<struct<shingle:bigint,n:bigint>>"),
                   "shingle-profiles")


def common_shingles(profiles: DataFrame) -> np.ndarray:
    """Shingles that more than COMMON_SHARE of all documents hold, at most mean size / share.

    Which ones are found affects only how many false pairs are tried, never the result.
    """
    least = COMMON_SHARE * profiles.count()
    rows = (profiles.select(F.explode("common").alias("c")).groupBy("c.shingle")
            .agg(F.sum("c.n").alias("n")).where(F.col("n") > max(least, 10)).collect())
    return np.sort(np.array([r["shingle"] for r in rows], np.int64).view(np.uint64))


def bucket_rows(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """(key, doc_id) of every set; a set met before in the same task is not sent again."""
    shared = docs.sparkSession.sparkContext.broadcast(common)
    target = arrow_schema(docs.sparkSession, "key bigint, doc_id bigint")

    def run(batches):
        seen = set()
        for batch in batches:
            keys, ids = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), text_bytes(batch.column("text"))):
                items = shingles(text)
                digest = hashlib.blake2b(items.tobytes(), digest_size=16).digest()
                if len(items) and digest not in seen:
                    seen.add(digest)
                    keys.append(piece_keys(items, shared.value))
                    ids.append(np.full(len(keys[-1]), doc_id))
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signed(np.concatenate(keys))), pa.array(np.concatenate(ids))],
                    schema=target)

    return docs.mapInArrow(run, "key bigint, doc_id bigint")


def bucket_pairs(rows: DataFrame, crowd: int = CROWDED) -> DataFrame:
    """(a, b, key): pairs of documents that share a bucket, a being the smaller.

    Buckets arrive sorted. Small ones give all their pairs. A crowded one gives each document
    paired with the first, with the bucket's key kept for a second look; only the first document
    and a count are remembered, so the size of a bucket is no limit.
    """
    target = arrow_schema(rows.sparkSession, "a bigint, b bigint, key bigint")

    def run(batches):
        last_key, members = None, np.zeros(0, np.int64)
        for batch in batches:
            key, doc = (batch.column(i).to_numpy() for i in (0, 1))
            if last_key is not None:
                key = np.r_[np.full(len(members), last_key), key]
                doc = np.r_[members, doc]
            fresh = np.r_[True, (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])]
            key, doc = key[fresh], doc[fresh]
            starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
            sizes = np.diff(np.r_[starts, len(key)])
            # the last bucket may go on in the next batch: its first members are held back
            last_key, members = key[-1], doc[starts[-1]:][:crowd + 1].copy()
            out = []
            place = np.arange(len(key)) - np.repeat(starts, sizes)
            crowded = np.repeat(sizes > crowd, sizes)
            star = np.flatnonzero(crowded & (place > 0))
            out.append((doc[star - place[star]], doc[star], key[star]))
            for gap in range(1, crowd):
                later = np.flatnonzero(~crowded & (place >= gap))
                if not len(later):
                    break
                out.append((doc[later - gap], doc[later], np.zeros(len(later), np.int64)))
            found = np.unique(np.stack([np.concatenate(c) for c in zip(*out)]), axis=1)
            if found.shape[1]:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], schema=target)

    return rows.repartition("key").sortWithinPartitions("key", "doc_id").mapInArrow(
        run, "a bigint, b bigint, key bigint")


# Similar sets differ in at most a ninth of their joint size, and their sketches in no more bits
# than the sets differ in shingles.
PLAUSIBLE = (f"100 * least(na, nb) >= {PERCENT} * greatest(na, nb) and 9 * ("
             + " + ".join(f"bit_count(sa[{i}] ^ sb[{i}])" for i in range(SKETCH_LONGS))
             + ") <= na + nb")


def sketched(profiles: DataFrame, side: str, *more: str) -> DataFrame:
    """Size and sketch of each document under the names of one side of a pair.

    A doc_id that repeats with different texts has a row for each of them, told apart by ``d``.
    """
    return (profiles.select(F.col("doc_id").alias(side), F.xxhash64("digest").alias("d" + side),
                            F.col("n_shingles").alias("n" + side), F.col("sketch").alias("s" + side), *more)
            .dropDuplicates([side, "d" + side]))


def plausible(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Pairs whose sizes and bit sketches allow a similarity of 0.8, with their count.

    Sizes are compared first, so that the wide sketches travel with few pairs. A pair comes once for
    each two texts of its documents that may be similar.
    """
    size = lambda s: sketched(profiles, s).select(s, "d" + s, "n" + s)
    alike = (pairs.groupBy("a", "b").agg(F.count("*").alias("met"))
             .join(size("a"), "a").join(size("b"), "b")
             .where(f"100 * least(na, nb) >= {PERCENT} * greatest(na, nb)").select("a", "b", "da", "db", "met"))
    alike = (alike.join(sketched(profiles, "a"), ["a", "da"]).join(sketched(profiles, "b"), ["b", "db"])
             .where(PLAUSIBLE).select("a", "b", "da", "db", "met"))
    long = profiles.where(F.size("fine") > 0)
    fine = lambda s: sketched(long, s, F.col("fine").alias("f" + s)).drop("s" + s)

    def closer(columns):
        for a, b, met, na, nb, fa, fb in zip(*(columns[c] for c in (
                "a", "b", "met", "na", "nb", "fa", "fb"))):
            if fa is None or fb is None or 9 * differing_bits(fa, fb) <= na + nb:
                yield a, b, met

    return map_rows(alike.join(fine("a"), ["a", "da"], "left").join(fine("b"), ["b", "db"], "left"), closer,
                    "a bigint, b bigint, met bigint", texts="")


def similar(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole texts have a shingle similarity of 0.8 or more."""
    side = lambda s: docs.select(F.col("doc_id").alias(s), F.col("text").alias("t" + s))

    def compare(columns):
        items = lru_cache(64)(shingles)  # a document often meets several others in a row
        for a, b, one, two in zip(*(columns[c] for c in ("a", "b", "ta", "tb"))):
            one, two = items(one), items(two.encode())
            both = len(np.intersect1d(one, two, assume_unique=True))
            if both and 100 * both >= PERCENT * (len(one) + len(two) - both):
                yield a, b

    return map_rows(pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b"), compare,
                    "a bigint, b bigint", texts="ta")


def apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs (a, b) that are not in the same group yet."""
    side = lambda s: groups.select(F.col("node").alias(s), F.col("component").alias("g" + s))
    return (pairs.join(side("a"), "a", "left").join(side("b"), "b", "left")
            .where("coalesce(ga, a) != coalesce(gb, b)").select("a", "b"))


def _bucket_matches(columns: dict[str, list]):
    """Plausible pairs of different groups within each bucket."""
    bucket, node, group, size = (np.array(columns[c]) for c in ("bucket", "node", "component", "na"))
    sketch = np.array(columns["sa"], np.int64).reshape(len(node), -1)
    ends = np.searchsorted(bucket, bucket, side="right")
    for i, end in enumerate(ends.tolist()):
        j = np.arange(i + 1, end)
        j = j[(group[j] != group[i]) & (100 * np.minimum(size[j], size[i])
                                        >= PERCENT * np.maximum(size[j], size[i]))]
        if len(j):
            bits = np.bitwise_count(sketch[j] ^ sketch[i]).sum(axis=1, dtype=np.int64)
            for k in j[9 * bits <= size[j] + size[i]].tolist():
                if 9 * differing_bits(columns["fine"][i], columns["fine"][k]) <= size[i] + size[k]:
                    yield min(int(node[i]), int(node[k])), max(int(node[i]), int(node[k]))


def crowded_pairs(pairs: DataFrame, groups: DataFrame, profiles: DataFrame) -> DataFrame:
    """Plausible pairs of documents that share a crowded bucket but no group.

    A bucket of more than BLOCK documents is dealt to blocks, and every two blocks are compared
    in a task of their own. Pairs that fail the sketch test are never rows.
    """
    held = pairs.where("key != 0")
    member = (held.select("key", F.col("b").alias("node"))
              .unionByName(held.select("key", F.col("a").alias("node"))).distinct()
              .join(groups, "node", "left")
              .select("key", "node", F.coalesce("component", "node").alias("component")))
    split = (member.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y"),
                                       F.ceil(F.count("*") / BLOCK).alias("blocks"))
             .where("x != y").select("key", "blocks"))
    own = F.pmod(F.xxhash64("node"), "blocks")
    dealt = (member.join(split, "key").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
                     .alias("bucket"), F.col("node").alias("a"), "component")
             .join(sketched(profiles, "a", "fine"), "a").withColumnRenamed("a", "node"))
    return map_groups(dealt.repartition("bucket").sortWithinPartitions("bucket"), "bucket",
                      _bucket_matches, "a bigint, b bigint", "", BLOCK).distinct()


def near_duplicates(docs: DataFrame, crowd: int = CROWDED) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable by links).

    One row per input row. An empty or null text has no shingles and is linked with nothing.
    Rows that repeat a doc_id are one document: a link of either holds for both. Rows without a
    doc_id get no component.

    Each document is first compared with the one it shares most buckets with. That brings most
    groups together; of the other candidates only those still apart are compared.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    profiles = set_profiles(docs)
    known = docs.where("doc_id is not null and text is not null")
    filled = profiles.where("n_shingles > 0 and doc_id is not null")
    pairs = written(bucket_pairs(bucket_rows(known, common_shingles(profiles)), crowd), "pairs")
    likely = written(plausible(pairs, filled), "likely-pairs")
    held = pairs.where("key != 0")
    needed = (likely.select("a").union(likely.select("b")).union(held.select("a")).union(held.select("b"))
              .distinct().withColumnRenamed("a", "doc_id"))
    texts = written(known.join(needed, "doc_id", "left_semi"), "candidate-texts")

    first = filled.groupBy("digest").agg(F.min("doc_id").alias("a"))
    copies = filled.join(first, "digest").where("a != doc_id").select("a", F.col("doc_id").alias("b"))
    closest = likely.groupBy("b").agg(F.max(F.struct("met", -F.col("a"))).alias("best"))
    links = written(similar(closest.select((-F.col("best.col2")).alias("a"), "b"), texts)
                    .unionByName(copies), "links")
    groups = written(components(links), "groups")

    rest = likely.select("a", "b").unionByName(
        crowded_pairs(pairs, groups, filled)).distinct()
    late = written(similar(apart(rest, groups), texts), "late-links")
    if not late.isEmpty():
        groups = components(links.unionByName(late))
    return (profiles.select("doc_id", "n_shingles")
            .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with only the smallest doc_id of each group of near-duplicates."""
    drop = (near_duplicates(docs).where("component_id != doc_id")
            .select(F.col("doc_id").alias("dropped")).distinct())
    kept = packed(docs).join(drop, F.col("doc_id") == F.col("dropped"), "left_anti")
    return unpacked(kept, docs.columns)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document in the folder."""
    return near_duplicates(documents(spark, data_dir))
