"""Mixing document sources to target weights with a low-discrepancy schedule.

Each source's documents are put in a shuffled order and cut into blocks of equally many words.
The mix is a row of slots, one block each. Slot number i is the point frac(i * golden ratio) on a
line that the sources divide by their targets, so every stretch of the mix, short or long,
holds the sources in nearly the right shares. A source's n-th slot takes its n-th block; when
its blocks run out it starts over, at most as often as its target allows.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unifeed.llm.text import documents, packed, unpacked, written

WEIGHTS = (5, 2, 1)  # by the sources' code-point order, repeating
TOTAL_PERCENT = 150
MOST_REPEATS = 2
BLOCK_WORDS = 256
SEED = 7
GOLDEN = np.uint64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio
CHUNK = 1 << 16  # slots, or documents, that are ranked together


def shared_targets(sizes: list[int], weights: list[int], total: Fraction) -> list[Fraction]:
    """``total`` shared by weight; what exceeds a source's most repeats is shared again."""
    targets = [Fraction(0)] * len(sizes)
    open_, rest = [i for i, size in enumerate(sizes) if size], total
    while open_:
        unit = rest / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > MOST_REPEATS * sizes[i]]
        for i in full or open_:
            targets[i] = Fraction(MOST_REPEATS * sizes[i]) if full else unit * weights[i]
        rest -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full] if full else []
    return targets


def source_targets(sizes: DataFrame, weights=WEIGHTS) -> DataFrame:
    """source, its index, size and target in words, in code-point order with null last.

    One row per source reaches the driver: sources are data sets, not sites or authors.
    """
    rows = sorted(sizes.groupBy("source").agg(F.sum("size").alias("size")).collect(),
                  key=lambda r: (r["source"] is None, r["source"] or ""))
    total = Fraction(TOTAL_PERCENT * sum(r["size"] for r in rows), 100)
    targets = shared_targets([r["size"] for r in rows],
                             [weights[i % len(weights)] for i in range(len(rows))], total)
    return sizes.sparkSession.createDataFrame(
        [(r["source"], i, r["size"], float(t), round(t))
         for i, (r, t) in enumerate(zip(rows, targets))],
        "source string, part int, source_size long, target double, words long")


def schedule(sources: DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """(slot, part, block): which block of which source each slot of the mix takes.

    Ranking runs in chunks of slots whose counts are summed first, so a source with most of the
    slots is not ranked in one task. The few blocks a source still lacks at the end follow.
    """
    spark = sources.sparkSession
    rows = sources.orderBy("part").collect()
    blocks = [-(-r["words"] // block) for r in rows]
    line = np.cumsum(np.array(blocks, float)) / max(1, sum(blocks))

    def place(batches):
        for batch in batches:
            slot = batch.column(0).to_numpy()
            point = (slot.astype(np.uint64) * GOLDEN).astype(float) / 2.0**64
            part = np.minimum(np.searchsorted(line, point, side="right"), len(line) - 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(slot), pa.array(slot // CHUNK), pa.array(part.astype(np.int32))],
                names=["slot", "chunk", "part"])

    slots = spark.range(sum(blocks)).mapInArrow(place, "slot long, chunk long, part int")
    before = Window.partitionBy("part").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    counts = (slots.groupBy("part", "chunk").agg(F.count("*").alias("n"))
              .withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))))
    inside = F.row_number().over(Window.partitionBy("part", "chunk").orderBy("slot")) - 1
    needed = spark.createDataFrame([(i, n) for i, n in enumerate(blocks)],
                                   "part int, blocks long")
    ranked = (slots.withColumn("inside", inside).join(counts, ["part", "chunk"])
              .select("slot", "part", (F.col("inside") + F.col("before")).alias("block"))
              .join(needed, "part").where("block < blocks").drop("blocks"))
    late = (needed.join(counts.groupBy("part").agg(F.sum("n").alias("n")), "part", "left")
            .withColumn("n", F.coalesce("n", F.lit(0))).where("n < blocks")
            .select(F.lit(sum(blocks)).cast("long").alias("slot"), "part",
                    F.explode(F.sequence("n", F.col("blocks") - 1)).alias("block")))
    return ranked.unionByName(late)


def sized(docs: DataFrame, row: Column | None = None) -> DataFrame:
    """row, doc_id, source and size in words of every document; a null text has none."""
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
    row = F.monotonically_increasing_id() if row is None else row
    return written(docs.select(row.alias("row"), "doc_id", "source", words.cast("long").alias("size")),
                   "sizes")


def on_lines(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Each document's first word on its source's line of shuffled documents."""
    chunks = sizes.count() // CHUNK + 1
    rows = (sizes.join(F.broadcast(sources), sizes["source"].eqNullSafe(sources["source"]))
            .drop("source").withColumn("order", F.xxhash64(F.lit(SEED), "doc_id"))
            .withColumn("chunk", F.pmod("order", F.lit(chunks))))
    before = Window.partitionBy("part").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    sums = (rows.groupBy("part", "chunk").agg(F.sum("size").alias("n"))
            .select("part", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    inside = (Window.partitionBy("part", "chunk").orderBy("order", "doc_id", "row")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.withColumn("inside", F.sum("size").over(inside) - F.col("size"))
            .join(sums, ["part", "chunk"])
            .withColumn("start", F.col("inside") + F.col("before")).drop("inside", "before"))


def copies(placed: DataFrame) -> DataFrame:
    """Each time a document is taken: its round, and the words [first, last) of its source's line."""
    first = F.col("start") + F.col("round") * F.col("source_size")
    return (placed.where("size > 0")
            .withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1))))
            .withColumn("first", first).withColumn("last", F.least(first + F.col("size"), "words"))
            .where("first < last"))


def mix(placed: DataFrame, slots: DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """The mix itself: slot, row, round, and the document's words [from_word, to_word) it takes."""
    pieces = copies(placed).withColumn("block", F.explode(F.sequence(
        F.floor(F.col("first") / block), F.floor((F.col("last") - 1) / block))))
    return (pieces.join(slots, ["part", "block"])
            .select("slot", "row", "round",
                    (F.greatest("first", F.col("block") * block) - F.col("first")).alias("from_word"),
                    (F.least("last", (F.col("block") + 1) * block) - F.col("first")).alias("to_word")))


def mix_sources(docs: DataFrame) -> DataFrame:
    """row, doc_id, size, source_size, target and the words of it that the mix takes.

    One row per input row, null sources being a source of their own. Documents without words
    take no part (taken 0). An empty table gives an empty result. Reruns agree: the order of
    documents depends on doc_id only.
    """
    sizes = sized(docs)
    sources = source_targets(sizes)
    placed = on_lines(sizes, sources)
    taken = (mix(placed, schedule(sources)).groupBy("row")
             .agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken")))
    return (placed.join(taken, "row", "left")
            .select("row", "doc_id", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).alias("taken")))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix holds them, in its order, with the ``slot`` each copy starts in.

    A copy stands whole where the mix takes its first word, so that texts are not torn apart. Only
    the last copy of a source ends early, where the source's target is reached. Documents without
    words take no part. A column of ``docs`` that is called slot makes way for the mix's.
    """
    columns = [c for c in docs.columns if c != "slot"]
    held = written(packed(docs.select(*columns)).withColumn("row", F.monotonically_increasing_id()), "documents")
    sizes = sized(held, F.col("row"))
    sources = source_targets(sizes)
    taken = (copies(on_lines(sizes, sources)).withColumn("block", F.floor(F.col("first") / BLOCK_WORDS))
             .join(schedule(sources), ["part", "block"])
             .select("row", "slot", "part", "first", (F.col("last") - F.col("first")).alias("taken"), "size"))
    words = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    start = F.array_join(F.slice(words, F.lit(1), F.col("taken").cast("int")), "")
    mixed = (held.join(taken, "row")
            .withColumn("text", F.when(F.col("taken") < F.col("size"), start).otherwise(F.col("text")))
            .repartitionByRange("slot", "part", "first").sortWithinPartitions("slot", "part", "first"))
    return unpacked(mixed, columns, "slot")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document in the folder the mix takes, against its source's target."""
    return mix_sources(documents(spark, data_dir)).drop("row")
