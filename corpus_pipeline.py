"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

Each stage takes the documents that the stage before it kept, written as Parquet and read again,
so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from unifeed.llm import bpe, mixing, neardup, quality, repeats
from unifeed.llm.text import documents, written


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return quality.good_documents(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return neardup.one_of_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that an earlier document holds."""
    return repeats.remove_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, in its order."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, with its slot in the mix."""
    return bpe.round_trip(docs, bpe.read_vocabulary(), keep=("slot",))


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_one_copy),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
