"""Chat logs collapsed to maximal conversations and rendered as training text.

A chat service often logs a conversation anew after each reply, so one long conversation leaves
many shorter snapshots. Every turn gets a running hash of the conversation so far. A snapshot
whose last running hash equals an earlier one of a longer conversation is its prefix and goes;
of equal conversations the smallest conv_id stays. Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unifeed.llm.text import documents, written

TURN = ("<|im_start|>", "\n", "<|im_end|>\n")  # before the role, before the text, after it


def running_hashes(turns: DataFrame) -> DataFrame:
    """conv_id, position from 1, two 64-bit hashes of the turns so far, and the turn count.

    A turn's hash covers its position, role and text (null counts as empty), and the running
    hash is their exclusive or, so whole texts are never shuffled. Exactly repeated rows count
    once; turns are ordered by number, then role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "digest")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    part = lambda salt: F.xxhash64(F.lit(salt), "position", "role", "digest")
    return (distinct_turns(turns).drop("text")
            .withColumn("position", F.row_number().over(order))
            .withColumn("n_turns", F.count("*").over(Window.partitionBy("conv_id")))
            .select("conv_id", "position", "n_turns",
                    F.bit_xor(part(1)).over(so_far).alias("hash_a"),
                    F.bit_xor(part(2)).over(so_far).alias("hash_b")))


def distinct_turns(turns: DataFrame) -> DataFrame:
    """Turns of known conversations with a digest of the text, repeated rows removed."""
    return (turns.where("conv_id is not null")
            .select("conv_id", F.coalesce("turn", F.lit(-1)).alias("turn"),
                    F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("digest", F.sha2("text", 256))
            .dropDuplicates(["conv_id", "turn", "role", "digest"]))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, n_turns and n_same (how many logged conversations equal it) of those that stay."""
    hashed = written(running_hashes(turns), "chat-hashes")
    key = ["position", "hash_a", "hash_b"]
    prefixes = hashed.where("position < n_turns").select(key).distinct()
    return (hashed.where("position = n_turns").groupBy(key)
            .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_same"))
            .join(prefixes, key, "left_anti")
            .select("conv_id", F.col("position").cast("long").alias("n_turns"), "n_same"))


def rendered(role: Column, text: Column) -> Column:
    """One turn in chat markup."""
    return F.concat(F.lit(TURN[0]), role, F.lit(TURN[1]), text, F.lit(TURN[2]))


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per maximal conversation: conv_id, n_turns, n_same and its rendered text.

    Rows without a conv_id belong to no conversation and are left out; a null role or text is
    rendered empty. Other columns are not read.
    """
    kept = maximal_conversations(turns)
    text = (distinct_turns(turns).join(kept.select("conv_id"), "conv_id", "left_semi")
            .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
                "turn", "role", "digest", rendered(F.col("role"), F.col("text")).alias("line"))))
                .alias("lines")))
    return kept.join(text, "conv_id").select(
        "conv_id", "n_turns", "n_same", F.array_join("lines.line", "").alias("text"))


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rendered training text of every maximal conversation in the folder."""
    return format_chats(documents(spark, data_dir, "conversations"))
