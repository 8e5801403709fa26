"""Rendering of logged conversations, each once and in its longest form.

A chat log often stores a conversation anew after every turn. Every prefix of
a conversation gets a hash that grows turn by turn; a conversation whose full
hash is the prefix of a longer one is left out, and of equal ones the smallest
id stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.llm.work import stored, table

START, END = "<|im_start|>", "<|im_end|>\n"


def with_key(turns: DataFrame) -> DataFrame:
    """``turns`` with a ``key`` per conversation; a row without ``conv_id`` is a conversation of its own."""
    key = lambda alone, row: F.struct(F.lit(alone).alias("alone"), "conv_id", row.cast("bigint").alias("row"))
    # Stored, because the generated numbers must stay the same when they are read again.
    alone = stored(turns.where("conv_id IS NULL").withColumn("key", key(True, F.monotonically_increasing_id())), "alone")
    return turns.where("conv_id IS NOT NULL").withColumn("key", key(False, F.lit(0))).unionByName(alone)


def maximal(turns: DataFrame) -> DataFrame:
    """``key``, ``n_turns`` and ``n_copies`` of the conversations no other one continues."""
    hashed = turns.select("key", "turn", F.xxhash64("role", "text").alias("content"),
                          F.length("text").alias("size")).distinct()
    order = Window.partitionBy("key").orderBy("turn", "content", "size")
    placed = hashed.withColumn("place", F.row_number().over(order))
    # A sum of hashes that include the place identifies the sequence, and Spark can carry it along a window.
    turn_hash = lambda seed: F.xxhash64(F.lit(seed), "place", "content", "size").cast("decimal(38,0)")
    prefixes = stored(placed.select("key", "place", F.struct(
        *(F.sum(turn_hash(seed)).over(order).alias(f"h{seed}") for seed in (1, 2))).alias("prefix"),
        F.lead("place").over(order).isNull().alias("whole")), "prefixes")
    whole = prefixes.where("whole").groupBy(F.col("place").alias("n_turns"), "prefix").agg(
        F.min("key").alias("key"), F.count(F.lit(1)).alias("n_copies"))
    continued = prefixes.where("not whole").select(F.col("place").alias("n_turns"), "prefix").distinct()
    return whole.join(continued, ["n_turns", "prefix"], "left_anti").select("key", "n_turns", "n_copies")


def rendered_conversations(turns: DataFrame) -> DataFrame:
    """One row per maximal conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``text`` holds all turns in order, each in its markers. Repeated rows
    count as one turn; turns of the same number are ordered by role and text. A
    NULL role or text is rendered as empty. Each row without ``conv_id`` is a
    conversation of its own. Other columns are ignored.
    """
    blank = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    turns = with_key(turns.select("conv_id", "turn", blank("role"), blank("text")))
    ordered = F.array_sort(F.collect_set(F.struct("turn", "role", "text")))
    texts = F.transform(ordered, lambda t: F.concat(F.lit(START), t["role"], F.lit("\n"), t["text"], F.lit(END)))
    return (turns.join(maximal(turns), "key").groupBy("key", "n_turns", "n_copies")
            .agg(F.array_join(texts, "").alias("text")).select("key.conv_id", "n_turns", "n_copies", "text"))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every maximal conversation as training text."""
    return rendered_conversations(table(spark, folder, "conversations"))
