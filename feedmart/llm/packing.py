"""Packing of documents into training sequences of a fixed length.

Minimum bin slack: each sequence starts with the longest piece left and is
filled with the combination of other lengths that leaves the least room. The
combination comes from a subset-sum table kept as the bits of one integer.

Pieces of one length are interchangeable, so the plan needs only the number
of pieces of each length: at most ``capacity`` rows, whatever the size of the
corpus. Spark counts them, the plan is made from the counts, and every piece
finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.llm.work import stored, table

CAPACITY = 1024
END_OF_TEXT = 2
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Holds the tokens that are recognised as a whole inside a text.
TOKENIZER_FILE = "byte_bpe_50k.json"
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"

#: How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def byte_bpe(folder: str):
    """The byte-level tokenizer of ``folder`` with its added tokens; loaded once per process."""
    import base64
    import json

    import tiktoken
    with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.join(folder, TOKENIZER_FILE), encoding="utf-8") as file:
        added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


def cut(size: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of ``size`` tokens; only the first may be shorter."""
    first = size % capacity or min(size, capacity)
    return [(0, first), *((at, capacity) for at in range(first, size, capacity))] if size else []


def token_pieces(docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY,
                 end_id: int = END_OF_TEXT) -> DataFrame:
    """One row per piece of each document's token ids, ended by ``end_id``."""

    def encode(batches):
        tokenizer = byte_bpe(tokenizer_dir)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].array, batch["text"].array):
                doc_id = None if pd.isna(doc_id) else int(doc_id)
                ids = tokenizer.encode("" if pd.isna(text) else text, allowed_special="all")
                ids.append(end_id)
                data = np.array(ids, "<u4")
                rows += [(doc_id, i, start, length, zlib.crc32(data[start:start + length]))
                         for i, (start, length) in enumerate(cut(len(ids), capacity))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]
                               ).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInPandas(encode, PIECES)


def fullest(counts: dict[int, int], room: int) -> Counter:
    """How often to take each length so that the sum is the largest within ``room``."""
    reachable, steps, within = 1, [], (1 << room + 1) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, copies = min(counts[length], room // length), 1
        while left:
            copies = min(copies, left)
            steps.append((reachable, length, copies))
            reachable |= reachable << copies * length & within
            left, copies = left - copies, copies * 2
        if reachable >> room:
            break
    total, taken = reachable.bit_length() - 1, Counter()
    for before, length, copies in reversed(steps):
        if not before >> total & 1:
            taken[length] += copies
            total -= copies * length
    return taken


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, dict[int, int]]]:
    """(number of sequences, {length: copies in each}) that use up all ``counts``.

    A combination is repeated as often as the counts allow before the next
    one is sought, so the work depends on the number of lengths only.
    """
    counts, plan = {k: n for k, n in counts.items() if n}, []
    while counts:
        longest = max(counts)
        rest = {**counts, longest: counts[longest] - 1}
        taken = fullest({k: n for k, n in rest.items() if n}, capacity - longest) + Counter([longest])
        times = min(counts[k] // n for k, n in taken.items())
        plan.append((times, dict(taken)))
        counts = {k: left for k, n in counts.items() if (left := n - times * taken.get(k, 0))}
    return plan


def places(plan: list[tuple[int, dict[int, int]]]) -> list[tuple[int, int, int, int, int, int]]:
    """(length, first rank, end rank, copies, first sequence, offset) for each part of a plan."""
    rows, ranks, sequence = [], Counter(), 0
    for times, taken in plan:
        offset = 0
        for length, copies in sorted(taken.items(), reverse=True):
            rows.append((length, ranks[length], ranks[length] + times * copies, copies, sequence, offset))
            ranks[length] += times * copies
            offset += copies * length
        sequence += times
    return rows


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each.

    ``pieces`` is read several times and should be a stored table; lengths lie
    between 1 and ``capacity``. Repeated rows are packed like any other.
    """
    spark = pieces.sparkSession
    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Ranks are counted within small hash slots, so a length that many pieces share is spread out.
    pieces = pieces.withColumn("_slot", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(slots)))
    sizes = stored(pieces.groupBy("length", "_slot").agg(F.count(F.lit(1)).alias("_n")), "lengths")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "_slot", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    order = Window.partitionBy("length", "_slot").orderBy("doc_id", "start", "ids_crc32")
    ranked = (pieces.join(before, ["length", "_slot"])
              .withColumn("_rank", F.col("_before") + F.row_number().over(order) - 1))
    plan = spark.createDataFrame(
        places(packing_plan(counts, capacity)),
        "_length bigint, _from bigint, _to bigint, _copies bigint, _sequence bigint, _offset bigint")
    nth = F.col("_rank") - F.col("_from")
    return (ranked.join(F.broadcast(plan), (F.col("length") == F.col("_length"))
                        & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("_sequence") + F.floor(nth / F.col("_copies"))).cast("bigint").alias("sequence_id"),
                    (F.col("_offset") + nth % F.col("_copies") * F.col("length")).cast("bigint").alias("offset")))


def packed_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of ``docs`` (``doc_id``, ``text``) with its place in a sequence.

    A NULL text counts as empty, and an empty one still gives the end token.
    A NULL ``doc_id`` stays NULL; repeated rows are packed once each; other
    columns are ignored. An empty table gives an empty result.
    """
    return pack(stored(token_pieces(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"]), "pieces"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return packed_documents(table(spark, folder, "documents"))
