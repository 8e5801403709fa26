"""Near-duplicate documents by SimHash fingerprints.

A fingerprint of 64 bits sums up the three-word shingles of a text; two
documents are linked if their fingerprints differ in few bits. Candidates come
from the pigeonring principle: lay ``SEGMENTS`` equal segments of the
fingerprint on a ring; if two differ in at most ``d`` bits, then from some
segment on, the differences summed over the next 1, 2, 3, ... segments stay
within ``d / SEGMENTS`` per segment. The first segments of such a chain are
equal, and of the next ones all but one are, so equality on those segments
finds every link with a plain grouping.

Only distinct fingerprints are compared, so a text with a million copies costs
as much as one. A group of fingerprints returns links that connect it, not all
of its pairs; connected components are found by repeated star contraction.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart.llm.work import stored, table, unused

SHINGLE_WORDS = 3
SEED = 42
BITS = 64
DISTANCE = 3
SEGMENTS = 8

#: Largest group of fingerprints that is compared in one piece; larger ones are divided further.
GROUP_SIZE = 2048


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """Each bit is the majority of that bit over the hashes of all shingles; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - width + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(words[i:i + width]), SEED) for i in range(n)),
                         "<u8", n)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 16):
        part = hashes[at:at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


@F.pandas_udf(T.LongType())
def fingerprints(text: pd.Series) -> pd.Series:
    values = np.fromiter((fingerprint(None if pd.isna(t) else t) for t in text), "<u8", len(text))
    return pd.Series(values.view("<i8"))


def budget(segments: int, distance: int = DISTANCE, of: int = SEGMENTS) -> int:
    """Bits that the first ``segments`` of a chain may differ in."""
    return segments * distance // of


def equal_segments(distance: int = DISTANCE, of: int = SEGMENTS) -> list[tuple[int, ...]]:
    """Sets of segments of which every pair within ``distance`` agrees on at least one."""
    exact = [i for i in range(of) if budget(i + 1, distance, of) == 0]
    one_off = [i for i in range(of) if budget(i + 1, distance, of) == 1]
    found = {tuple(sorted((start + i) % of for i in (*exact, *(j for j in one_off if j != skipped))))
             for start in range(of) for skipped in one_off or [None]}
    return sorted(found)


def mask(segments: tuple[int, ...], of: int = SEGMENTS) -> int:
    """The bits of the given segments, as a signed 64-bit number."""
    width = BITS // of
    bits = sum(((1 << width) - 1) << (s * width) for s in segments)
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def within_chain(differing: np.ndarray, distance: int = DISTANCE, of: int = SEGMENTS) -> np.ndarray:
    """Whether some chain of segments keeps its budgets: true for all pairs within ``distance``."""
    width = np.uint64(BITS // of)
    counts = np.stack([np.bitwise_count(differing >> np.uint64(i) * width & np.uint64((1 << int(width)) - 1))
                       for i in range(of)]).astype(np.int16)
    passed = np.zeros(differing.shape, bool)
    for start in range(of):
        chain, summed = np.ones(differing.shape, bool), np.zeros(differing.shape, np.int16)
        for i in range(of):
            summed += counts[(start + i) % of]
            chain &= summed <= budget(i + 1, distance, of)
        passed |= chain
    return passed


def connecting_links(group: np.ndarray, distance: int = DISTANCE) -> list[tuple[int, int]]:
    """(root, member) links that connect what is linked within a group of distinct fingerprints."""
    left, links = group.view("<u8"), []
    while len(left) > 1:
        root, left, reached = left[0], left[1:], [left[0]]
        while reached and len(left):
            differing = left ^ reached.pop()
            # The exact part of a chain is equal by grouping; check the rest of it, then the full distance.
            near = np.flatnonzero(within_chain(differing, distance))
            near = near[np.bitwise_count(differing[near]) <= distance]
            links += [(int(root.view("<i8")), int(x)) for x in left[near].view("<i8")]
            reached += list(left[near])
            left = np.delete(left, near)
    return links


@F.pandas_udf(T.ArrayType(T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])))
def group_links(groups: pd.Series) -> pd.Series:
    return pd.Series([[{"a": a, "b": b} for a, b in connecting_links(np.array(g, "<i8"))] for g in groups])


def finer_masks(segments: tuple[int, ...]) -> list[int]:
    """Masks that divide a group: of the half-segments outside its key, all but ``DISTANCE`` are equal."""
    halves = [15 << (8 * s + 4 * half) for s in range(SEGMENTS) if s not in segments for half in (0, 1)]
    masks = [sum(chosen) for chosen in combinations(halves, len(halves) - DISTANCE)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def links(distinct: DataFrame, group_size: int = GROUP_SIZE) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``DISTANCE`` bits.

    ``distinct`` has one row per ``fingerprint``. A group too large for one
    piece is divided by the bits outside its key; its parts then hold at most
    2 ** 12 fingerprints, because only three half-segments are left free.
    """
    chosen = equal_segments()
    keys = F.array(*(F.struct(F.lit(i).alias("i"), F.col("fingerprint").bitwiseAND(F.lit(mask(s))).alias("bits"))
                     for i, s in enumerate(chosen)))
    key = Window.partitionBy("key")
    grouped = (distinct.select("fingerprint", F.explode(keys).alias("key"))
               .withColumn("n", F.count(F.lit(1)).over(key)).where("n > 1"))
    whole = F.array(F.lit(0).cast("bigint"))
    masks = F.array(*(F.array(*map(F.lit, finer_masks(segments))) for segments in chosen))
    parts = F.when(F.col("n") > group_size, masks[F.col("key.i")]).otherwise(whole)
    return (grouped.withColumn("mask", F.explode(parts))
            .groupBy("key", "mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bits")).agg(F.collect_list("fingerprint").alias("members"))
            .where(F.size("members") > 1)
            .select(F.explode(group_links(F.array_sort("members"))).alias("link")).select("link.a", "link.b").distinct())


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is connected to) for all nodes of ``a``, ``b``.

    Alternates two steps until nothing changes: larger neighbours move to the
    smallest neighbour of their node, then smaller ones do. The number of
    rounds grows with the logarithm of the longest path.
    """
    def ordered(df: DataFrame, one: str, other: str) -> DataFrame:
        return (df.where(F.col(one) != F.col(other))
                .select(F.greatest(one, other).alias("high"), F.least(one, other).alias("low")).distinct())

    def state(df: DataFrame):
        return df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()

    edges = stored(ordered(edges, "a", "b"), "links")
    before = state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("least"))
        moved = edges.join(smallest, "low").select("high", F.least("low", "least").alias("low"))
        moved = stored(ordered(moved, "high", "low"), "links")
        smallest = moved.groupBy("high").agg(F.min("low").alias("least"))
        joined = moved.join(smallest, "high")
        edges = stored(ordered(joined.select("low", "least").union(joined.select("high", "least")), "low", "least"),
                       "links")
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def fingerprint_classes(rows: DataFrame) -> DataFrame:
    """One row per distinct fingerprint of ``rows`` (``doc_id``, ``fingerprint``).

    ``component_id`` is the smallest ``doc_id`` connected to it,
    ``representative`` is true for one fingerprint that has this document.
    """
    classes = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    roots = components(links(classes))
    linked = (classes.join(roots, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    least = linked.groupBy("root").agg(F.min(F.struct(F.col("first_id").isNull().alias("no_id"), "first_id",
                                                      "fingerprint")).alias("least"))
    return linked.join(least, "root").select(
        "fingerprint", F.col("least.first_id").alias("component_id"),
        (F.col("fingerprint") == F.col("least.fingerprint")).alias("representative"))


def near_duplicate_components(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hexadecimal) and ``component_id`` of every row of ``docs``.

    Texts without words, also NULL ones, share fingerprint zero. A component
    in which every ``doc_id`` is NULL has a NULL id. Repeated rows are returned
    once each; other columns are ignored.
    """
    rows = stored(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                              fingerprints(F.col("text").cast("string")).alias("fingerprint")), "simhash")
    return rows.join(fingerprint_classes(rows), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` from each component, with all its columns.

    The row with the smallest ``doc_id`` stays; among repeated ids, the one
    whose text sorts first. NULL ids come last. Texts without words count as
    copies of each other. Other columns are kept, whatever their names.
    """
    label = unused(docs, "simhash")
    mark, place = f"{label}_kept", f"{label}_place"
    rows = stored(docs.withColumn(label, fingerprints.asNondeterministic()(F.col("text").cast("string"))), "simhash")
    classes = fingerprint_classes(rows.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col(label).alias("fingerprint")))
    keep = classes.where("representative").select(F.col("fingerprint").alias(mark))
    # One row per fingerprint first: each task passes on at most one row of a text with many copies.
    first = Window.partitionBy(label).orderBy(F.col("doc_id").cast("bigint").asc_nulls_last(), "text")
    own = rows.withColumn(place, F.row_number().over(first)).where(F.col(place) == 1)
    return (own.join(keep, F.col(label) == F.col(mark), "left_semi").select(*(F.col(f"`{c}`") for c in docs.columns)))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicate_components(table(spark, folder, "documents"))
