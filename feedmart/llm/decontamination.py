"""Benchmark passages in training documents, found through a positional index.

A benchmark item is cut into windows of ten consecutive words. The rarest word
of each window in the corpus is its anchor. Every document is indexed by the
positions of anchors; a posting also carries the benchmark words around it.
Moving a posting back by the anchor's place in a window gives the one position
where the window can begin, and comparing the surrounding words there decides
an exact match. Words that all lie near the anchor, in any order, are reported
as a proximity match.

Only the distinct words of the benchmark are held by each worker; its windows
are a table. A benchmark whose words are too many is divided into blocks, which
take one more pass over the documents each.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.llm.work import lookup, stored, table, unused

WINDOW_WORDS = 10
#: Most distinct benchmark words held at once on the driver and in each Python worker.
BLOCK_TERMS = 1_000_000

#: Lower-cases A-Z and blanks every other ASCII character that is neither a letter nor a digit.
TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                 for b in range(256))


def words(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return (text or b"").translate(TO_WORDS).split()


def item_words(items: DataFrame) -> DataFrame:
    """``item`` (a hash of ``item_id`` and ``text``) and each distinct ``word`` of it."""

    def split(batches):
        for batch in batches:
            found = [(key, word) for key, text in zip(batch.column(0).to_pylist(), batch.column(1))
                     for word in set(words(text.as_py()))]
            yield pa.RecordBatch.from_arrays([pa.array([key for key, _ in found], pa.int64()),
                                              pa.array([word for _, word in found], pa.binary())], ["item", "word"])

    return items.select(F.xxhash64("item_id", "text"), F.col("text").cast("binary")).mapInArrow(split, "item bigint, word binary")


def blocks_of(vocabulary: DataFrame, most: int) -> int:
    """Into how many blocks items are divided, so that each has at most ``most`` distinct words if it has several items."""
    items = vocabulary.agg(F.count_distinct("item")).first()[0]
    blocks = 1
    while blocks < items:
        block = F.pmod("item", F.lit(blocks)).alias("block")
        largest = vocabulary.select(block, "word").distinct().groupBy("block").count().agg(F.max("count")).first()[0]
        if largest <= most:
            break
        blocks *= 2
    return blocks


def windows(items: DataFrame, terms: dict[bytes, int], frequency: np.ndarray, width: int = WINDOW_WORDS) -> DataFrame:
    """Each distinct window with the ``items`` it occurs in; an item shorter than ``width`` is one window.

    ``terms`` are its words, ``anchor`` is the rarest of them and ``place`` where that stands.
    """
    names = ["anchor", "place", "terms", "item"]

    def cut(batches):
        for batch in batches:
            for item_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.fromiter(map(terms.__getitem__, words(text.as_py())), np.int32)
                if len(ids):
                    found = np.lib.stride_tricks.sliding_window_view(ids, min(width, len(ids)))
                    place = frequency[found].argmin(axis=1)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found[np.arange(len(found)), place]), pa.array(place.astype(np.int32)),
                         pa.array(list(found), pa.list_(pa.int32())), pa.array([item_id] * len(found), pa.string())], names)

    return (items.select("item_id", F.col("text").cast("binary"))
            .mapInArrow(cut, "anchor int, place int, terms array<int>, item string")
            .groupBy("anchor", "place", "terms").agg(F.array_sort(F.collect_set("item")).alias("items")))


def term_counts(docs: DataFrame, terms: dict[bytes, int]) -> np.ndarray:
    """How often each term occurs in all documents."""

    def count(batches):
        totals = np.zeros(len(terms) + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                found = words(text.as_py())
                # Words outside the benchmark are counted in the extra last place.
                totals += np.bincount(np.fromiter(map(terms.get, found, repeat(len(terms))), np.int64, len(found)),
                                      minlength=len(totals))
        seen = np.flatnonzero(totals[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], ["term", "n"])

    rows = (docs.select(F.col("text").cast("string").cast("binary")).mapInArrow(count, "term bigint, n bigint")
            .groupBy("term").agg(F.sum("n").alias("n")).collect())
    totals = np.zeros(len(terms), np.int64)
    for row in rows:
        totals[row["term"]] = row["n"]
    return totals


def postings(docs: DataFrame, terms: dict[bytes, int], anchors: np.ndarray, width: int = WINDOW_WORDS) -> DataFrame:
    """The positional index: per document a row without term, and a row per anchor found.

    ``around`` holds the benchmark terms from ``width - 1`` words before the
    position to ``width - 1`` after it; other words are -1.
    """
    is_anchor = np.zeros(len(terms) + 1, bool)
    is_anchor[anchors] = True
    reach = width - 1

    def index(batches):
        for batch in batches:
            sizes, docs_hit, terms_hit, places, around = [], [], [], [], []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(2)):
                found = words(text.as_py())
                sizes.append(len(found))
                ids = np.full(len(found) + 2 * reach, -1, np.int32)
                ids[reach:reach + len(found)] = np.fromiter(map(terms.get, found, repeat(-1)), np.int32, len(found))
                at = np.flatnonzero(is_anchor[ids[reach:reach + len(found)]])
                if len(at):
                    docs_hit.append(np.full(len(at), key, np.int64))
                    terms_hit.append(ids[at + reach])
                    places.append(at)
                    around.append(ids[at[:, None] + np.arange(2 * reach + 1)])
            n = batch.num_rows
            none = lambda kind: pa.nulls(n, kind)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), none(pa.int32()), none(pa.int64()),
                 none(pa.list_(pa.int32()))], names)
            if docs_hit:
                flat = np.concatenate(around)
                offsets = np.arange(0, flat.size + 1, 2 * reach + 1, dtype=np.int32)
                m = len(flat)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(docs_hit)), pa.nulls(m, pa.int64()), pa.nulls(m, pa.int64()),
                     pa.array(np.concatenate(terms_hit)), pa.array(np.concatenate(places).astype(np.int64)),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.ravel()))], names)

    names = ["doc", "doc_id", "n_words", "term", "position", "around"]
    return (docs.select(F.monotonically_increasing_id().alias("doc"), F.col("doc_id").cast("bigint"),
                        F.col("text").cast("string").cast("binary"))
            .mapInArrow(index, "doc bigint, doc_id bigint, n_words bigint, term int, position bigint, around array<int>"))


def matches(index: DataFrame, phrases: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """``doc``, ``start``, ``end``, ``items`` and ``exact`` for each window near one of its anchors."""
    first = F.lit(width) - F.col("place")
    within = F.size(F.array_except("terms", "around")) == 0
    return (index.where("term is not null").join(lookup(phrases), F.col("term") == F.col("anchor")).where(within)
            .select("doc", (F.col("position") - F.col("place")).alias("start"),
                    (F.col("position") - F.col("place") + F.size("terms")).alias("end"), "items",
                    (F.slice("around", first, F.size("terms")) == F.col("terms")).alias("exact")))


def _block_findings(docs: DataFrame, items: DataFrame, vocabulary: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """The index of ``docs`` for one block of items, and its matches."""
    terms = {bytes(r.word): i for i, r in enumerate(vocabulary.select("word").distinct().orderBy("word").collect())}
    frequency = term_counts(docs, terms) if terms else np.zeros(0, np.int64)
    phrases = stored(windows(items, terms, frequency, width), "windows")
    anchors = np.array([r.anchor for r in phrases.select("anchor").distinct().collect()], np.int64)
    index = stored(postings(docs, terms, anchors, width), "postings")
    return index, matches(index, phrases, width)


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS,
                      block_terms: int = BLOCK_TERMS) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``), what it shares with ``benchmark`` (``item_id``, ``text``).

    ``n_hit`` counts the words inside exact matches, ``n_items`` the items
    they come from, ``items_sha256`` identifies these; ``n_near_items`` also
    counts items with a proximity match. NULL and empty texts have no words
    and match nothing; a NULL ``item_id`` counts as an empty one; repeated
    documents are reported once each; other columns are ignored.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                             F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    vocabulary = stored(item_words(items), "benchmark-words")
    blocks = blocks_of(vocabulary, block_terms)
    if blocks > 1:
        docs = stored(docs.select("doc_id", "text"), "documents")  # the same row numbers in every pass
    sizes, found = None, None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        index, hits = _block_findings(docs, part, vocabulary.where(F.pmod("item", F.lit(blocks)) == block), width)
        sizes = sizes if sizes is not None else index.where("term is null").select("doc", "doc_id", "n_words")
        found = hits if found is None else found.unionByName(hits)
    found = stored(found, "matches")
    exact = found.where("exact")
    earlier = Window.partitionBy("doc").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = (exact.select("doc", "start", "end").distinct()
               .withColumn("from", F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0))))
               .groupBy("doc").agg(F.sum(F.greatest(F.col("end") - F.col("from"), F.lit(0))).alias("n_hit")))
    named = (found.select("doc", F.explode("items").alias("item"), "exact").groupBy("doc", "item")
             .agg(F.max("exact").alias("exact")).groupBy("doc")
             .agg(F.array_sort(F.collect_list(F.when(F.col("exact"), F.col("item")))).alias("items"),
                  F.count(F.lit(1)).alias("n_near_items")))
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    listed = F.coalesce(F.col("items"), F.array().cast("array<string>"))
    return (sizes.join(covered, "doc", "left").join(named, "doc", "left")
            .select("doc_id", "n_words", count("n_hit"), F.size(listed).cast("bigint").alias("n_items"),
                    F.sha2(F.array_join(listed, ","), 256).alias("items_sha256"),
                    (F.coalesce(F.col("n_hit"), F.lit(0)) > 0).alias("contaminated"), count("n_near_items")))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` that hold no window of ``benchmark``, with all their columns, whatever their names.

    NULL and empty texts hold none; repeated rows stay or go together.
    """
    label = unused(docs, "text_key")
    # Rows with the same text share its verdict, so a hash of the text stands for the row.
    key = F.xxhash64(F.col("text").cast("string"))
    found = benchmark_overlap(docs.select(key.alias("doc_id"), "text"), benchmark, width)
    hit = found.where("contaminated").select(F.col("doc_id").alias(label)).distinct()
    return docs.join(lookup(stored(hit, "contaminated")), key == F.col(label), "left_anti")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """What every document shares with the ``benchmark`` table."""
    return benchmark_overlap(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
