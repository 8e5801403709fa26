"""Collocations: phrases whose words occur together far more often than apart.

Every place in the text starts a suffix, cut to the greatest length of a
phrase. Suffixes are routed by their two leading words, so that each group
holds all occurrences of its phrases; equal suffixes of one block of text
travel as one, with their number.

A group is sorted word by word with multikey three-way quicksort. Each pass
compares every open partition with a pivot of its own; the part equal to the
pivot is a phrase, and its size is the phrase's count. It is divided further by
the next word. Partitions too small for a frequent phrase are abandoned.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.llm.work import stored, table

MAX_WORDS = 3
MIN_COUNT = 10
#: Percentage of a phrase's occurrences inside one longer phrase from which the longer one replaces it.
CONTAINED_PERCENT = 50
TOP = 2000
SCALE = 1_000_000

NO_LANG = "und"
#: Words that a task reads before it passes their suffixes on.
BLOCK_WORDS = 1_000_000
#: Groups of suffixes per shuffle partition, and most suffixes of a group that are held before equal ones are merged.
GROUPS, HELD_SUFFIXES = 4, 4_000_000
#: Parts into which joins and rankings spread the rows of one word or one language.
PARTS = 64

#: Lower-cases A-Z and makes every character that ends a piece a line break.
PIECES = bytes(b + 32 if 65 <= b <= 90 else 10 if b in b".,;:!?\n\v\f\r" else b for b in range(256))
#: Stands for the end of a piece; UTF-8 text never holds it.
END = b"\xff"


def tokens(text: bytes | None) -> list[bytes]:
    """The words of ``text``, with ``END`` after each piece."""
    return (text or b"").translate(PIECES).replace(b"\n", b" \xff ").split() + [END]


def merged(suffixes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal columns of ``suffixes`` made one, with their ``sizes`` summed."""
    if not len(sizes):
        return suffixes, sizes
    words = int(suffixes.max()) + 1
    key, limit = suffixes[0].astype(np.int64), words
    for column in suffixes[1:]:
        if limit * words >= 1 << 63:  # number the beginnings so far anew, so that keys stay exact
            key = np.unique(key, return_inverse=True)[1]
            limit = len(key)
        key, limit = key * words + column, limit * words
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    return suffixes[:, order[first]], np.add.reduceat(sizes[order], first)


def equal_partitions(suffixes: np.ndarray, sizes: np.ndarray, least: int = MIN_COUNT):
    """For each length: pointers to one suffix of every phrase that occurs ``least`` times, and the phrases' counts.

    Each column of ``suffixes`` numbers the words of a suffix, 0 where it has
    no more, and stands for ``sizes`` occurrences.
    """
    # Random numbers make every pivot a fair one, whatever the order of the text.
    shuffled = np.concatenate([[0], 1 + np.random.default_rng(0).permutation(suffixes.max(initial=0))]).astype(np.int32)
    pointers, part = np.arange(len(sizes)), np.zeros(len(sizes), np.int64)
    for words in suffixes:
        keys = shuffled[words[pointers]]
        inside = keys > 0
        pointers, keys, part = pointers[inside], keys[inside], part[inside]
        phrases, counts, equal, done = [], [], [], 0
        while len(keys):
            weight = np.bincount(part, sizes[pointers])
            large = weight >= least
            if not large.all():
                stay = large[part]
                pointers, keys, part = pointers[stay], keys[stay], (np.cumsum(large) - 1)[part[stay]]
                if not len(keys):
                    break
            pivot = np.zeros(part.max() + 1, np.int32)
            pivot[part] = keys
            pivots = pivot[part]
            same = keys == pivots
            at, found = pointers[same], part[same]
            count = np.bincount(found, sizes[at]).astype(np.int64)
            frequent = count >= least
            first = np.zeros(len(count), np.int64)
            first[found] = at
            phrases.append(first[frequent])
            counts.append(count[frequent])
            stay = frequent[found]
            equal.append((at[stay], (np.cumsum(frequent) - 1 + done)[found[stay]]))
            done += len(phrases[-1])
            rest = ~same
            part = 2 * part[rest] + (keys[rest] > pivots[rest])
            pointers, keys = pointers[rest], keys[rest]
        if not done:
            return
        yield np.concatenate(phrases), np.concatenate(counts)
        pointers, part = (np.concatenate(columns) for columns in zip(*equal))


def suffixes_of(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of two or more words in a text, then its single words, then one empty column for all of them.

    ``codes`` numbers the words; 0 ends a piece.
    """
    padded = np.concatenate([codes, np.zeros(MAX_WORDS, codes.dtype)])
    suffixes = np.stack([padded[i:i + len(codes)] for i in range(MAX_WORDS)])
    suffixes = suffixes[:, (suffixes[:2] > 0).all(0)]
    for i in range(2, MAX_WORDS):
        suffixes[i] *= suffixes[i - 1] > 0
    suffixes, sizes = merged(suffixes, np.ones(suffixes.shape[1], np.int64))
    count = np.bincount(codes, minlength=1)
    count[0] = len(codes) - count[0]
    single = np.flatnonzero(count)
    alone = np.zeros((MAX_WORDS, len(single)), codes.dtype)
    alone[0] = single
    return np.concatenate([suffixes, alone], axis=1), np.concatenate([sizes, count[single]])


def routed_suffixes(docs: DataFrame, groups: int) -> DataFrame:
    """The suffixes of all texts by ``lang`` and ``group``: the ``words`` in them, and their numbers and ``sizes``."""
    names = ["lang", "group", "words", "suffixes", "sizes"]

    def route(batches):
        numbers: defaultdict[bytes, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        numbers[END]
        blocks: dict[str, list[np.ndarray]] = {}
        held = 0

        def passed_on():
            words = list(numbers)
            check = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
            check[0] = 0
            for lang, texts in blocks.items():
                suffixes, sizes = suffixes_of(np.concatenate(texts))
                group = (check[suffixes[0]] + (check[suffixes[1]] >> np.uint64(7))) % np.uint64(groups)
                order = np.argsort(group, kind="stable")
                group = group[order]
                edges = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]])) if len(group) else []
                rows = []
                for start, end in zip(edges[:-1], edges[1:]):
                    part = order[start:end]
                    used, local = np.unique(np.concatenate([[0], suffixes[:, part].ravel()]), return_inverse=True)
                    rows.append((lang, int(group[start]), b" ".join(words[i] for i in used),
                                 local[1:].astype(np.min_scalar_type(len(used))).tobytes(),
                                 sizes[part].astype(np.int64).tobytes()))
                for at in range(0, len(rows), 64):
                    columns = zip(*rows[at:at + 64])
                    yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                        columns, (pa.string(), pa.int32(), pa.binary(), pa.binary(), pa.binary()))], names)
            numbers.clear()
            numbers[END]
            blocks.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = tokens(text.as_py())
                blocks.setdefault(lang, []).append(np.fromiter(map(numbers.__getitem__, found), np.int32, len(found)))
                held += len(found)
                if held >= BLOCK_WORDS:
                    yield from passed_on()
                    held = 0
        yield from passed_on()

    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANG)), F.col("text").cast("string").cast("binary"))
    return rows.mapInArrow(route, "lang string, group int, words binary, suffixes binary, sizes binary")


def counted(rows):
    """Batches of ``size``, ``phrase`` and ``f`` for the frequent phrases in one group of ``routed_suffixes``."""
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    suffixes, sizes = [np.zeros((MAX_WORDS, 0), np.int32)], [np.zeros(0, np.int64)]
    held, limit = 0, HELD_SUFFIXES
    for words, local, size in rows:
        words = words.split(b" ")
        own = np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
        suffixes.append(own[np.frombuffer(local, np.min_scalar_type(len(words)))].reshape(MAX_WORDS, -1))
        sizes.append(np.frombuffer(size, np.int64))
        held += len(sizes[-1])
        if held > limit:
            suffixes, sizes = ([column] for column in merged(np.concatenate(suffixes, axis=1), np.concatenate(sizes)))
            held = len(sizes[0])
            limit = max(HELD_SUFFIXES, 2 * held)
    suffixes, sizes = np.concatenate(suffixes, axis=1), np.concatenate(sizes)
    words = pa.array(list(numbers), pa.binary())

    def batches(size, phrases, counts):
        for at in range(0, len(counts), 100_000):
            part = counts[at:at + 100_000]
            yield np.full(len(part), size, np.int32), phrases[at:at + 100_000], part.astype(np.int64)

    alone = suffixes[1] == 0
    count = np.zeros(len(numbers), np.int64)
    np.add.at(count, suffixes[0, alone], sizes[alone])
    if count[0]:
        yield from batches(0, pa.array([b""], pa.binary()), count[:1])
    frequent = 1 + np.flatnonzero(count[1:] >= MIN_COUNT)
    yield from batches(1, words.take(pa.array(frequent)), count[frequent])
    suffixes, sizes = suffixes[:, ~alone], sizes[~alone]
    for size, (pointers, counts) in enumerate(equal_partitions(suffixes, sizes), 1):
        if size > 1:  # other groups hold more suffixes that begin with the same single word
            columns = [words.take(pa.array(suffixes[i, pointers])) for i in range(size)]
            yield from batches(size, pc.binary_join_element_wise(*columns, b" "), counts)


def phrase_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``phrase``, its number of words ``size``, and how often it occurs, for all frequent phrases.

    The phrase without words stands for every place where a phrase may start.
    """

    def count(batches):
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for (_, lang), group in groupby(rows, key=lambda row: (row[1], row[0])):
            for size, phrases, f in counted(row[2:] for row in group):
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(f), pa.string()), pa.array(size), phrases,
                                                  pa.array(f)], ["lang", "size", "phrase", "f"])

    spark = docs.sparkSession
    groups = GROUPS * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (routed_suffixes(docs, groups).repartition("group", "lang").sortWithinPartitions("group", "lang")
            .mapInArrow(count, "lang string, size int, phrase binary, f bigint")
            .withColumn("phrase", F.col("phrase").cast("string")))


def scored(phrases: DataFrame) -> DataFrame:
    """The phrases of two or more words with the counts ``l`` and ``r`` around their weakest cut, and its score."""
    words = F.split("phrase", " ")
    join = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    cuts = F.transform(F.sequence(F.lit(1), F.col("size") - 1), lambda k: F.struct(
        k.alias("k"), join(F.lit(1), k).alias("left"), join(k + 1, F.col("size") - k).alias("right")))
    rows = (phrases.where("size > 1").select("lang", "phrase", "size", F.col("f").alias("a"), F.explode(cuts).alias("cut"))
            .select("lang", "phrase", "size", "a", "cut.*")
            .withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)).cast("int")))
    # A common word begins and ends many phrases, so single words are copied to many parts.
    spread = F.when(F.col("size") == 1, F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(-1)))
    parts = phrases.where(F.col("size").between(1, MAX_WORDS - 1)).select("lang", "phrase", "f", F.explode(spread).alias("part"))
    for side, count, single in (("left", "l", F.col("k") == 1), ("right", "r", F.col("size") - F.col("k") == 1)):
        rows = rows.withColumn("at", F.when(single, F.col("part")).otherwise(-1)).join(
            parts.select("lang", F.col("phrase").alias(side), F.col("f").alias(count), F.col("part").alias("at")),
            ["lang", side, "at"])
    big = lambda name: F.col(name).cast("decimal(38,0)")
    above, below = F.lit(SCALE).cast("decimal(38,0)") * big("a") * big("a"), big("l") * big("r")
    return (rows.withColumns({"above": above, "below": below}).groupBy("lang", "phrase", "size", "a")
            .agg(F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "size", "a", "cut.l", "cut.r", "cut.score"))


def collocations(docs: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language of ``docs`` (``text``, ``lang``) by how much their words belong together.

    A NULL text has no words, a NULL language counts as ``und``; repeated rows
    count each time; other columns are ignored. Languages without a frequent
    phrase are absent.
    """
    phrases = stored(phrase_counts(docs), "phrases")
    words = F.split("phrase", " ")
    inner = F.array(*(F.array_join(F.slice(words, start, MAX_WORDS - 1), " ") for start in (1, 2)))
    longer = (phrases.where(F.col("size") == MAX_WORDS).select("lang", F.explode(inner).alias("phrase"), "f")
              .groupBy("lang", "phrase").agg(F.max("f").alias("longer")))
    kept = (scored(phrases).join(longer, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longer") < CONTAINED_PERCENT * F.col("a"), F.lit(True))))
    best = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of each part first, so that no task ranks a whole language.
    rank = lambda *keys: F.row_number().over(Window.partitionBy("lang", *keys).orderBy(*best)).cast("bigint")
    some = kept.withColumn("rank", rank(F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))).where(F.col("rank") <= top)
    total = phrases.where("size = 0").select("lang", F.col("f").alias("n"))
    return (some.withColumn("rank", rank()).where(F.col("rank") <= top).join(total, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language in all documents."""
    return collocations(table(spark, folder, "documents"))
