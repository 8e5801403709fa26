"""Spelling variants: words that differ in one letter, and the common form behind them.

All words of the corpus are put into two tries, one read forwards and one
backwards, whose nodes are numbered. A word is then a pair of integers at
every place: the node of the letters before it, and that of the letters after
it. Skipping a letter gives the pairs of all words with another letter, or
none, in its place, so equal pairs are exactly the words one edit apart.

Words of one pair differ in a single letter, so a group never holds more words
than there are letters, plus the word that lacks it.
"""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import islice
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.work import stored, table

MIN_LETTERS = 6
MIN_COUNT = 5
#: A word is a variant of one that is at least so many times as frequent.
DOMINANCE = 5
#: One in so many different words of a document loses a letter, which gives every corpus some known misspellings.
SLIP = 199

#: Latin-1 letters; A-Z become lower-case, everything else is blank. Characters beyond Latin-1 arrive as "?".
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 500_000


def slipped(word: bytes, seed: int) -> bytes:
    """``word`` without one letter if the checksum that continues ``seed`` says so."""
    check = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), seed)
    if check % SLIP:
        return word
    at = check % len(word)
    return word[:at] + word[at + 1:]


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` for all words that are long and frequent enough."""

    def count(batches):
        counts: Counter[bytes] = Counter()

        def passed_on():
            items = iter(counts.items())
            while part := list(islice(items, 50_000)):
                yield pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w, _ in part], pa.string()),
                                                  pa.array([n for _, n in part], pa.int64())], ["word", "n"])
            counts.clear()

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = (text.as_py() or b"").decode("utf-8", "replace").encode("latin-1", "replace")
                seed = zlib.crc32(f"{doc_id}:".encode())
                for word, n in Counter(found.translate(LETTERS).split()).items():
                    if len(word) >= MIN_LETTERS and len(word := slipped(word, seed)) >= MIN_LETTERS:
                        counts[word] += n
                if len(counts) >= COUNTED_WORDS:
                    yield from passed_on()
        yield from passed_on()

    rows = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.col("text").cast("string").cast("binary"))
    return (rows.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= MIN_COUNT))


def with_nodes(words: DataFrame, column: str, label: str) -> DataFrame:
    """``words`` with the numbers of the trie nodes from the root to the end of the text in ``column``.

    Texts with the same first ``MIN_LETTERS`` letters must come in one
    partition, sorted. Nodes down to that depth are numbered by their letters,
    deeper ones by partition and order, so no task needs another's numbers.
    """
    columns = words.columns

    def number(batches):
        last = (1 << 62) + (TaskContext.get().partitionId() << 42)
        previous, path = "", []
        for batch in batches:
            paths = []
            for text in batch.column(columns.index(column)).to_pylist():
                path = path[:len(commonprefix([previous, text])) + 1]
                for depth in range(len(path), len(text) + 1):
                    if depth <= MIN_LETTERS:
                        path.append(int.from_bytes(b"\1" + text[:depth].encode("latin-1")))
                    else:
                        last += 1
                        path.append(last)
                paths.append(path)
                previous = text
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(paths, pa.list_(pa.int64()))], [*columns, label])

    kinds = ", ".join(f"{name} {kind}" for name, kind in words.dtypes)
    return words.mapInArrow(number, f"{kinds}, {label} array<bigint>")


def numbered(counts: DataFrame) -> DataFrame:
    """``word``, ``n``, an ``id`` in code-point order, and the node numbers ``before`` and ``after`` each place.

    ``after`` starts with the node of no letters and ends with that of the
    whole word.
    """
    leading = lambda name: F.substring(name, 1, MIN_LETTERS)
    words = (counts.repartitionByRange(leading("word")).sortWithinPartitions("word")
             .withColumn("id", F.monotonically_increasing_id()))
    forward = with_nodes(words, "word", "before").withColumn("backwards", F.reverse("word"))
    return with_nodes(forward.repartition(leading("backwards")).sortWithinPartitions("backwards"),
                      "backwards", "after").drop("backwards")


def node_pairs(words: DataFrame) -> DataFrame:
    """A row per word and place: the nodes around it, with a letter skipped or (``whole``) without skipping.

    ``inner`` marks letters that are followed by the same letter. Skipping
    either gives the same word, so only the last of them stands for the edit.
    """

    def pairs(batches):
        for batch in batches:
            rows = [[] for _ in range(6)]
            for word, n, key, before, after in zip(*(column.to_pylist() for column in batch.columns)):
                before, after = np.array(before), np.array(after)[::-1]
                letters = np.frombuffer(word.encode("latin-1"), np.uint8)
                size = len(letters)
                whole = np.arange(2 * size + 1) >= size
                inner = np.zeros(2 * size + 1, bool)
                inner[:size - 1] = letters[1:] == letters[:-1]
                for row, values in zip(rows, (
                        np.concatenate([before[:-1], before]), np.concatenate([after[1:], after]),
                        np.full(2 * size + 1, key), np.full(2 * size + 1, n), whole, inner)):
                    row.append(values)
            if rows[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(row)) for row in rows],
                                                 ["before", "after", "id", "n", "whole", "inner"])

    return words.select("word", "n", "id", "before", "after").mapInArrow(
        pairs, "before bigint, after bigint, id bigint, n bigint, whole boolean, inner boolean")


def near_words(words: DataFrame) -> DataFrame:
    """``id``, the number of words one edit away, and the most frequent of these (``form_n``, ``form_id``)."""
    groups = (node_pairs(words).groupBy("before", "after")
              .agg(F.collect_list(F.struct("id", "n", "whole", "inner")).alias("members")).where(F.size("members") > 1))

    def near(a):
        return F.filter("members", lambda b: (a["id"] != b["id"])
                        & ~((a["whole"] | b["whole"]) & (a["inner"] | b["inner"])))

    # Ids follow the order of words, so the largest negative one is the first word.
    found = groups.select(F.explode(F.transform("members", lambda a: F.struct(
        a["id"].alias("id"), F.size(near(a)).alias("n_near"),
        F.array_max(F.transform(near(a), lambda b: F.struct(b["n"].alias("n"), (-b["id"]).alias("place")))).alias("best"))))
        .alias("m")).select("m.*")
    return (found.where("n_near > 0").groupBy("id").agg(F.sum("n_near").alias("n_near"), F.max("best").alias("best"))
            .select("id", "n_near", F.col("best.n").alias("form_n"), (-F.col("best.place")).alias("form_id")))


def roots(forms: DataFrame) -> DataFrame:
    """``id`` and ``root_id``, the end of the chain of forms that starts at each ``id`` of ``forms``.

    Each round doubles the steps taken. Frequencies grow along a chain by
    ``DOMINANCE`` at least, so a few rounds reach every end.
    """
    reached = stored(forms.select("id", F.col("form_id").alias("root_id")), "roots")
    while True:
        onward = reached.select(F.col("id").alias("root_id"), F.col("root_id").alias("next_id"))
        longer = stored(reached.join(onward, "root_id", "left").select("id", "root_id", "next_id"), "roots")
        if longer.where("next_id is not null").isEmpty():
            return reached
        reached = longer.select("id", F.coalesce("next_id", "root_id").alias("root_id"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The frequent words of ``docs`` (``doc_id``, ``text``), each with the form that it is a variant of.

    ``form`` is the most frequent word one edit away if it is ``DOMINANCE``
    times as frequent, ``root`` the end of the chain of forms. NULL and empty
    texts have no words; a NULL ``doc_id`` counts as an empty one; repeated
    rows count each time; other columns are ignored.
    """
    words = stored(numbered(stored(word_counts(docs), "words")), "tries")
    linked = stored(words.select("id", "word", "n").join(near_words(words), "id", "left"), "near-words")
    is_form = F.col("form_n") >= DOMINANCE * F.col("n")
    ends = roots(linked.where(is_form))
    named = lambda key, name: words.select(F.col("id").alias(key), F.col("word").alias(name))
    return (linked.withColumn("form_id", F.when(is_form, F.col("form_id")))
            .join(ends, "id", "left").join(named("form_id", "form"), "form_id", "left")
            .join(named("root_id", "root"), "root_id", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
                    F.when(is_form, F.col("form_n")).alias("form_n")))


def spelling(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_variants(table(spark, folder, "documents"))
