"""Quality rules whose thresholds follow each language and source.

Every document is measured once. KLL sketches of the measures are built per
language and source and merged upwards (language, whole corpus), so a small
source borrows the distribution of its language. A document is rejected if a
measure lies far outside what is usual for its group, or if it fails the two
fixed base rules: too few words, or too many words in repeated passages.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart.llm.work import lookup, stored, table, unused

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
PASSAGE_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

#: Fewest documents from which a group's own distribution is used.
GROUP_ROWS = 200
#: Measures per document, each with the least gap between usual and unusual values.
SHARES = {"symbol_share": 0.05, "capital_share": 0.25, "duplicate_share": 0.4}
#: Shares of a group's documents between which a gap is looked for. At least half of a group is usual.
STEPS = (0.5, 0.55, 0.6, 0.65, 0.7, 0.75, 0.8, 0.85, 0.9, 0.95, 0.98, 0.99)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")


def repeated_words(words: list[bytes], width: int = PASSAGE_WORDS) -> int:
    """Words inside passages of ``width`` words that occur at least twice."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    seen: dict[bytes, int] = {}
    codes = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    passage, limit = codes[:n], len(seen)
    for i in range(1, width):
        if limit * len(seen) >= 1 << 63:  # number the passages so far anew, so that keys stay exact
            passage = np.unique(passage, return_inverse=True)[1]
            limit = n
        passage = passage * len(seen) + codes[i:i + n]
        limit *= len(seen)
    ordered = np.sort(passage)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(passage, twice))
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + width] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def measure(text: str | None) -> tuple[int, ...]:
    """The counts named in ``COUNTS`` for one text; a missing text counts as empty."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    capitals = len(data) - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(lines), capitals)


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in COUNTS]))
def measures(text: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(None if pd.isna(t) else t) for t in text], columns=COUNTS)


def measured(docs: DataFrame, label: str = "_m") -> DataFrame:
    """``docs`` with a struct column ``label`` of counts and shares."""
    # Not deterministic for the optimizer only, which would else evaluate the function in every later filter again.
    count = measures.asNondeterministic()(F.col("text").cast("string"))
    m = F.col(label)
    per = lambda part, whole: F.when(m[whole] > 0, m[part] / m[whole]).otherwise(F.lit(0.0))
    return docs.withColumn(label, count).withColumn(label, F.struct(
        *(m[c].alias(c) for c in COUNTS),
        per("n_symbols", "word_chars").alias("symbol_share"),
        per("n_capitals", "word_chars").alias("capital_share"),
        per("n_dup_lines", "n_lines").alias("duplicate_share"),
        ((m["n_words"] < MIN_WORDS)
         | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])).alias("base_failed")))


def fences(rows: DataFrame) -> DataFrame:
    """The highest usual value of each share, per ``lang`` and ``source``.

    ``rows`` holds ``lang``, ``source`` and the shares. Only sketches and
    counts are merged between levels, never documents.
    """
    own = stored(rows.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(c).alias(c) for c in SHARES)), "sketches")
    merged = lambda suffix: [F.sum("n").alias(f"n{suffix}"),
                             *(F.kll_merge_agg_double(c).alias(f"{c}{suffix}") for c in SHARES)]
    by_lang = own.groupBy(F.col("lang").alias("_lang")).agg(*merged("_lang"))
    overall = own.agg(*merged("_all"))
    levels = (own.join(by_lang, own["lang"].eqNullSafe(by_lang["_lang"])).drop("_lang")
              .join(F.broadcast(overall), F.lit(True)))

    def fence(share: str, least: float):
        sketch = (F.when(F.col("n") >= GROUP_ROWS, F.col(share))
                  .when(F.col("n_lang") >= GROUP_ROWS, F.col(f"{share}_lang")).otherwise(F.col(f"{share}_all")))
        # Junk lies far above the rest, so the values jump where it begins. Without a jump, only what lies as far above
        # all of these values is unusual.
        values = F.kll_sketch_get_quantile_double(sketch, F.array(*map(F.lit, STEPS)))
        jumps = F.transform(F.sequence(F.lit(1), F.lit(len(STEPS) - 1)), lambda i: F.struct(
            (F.get(values, i) - F.get(values, i - 1)).alias("size"),
            ((F.get(values, i) + F.get(values, i - 1)) / 2).alias("middle")))
        first = F.get(F.filter(jumps, lambda jump: jump["size"] >= least), F.lit(0))
        fence = F.coalesce(first["middle"], F.element_at(values, -1) + least)
        return fence.alias(f"{share}_fence")

    return levels.select("lang", "source", *(fence(c, least) for c, least in SHARES.items()))


def with_verdict(docs: DataFrame, limits: DataFrame, label: str = "_m") -> DataFrame:
    """``docs`` with ``label`` and a boolean ``{label}_kept`` by the given fences."""
    limits = limits.select(F.struct("lang", "source").alias(f"{label}_group"),
                           F.struct(*(f"{c}_fence" for c in SHARES)).alias(f"{label}_fences"))
    usual = F.lit(True)
    for share in SHARES:
        usual &= F.col(label)[share] <= F.col(f"{label}_fences")[f"{share}_fence"]
    group = F.struct(F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source"))
    return (docs.join(lookup(limits), group.eqNullSafe(F.col(f"{label}_group")), "left")
            .withColumn(f"{label}_kept", ~F.col(label)["base_failed"] & usual)
            .drop(f"{label}_group", f"{label}_fences"))


def _shares(docs: DataFrame, label: str = "_m") -> DataFrame:
    return docs.select(F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source"),
                       *(F.col(label)[c].alias(c) for c in SHARES))


def quality_report(docs: DataFrame) -> DataFrame:
    """Measures and verdict for every row of ``docs`` (``doc_id``, ``text``, ``lang``, ``source``).

    A NULL or empty text has no words and fails. NULL languages and sources
    form groups of their own. Repeated rows are reported once each; other
    columns are ignored.
    """
    rows = stored(measured(docs.select("doc_id", "text", "lang", "source")).drop("text"), "measures")
    return with_verdict(rows, fences(_shares(rows))).select(
        "doc_id", *(F.col("_m")[c].alias(c) for c in COUNTS[:5]), F.col("_m")["base_failed"].alias("base_failed"),
        F.col("_m_kept").alias("kept"), *(F.col("_m")[c].alias(c) for c in SHARES))


def passing(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns, whatever their names.

    A NULL or empty text fails; repeated rows stay or go together; of an empty
    table nothing is left.
    """
    label = unused(docs, "quality")
    rows = stored(measured(docs, label), "quality")
    kept = with_verdict(rows, fences(_shares(rows, label)), label).where(F.col(f"{label}_kept"))
    return kept.select(*(F.col(f"`{c}`") for c in docs.columns))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_report(table(spark, folder, "documents"))
