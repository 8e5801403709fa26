"""Comparing builds and fingerprinting inputs, as distributed jobs.

Tables are compared as multisets with columns matched by name: NULL equals
NULL, decimals compare by value whatever their scale, integer widths are
ignored, text is case-sensitive and dates and times compare exactly. Both
sides are tagged, unioned and grouped by every column, so the comparison is
one shuffle per table and only per-table summaries reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart.sources.schemas import MONEY

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _common_type(a: T.DataType, b: T.DataType) -> T.DataType:
    """A type that holds both sides without loss, whichever comes first.

    Values of different families (a date and a timestamp, an integer and a
    float) are compared as text, where they differ.
    """
    if a == b:
        return a
    if all(isinstance(t, _INTEGRAL) for t in (a, b)):
        return T.LongType()
    if all(isinstance(t, (T.DecimalType, *_INTEGRAL)) for t in (a, b)):
        scales = [t.scale if isinstance(t, T.DecimalType) else 0 for t in (a, b)]
        whole = [t.precision - t.scale if isinstance(t, T.DecimalType) else 19 for t in (a, b)]
        if max(scales) + max(whole) <= 38:
            return T.DecimalType(max(scales) + max(whole), max(scales))
        return T.StringType()
    if all(isinstance(t, T.FractionalType) and not isinstance(t, T.DecimalType) for t in (a, b)):
        return T.DoubleType()
    return T.StringType()


def _as(column: Column, own: T.DataType, common: T.DataType) -> Column:
    """``column`` in the common type; a decimal as text drops its trailing zeros."""
    if isinstance(own, T.DecimalType) and isinstance(common, T.StringType):
        return F.regexp_replace(column.cast("string"), r"\.?0*$", "") if own.scale else column.cast("string")
    return column.cast(common)


def aligned(a: DataFrame, b: DataFrame) -> tuple[DataFrame, DataFrame, list[str]]:
    """Both tables with the columns of ``a`` in its order, cast to common comparable types.

    Raises ``ValueError`` when the column name sets differ.
    """
    if set(a.columns) != set(b.columns):
        raise ValueError(f"column names differ: {sorted(a.columns)} vs {sorted(b.columns)}")
    bt = {f.name: f.dataType for f in b.schema.fields}
    cols = a.columns
    casts = {f.name: _common_type(f.dataType, bt[f.name]) for f in a.schema.fields}
    pick = lambda df: df.select([_as(F.col(c), df.schema[c].dataType, casts[c]).alias(c) for c in cols])
    return pick(a), pick(b), cols


def row_text(cols: Sequence[str]) -> Column:
    """A row as JSON text, NULL fields kept."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


def multiset_counts(a: DataFrame, b: DataFrame) -> DataFrame:
    """Every distinct row value of either table with its count on each side (count_a, count_b)."""
    left, right, cols = aligned(a, b)
    tagged = left.withColumn("__side", F.lit(0)).unionByName(right.withColumn("__side", F.lit(1)))
    return tagged.groupBy(*cols).agg(
        F.count_if(F.col("__side") == 0).alias("count_a"), F.count_if(F.col("__side") == 1).alias("count_b"))


def diff_tables(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row per distinct row value whose count differs: the row's columns, count_a, count_b."""
    counted = multiset_counts(a, b)
    return counted.where(F.col("count_a") != F.col("count_b"))


def diff_summary(name: str, a: DataFrame, b: DataFrame, amount: str | None = None) -> DataFrame:
    """One row: name, rows_a, rows_b, only_a, only_b, sample_a, sample_b (one surplus row each, as text), total_a.

    ``total_a`` is the sum of the column ``amount`` over the rows of ``a``.

    All figures come from a single aggregate over the grouped multiset counts.
    """
    counted = multiset_counts(a, b)
    cols = [c for c in counted.columns if c not in ("count_a", "count_b")]
    text = row_text(cols)
    ca, cb = F.col("count_a"), F.col("count_b")
    return counted.agg(
        F.coalesce(F.sum(ca), F.lit(0)).cast("bigint").alias("rows_a"),
        F.coalesce(F.sum(cb), F.lit(0)).cast("bigint").alias("rows_b"),
        F.coalesce(F.sum(F.greatest(ca - cb, F.lit(0))), F.lit(0)).cast("bigint").alias("only_a"),
        F.coalesce(F.sum(F.greatest(cb - ca, F.lit(0))), F.lit(0)).cast("bigint").alias("only_b"),
        F.min(F.when(ca > cb, text)).alias("sample_a"),
        F.min(F.when(cb > ca, text)).alias("sample_b"),
        (F.sum(F.when(ca > 0, F.col(amount) * ca)) if amount else F.lit(None)).cast(MONEY).alias("total_a"),
    ).select(F.lit(name).alias("name"), "*")


def parity_report(side_a: Mapping[str, DataFrame], side_b: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: row counts, surplus counts both ways, samples and a verdict.

    Table names are checked first, then column names, then rows. A table
    missing on one side or with different column names is 'different'.
    """
    spark = next(iter(side_a.values())).sparkSession
    parts = []
    for name in sorted(set(side_a) | set(side_b)):
        a, b = side_a.get(name), side_b.get(name)
        if a is None or b is None or set(a.columns) != set(b.columns):
            row = spark.range(1).select(
                F.lit(name).alias("name"),
                (F.lit(None).cast("bigint") if a is None else F.lit(a.count()).cast("bigint")).alias("rows_a"),
                (F.lit(None).cast("bigint") if b is None else F.lit(b.count()).cast("bigint")).alias("rows_b"),
                F.lit(None).cast("bigint").alias("only_a"), F.lit(None).cast("bigint").alias("only_b"),
                F.lit(None).cast("string").alias("sample_a"), F.lit(None).cast("string").alias("sample_b"),
                F.lit("different").alias("verdict"))
            parts.append(row)
            continue
        s = diff_summary(name, a, b).drop("total_a")
        parts.append(s.withColumn("verdict", F.when((F.col("only_a") == 0) & (F.col("only_b") == 0), "equal")
                                  .otherwise("different")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_diffs(side_a: Mapping[str, DataFrame], side_b: Mapping[str, DataFrame]) -> DataFrame:
    """Every differing row of every table: name, row_text, count_a, count_b."""
    parts = []
    for name in sorted(set(side_a) & set(side_b)):
        d = diff_tables(side_a[name], side_b[name])
        cols = [c for c in d.columns if c not in ("count_a", "count_b")]
        parts.append(d.select(F.lit(name).alias("name"), row_text(cols).alias("row_text"),
                              F.col("count_a").cast("bigint").alias("count_a"),
                              F.col("count_b").cast("bigint").alias("count_b")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_fingerprint(name: str, df: DataFrame) -> DataFrame:
    """One row: name, row_count, digest. The digest depends only on the multiset of rows.

    Each row is hashed twice (64-bit xxHash with two different salts) over its
    columns and their NULL flags; the hashes are summed exactly as decimals.
    Sums ignore order and partitioning; a changed, added or removed row moves
    them except with negligible probability.
    """
    parts = []
    for c in df.columns:
        parts += [F.col(c).isNull(), F.col(c)]
    h1 = F.xxhash64(F.lit("feedmart-a"), *parts).cast(T.DecimalType(20, 0))
    h2 = F.xxhash64(F.lit("feedmart-b"), *parts).cast(T.DecimalType(20, 0))
    agg = df.agg(F.count(F.lit(1)).alias("row_count"),
                 F.sum(h1).cast(T.DecimalType(38, 0)).alias("s1"),
                 F.sum(h2).cast(T.DecimalType(38, 0)).alias("s2"))
    digest = F.sha2(F.concat_ws(":", F.col("row_count").cast("string"),
                                F.coalesce(F.col("s1").cast("string"), F.lit("")),
                                F.coalesce(F.col("s2").cast("string"), F.lit(""))), 256)
    return agg.select(F.lit(name).alias("table_name"), F.col("row_count").cast("bigint"), digest.alias("digest"))
