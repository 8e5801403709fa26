"""Checks on the feed itself: row fingerprints and declared-rule breaches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.operators.parity import table_fingerprint
from feedmart.sources.feed import read_table
from feedmart.sources.schemas import FEED_DOMAINS, FEED_KEYS, FEED_NULLABLE, FEED_SCHEMAS, FEED_TABLES


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feed_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """table_name, row_count, digest per feed table; a missing table has NULL count and digest."""
    parts = []
    for name in FEED_TABLES:
        try:
            df = read_table(spark, folder, name, FEED_SCHEMAS[name])
            parts.append(table_fingerprint(name, df))
        except FileNotFoundError:
            parts.append(spark.range(1).select(F.lit(name).alias("table_name"),
                                               F.lit(None).cast("bigint").alias("row_count"),
                                               F.lit(None).cast("string").alias("digest")))
    return _union(parts)


def feed_contract_audit(spark: SparkSession, folder: str) -> DataFrame:
    """table_name, rule, column_name, violations for every not-null, key and domain rule.

    A NULL breaks only the not-null rule; the domain rule counts values outside the domain.

    Each table's not-null and domain counts come from one aggregate; a key
    rule adds one grouping by the key (rows minus distinct key values).
    """
    parts = []
    for name in FEED_TABLES:
        df = read_table(spark, folder, name, FEED_SCHEMAS[name])
        required = [c for c in df.columns if c not in FEED_NULLABLE.get(name, frozenset())]
        domains = [(c, vals) for (t, c), vals in FEED_DOMAINS.items() if t == name]
        aggs = [F.count_if(F.col(c).isNull()).alias(f"nn_{c}") for c in required]
        aggs += [F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(*vals)).alias(f"dom_{c}") for c, vals in domains]
        rows = [F.struct(F.lit("not_null").alias("rule"), F.lit(c).alias("column_name"),
                         F.col(f"nn_{c}").alias("violations")) for c in required]
        rows += [F.struct(F.lit("enum").alias("rule"), F.lit(c).alias("column_name"),
                          F.col(f"dom_{c}").alias("violations")) for c, _ in domains]
        parts.append(df.agg(*aggs).select(F.explode(F.array(*rows)).alias("r")).select(
            F.lit(name).alias("table_name"), "r.rule", "r.column_name",
            F.col("r.violations").cast("bigint").alias("violations")))
        key = FEED_KEYS.get(name)
        if key:
            per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("__c"))
            parts.append(per_key.agg((F.coalesce(F.sum("__c"), F.lit(0)) - F.count(F.lit(1))).alias("v")).select(
                F.lit(name).alias("table_name"), F.lit("key").alias("rule"),
                F.lit(",".join(key)).alias("column_name"), F.col("v").cast("bigint").alias("violations")))
    return _union(parts)


def fingerprint_check(spark: SparkSession, folder: str, manifest: DataFrame) -> DataFrame:
    """Compare the feed's fingerprints with a stored manifest (table_name, row_count, digest).

    One row per table in either: table_name, expected and found counts and
    digests, and ``ok`` when both agree. A table missing on either side is not ok.
    """
    found = feed_fingerprint(spark, folder).select(
        "table_name", F.col("row_count").alias("found_rows"), F.col("digest").alias("found_digest"))
    expected = manifest.select("table_name", F.col("row_count").alias("expected_rows"),
                               F.col("digest").alias("expected_digest"))
    both = expected.join(found, "table_name", "full_outer")
    ok = (F.col("expected_digest").isNotNull() & F.col("found_digest").isNotNull()
          & (F.col("expected_digest") == F.col("found_digest"))
          & (F.col("expected_rows") == F.col("found_rows")))
    return both.select("table_name", "expected_rows", "found_rows", "expected_digest", "found_digest",
                       F.coalesce(ok, F.lit(False)).alias("ok"))
