"""Loading the raw feed into clean tables, with rows that break its rules set aside.

Repeated deliveries of a row are loaded once. A row is quarantined, with every
rule it breaks, if a required value is missing, a value is outside its domain,
its key is not unique, or it names an unknown order or currency.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.operators.sizing import broadcast_if_small
from feedmart.sources.feed import read_table
from feedmart.sources.schemas import FEED_DOMAINS, FEED_KEYS, FEED_NULLABLE, FEED_SCHEMAS, FEED_TABLES
from feedmart.sources.sinks import write_table, written_once

LOADED_TABLES = tuple(t for t in FEED_TABLES if t != "extract_meta")
#: Columns whose values must occur in another table: (table, column) -> (table, column).
REFERENCES = {
    **{(t, "currency"): ("currencies", "code") for t in ("order_lines", "payment_events")},
    **{(t, "order_id"): ("shop_orders", "order_id") for t in
       ("order_lines", "payment_events", "order_lifecycle_events", "order_promo_applications", "shipments")}}


def with_broken_rules(name: str, rows: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """The distinct ``rows`` of table ``name`` with ``__copies`` (how often each came) and ``__broken`` (rules)."""
    columns = rows.columns
    out = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("__copies"))
    rules: list[tuple[str, Column]] = [
        (f"not_null:{c}", F.col(c).isNull()) for c in columns if c not in FEED_NULLABLE.get(name, ())]
    rules += [(f"enum:{c}", ~F.col(c).isin(*values)) for (table, c), values in FEED_DOMAINS.items() if table == name]
    if key := FEED_KEYS.get(name):
        # Rows without a key are broken anyway; spreading them keeps them out of one task.
        missing = reduce(Column.__or__, (F.col(c).isNull() for c in key))
        same_key = Window.partitionBy(*key, F.when(missing, F.xxhash64(*columns)))
        out = out.withColumn("__same_key", F.count(F.lit(1)).over(same_key))
        rules.append((f"key:{','.join(key)}", F.col("__same_key") > 1))
    for (table, column), (other, code) in REFERENCES.items():
        if table == name:
            known = tables[other].where(F.col(code).isNotNull()).select(F.col(code).alias(f"__{column}")).distinct()
            known = broadcast_if_small(known) if other == "currencies" else known
            out = out.join(known, F.col(column) == F.col(f"__{column}"), "left")
            rules.append((f"reference:{column}", F.col(f"__{column}").isNull()))
    broken = F.array_compact(F.array(*(F.when(rule, F.lit(label)) for label, rule in rules)))
    return out.select(*columns, "__copies", broken.alias("__broken"))


def feed_load_with_quarantine(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write ``out``/loaded and ``out``/quarantine, one table each per feed table; returns the row counts.

    Quarantined rows keep their columns and list the rules they break in
    ``broken_rules``. A rerun replaces earlier output.
    """
    tables = {name: read_table(spark, folder, name, FEED_SCHEMAS[name]) for name in LOADED_TABLES}
    counts = []
    for name, rows in tables.items():
        checked = written_once(with_broken_rules(name, rows, tables), f"checked-{name}")
        good = F.size("__broken") == 0
        write_table(checked.where(good).select(*rows.columns), f"{out}/loaded", name)
        write_table(checked.where(~good).select(*rows.columns, F.col("__broken").alias("broken_rules")),
                    f"{out}/quarantine", name)
        total = F.coalesce(F.sum("__copies"), F.lit(0))
        counts.append(checked.agg(total.alias("rows_read"), (total - F.count(F.lit(1))).alias("rows_repeated"),
                                  F.count_if(~good).alias("rows_quarantined"), F.count_if(good).alias("rows_loaded"))
                      .select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, counts)
