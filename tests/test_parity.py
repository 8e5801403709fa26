"""Multiset comparison and row fingerprints."""

from decimal import Decimal

from conftest import data
from feedmart import jobs
from feedmart.operators.parity import diff_tables, parity_report, table_fingerprint


def test_diff_semantics(spark):
    a = spark.createDataFrame([(1, Decimal("1.50"), "x"), (1, Decimal("1.50"), "x"), (2, None, None)],
                              "k int, v decimal(18,2), s string")
    b = spark.createDataFrame([(Decimal("1.5"), 1, "x"), (None, 2, None), (None, 3, "X")],
                              "v decimal(10,1), k long, s string")
    d = {(r["k"], r["count_a"], r["count_b"]) for r in diff_tables(a, b).collect()}
    assert d == {(1, 2, 1), (3, 0, 1)}
    rep = parity_report({"t": a}, {"t": b}).collect()[0]
    assert (rep["rows_a"], rep["rows_b"], rep["only_a"], rep["only_b"], rep["verdict"]) == (3, 3, 1, 1, "different")
    same = parity_report({"t": a}, {"t": a.orderBy("s")}).collect()[0]
    assert same["verdict"] == "equal" and same["sample_a"] is None


def test_fingerprint_ignores_layout_and_sees_changes(spark):
    df = spark.read.parquet(data("sf0.001") + "/order_lines.parquet")
    base = table_fingerprint("t", df).collect()[0]
    shuffled = table_fingerprint("t", df.repartition(7).orderBy("sku")).collect()[0]
    assert base == shuffled
    changed = df.withColumn("quantity", df.quantity + (df.order_line_id == df.agg({"order_line_id": "min"})
                                                        .collect()[0][0]).cast("int"))
    assert table_fingerprint("t", changed).collect()[0]["digest"] != base["digest"]
    assert table_fingerprint("t", df.limit(df.count() - 1)).collect()[0]["digest"] != base["digest"]


def test_feed_checks(spark):
    fp = {r["table_name"]: r for r in jobs.feed_fingerprint(spark, data("sf0.001")).collect()}
    assert len(fp) == 12 and all(r["row_count"] is not None for r in fp.values())
    audit = {(r["table_name"], r["rule"], r["column_name"]): r["violations"]
             for r in jobs.feed_contract_audit(spark, data("odd")).collect()}
    assert audit[("shop_orders", "key", "order_id")] == 0
    assert audit[("fx_daily", "key", "rate_date,currency")] > 0
    assert audit[("payment_events", "enum", "kind")] > 0
    assert audit[("shop_orders", "not_null", "committed_at")] == 0
    assert ("shop_orders", "not_null", "customer_id") not in audit


def test_fingerprint_manifest_check(spark, workdir):
    from feedmart.plans.feed_checks import feed_fingerprint, fingerprint_check
    feed_fingerprint(spark, data("sf0.001")).write.mode("overwrite").parquet(f"{workdir}/manifest")
    manifest = spark.read.parquet(f"{workdir}/manifest")
    same = {r["table_name"]: r["ok"] for r in fingerprint_check(spark, data("sf0.001"), manifest).collect()}
    assert len(same) == 12 and all(same.values())
    other = {r["table_name"]: r["ok"] for r in fingerprint_check(spark, data("odd"), manifest).collect()}
    assert not other["customer_versions"] and not other["order_promo_applications"]


def test_differences_do_not_depend_on_the_side(spark):
    from feedmart.operators.parity import diff_tables
    pairs = [("date'2025-03-01'", "timestamp'2025-03-01 13:00:00'", 2), ("1", "1.5D", 2), ("1", "1.00", 0),
             ("cast('0.12345678901234567891' as decimal(38,20))", "cast('0.12345678901234567892' as decimal(38,20))", 2),
             ("cast('7.5' as decimal(38,30))", "cast('7.50' as decimal(20,2))", 0),
             ("cast('7' as decimal(38,30))", "cast(7 as bigint)", 0)]
    for one, other, expected in pairs:
        a, b = (spark.sql(f"select {value} as v") for value in (one, other))
        assert diff_tables(a, b).count() == expected == diff_tables(b, a).count(), (one, other)
