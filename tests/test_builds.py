"""End-to-end builds: outputs, reruns, both derivations, rule changes."""

from pyspark.sql import types as T

from conftest import data
from feedmart import jobs
from feedmart.plans.marts import MART_NAMES


def test_build_writes_fifteen_marts_without_floats_and_reruns_identically(spark, workdir):
    folder = data("sf0.001")
    first = {r["mart"]: r["row_count"] for r in jobs.build_marts_from_feed(spark, folder, workdir).collect()}
    assert set(first) == set(MART_NAMES)
    for name in MART_NAMES:
        schema = spark.read.parquet(f"{workdir}/{name}.parquet").schema
        assert not any(isinstance(f.dataType, (T.FloatType, T.DoubleType)) for f in schema.fields), name
    before = {n: sorted(map(tuple, spark.read.parquet(f"{workdir}/{n}.parquet").collect()), key=repr)
              for n in MART_NAMES}
    second = {r["mart"]: r["row_count"] for r in jobs.build_marts_from_feed(spark, folder, workdir).collect()}
    after = {n: sorted(map(tuple, spark.read.parquet(f"{workdir}/{n}.parquet").collect()), key=repr)
             for n in MART_NAMES}
    assert first == second and before == after


def test_both_derivations_agree(spark, workdir):
    rep = jobs.derivation_parity_report(spark, data("odd"), workdir).collect()
    assert len(rep) == 15
    assert all(r["verdict"] == "equal" for r in rep), [r for r in rep if r["verdict"] != "equal"]
    assert jobs.derivation_row_diff(spark, data("odd"), workdir).count() == 0


def test_snapshot_tables(spark, workdir):
    counts = {r["table_name"]: r["row_count"] for r in
              jobs.rebuild_operational_snapshot(spark, data("sf0.001"), workdir).collect()}
    assert set(counts) == {"customers", "orders", "order_lines", "payments", "order_lifecycle",
                           "promo_applications", "shipments", "products", "fx_rates"}
    assert counts["orders"] == jobs.stg_orders(spark, data("sf0.001")).count()


def test_rule_impact_reaches_promo_mart(spark):
    rows = {r["mart"]: r for r in jobs.rule_impact(spark, data("sf0.001")).collect()}
    assert len(rows) == 15
    assert rows["mart_promo_performance"]["changed"]
    assert not rows["mart_fx_exposure"]["changed"]
    assert not rows["mart_daily_revenue"]["changed"]


def test_audit_summary_counts_each_audit(spark):
    folder = data("sf0.001")
    summary = {r["audit"]: r["matches"] for r in jobs.edge_case_audit_summary(spark, folder).collect()}
    assert len(summary) == 22
    for name, matches in summary.items():
        assert getattr(jobs, name)(spark, folder).count() == matches, name


def test_missing_table_or_empty_folder_is_an_error(spark, workdir):
    import pytest
    from feedmart.sources.schemas import FEED_TABLES
    empty = f"{workdir}/empty"
    with pytest.raises(FileNotFoundError):
        jobs.build_marts_from_feed(spark, empty, f"{workdir}/out1")
    partial = f"{workdir}/partial"
    for name in FEED_TABLES:
        if name != "payment_events":
            spark.read.parquet(f"{data('sf0.001')}/{name}.parquet").write.parquet(f"{partial}/{name}.parquet")
    with pytest.raises(FileNotFoundError):
        jobs.build_marts_from_feed(spark, partial, f"{workdir}/out2")
