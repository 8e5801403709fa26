"""Physical plans stay on the fast path.

No Python UDF, no cartesian or nested-loop join, no floating-point mart
column, and the cutoff reaches the Parquet scans as a pushed filter.
"""

import pytest
from pyspark.sql import types as T

from conftest import data
from feedmart import jobs
from feedmart.plans.marts import MART_NAMES

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
             "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [*MART_NAMES, "stg_orders", "order_status_replay", "status_distribution_by_cutoff",
                                  "edge_case_audit_summary", "fx_rate_calendar"])
def test_no_slow_operators(spark, name):
    df = getattr(jobs, name)(spark, data("sf0.001"))
    plan = _plan(df)
    assert not [op for op in FORBIDDEN if op in plan], name
    if name.startswith("mart_"):
        assert not any(isinstance(f.dataType, (T.FloatType, T.DoubleType)) for f in df.schema.fields)


def test_cutoff_is_pushed_to_scans(spark):
    plan = _plan(jobs.stg_orders(spark, data("sf0.001")))
    assert "PushedFilters: [IsNotNull(committed_at), LessThan(committed_at," in plan


@pytest.mark.parametrize("name", ["mart_refund_rate", "order_payment_flows", "line_net_by_day"])
def test_reports_by_order_day_read_orders_once_and_no_customers(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data("sf0.001")))
    assert plan.count("/shop_orders.parquet") == 1
    assert "/customer_" not in plan


def test_staged_orders_read_orders_twice(spark):
    assert _plan(jobs.stg_orders(spark, data("sf0.001"))).count("/shop_orders.parquet") == 2
