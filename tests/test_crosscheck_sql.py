"""Every job that has cross-check SQL returns exactly what the SQL returns.

The SQL is an independent statement of the same rules in DuckDB (ASOF join,
integer-cent rounding, row_number top-1, a range join for the deletion
cascade). Compared as multisets, on the smallest sample and on the copy with
NULLs, repeated rows and repeated keys.
"""

import duckdb
import pytest

from conftest import data
from feedmart import jobs
from feedmart.plans.crosscheck_sql import CROSSCHECK_SQL
from feedmart.sources.schemas import FEED_TABLES
from helpers import duck_bag, spark_bag

CORE = [n for n in CROSSCHECK_SQL if n.startswith(("stg_", "mart_")) or n in ("order_status", "deletion_cascade")]


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def duck_sample():
    return _duck(data("sf0.001"))


@pytest.fixture(scope="module")
def duck_odd():
    return _duck(data("odd"))


@pytest.mark.parametrize("name", sorted(CROSSCHECK_SQL))
def test_matches_sql_on_sample(spark, duck_sample, name):
    df = getattr(jobs, name)(spark, data("sf0.001"))
    assert spark_bag(df) == duck_bag(duck_sample, CROSSCHECK_SQL[name], df.columns)


@pytest.mark.parametrize("name", sorted(CORE))
def test_matches_sql_on_odd_rows(spark, duck_odd, name):
    df = getattr(jobs, name)(spark, data("odd"))
    assert spark_bag(df) == duck_bag(duck_odd, CROSSCHECK_SQL[name], df.columns)
