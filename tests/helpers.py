"""Shared helpers for comparing DataFrames as multisets."""

from collections import Counter
from decimal import Decimal


def norm(v):
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def bag(rows, cols):
    return Counter(tuple(norm(r[c]) for c in cols) for r in rows)


def spark_bag(df):
    return bag(df.collect(), df.columns)


def duck_bag(con, sql, cols):
    rel = con.sql(sql)
    names = rel.columns
    assert set(names) == set(cols), (names, cols)
    idx = [names.index(c) for c in cols]
    return Counter(tuple(norm(r[i]) for i in idx) for r in rel.fetchall())
