"""Writing a small made-up feed for scenario tests.

Every row here is invented for the tests; instants are given in UTC.
"""

import datetime as dt
from decimal import Decimal

from feedmart.sources.schemas import FEED_SCHEMAS

UTC = dt.timezone.utc
T = dt.datetime(2026, 1, 31, 23, 0, tzinfo=UTC)  # 2026-02-01 00:00 in Berlin


def utc(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=UTC)


BASE = {
    "extract_meta": [(T,)],
    "currencies": [("EUR", 2), ("USD", 2), ("JPY", 0), ("KWD", 3), ("SEK", 2)],
    "fx_daily": [
        (dt.date(2025, 3, 3), "USD", Decimal("0.900000")),
        (dt.date(2025, 3, 7), "USD", Decimal("0.920000")),   # Friday; weekend falls back to it
        (dt.date(2025, 3, 7), "USD", Decimal("0.920000")),   # identical copy
        (dt.date(2025, 3, 10), "USD", Decimal("0.930000")),
        (dt.date(2025, 3, 3), "JPY", Decimal("0.006200")),
        (dt.date(2025, 3, 10), "KWD", Decimal("3.050000")),
    ],
    "products": [("SKU-1", "Gift card", "gift cards"), ("SKU-2", "Shoe", "footwear")],
}

EMPTY = {n: [] for n in FEED_SCHEMAS}


def write_feed(spark, folder: str, tables: dict) -> str:
    rows = {**EMPTY, **BASE, **tables}
    for name, schema in FEED_SCHEMAS.items():
        spark.createDataFrame(rows[name], schema).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    return folder
