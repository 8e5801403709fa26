"""Declared schemas of the platform feed and of the operational snapshot.

Parquet carries its own types, but nothing enforces them; every table is
cast to the schema declared here when it is loaded, so downstream jobs see
stable types whatever wrote the files.
"""

from __future__ import annotations

from pyspark.sql import types as T

TS = T.TimestampType()
TS_LOCAL = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(12, 6)
RATIO = T.DecimalType(18, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The twelve tables of the platform feed. Instants are UTC (TimestampType).
FEED_SCHEMAS: dict[str, T.StructType] = {
    "extract_meta": _schema(("as_of_utc", TS)),
    "customer_versions": _schema(
        ("customer_id", T.LongType()), ("email", T.StringType()),
        ("segment", T.StringType()), ("region", T.StringType()),
        ("valid_from", TS), ("valid_to", TS)),
    "customer_status_events": _schema(
        ("customer_id", T.LongType()), ("event_type", T.StringType()),
        ("committed_at", TS)),
    "shop_orders": _schema(
        ("order_id", T.LongType()), ("customer_id", T.LongType()),
        ("guest_email", T.StringType()), ("committed_at", TS)),
    "order_lines": _schema(
        ("order_line_id", T.LongType()), ("order_id", T.LongType()),
        ("sku", T.StringType()), ("quantity", T.IntegerType()),
        ("unit_price_minor", T.LongType()), ("discount_minor", T.LongType()),
        ("currency", T.StringType()), ("committed_at", TS)),
    "payment_events": _schema(
        ("payment_id", T.LongType()), ("order_id", T.LongType()),
        ("kind", T.StringType()), ("amount_minor", T.LongType()),
        ("currency", T.StringType()), ("occurred_at", TS), ("committed_at", TS)),
    "order_lifecycle_events": _schema(
        ("event_id", T.LongType()), ("order_id", T.LongType()),
        ("state", T.StringType()), ("committed_at", TS)),
    "order_promo_applications": _schema(
        ("order_id", T.LongType()), ("seq", T.IntegerType()),
        ("promo_code", T.StringType()), ("applied_at", TS), ("removed_at", TS)),
    "shipments": _schema(
        ("shipment_id", T.LongType()), ("order_id", T.LongType()),
        ("shipped_at", TS), ("cancelled_at", TS), ("committed_at", TS)),
    "products": _schema(
        ("sku", T.StringType()), ("name", T.StringType()), ("category", T.StringType())),
    "currencies": _schema(("code", T.StringType()), ("exponent", T.IntegerType())),
    "fx_daily": _schema(
        ("rate_date", T.DateType()), ("currency", T.StringType()), ("rate_to_eur", RATE)),
}

FEED_TABLES: tuple[str, ...] = tuple(FEED_SCHEMAS)

# Columns the feed declares nullable; every other feed column is NOT NULL.
FEED_NULLABLE: dict[str, frozenset[str]] = {
    "customer_versions": frozenset({"valid_to"}),
    "shop_orders": frozenset({"customer_id", "guest_email"}),
    "order_promo_applications": frozenset({"removed_at"}),
    "shipments": frozenset({"cancelled_at"}),
}

# Primary keys the feed declares (tables without one hold repeated rows).
FEED_KEYS: dict[str, tuple[str, ...]] = {
    "shop_orders": ("order_id",),
    "order_lines": ("order_line_id",),
    "payment_events": ("payment_id",),
    "order_lifecycle_events": ("event_id",),
    "shipments": ("shipment_id",),
    "products": ("sku",),
    "currencies": ("code",),
    "fx_daily": ("rate_date", "currency"),
}

# Value domains the feed declares; anything else is passed through as given.
FEED_DOMAINS: dict[tuple[str, str], tuple[str, ...]] = {
    ("customer_status_events", "event_type"): ("deleted", "restored"),
    ("payment_events", "kind"): ("capture", "refund"),
    ("order_lifecycle_events", "state"): ("open", "fulfilled", "cancelled"),
}

# The operational (legacy database) snapshot. Times are local wall-clock.
SNAPSHOT_SCHEMAS: dict[str, T.StructType] = {
    "customers": _schema(
        ("id", T.LongType()), ("email", T.StringType()), ("segment", T.StringType()),
        ("region", T.StringType()), ("deleted_at", TS_LOCAL), ("last_login_ip", T.StringType())),
    "orders": _schema(
        ("id", T.LongType()), ("customer_id", T.LongType()), ("guest_email", T.StringType()),
        ("channel", T.StringType()), ("placed_at", TS_LOCAL), ("total_eur", MONEY),
        ("status", T.StringType()), ("promo_id", T.StringType())),
    "order_lines": _schema(
        ("id", T.LongType()), ("order_id", T.LongType()), ("sku", T.StringType()),
        ("quantity", T.IntegerType()), ("unit_price_minor", T.LongType()),
        ("discount_minor", T.LongType()), ("currency", T.StringType()), ("net_eur", MONEY)),
    "payments": _schema(
        ("id", T.LongType()), ("order_id", T.LongType()), ("kind", T.StringType()),
        ("amount_minor", T.LongType()), ("currency", T.StringType()), ("amount_eur", MONEY),
        ("occurred_at", TS_LOCAL), ("recorded_at", TS_LOCAL)),
    "order_lifecycle": _schema(
        ("id", T.LongType()), ("order_id", T.LongType()), ("state", T.StringType()),
        ("changed_at", TS_LOCAL)),
    "promo_applications": _schema(
        ("order_id", T.LongType()), ("seq", T.IntegerType()), ("promo_code", T.StringType()),
        ("applied_at", TS_LOCAL), ("removed_at", TS_LOCAL)),
    "shipments": _schema(
        ("id", T.LongType()), ("order_id", T.LongType()), ("shipped_at", TS_LOCAL),
        ("cancelled_at", TS_LOCAL)),
    "products": _schema(
        ("sku", T.StringType()), ("name", T.StringType()), ("category", T.StringType())),
    "fx_rates": _schema(
        ("date", T.DateType()), ("currency", T.StringType()), ("rate_to_eur", RATE)),
}

SNAPSHOT_TABLES: tuple[str, ...] = tuple(SNAPSHOT_SCHEMAS)

# The extract of a shop that still runs on the legacy database. Times are local wall-clock; EUR amounts are stored.
LEGACY_SCHEMAS: dict[str, T.StructType] = {
    "legacy_customers": _schema(
        ("id", T.LongType()), ("email", T.StringType()), ("segment", T.StringType()),
        ("region", T.StringType()), ("last_login_ip", T.StringType())),
    "legacy_orders": _schema(
        ("id", T.LongType()), ("customer_id", T.LongType()), ("channel", T.StringType()),
        ("placed_at", TS_LOCAL), ("total_eur", MONEY), ("status", T.StringType()),
        ("promo_id", T.StringType()), ("shipped_at", TS_LOCAL),
        ("promo_applications", T.ArrayType(_schema(
            ("seq", T.IntegerType()), ("promo_code", T.StringType()),
            ("applied_at", TS_LOCAL), ("removed_at", TS_LOCAL))))),
    "legacy_order_lines": SNAPSHOT_SCHEMAS["order_lines"],
    "legacy_payments": SNAPSHOT_SCHEMAS["payments"],
    "products": FEED_SCHEMAS["products"],
}
