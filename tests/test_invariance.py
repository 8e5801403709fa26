"""Results depend only on what is visible at the cutoff.

Appending rows committed at or after the cutoff changes no mart; neither do
the session time zone nor how the input is split into partitions.
"""

from pyspark.sql import functions as F

from conftest import data
from feedmart import jobs
from feedmart.sources.schemas import FEED_SCHEMAS
from helpers import spark_bag

CHECKED = ("mart_order_status_distribution", "mart_daily_revenue", "mart_customer_lifetime_value",
           "mart_promo_performance", "mart_shipping_lead_times", "mart_fx_exposure")

# Which instant decides visibility, per table, and how to make new keys for copies.
LATE = {
    "shop_orders": ("committed_at", "order_id"),
    "order_lines": ("committed_at", "order_line_id"),
    "payment_events": ("committed_at", "payment_id"),
    "order_lifecycle_events": ("committed_at", "event_id"),
    "customer_status_events": ("committed_at", None),
    "customer_versions": ("valid_from", None),
    "order_promo_applications": ("applied_at", None),
    "shipments": ("committed_at", "shipment_id"),
}

def test_rows_after_cutoff_change_nothing(spark, workdir):
    source = data("sf0.001")
    t = spark.read.parquet(f"{source}/extract_meta.parquet").first()["as_of_utc"]
    for name, schema in FEED_SCHEMAS.items():
        df = spark.read.schema(schema).parquet(f"{source}/{name}.parquet")
        if name in LATE:
            col, key = LATE[name]
            # Made-up tail: every row copied to exactly T and to T + 3 hours, with fresh keys.
            copies = []
            for shift in (0, 3):
                c = df.withColumn(col, F.lit(t) + F.expr(f"INTERVAL {shift} HOURS"))
                if key:
                    c = c.withColumn(key, F.col(key) + F.lit(10**12 * (shift + 1)))
                copies.append(c)
            df = df.unionByName(copies[0]).unionByName(copies[1])
        df.write.mode("overwrite").parquet(f"{workdir}/{name}.parquet")
    for name in CHECKED:
        assert spark_bag(getattr(jobs, name)(spark, source)) == spark_bag(getattr(jobs, name)(spark, workdir)), name

def test_session_zone_and_partitioning_do_not_matter(spark):
    source = data("sf0.001")
    before = {n: spark_bag(getattr(jobs, n)(spark, source)) for n in CHECKED}
    zone = spark.conf.get("spark.sql.session.timeZone")
    small = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
        after = {n: spark_bag(getattr(jobs, n)(spark, source)) for n in CHECKED}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.files.maxPartitionBytes", small)
    assert before == after
