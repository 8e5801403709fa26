"""Customer and next deletion of an order, found in one join, against a search through all rows."""

import random

from feed_builder import utc
from feedmart.operators.identity import attribute_orders
from pyspark.sql import functions as F


def test_one_join_finds_customer_and_next_deletion(spark):
    # Made-up accounts: 1-3 share an address, 4 stands alone, 5 and 6 are in no active group.
    rng, time = random.Random(3), lambda n: utc(2025, 1, 1 + n)
    members = [(1, "a", 1), (2, "a", 1), (3, "a", 1), (4, "b", 4)]
    deletions = [(account, time(rng.randrange(20))) for account in (2, 3, 3, 3, 3, 5, 5) for _ in range(2)]
    deletions += deletions[:3] + [(None, time(5))]
    orders = [(n, rng.choice([None, 1, 2, 3, 4, 5, 6]), rng.choice([None, "A", "b", "c"]), time(rng.randrange(22)))
              for n in range(300)]
    got = attribute_orders(
        spark.createDataFrame(orders, "order_id bigint, customer_id bigint, guest_email string, committed_at timestamp"),
        spark.createDataFrame(members, "member_id bigint, email_key string, canonical_id bigint"), 0, ("committed_at",),
        spark.createDataFrame(deletions, "customer_id bigint, deleted_at timestamp"))

    canonical = {account: root for account, _, root in members}
    by_email = {email: root for _, email, root in members}
    want = set()
    for order, account, email, placed in orders:
        customer = canonical.get(account, account) if account else by_email.get((email or "").lower(), 0)
        later = [int(at.timestamp()) for who, at in deletions if account and who == account and at > placed]
        want.add((order, account, customer, min(later, default=None)))
    rows = got.select("order_id", "raw_customer_id", "customer_id", F.unix_seconds("deleted_after")).collect()
    assert len(rows) == len(orders) and {tuple(r) for r in rows} == want
