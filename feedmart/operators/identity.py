"""Identity resolution: profiles as of the cutoff, deletions, email groups.

Accounts that share an email address (compared lower-cased, not trimmed) are
one customer; the smallest active account id of the group is canonical.
Top-1 per key is written as ``min``/``max`` of a struct, an aggregate that
combines partially before the shuffle, so a key holding many rows is reduced
on the map side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def current_profiles(versions: DataFrame, T: Column) -> DataFrame:
    """Per account, the version with the greatest ``valid_from`` before T.

    Equal ``valid_from`` values are settled by the smallest (email, segment,
    region) in binary order. ``valid_to`` is not read.
    """
    best = (versions.where(F.col("valid_from") < T)
            .groupBy("customer_id")
            .agg(F.min(F.struct(
                (-F.unix_micros("valid_from")).alias("k"),
                "email", "segment", "region")).alias("v")))
    return best.select("customer_id", "v.email", "v.segment", "v.region")


def account_status(status_events: DataFrame, T: Column) -> DataFrame:
    """Per account, whether its latest status event before T is a deletion.

    On equal times a deletion wins. Returns customer_id, is_deleted and
    ``status_at`` (the instant of that latest event).
    """
    latest = (status_events.where(F.col("committed_at") < T)
              .groupBy("customer_id")
              .agg(F.max(F.struct(
                  F.col("committed_at").alias("at"),
                  (F.col("event_type") == "deleted").alias("deleted"))).alias("s")))
    return latest.select("customer_id", F.col("s.deleted").alias("is_deleted"),
                         F.col("s.at").alias("status_at"))


def accounts(versions: DataFrame, status_events: DataFrame, T: Column) -> DataFrame:
    """Every account with a current profile, with its deletion state.

    Status events of accounts without a profile are ignored.
    Columns: customer_id, email, segment, region, is_deleted, deleted_at (instant or NULL).
    """
    prof = current_profiles(versions, T)
    status = account_status(status_events, T)
    out = prof.join(status, "customer_id", "left")
    deleted = F.coalesce(F.col("is_deleted"), F.lit(False))
    return out.select("customer_id", "email", "segment", "region",
                      deleted.alias("is_deleted"),
                      F.when(deleted, F.col("status_at")).alias("deleted_at"))


def email_key(email: Column) -> Column:
    """Group key of an address: lower-cased, surrounding spaces kept."""
    return F.lower(email)


def canonical_accounts(accts: DataFrame) -> DataFrame:
    """Per email group with an active member, the smallest active account and its profile.

    Columns: email_key, customer_id, email, segment, region.
    """
    best = (accts.where(~F.col("is_deleted"))
            .groupBy(email_key(F.col("email")).alias("email_key"))
            .agg(F.min(F.struct("customer_id", "email", "segment", "region")).alias("c")))
    return best.select("email_key", "c.customer_id", "c.email", "c.segment", "c.region")


def merge_map(accts: DataFrame, canonical: DataFrame) -> DataFrame:
    """Every account, deleted ones included, mapped to its group's canonical id.

    Groups without an active member give no rows.
    Columns: member_id, email_key, canonical_id.
    """
    members = accts.select(F.col("customer_id").alias("member_id"),
                           email_key(F.col("email")).alias("email_key"))
    canon = canonical.select("email_key", F.col("customer_id").alias("canonical_id"))
    return members.join(canon, "email_key", "inner").select("member_id", "email_key", "canonical_id")


def identity_lookup(mmap: DataFrame) -> DataFrame:
    """One lookup table for both ways an order finds its customer: key, canonical_id.

    ``i:<account id>`` for every member account, and ``e:<email key>`` for each
    group (taken from the canonical account's own row, which is always a
    member of its group). Built from the merge map in one pass, no union.
    """
    id_key = F.concat(F.lit("i:"), F.col("member_id").cast("string"))
    email = F.when(F.col("member_id") == F.col("canonical_id"), F.concat(F.lit("e:"), F.col("email_key")))
    return (mmap.select("canonical_id", F.explode(F.array(id_key, email)).alias("key"))
            .where(F.col("key").isNotNull()))


def order_account() -> Column:
    """The lookup key of an order's account: its id, or else the guest's address; NULL without either."""
    return (F.when(F.col("customer_id").isNotNull(), F.concat(F.lit("i:"), F.col("customer_id").cast("string")))
            .when(F.col("guest_email").isNotNull(), F.concat(F.lit("e:"), email_key(F.col("guest_email")))))


def lookup_over_time(lookup: DataFrame, deletions: DataFrame) -> DataFrame:
    """The identity lookup cut at every deletion of an account: key, canonical_id, since, deleted_after.

    The spans of a key follow each other without a gap, so an instant meets
    one of them, whose end is the account's next deletion (NULL without one).
    Deleted accounts that are in no active group have a NULL canonical_id.
    """
    account = F.concat(F.lit("i:"), F.col("customer_id").cast("string"))
    never = F.lit(None).cast("timestamp")
    cuts = (deletions.where(F.col("customer_id").isNotNull())
            .select(account.alias("key"), F.lit(None).cast("bigint").alias("canonical_id"),
                    F.explode(F.array(never, "deleted_at")).alias("since")))
    # One shuffle on the key serves both the removal of repeated cuts and the windows.
    starts = (lookup.select("key", "canonical_id", never.alias("since")).unionByName(cuts).repartition("key")
              .groupBy("key", "since").agg(F.max("canonical_id").alias("canonical_id")))
    whole = Window.partitionBy("key")
    return starts.select("key", F.max("canonical_id").over(whole).alias("canonical_id"), "since",
                         F.lead("since").over(whole.orderBy(F.asc_nulls_first("since"))).alias("deleted_after"))


def attribute_orders(orders: DataFrame, mmap: DataFrame, guest_id: int, keep: tuple[str, ...] = (),
                     deletions: DataFrame | None = None) -> DataFrame:
    """Resolve the customer of each order with a single lookup join.

    A registered order looks up its account (``i:`` key) and takes the
    canonical id, or keeps its own id when the account is in no active group.
    A guest order looks up its lower-cased email (``e:`` key) and takes that
    group's canonical id, else ``guest_id``. Guest orders without an email get
    a key of their own that matches nothing, so no task receives them all.

    With ``deletions`` (customer_id, deleted_at) the same join also finds
    ``deleted_after``, the account's first deletion after the order's
    ``committed_at``, which ``keep`` must then name.

    ``orders`` needs order_id, customer_id, guest_email and the columns to ``keep``.
    Columns: order_id, those kept, raw_customer_id, customer_id, and ``deleted_after`` if asked for.
    """
    own_key = F.concat(F.lit("o:"), F.col("order_id").cast("string"))
    keyed = orders.select("order_id", *keep, F.col("customer_id").alias("raw_customer_id"),
                          F.coalesce(order_account(), own_key).alias("key"))
    customer = F.coalesce("canonical_id", "raw_customer_id", F.lit(guest_id).cast("bigint")).alias("customer_id")
    lookup = identity_lookup(mmap)
    if deletions is None:
        return keyed.join(lookup, "key", "left").select("order_id", *keep, "raw_customer_id", customer)
    spans = lookup_over_time(lookup, deletions).withColumnRenamed("key", "account")
    placed = F.col("committed_at")
    then = ((F.col("key") == F.col("account")) & (F.col("since").isNull() | (placed >= F.col("since")))
            & (F.col("deleted_after").isNull() | (placed < F.col("deleted_after"))))
    return keyed.join(spans, then, "left").select("order_id", *keep, "raw_customer_id", customer, "deleted_after")
