"""Accounts over time: what held when, and which ones belong to the same buyer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.clock import utc_wall
from feedmart.operators.identity import email_key
from feedmart.operators.links import clusters, with_least
from feedmart.operators.skew import heavy_keys, part_of_row, parts_of_key
from feedmart.plans.staging import FeedResolver
from feedmart.sources.sinks import written_once

#: Time is cut into blocks of 2 ** level microseconds, up to more than a century.
LEVELS = 53
_LOW, _HIGH = "shiftright(since + shiftleft(1L, level) - 1, level)", "shiftright(until, level)"
#: Per level, the numbers of the blocks (at most two) that with those of other levels make up ``since`` to ``until``.
BLOCKS_OF_SPAN = f"""transform(sequence(0, {LEVELS - 1}), level -> array_compact(array(
    CASE WHEN {_LOW} < {_HIGH} AND {_LOW} % 2 != 0 THEN {_LOW} END,
    CASE WHEN {_LOW} < {_HIGH} AND {_HIGH} % 2 != 0 THEN {_HIGH} - 1 END)))"""
#: Per level, the number of the block that holds the instant ``at``.
BLOCKS_OF_INSTANT = f"transform(sequence(0, {LEVELS - 1}), level -> shiftright(at, level))"
#: Microseconds of a slice in which repeated values are dropped.
SLICE = 30 * 86_400_000_000


def linked_accounts(r: FeedResolver) -> DataFrame:
    """Accounts that share an address, current or old, directly or through others.

    Addresses are compared lower-cased and without surrounding spaces; a
    missing one links nothing. Accounts linked to no other are left out.
    Columns: customer_id, cluster_id (its smallest account), cluster_size,
    canonical_id (into which the account merges by its current address).
    """
    used = (r.feed["customer_versions"].where((F.col("valid_from") < r.T) & F.col("email").isNotNull())
            .select("customer_id", F.lower(F.trim("email")).alias("address")).distinct())
    used = written_once(used, "addresses")
    first = used.groupBy("address").agg(F.min("customer_id").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = with_least(used, first.drop("n"), "address", "customer_id").select("customer_id", "least")
    below = clusters(links)
    size = below.groupBy("cluster").agg((F.count(F.lit(1)) + 1).alias("cluster_size"))
    members = (with_least(below, size, "cluster", "node").select("node", "cluster", "cluster_size")
               .union(size.select("cluster", "cluster", "cluster_size")))
    merged = r.merge_map.select(F.col("member_id").alias("node"), "canonical_id")
    return members.join(merged, "node", "left").select(
        F.col("node").alias("customer_id"), F.col("cluster").alias("cluster_id"), "cluster_size", "canonical_id")


def account_states(r: FeedResolver) -> DataFrame:
    """Spans of time in which an account's profile and deletion stayed as they were, from its first profile on.

    Columns: customer_id, since, until (microseconds; the last span ends at
    the cutoff), email, segment, region, is_deleted, address (the key by which
    accounts merge).
    """
    profiles = (r.feed["customer_versions"].where(F.col("valid_from") < r.T)
                .groupBy("customer_id", F.unix_micros("valid_from").alias("since"))
                .agg(F.min(F.struct("email", "segment", "region")).alias("profile")))
    deletions = (r.feed["customer_status_events"].where(F.col("committed_at") < r.T)
                 .groupBy("customer_id", F.unix_micros("committed_at").alias("since"))
                 .agg(F.max(F.col("event_type") == "deleted").alias("is_deleted")))
    by_time = Window.partitionBy("customer_id").orderBy("since")
    latest = lambda c: F.last(c, ignorenulls=True).over(by_time)
    return (profiles.join(deletions, ["customer_id", "since"], "full")
            .select("customer_id", "since", latest("profile").alias("profile"),
                    F.coalesce(latest("is_deleted"), F.lit(False)).alias("is_deleted"),
                    F.coalesce(F.lead("since").over(by_time), F.lit(r.feed.as_of_micros)).alias("until"))
            .where(F.col("profile").isNotNull())
            .select("customer_id", "since", "until", "profile.*", "is_deleted", email_key(F.col("profile.email")).alias("address")))


def canonical_spans(states: DataFrame, heavy: list) -> DataFrame:
    """Per address, the smallest active account from the instant ``starts`` until ``ends`` (NULL: for good).

    An active span is cut into blocks of time that each keep their smallest
    account, and an instant looks up the few blocks around it. So the accounts
    of an address never meet in pairs.
    """
    blocks = (states.where(~F.col("is_deleted"))
              .select("address", "customer_id", F.posexplode(F.expr(BLOCKS_OF_SPAN)).alias("level", "blocks"))
              .select("address", "level", F.explode("blocks").alias("block"), "customer_id")
              .groupBy("address", "level", "block").agg(F.min("customer_id").alias("least"))
              .withColumn("part", F.explode(parts_of_key("address", heavy))))
    instants = states.select("address", F.explode(F.array("since", "until")).alias("at")).distinct()
    around = instants.select("address", "at", part_of_row("address", "at", heavy).alias("part"),
                             F.posexplode(F.expr(BLOCKS_OF_INSTANT)).alias("level", "block"))
    canonical = (around.join(blocks, ["address", "part", "level", "block"], "left")
                 .groupBy("address", "at").agg(F.min("least").alias("canonical_id")))
    in_slice = Window.partitionBy("address", F.floor(F.col("at") / SLICE)).orderBy("at")
    changes = (canonical.withColumn("first", F.row_number().over(in_slice) == 1)
               .withColumn("before", F.lag("canonical_id").over(in_slice))
               .where(F.col("first") | ~F.col("canonical_id").eqNullSafe(F.col("before"))))
    following = F.lead("at").over(Window.partitionBy("address").orderBy("at"))
    return changes.select("address", F.col("at").alias("starts"), following.alias("ends"), "canonical_id")


def customer_history(r: FeedResolver, heavy: list | None = None) -> DataFrame:
    """Every account's profile, deletion and canonical account over time, in longest spans without a change.

    Columns: customer_id, valid_from, valid_to (UTC; NULL for the last span),
    email, segment, region, is_deleted, canonical_id. ``heavy`` names addresses
    whose accounts are spread over several tasks; by default they are counted.
    """
    states = written_once(account_states(r), "account_states")
    heavy = heavy_keys(states, "address") if heavy is None else heavy
    holders = (states.where(F.col("address").isNotNull()).groupBy("address")
               .agg((F.min("customer_id") != F.max("customer_id")).alias("shared")))
    known = written_once(with_least(states, holders, "address", "customer_id", heavy), "account_addresses")
    alone = (known.where(~F.col("shared")).drop("shared")
             .withColumn("canonical_id", F.when(~F.col("is_deleted"), F.col("customer_id")))
             .unionByName(states.where(F.col("address").isNull()).withColumn("canonical_id", F.lit(None).cast("bigint"))))
    together = known.where("shared").drop("shared")
    spans = canonical_spans(together, heavy).withColumn("part", F.explode(parts_of_key("address", heavy)))
    overlap = (F.col("starts") < F.col("until")) & (F.col("ends").isNull() | (F.col("ends") > F.col("since")))
    split = (together.withColumn("part", part_of_row("address", "customer_id", heavy)).join(spans, ["address", "part"])
             .where(overlap).withColumn("since", F.greatest("since", "starts")).select(*alone.columns))

    by_time = Window.partitionBy("customer_id").orderBy("since")
    state = ("email", "segment", "region", "is_deleted", "canonical_id")
    instant = lambda micros: utc_wall(F.timestamp_micros(micros))
    return (alone.unionByName(split).withColumn("state", F.struct(*state)).withColumn("before", F.lag("state").over(by_time))
            .where(~F.col("state").eqNullSafe(F.col("before")))
            .select("customer_id", instant(F.col("since")).alias("valid_from"),
                    instant(F.lead("since").over(by_time)).alias("valid_to"), *state))
