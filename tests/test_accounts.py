"""Accounts over time, checked against plain Python on random made-up accounts."""

import datetime as dt
import random

import pytest

from conftest import data
from feed_builder import T, utc, write_feed
from feedmart import jobs
from feedmart.operators.links import clusters
from feedmart.plans.accounts import customer_history, linked_accounts
from feedmart.plans.staging import FeedResolver
from feedmart.sources.feed import load_feed

ADDRESSES = ["a@x.test", "A@x.test", " a@x.test", "b@x.test", "c@x.test", "d@x.test", None]


def random_accounts(seed: int) -> dict:
    rng = random.Random(seed)
    day = lambda: utc(2025, 3, 1) + dt.timedelta(days=rng.randrange(60), microseconds=rng.choice([0, 0, 1]))
    versions = [(rng.randrange(1, 13), rng.choice(ADDRESSES), rng.choice(["vip", None]), "EU", day(), None) for _ in range(40)]
    events = [(rng.randrange(1, 15), rng.choice(["deleted", "restored"]), day()) for _ in range(30)]
    return {"customer_versions": versions + versions[:5] + [(1, "late@x.test", "vip", "EU", T, None)],
            "customer_status_events": events + events[:5] + [(1, "deleted", T)]}


@pytest.fixture(scope="module", params=[1, 2])
def accounts(request, spark, tmp_path_factory):
    tables = random_accounts(request.param)
    folder = write_feed(spark, str(tmp_path_factory.mktemp("feed")), tables)
    seen = {name: [row for row in rows if row[4 if name == "customer_versions" else 2] < T] for name, rows in tables.items()}
    return FeedResolver(load_feed(spark, folder)), seen["customer_versions"], seen["customer_status_events"]


def states_at(versions, events, at):
    """customer_id -> (email, segment, region, is_deleted, canonical_id) from the rows up to ``at``."""
    text = lambda values: tuple((v is not None, v or "") for v in values)
    states = {}
    for account in {v[0] for v in versions if v[4] <= at}:
        newest = max(v[4] for v in versions if v[0] == account and v[4] <= at)
        profile = min((v[1:4] for v in versions if v[0] == account and v[4] == newest), key=text)
        latest = max(((e[2], e[1] == "deleted") for e in events if e[0] == account and e[2] <= at), default=(at, False))
        states[account] = (*profile, latest[1])
    groups = {}
    for account, (email, _, _, deleted) in states.items():
        if email is not None and not deleted:
            groups[email.lower()] = min(account, groups.get(email.lower(), account))
    return {a: (*s, groups.get(s[0].lower()) if s[0] is not None else None) for a, s in states.items()}


@pytest.mark.parametrize("heavy", [None, ["a@x.test", "c@x.test"]])
def test_history_equals_the_state_at_every_instant(accounts, heavy):
    r, versions, events = accounts
    expected, current = set(), {}
    for at in sorted({v[4] for v in versions} | {e[2] for e in events}):
        for account, state in states_at(versions, events, at).items():
            if account not in current or current[account][1] != state:
                if account in current:
                    expected.add((account, current[account][0], at.replace(tzinfo=None), *current[account][1]))
                current[account] = (at.replace(tzinfo=None), state)
    expected |= {(account, since, None, *state) for account, (since, state) in current.items()}
    rows = [tuple(row) for row in customer_history(r, heavy).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected


def test_linked_accounts_equal_a_search_through_all_addresses(accounts):
    r, versions, events = accounts
    addresses = {}
    for v in versions:
        if v[1] is not None:
            addresses.setdefault(v[1].lower().strip(" "), set()).add(v[0])
    groups = []
    for members in addresses.values():
        touching = [g for g in groups if g & members]
        groups = [g for g in groups if not g & members] + [members.union(*touching)]
    canonical = {a: s[4] for a, s in states_at(versions, events, T).items()}
    assert {tuple(row) for row in linked_accounts(r).collect()} == {
        (a, min(g), len(g), canonical[a]) for g in groups if len(g) > 1 for a in g}


@pytest.mark.parametrize("heavy", [None, [1, 50]])
def test_long_chains_and_stars_become_one_cluster_each(spark, heavy):
    order = list(range(1, 101))
    random.Random(3).shuffle(order)
    chain = list(zip(order, order[1:]))
    links = spark.createDataFrame([*chain, *chain[:9], (7, 7), *((500, n) for n in range(501, 540)), (900, 900)], "a bigint, b bigint")
    found = {(row.node, row.cluster) for row in clusters(links, heavy).collect()}
    assert found == {(n, 1) for n in range(2, 101)} | {(n, 500) for n in range(501, 540)}


def test_no_links_give_no_clusters(spark):
    assert clusters(spark.createDataFrame([(3, 3)], "a bigint, b bigint")).count() == 0


def test_last_spans_agree_with_the_merge_map(spark):
    folder = data("odd")
    last = {(row.customer_id, row.canonical_id) for row in jobs.customer_history(spark, folder).where("valid_to IS NULL").collect()}
    merged = {(row.member_id, row.canonical_id) for row in jobs.account_merge_map(spark, folder).collect()}
    assert {pair for pair in last if pair[1] is not None} == merged
