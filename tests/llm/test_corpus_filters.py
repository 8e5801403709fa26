"""Quality, near duplicates and benchmark passages against brute force on made-up texts."""

import hashlib
import random

import numpy as np
import xxhash
from corpus import documents, no_documents, odd_documents, words
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedmart.llm import decontamination, near_duplicates, quality


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


@settings(max_examples=80, deadline=None)
@given(st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=40))
def test_repeated_words(text):
    seen = [tuple(text[i:i + 5]) for i in range(len(text) - 4)]
    inside = {i + k for i, w in enumerate(seen) if seen.count(w) > 1 for k in range(5)}
    assert quality.repeated_words(text) == len(inside)


def test_quality_rejects_what_is_unusual_for_its_group(spark):
    rng = random.Random(1)
    clean = [sentence(rng, 60) for _ in range(300)]
    tables = [" | ".join(sentence(rng, 60).split()) for _ in range(10)]
    docs = documents(spark, [*clean, *tables, "too short", sentence(rng, 10) + " " + (sentence(rng, 8) + " ") * 5])
    kept = {r.doc_id for r in quality.passing(docs).collect()}
    assert kept == set(range(1, 301))
    assert quality.passing(docs).columns == docs.columns
    rows = quality.quality_report(odd_documents(spark)).collect()
    assert len(rows) == 9 and all(not r.kept for r in rows if r.n_words < 10)
    assert quality.quality_report(no_documents(spark)).count() == 0 == quality.passing(no_documents(spark)).count()


def test_quality_rejects_junk_that_makes_up_a_third_of_a_source(spark):
    rng = random.Random(6)
    clean = [sentence(rng, 60) for _ in range(300)]
    tables = [" | ".join(sentence(rng, 60).split()) for _ in range(150)]
    assert {r.doc_id for r in quality.passing(documents(spark, clean + tables)).collect()} == set(range(1, 301))


def plain_fingerprint(text):
    w = (text or "").encode().lower().split()
    if not w:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(w[i:i + 3]), 42) for i in range(max(1, len(w) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values):
    values, roots = sorted(set(values)), {}
    for v in values:
        if v not in roots:
            roots[v], queue = v, [v]
            while queue:
                at = queue.pop()
                near = [x for x in values if x not in roots and (x ^ at).bit_count() <= 3]
                roots.update(dict.fromkeys(near, v))
                queue += near
    return roots


def test_near_duplicate_components(spark):
    rng = random.Random(2)
    texts = [sentence(rng, 80) for _ in range(40)]
    texts += [t + " " + sentence(rng, 1) for t in texts[:20]] + texts[:5]
    docs = odd_documents(spark, texts)
    rows = docs.collect()
    prints = [plain_fingerprint(r.text) for r in rows]
    roots, least = plain_components(prints), {}
    for r, p in zip(rows, prints):
        if r.doc_id is not None:
            least[roots[p]] = min(r.doc_id, least.get(roots[p], r.doc_id))
    expected = sorted(((r.doc_id, f"{p:016x}", least.get(roots[p])) for r, p in zip(rows, prints)), key=repr)
    assert sorted(map(tuple, near_duplicates.near_duplicate_components(docs).collect()), key=repr) == expected
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=repr) == sorted(
        (least.get(root) for root in set(roots.values())), key=repr)
    assert near_duplicates.near_duplicate_components(no_documents(spark)).count() == 0


def test_large_groups_lose_no_link(spark):
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(20)}
    values |= {v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))) for v in list(values) for _ in range(15)}
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    expected = plain_components(values)
    for size in (1, 2048):
        edges = near_duplicates.components(near_duplicates.links(spark.createDataFrame(signed, "fingerprint bigint"), size))
        roots = {r.node % (1 << 64): r.root % (1 << 64) for r in edges.collect()}
        groups = lambda of: {frozenset(v for v in values if of(v) == root) for root in set(map(of, values))}
        assert groups(lambda v: roots.get(v, v)) == groups(expected.get)


@settings(max_examples=200, deadline=None)
@given(st.integers(0, 2 ** 64 - 1), st.lists(st.integers(0, 63), max_size=3))
def test_near_pairs_agree_on_a_key_and_keep_a_chain(value, flips):
    other = value ^ sum(1 << b for b in set(flips))
    masks = [near_duplicates.mask(s) % (1 << 64) for s in near_duplicates.equal_segments()]
    assert any(value & m == other & m for m in masks)
    assert near_duplicates.within_chain(np.array([value ^ other], "<u8"))[0]


def test_benchmark_overlap(spark):
    rng = random.Random(4)
    items = [sentence(rng, n) for n in (30, 12, 10, 4)] + [None, "", "the the the the the the the the the the the"]
    texts = [sentence(rng, 20) + " " + items[0].upper().replace(" ", "-- ") + " end", items[0] + " " + items[0],
             " ".join(items[1].split()[:9]), "x " + items[3] + " y " + items[2], "the " * 15, " ".join(reversed(items[2].split()))]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    docs = odd_documents(spark, texts)
    expected = []
    for r in docs.collect():
        w, hit, found = words(r.text), set(), set()
        for item_id, item in enumerate(items):
            v = words(item)
            for start in range(max(1, len(v) - 9) if v else 0):
                window = v[start:start + 10]
                for i in range(len(w) - len(window) + 1):
                    if w[i] == window[0] and w[i:i + len(window)] == window:
                        hit |= set(range(i, i + len(window)))
                        found.add(str(item_id))
        expected.append((r.doc_id, len(w), len(hit), len(found),
                         hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    for block in (decontamination.BLOCK_TERMS, 20):
        rows = decontamination.benchmark_overlap(docs, benchmark, block_terms=block).collect()
        assert sorted((tuple(r)[:6] for r in rows), key=repr) == sorted(expected, key=repr)
    near = {r.doc_id: r.n_near_items for r in rows}
    assert near[105] == 1  # all words of an item, in another order
    clean = decontamination.without_benchmark(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted((r.doc_id for r in clean.collect()), key=repr) == sorted((e[0] for e in expected if not e[5]), key=repr)
    assert decontamination.benchmark_overlap(no_documents(spark), benchmark).count() == 0
    assert decontamination.benchmark_overlap(docs, benchmark.where("false")).where("contaminated").count() == 0


def test_longer_benchmarks_with_the_same_words_take_no_more_passes(spark):
    text = sentence(random.Random(8), 40)
    for copies in (1, 10):
        items = [(str(i), " ".join(random.Random(i).choices(text.split(), k=40 * copies))) for i in range(8)]
        vocabulary = decontamination.item_words(spark.createDataFrame(items, "item_id string, text string"))
        assert decontamination.blocks_of(vocabulary, 40) == 1
        assert decontamination.blocks_of(vocabulary, 5) == 8  # one item each
