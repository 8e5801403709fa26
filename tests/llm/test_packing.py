import os
import zlib
from collections import Counter, defaultdict

import numpy as np
from corpus import LONG, documents, no_documents, odd_documents
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedmart.llm import packing


def test_every_token_is_packed_once(spark):
    # Made-up texts with the name of an added token inside.
    docs = odd_documents(spark, ["one  <|endoftext|>  two<|endoftext|><|endoftext|>", "<|endoftext|", "a \n<|endoftext|>\n b"])
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = Counter()
    for row in docs.collect():
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, packing.END_OF_TEXT], "<u4")
        first = len(ids) % 1024 or min(1024, len(ids))
        cuts = [0, *range(first, len(ids), 1024), len(ids)]
        expected.update((row.doc_id, i, a, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:])))
    rows = packing.packed_documents(docs).collect()
    assert Counter(tuple(r)[:5] for r in rows) == expected
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024


def test_empty_table(spark):
    assert packing.packed_documents(no_documents(spark)).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30), min_size=1, max_size=8), st.integers(40, 64))
def test_plan_uses_each_piece_once_and_first_fills_best(counts, capacity):
    plan, used = packing.packing_plan(counts, capacity), Counter()
    for times, taken in plan:
        assert times > 0 and sum(k * n for k, n in taken.items()) <= capacity
        used.update({k: times * n for k, n in taken.items()})
    assert used == Counter(counts)
    # The fullest combination, by brute force over sums.
    sums = {0}
    for length, n in counts.items():
        sums = {s + k * length for s in sums for k in range(n + 1) if s + k * length <= capacity}
    assert sum(k * n for k, n in packing.fullest(counts, capacity).items()) == max(sums)
