"""Toxicity, token counts, conversations and the whole pipeline on made-up texts."""

import os
import random

from conftest import data
from corpus import documents, no_documents, odd_documents
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

import corpus_pipeline
from feedmart.llm import conversations, token_counts, toxicity


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(5)
    common = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 7))) for _ in range(300)]
    insults = ["grumblefoot", "snotwhistle", "muckbrain", "dunderpate"]  # invented
    texts, toxic = [], []
    for i in range(1200):
        w = rng.choices(common, k=60)
        toxic.append(int(i % 4 == 0))
        for _ in range(3 * toxic[-1]):
            w.insert(rng.randrange(60), rng.choice(insults))
        texts.append(" ".join(w))
    docs = documents(spark, texts)
    labels = spark.createDataFrame(list(enumerate(toxic, 1)), "doc_id bigint, toxic int")
    held = [r for r in toxicity.toxicity_report(docs, labels).collect() if r.held_out]
    right = sum(r.predicted == toxic[r.doc_id - 1] for r in held)
    assert len(held) > 150 and right >= 0.97 * len(held)
    rows = toxicity.toxicity_report(odd_documents(spark), labels).collect()
    assert len(rows) == 9 and all(0 <= r.score <= 1 for r in rows)
    assert toxicity.toxicity_report(no_documents(spark), labels).count() == 0


def test_insults_that_ordinary_texts_quote_still_count():
    rng = random.Random(7)
    common = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 7))) for _ in range(300)]
    insults = ["grumblefoot", "snotwhistle", "muckbrain", "dunderpate"]  # invented
    text = lambda *extra: " ".join(rng.sample([*rng.choices(common, k=60), *extra], 60 + len(extra)))
    toxic = [text(*rng.choices(insults, k=3)) for _ in range(300)]
    ordinary = [text(*([insults[i // 25 % 4]] if i % 25 == 0 else [])) for i in range(1200)]
    scores = toxicity.fit(toxic, ordinary).scores([text(*rng.choices(insults, k=3)) for _ in range(100)] + [text() for _ in range(100)])
    assert (scores[:100] >= 0.5).mean() >= 0.95 and (scores[100:] < 0.5).mean() >= 0.95


VOCABULARY = [("<unk>", 0.0), ("▁", -2.0), ("a", -1.0), ("b", -1.5), ("ab", -2.5), ("▁a", -3.0), ("aa", -2.0), ("bab", -4.0),
              ("▁ab", -4.5)]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab ▁é\n", max_size=25))
def test_token_counts_equal_the_tokenizers(text):
    reference = Tokenizer(models.Unigram(VOCABULARY, 0, False))
    reference.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
    assert token_counts.tokens_in(text, token_counts.PieceCounter(VOCABULARY)) == len(reference.encode(text).ids)


def test_token_counts_of_odd_documents(spark):
    rows = token_counts.token_counts_report(odd_documents(spark)).collect()
    assert len(rows) == 9 and {r.n_tokens for r in rows if r.doc_id in (1, 2)} == {0}


def test_only_maximal_conversations_are_rendered(spark):
    turns = [(1, 1, "user", "hi"), (1, 2, "assistant", "hello"),
             (2, 1, "user", "hi"), (2, 2, "assistant", "hello"), (2, 3, "user", "bye"),
             (3, 1, "user", "hi"), (3, 5, "assistant", "hello"), (3, 9, "user", "bye"), (3, 9, "user", "bye"),
             (4, 1, "user", None), (None, 1, None, "x")]
    rows = conversations.rendered_conversations(
        spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string")).collect()
    assert {r.conv_id: (r.n_turns, r.n_copies) for r in rows} == {2: (3, 2), 4: (1, 1), None: (1, 1)}
    assert next(r.text for r in rows if r.conv_id == 2) == (
        "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n<|im_start|>user\nbye<|im_end|>\n")


def test_turns_without_a_conversation_stay_apart(spark):
    # Made-up turns.
    turns = [(None, 1, "user", "hi"), (None, 1, "user", "hi"), (None, 2, "user", "other"), (None, 3, "user", "seven"),
             (7, 1, "user", "seven"), (8, 1, "user", "long"), (8, 2, "assistant", "talk")]
    rows = conversations.rendered_conversations(
        spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string")).collect()
    assert sorted((r.conv_id or 0, r.n_turns, r.n_copies, r.text.count("<|im_start|>")) for r in rows) == [
        (0, 1, 1, 1), (0, 1, 2, 1), (7, 1, 2, 1), (8, 2, 1, 2)]


def test_pipeline_stages_keep_the_columns(spark):
    docs = spark.read.parquet(data("sf0.001") + "/documents.parquet")
    columns, left = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data("sf0.001")).cache()
        assert docs.columns == columns and 0 < docs.count() <= left
        left = docs.count()
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, data("sf0.001"))
    assert pieces.select("doc_id").distinct().count() == left
    assert {r.doc_id for r in corpus_pipeline.run(spark, data("sf0.001")).collect()} == {
        r.doc_id for r in docs.select("doc_id").collect()}
