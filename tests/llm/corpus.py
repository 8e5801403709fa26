"""Small document tables for the tests; all texts in them are made up."""

import re

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, _m string, doc bigint"

LONG = " ".join(f"word{i % 977} and{i}" for i in range(30_000))


def documents(spark, texts, first_id=1):
    """One row per text, with columns whose names clash with the operators' own."""
    rows = [(i, t, "en", "s", len(t or ""), "extra", 7) for i, t in enumerate(texts, first_id)]
    return spark.createDataFrame(rows, DOCS)


def odd_documents(spark, texts=()):
    """Empty, NULL, repeated and very long texts, and NULLs in every column."""
    rows = [(1, "", "en", "s", 0, None, None), (2, None, None, None, None, None, None), (2, None, None, None, None, None, None),
            (None, "a text without an id", "en", None, 20, "x", 1), (3, LONG, "en", "s", len(LONG), "x", 1),
            (4, " \t\n ", "de", "s", 4, "x", 1), (5, "same text twice", "en", "s", 15, "x", 1),
            (5, "same text twice", "en", "s", 15, "x", 1), (6, "é😀 ünïcode text\x00", "fr", "t", 15, "x", 1)]
    return spark.createDataFrame(rows + [(100 + i, t, "en", "s", len(t), "x", 1) for i, t in enumerate(texts)], DOCS)


def no_documents(spark):
    return spark.createDataFrame([], DOCS)


def words(text, keep=r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    return re.findall(keep, (text or "").translate(lower))
