"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's ``docs``. All stages
but the last return the columns of ``documents``; the last returns the packed
pieces of every document that is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.llm.decontamination import without_benchmark
from feedmart.llm.near_duplicates import without_near_duplicates
from feedmart.llm.packing import packed_documents
from feedmart.llm.personal_data import without_personal_data
from feedmart.llm.quality import passing
from feedmart.llm.work import stored, table


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return passing(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate component."""
    return without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat a passage of the ``benchmark`` table."""
    return without_benchmark(docs, table(spark, folder, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts."""
    return without_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the token ids of all texts into training sequences."""
    return packed_documents(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
