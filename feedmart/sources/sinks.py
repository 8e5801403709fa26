"""Writing result tables.

Every table is written as its own Parquet dataset ``<folder>/<name>.parquet``
with mode ``overwrite``. The old folder is deleted before the new files
appear, so after a failure the job must be rerun. Tables that must survive a
stop write to new folders and list them in a log (``append_at_once``).
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.sources.schemas import MONEY


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def write_table(df: DataFrame, folder: str, name: str) -> str:
    path = table_path(folder, name)
    df.write.mode("overwrite").parquet(path)
    return path


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, str]:
    """Write each table under its own name, and nothing else."""
    return {name: write_table(df, folder, name) for name, df in tables.items()}


def append_at_once(rows: DataFrame, path: str) -> None:
    """Add ``rows`` (a few) to the log at ``path`` as one file: all of them appear, or none."""
    rows.coalesce(1).write.mode("append").parquet(path)


def logged(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of the log at ``path``; none before the first is written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def row_counts(spark: SparkSession, folder: str, names, label: str = "table_name") -> DataFrame:
    """One row per written table: its name and the number of rows written.

    Counting a Parquet dataset reads only footers, so this stays cheap.
    """
    parts = [spark.read.parquet(table_path(folder, n)).groupBy()
             .agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias(label), F.col("row_count").cast("bigint"))
             for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def amount_column(mart: DataFrame) -> str | None:
    """The first column whose name ends in ``_eur``."""
    return next((c for c in mart.columns if c.endswith("_eur")), None)


def written_totals(spark: SparkSession, folder: str, names) -> DataFrame:
    """One row per written mart: its name, its rows, and the sum of its first amount in EUR (NULL if it has none)."""
    parts = []
    for n in names:
        df = spark.read.parquet(table_path(folder, n))
        amount = amount_column(df)
        total = F.sum(amount) if amount else F.lit(None)
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"), total.cast(MONEY).alias("total_eur"))
                     .select(F.lit(n).alias("mart"), "row_count", "total_eur"))
    return reduce(DataFrame.unionByName, parts)


def work_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the session's shared checkpoint directory.

    Jobs that must write intermediate or final tables use the folder the
    cluster names in ``spark.checkpoint.dir``; it is an error if none is set.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; pass an explicit output folder")
    return "/".join([base.rstrip("/"), "feedmart", *parts])


def written_once(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new work folder and read back.

    Later steps read only the columns they need from the written files, also
    after an executor is lost. The folder can be deleted once their results
    are written.
    """
    path = work_folder(df.sparkSession, "shared", f"{label}-{uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
