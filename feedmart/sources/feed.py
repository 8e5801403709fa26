"""Loading the platform feed.

A :class:`Feed` is the twelve feed tables as lazily scanned DataFrames, cast
to their declared schemas, plus the cutoff instant ``T`` and the business
rules. Jobs never read files themselves; they take a ``Feed``.

The cutoff is read once from the one-row ``extract_meta`` table (a single
value reaches the driver) and is then used as a literal, so that ``ts < T``
filters reach the Parquet scans as pushed-down predicates.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from feedmart.policy import DEFAULT_POLICY, Policy
from feedmart.sources.schemas import FEED_SCHEMAS, FEED_TABLES


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in declared order, cast to declared types.

    Extra columns are dropped; a missing column is an error. Casts that are
    no-ops are removed by the optimizer, so filters still push down.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; found {df.columns}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (a file or a directory of files) with its declared schema.

    Giving the schema skips footer inference on the driver; Parquet's type
    widening covers files written with narrower physical types. A column the
    files lack reads as NULL, which the not-null audit of the feed reports.
    A missing table is an error.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        raise FileNotFoundError(f"table {name!r} not found at {path}") from exc


def cutoff_micros(extract_meta: DataFrame) -> int:
    """The cutoff as microseconds since the epoch, from the one-row table.

    ``unix_micros`` keeps the value independent of the session time zone.
    More than one distinct value, or none, is an error.
    """
    rows = (extract_meta.where(F.col("as_of_utc").isNotNull())
            .select(F.unix_micros("as_of_utc").alias("m")).distinct().limit(2).collect())
    if len(rows) != 1:
        raise ValueError(f"extract_meta must hold exactly one cutoff, found {len(rows)}")
    return int(rows[0]["m"])


@dataclass(frozen=True)
class Feed:
    """The feed tables, the cutoff and the rules every job works under."""

    spark: SparkSession
    tables: Mapping[str, DataFrame]
    as_of_micros: int
    policy: Policy = field(default=DEFAULT_POLICY)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    @property
    def T(self) -> Column:
        """The cutoff as a timestamp literal (folded to a constant)."""
        return F.timestamp_micros(F.lit(self.as_of_micros))

    def at(self, as_of_micros: int) -> "Feed":
        """The same feed resolved as of another cutoff."""
        return replace(self, as_of_micros=int(as_of_micros))

    def with_policy(self, policy: Policy) -> "Feed":
        return replace(self, policy=policy)


class LazyTables(Mapping):
    """Feed tables read on first use, so a job only touches the tables it needs."""

    def __init__(self, spark: SparkSession, folder: str, names: Iterable[str],
                 loaded: Mapping[str, DataFrame] | None = None):
        self._spark, self._folder, self._names = spark, folder, tuple(names)
        self._loaded: dict[str, DataFrame] = dict(loaded or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._loaded:
            if name not in self._names:
                raise KeyError(name)
            self._loaded[name] = read_table(self._spark, self._folder, name, FEED_SCHEMAS[name])
        return self._loaded[name]

    def __iter__(self):
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)

    def replaced(self, **tables: DataFrame) -> "LazyTables":
        """A copy in which some tables are given DataFrames instead of files."""
        names = tuple(dict.fromkeys([*self._names, *tables]))
        return LazyTables(self._spark, self._folder, names, {**self._loaded, **tables})


def load_feed(spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY,
              tables: Iterable[str] = FEED_TABLES) -> Feed:
    """The feed in ``folder``: tables are read lazily, the cutoff at once.

    A missing table is an error when a job first needs it; a folder without
    ``extract_meta`` is an error here.
    """
    names = tuple(dict.fromkeys(["extract_meta", *tables]))
    lazy = LazyTables(spark, folder, names)
    return Feed(spark, lazy, cutoff_micros(lazy["extract_meta"]), policy)


def load_tables(spark: SparkSession, folder: str, schemas: Mapping[str, T.StructType]) -> dict[str, DataFrame]:
    """Read a set of tables (for example a written snapshot) with their schemas."""
    return {name: read_table(spark, folder, name, schema) for name, schema in schemas.items()}


def feed_from_frames(spark: SparkSession, frames: Mapping[str, DataFrame], policy: Policy = DEFAULT_POLICY) -> Feed:
    """A feed from DataFrames already in hand (for example rows landed by a stream).

    Each frame is cast to its declared schema; ``extract_meta`` must be present.
    """
    tables = {name: conform(df, FEED_SCHEMAS[name]) for name, df in frames.items()}
    return Feed(spark, tables, cutoff_micros(tables["extract_meta"]), policy)
