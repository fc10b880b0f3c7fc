"""Typed, schema-checked reads of the operational tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from larder.sources.schemas import COPY_PRONE, KEYS, TABLES, schema
from larder.sources.snapshots import SnapshotStore


class SchemaMismatch(ValueError):
    """A file's columns or types differ from the declared schema."""


def _strip(dt: DataType) -> str:
    # Nullability is not part of the contract; compare names and types only.
    return dt.simpleString()


def check_schema(name: str, actual: StructType) -> None:
    """Raise SchemaMismatch unless ``actual`` has the declared names and types, in order."""
    want = [(f.name, _strip(f.dataType)) for f in schema(name).fields]
    got = [(f.name, _strip(f.dataType)) for f in actual.fields]
    if want != got:
        missing = sorted(set(want) - set(got))
        extra = sorted(set(got) - set(want))
        raise SchemaMismatch(f"{name}: expected {missing or 'same columns'} got {extra or 'reordered'}")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table file (or directory) and verify its schema against the declaration.

    Only the Parquet footer is consulted for the check; the scan stays lazy, so
    later projections and filters still reach the reader.
    """
    df = spark.read.parquet(path)
    check_schema(name, df.schema)
    return df


class Tables:
    """The operational tables of one data directory, read lazily.

    ``raw(name)`` is the table as stored. ``rows(name, *cols)`` is its distinct
    rows restricted to ``cols`` (the row id is always kept). Copies of a row
    share every column, so a distinct over the projected columns, id included,
    leaves one row per id: the scan reads only ``cols``, and because every
    column is a grouping key, later filters are pushed below the distinct to
    the Parquet reader.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        paths: dict[str, str] | None = None,
        deduplicated: bool = False,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self._paths = paths or {}
        self._cache: dict[str, DataFrame] = {}
        self.deduplicated = deduplicated

    @classmethod
    def from_snapshot(cls, spark: SparkSession, root: str) -> Tables:
        """The latest committed curated tables under ``root`` (see ``sources.ingest``).

        Curated tables hold no copies, so reads skip the de-duplicating shuffle.
        """
        store = SnapshotStore(spark, root)
        paths = {t: store.table_path(t, store.latest(t)) for t in TABLES}
        return cls(spark, root, paths=paths, deduplicated=True)

    def path(self, name: str) -> str:
        return self._paths.get(name) or table_path(self.data_dir, name)

    def raw(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise KeyError(name)
        if name not in self._cache:
            df = self.spark.read.parquet(self.path(name))
            extra = [c for c in df.columns if c not in schema(name).names]  # e.g. curated line subtotals
            check_schema(name, df.drop(*extra).schema)
            self._cache[name] = df.drop(*extra)
        return self._cache[name]

    def rows(self, name: str, *cols: str) -> DataFrame:
        key = KEYS[name]
        wanted = list(cols) if cols else self.raw(name).columns
        if key not in wanted:
            wanted = [key, *wanted]
        df = self.raw(name).select(*wanted)
        if name in COPY_PRONE and not self.deduplicated:
            df = df.distinct()
        return df
