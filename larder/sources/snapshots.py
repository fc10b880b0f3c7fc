"""Versioned table snapshots that become visible all together or not at all.

Jobs never overwrite a table they may be reading. Each run writes every
changed table under ``<root>/<table>/v=<version>/`` and then writes one small
commit record under ``<root>/_commits/``. Readers only see versions that have
a commit record, so a run stopped half-way leaves nothing visible, and a
rerun simply commits a newer version. A version holds a table in full, or, for
histories such as ledgers, only the rows appended to the versions before it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


_RECORD = "version string, tables array<string>, appended array<string>"


def new_version() -> str:
    """Sortable, unique version id: UTC time to the microsecond plus a random suffix."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_path(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/v={version}"

    def commit(
        self,
        tables: dict[str, DataFrame],
        version: str | None = None,
        appended: tuple[str, ...] = (),
        partition_by: dict[str, str] | None = None,
    ) -> str:
        """Write all ``tables`` as one new version, then publish it with a commit record.

        Tables named in ``appended`` keep the rows of their earlier versions.
        ``partition_by`` names the column whose values get a folder each in a table.
        """
        version = version or new_version()
        for name, df in tables.items():
            column = (partition_by or {}).get(name)
            out = df.repartition(column).write.partitionBy(column) if column else df.write
            out.mode("errorifexists").parquet(self.table_path(name, version))
        added = [name for name in sorted(tables) if name in appended]
        record = self.spark.createDataFrame([(version, sorted(tables), added)], _RECORD)
        record.coalesce(1).write.mode("errorifexists").json(f"{self.root}/_commits/v={version}")
        return version

    def versions(self) -> DataFrame:
        """Committed versions with the tables each one holds, and those of them it only appends to."""
        return self.spark.read.schema(_RECORD).json(f"{self.root}/_commits")

    def latest(self, name: str) -> str | None:
        row = self.versions().where(F.array_contains("tables", name)).agg(F.max("version")).first()
        return row[0] if row else None

    def read(self, name: str, version: str | None = None) -> DataFrame:
        version = version or self.latest(name)
        if version is None:
            raise FileNotFoundError(f"no committed snapshot of {name} under {self.root}")
        parts = []
        held = self.versions().where(F.array_contains("tables", name) & (F.col("version") <= version))
        for row in held.orderBy(F.desc("version")).collect():  # one small row per committed run
            parts.append(self.table_path(name, row.version))
            if name not in (row.appended or []):
                break
        return self.spark.read.parquet(*(parts or [self.table_path(name, version)]))
