"""Tables that a stream keeps as small files per micro-batch, read back by the micro-batches after it.

Every micro-batch writes folders of its own and reads only those of earlier ones, so one that is
run again after a failure finds what it found before and replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.streaming.common import read_batches

MERGE_EVERY = 50


class ChunkLog:
    """Rows filed by ``chunk``: a range of values of the column that orders or identifies them.

    A micro-batch reads back only the chunks that its own rows fall into,
    however long the history is. A row may be written again, with newer values.
    """

    def __init__(self, path: str, ddl: str, width: int):
        self.path, self.ddl, self.width = path, ddl, width

    def chunk(self, column: str) -> Column:
        return F.floor(F.col(column) / F.lit(self.width))

    def write(self, rows: DataFrame, micro_batch: int) -> None:
        rows.write.mode("overwrite").partitionBy("chunk").parquet(f"{self.path}/micro_batch={micro_batch}")

    def read(self, spark: SparkSession, before: int | None = None, chunks: list[int] | None = None) -> DataFrame:
        """All versions of the rows, with ``chunk`` and ``micro_batch``."""
        rows = read_batches(spark, self.path, f"{self.ddl}, chunk bigint")
        if before is not None:
            rows = rows.where(F.col("micro_batch") < before)
        return rows if chunks is None else rows.where(F.col("chunk").isin(chunks))


class SummedLog:
    """Totals per key. Each micro-batch adds its changes, and now and then all earlier ones are merged.

    ``latest`` names columns that keep their largest value instead of a sum.
    """

    def __init__(self, path: str, ddl: str, keys: list[str], sums: list[str], latest: tuple[str, ...] = (), merge_every: int = MERGE_EVERY):
        self.path, self.ddl, self.keys, self.merge_every = path, ddl, keys, merge_every
        self._parts = [F.sum(c).alias(c) for c in sums] + [F.max(c).alias(c) for c in latest]

    def total(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*self._parts)

    def add(self, changes: DataFrame, micro_batch: int) -> None:
        if micro_batch and micro_batch % self.merge_every == 0:
            self.read(changes.sparkSession, micro_batch).write.mode("overwrite").parquet(f"{self.path}/merged/micro_batch={micro_batch}")
        # Written last: a merged table counts only once the changes of its own micro-batch are there.
        self.total(changes).write.mode("overwrite").parquet(f"{self.path}/changes/micro_batch={micro_batch}")

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        changes = read_batches(spark, f"{self.path}/changes", self.ddl)
        if before is not None:
            changes = changes.where(F.col("micro_batch") < before)
        done = changes.agg(F.max("micro_batch")).first()[0]
        if done is not None:
            merged = read_batches(spark, f"{self.path}/merged", self.ddl).where(F.col("micro_batch") <= done)
            base = merged.agg(F.max("micro_batch")).first()[0]
            if base is not None:
                changes = changes.where(F.col("micro_batch") >= base).unionByName(merged.where(F.col("micro_batch") == base))
        return self.total(changes)
