"""Stream sources, run folders and an idempotent per-micro-batch sink."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.session import checkpoint_dir
from larder.sources.schemas import schema


def table_stream(
    spark: SparkSession, path: str, name: str, files_per_trigger: int = 1000, glob: str | None = None
) -> DataFrame:
    """Read a table's Parquet files as a stream, oldest file first, with its declared schema.

    ``path`` is a folder of the table's files; ``glob`` narrows it when several
    tables share one folder (e.g. ``"status_event.parquet"``). A micro-batch
    takes at most ``files_per_trigger`` files, which bounds its size after a backlog.
    """
    r = spark.readStream.schema(schema(name)).option("maxFilesPerTrigger", files_per_trigger)
    if glob:
        r = r.option("pathGlobFilter", glob)
    return r.parquet(path)


class RunFolders:
    """Checkpoint and sink folders of one streaming job under the shared checkpoint folder."""

    def __init__(self, spark: SparkSession, job: str, run: str | None = None, root: str | None = None):
        base = (root or checkpoint_dir(spark)).rstrip("/")
        self.run = run or uuid.uuid4().hex
        self.base = f"{base}/streams/{job}/{self.run}"

    def checkpoint(self, part: str = "query") -> str:
        return f"{self.base}/checkpoint/{part}"

    def sink(self, part: str = "out") -> str:
        return f"{self.base}/sink/{part}"


def batch_sink(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer: each micro-batch replaces its own ``micro_batch=<n>`` folder.

    A micro-batch replayed after a failure rewrites the same folder, so the
    sink holds every batch exactly once.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path}/micro_batch={batch_id}")

    return write


def read_batches(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Everything a ``batch_sink`` holds, with its ``micro_batch``; empty when nothing was written."""
    try:
        return spark.read.schema(f"{ddl}, micro_batch bigint").parquet(path)
    except Exception as err:  # the folder does not exist until the first batch lands
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], f"{ddl}, micro_batch bigint")
        raise


def latest_by(df: DataFrame, key: list[str], version: str = "micro_batch") -> DataFrame:
    """Per key, the row from the newest version (an upsert log read as a table)."""
    cols = [c for c in df.columns if c not in key]
    return (
        df.groupBy(*key)
        .agg(F.max(F.struct(version, *[c for c in cols if c != version])).alias("_r"))
        .select(*key, *[F.col(f"_r.{c}").alias(c) for c in cols if c != version])
    )


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
