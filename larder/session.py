"""Spark session settings for running the jobs, and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. Shuffle partitions should be sized to the
# data (about 128-256 MB of shuffle input each); AQE coalesces small ones and
# splits skewed join partitions at run time.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "larder", **conf: str) -> SparkSession:
    """A session with ``RECOMMENDED_CONF`` plus ``conf`` (keys with dots may be given via a dict)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep stream state write under it. It must be a
    folder every executor can reach (HDFS, object store, shared mount).
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    spark.sparkContext.setCheckpointDir(d)
    return d


def sized_conf(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings sized to the data: shuffle partitions of about ``target_partition_bytes`` each.

    The count is at least three per core, so every core has work after AQE
    coalesces small partitions; AQE then merges partitions that came out
    small and splits skewed join partitions above five times the median.
    Example: 100 TB on 8,000 cores gives about 373,000 partitions of 256 MB.
    """
    partitions = max(3 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    }
