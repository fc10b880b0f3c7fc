"""Intermediate tables written to the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from larder.session import checkpoint_dir


def staging_path(spark, label: str) -> str:
    """A new, unused path under ``spark.checkpoint.dir``."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as compressed Parquet in the shared folder and read back.

    Cuts the lineage like ``checkpoint()``, so a lost executor costs no more
    than rereading files, but computes ``df`` only once, prunes columns when
    read and takes a fraction of the space. The files stay until the folder is
    cleaned by its owner: the returned DataFrame, and all built on it, need them.
    """
    path = staging_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
