"""Runnable ingest job over a folder of raw operational files, with its SQL statement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.sources import ingest
from larder.sources.schemas import TABLES

INGEST_RAW_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS rows_read, "
    f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS rows_written, "
    f"(SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS repeats_dropped"
    for t in TABLES
)


def ingest_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts read, kept and dropped per table, without writing."""
    return ingest.ingest_raw_tables(spark, data_dir)


def ingest_raw_tables_into(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Curate every table into one committed snapshot under ``target`` and report the counts."""
    return ingest.ingest_raw_tables(spark, data_dir, target)
