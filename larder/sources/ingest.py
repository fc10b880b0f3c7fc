"""Load the raw operational files into curated tables: checked schemas, exact repeats dropped."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources.load import read_table, table_path
from larder.sources.schemas import TABLES
from larder.sources.snapshots import SnapshotStore


# Time column each curated table is clustered on inside its files, so that Parquet row-group
# statistics let date-range filters skip most of a file.
CLUSTER_BY = {
    "order_header": "placed_at",
    "order_line": "created_at",
    "status_event": "event_time",
    "stock_movement": "event_time",
    "cart_event": "event_time",
    "feedback": "created_at",
    "inventory_alert": "created_at",
    "stock_batch": "expiry_date",
}


def curate(name: str, raw: DataFrame) -> DataFrame:
    """Distinct rows of a raw table, all columns unchanged; order lines also get their pre-tax subtotal.

    Rows are sorted by the table's time column within each output file (no
    extra shuffle: the sort follows the de-duplicating one).
    """
    df = raw.distinct()
    if name == "order_line":
        df = df.withColumn("line_subtotal", (F.col("quantity") * F.col("price_at_time")).cast("decimal(12,2)"))
    if name in CLUSTER_BY:
        df = df.sortWithinPartitions(CLUSTER_BY[name])
    return df


def read_raw(spark: SparkSession, raw_dir: str, tables=TABLES) -> dict[str, DataFrame]:
    """Every raw table, schema-checked up front: one bad file fails the job before anything is written."""
    return {t: read_table(spark, table_path(raw_dir, t), t) for t in tables}


def ingest_raw_tables(spark: SparkSession, raw_dir: str, target: str | None = None) -> DataFrame:
    """Curate every raw table; with ``target``, publish them as one committed snapshot.

    Returns one row per table: rows read, rows written (distinct) and repeats
    dropped. A rerun commits a new complete version; a stopped run leaves no
    committed version behind, so readers never see a partial table.
    """
    raw = read_raw(spark, raw_dir)
    curated = {t: curate(t, df) for t, df in raw.items()}
    if target is not None:
        store = SnapshotStore(spark, target)
        version = store.commit(curated)
        curated = {t: store.read(t, version) for t in curated}
    report = [
        raw[t]
        .agg(F.count(F.lit(1)).alias("rows_read"))
        .crossJoin(curated[t].agg(F.count(F.lit(1)).alias("rows_written")))
        .select(
            F.lit(t).alias("table_name"),
            "rows_read",
            "rows_written",
            (F.col("rows_read") - F.col("rows_written")).alias("repeats_dropped"),
        )
        for t in TABLES
    ]
    return reduce(lambda a, b: a.unionByName(b), report)
