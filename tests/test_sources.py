"""Schema checks, curated ingest into committed snapshots, and JDBC column conforming."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from larder.plans import ingest as ingest_plan
from larder.sources.jdbc import conform
from larder.sources.load import SchemaMismatch, Tables
from larder.sources.schemas import TABLES
from larder.sources.snapshots import SnapshotStore


def _copy_tables(src: str, dest: str):
    os.makedirs(dest)
    for t in TABLES:
        shutil.copyfile(f"{src}/{t}.parquet", f"{dest}/{t}.parquet")


def test_schema_mismatch_fails_before_writing(spark, root, tmp_path):
    raw = str(tmp_path / "raw")
    _copy_tables(os.path.join(root, "sf0.001"), raw)
    table = pq.read_table(f"{raw}/product.parquet")
    bad = table.set_column(table.schema.get_field_index("price"), "price", table.column("price").cast(pa.float64()))
    pq.write_table(bad, f"{raw}/product.parquet")
    target = str(tmp_path / "curated")
    with pytest.raises(SchemaMismatch):
        ingest_plan.ingest_raw_tables_into(spark, raw, target)
    assert not os.path.exists(target)


def test_ingest_commits_distinct_rows_and_reruns_the_same(spark, root, tmp_path):
    raw = os.path.join(root, "odd")
    target = str(tmp_path / "curated")
    first = {r.table_name: tuple(r) for r in ingest_plan.ingest_raw_tables_into(spark, raw, target).collect()}
    second = {r.table_name: tuple(r) for r in ingest_plan.ingest_raw_tables_into(spark, raw, target).collect()}
    assert first == second
    store = SnapshotStore(spark, target)
    versions = [r.version for r in store.versions().collect()]
    assert len(versions) == 2
    lines = store.read("order_line")
    assert lines.count() == first["order_line"][2]
    assert lines.where(F.col("line_subtotal") != (F.col("quantity") * F.col("price_at_time"))).count() == 0
    a, b = (store.read("order_header", v) for v in sorted(versions))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_conform_rebuilds_declared_schema_from_database_columns(spark, root):
    orders = Tables(spark, os.path.join(root, "sf0.001")).raw("order_header")
    flat = orders.select(
        *[F.col(c).alias(c.upper()) for c in orders.columns if c != "payment"],
        *[F.col(f"payment.{f}").alias(f"PAYMENT_{f.upper()}") for f in orders.schema["payment"].dataType.names],
    ).withColumn("PLACED_AT", F.col("PLACED_AT").cast("timestamp"))
    back = conform(flat, "order_header")
    assert back.schema.simpleString() == orders.schema.simpleString()
    assert back.exceptAll(orders).count() == 0 and orders.exceptAll(back).count() == 0


def test_reports_read_curated_snapshot_without_copies(spark, root, tmp_path):
    from larder.operators import analytics as ops

    raw = os.path.join(root, "odd")
    target = str(tmp_path / "curated")
    ingest_plan.ingest_raw_tables_into(spark, raw, target)
    curated = Tables.from_snapshot(spark, target)
    plain = Tables(spark, raw)
    cols = ("order_status", "total_amount", "placed_at")
    a = ops.dashboard_kpis(curated.rows("order_header", *cols), curated.rows("inventory_alert", "is_resolved"),
                           curated.rows("shopper", "is_active"), curated.rows("courier", "is_active", "availability_status"),
                           dt.date(2026, 6, 30)).collect()
    b = ops.dashboard_kpis(plain.rows("order_header", *cols), plain.rows("inventory_alert", "is_resolved"),
                           plain.rows("shopper", "is_active"), plain.rows("courier", "is_active", "availability_status"),
                           dt.date(2026, 6, 30)).collect()
    assert a == b
    assert curated.rows("order_line", "quantity").count() == plain.rows("order_line", "quantity").count()


def test_replenish_snapshot_moves_lots_by_accepted_receipts(spark, root, tmp_path):
    from larder.plans import inventory as inventory_plan

    d = os.path.join(root, "sf0.01")
    target = str(tmp_path / "snap")
    inventory_plan.replenish_stock_into(spark, d, target)
    store = SnapshotStore(spark, target)
    receipts = inventory_plan.replenish_stock(spark, d).where("accepted")
    moved = receipts.groupBy("batch_id").agg(F.sum(F.col("new_quantity") - F.col("previous_quantity")).alias("m"))
    before = spark.read.parquet(f"{d}/stock_batch.parquet").select("batch_id", F.col("current_quantity").alias("b"))
    after = store.read("stock_batch").select("batch_id", F.col("current_quantity").alias("a"))
    check = before.join(after, "batch_id").join(moved, "batch_id", "left").where(
        F.col("a") != F.col("b") + F.coalesce(F.col("m"), F.lit(0))
    )
    assert check.count() == 0
    assert store.read("stock_ledger").count() == receipts.count()
    assert store.read("inventory").count() > 0
