"""Runnable stock alert jobs over a folder of operational tables, with their SQL statements."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import alerts as ops
from larder.operators.inventory import replay_movements
from larder.sources.load import Tables
from larder.sources.snapshots import SnapshotStore

NOW = dt.datetime(2026, 7, 1, 0, 0, 0)
_REPLAY_COLS = ("batch_id", "seq", "status", "quantity_change")

_CHANGES_BODY = """
WITH m AS (SELECT DISTINCT * FROM stock_movement),
x AS (
  SELECT m.movement_id, m.batch_id, m.seq, m.status, b.reorder_level AS lvl,
         CASE WHEN m.status = 'COMMITTED' THEN m.quantity_change ELSE 0 END AS d,
         b.initial_quantity + SUM(CASE WHEN m.status = 'COMMITTED' THEN m.quantity_change ELSE 0 END)
           OVER (PARTITION BY m.batch_id ORDER BY m.seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a
  FROM m JOIN stock_batch b ON b.batch_id = m.batch_id)
SELECT movement_id, batch_id, seq, a - d AS old_q, a AS new_q, lvl FROM x WHERE status = 'COMMITTED'
"""

STOCK_ALERTS_SQL = f"""
WITH c AS ({_CHANGES_BODY}),
k AS (
  SELECT *, CASE WHEN new_q = 0 AND old_q > 0 THEN 'Out of Stock'
                 WHEN new_q > 0 AND new_q <= lvl AND old_q > lvl THEN 'Low Stock' END AS alert_type
  FROM c WHERE new_q <> old_q),
f AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY batch_id, alert_type ORDER BY seq) AS r FROM k
  WHERE alert_type IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM inventory_alert a WHERE a.batch_id = k.batch_id AND a.alert_type = k.alert_type
      AND a.is_resolved = false))
SELECT batch_id, alert_type, CASE WHEN alert_type = 'Out of Stock' THEN 'Critical' ELSE 'High' END AS severity, seq,
       CASE WHEN alert_type = 'Out of Stock' THEN 'CRITICAL: Batch ' || batch_id || ' is completely out of stock.'
            ELSE 'LOW STOCK: Batch ' || batch_id || ' — Current: ' || new_q || ', Reorder Level: ' || lvl END
         AS alert_message
FROM f WHERE r = 1
"""

THRESHOLD_CROSSINGS_SQL = f"""
WITH c AS ({_CHANGES_BODY})
SELECT movement_id, batch_id, 'Low Stock' AS alert_type, 'High' AS severity,
       'Product batch ' || batch_id || ' is below reorder level. Current: ' || new_q || ', Reorder Level: ' || lvl
         AS alert_message
FROM c WHERE new_q <= lvl AND old_q > lvl
UNION ALL
SELECT movement_id, batch_id, 'Out of Stock', 'Critical', 'Product batch ' || batch_id || ' is out of stock'
FROM c WHERE new_q = 0 AND old_q > 0
"""

EXPIRY_ALERTS_SQL = """
SELECT batch_id, warehouse_id, product_id, 'Expiring Soon' AS alert_type, 'High' AS severity,
       'Batch ' || batch_id || ' expires on ' || strftime(expiry_date, '%Y-%m-%d') || ' ('
         || (expiry_date - CAST(created_at AS DATE)) || ' days remaining)' AS alert_message
FROM (SELECT DISTINCT * FROM stock_batch)
WHERE expiry_date - CAST(created_at AS DATE) BETWEEN 1 AND 3
"""

_FEED_SQL = """
SELECT a.*, w.name AS warehouse_name, p.name AS product_name,
       CASE a.severity WHEN 'Critical' THEN 0 WHEN 'High' THEN 1 WHEN 'Medium' THEN 2 ELSE 3 END AS sev
FROM inventory_alert a JOIN warehouse w ON w.warehouse_id = a.warehouse_id
LEFT JOIN product p ON p.product_id = a.product_id
"""

ALERT_FEED_SQL = f"""
SELECT ROW_NUMBER() OVER (ORDER BY sev, created_at DESC NULLS LAST, alert_id DESC) AS position,
       alert_id, warehouse_name, product_name, alert_type, severity, alert_message, is_resolved, created_at
FROM ({_FEED_SQL}) f
"""

DASHBOARD_ALERTS_SQL = f"""
WITH k AS (SELECT * FROM ({_FEED_SQL}) f WHERE is_resolved = false
           ORDER BY sev, created_at DESC NULLS LAST, alert_id DESC LIMIT 8)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY sev, created_at DESC NULLS LAST, alert_id DESC) AS INTEGER) AS position,
       alert_id, warehouse_name, product_name, alert_type, severity, substring(alert_message, 1, 80) AS alert_message,
       created_at
FROM k
"""

RESOLVE_ALERTS_SQL = """
SELECT a.alert_id,
       CASE WHEN hit THEN true ELSE a.is_resolved END AS is_resolved,
       CASE WHEN hit THEN TIMESTAMP '2026-07-01 00:00:00' ELSE a.resolved_at END AS resolved_at
FROM (
  SELECT a.*, COALESCE(a.is_resolved = false AND a.batch_id IS NOT NULL AND EXISTS (
      SELECT 1 FROM stock_movement m WHERE m.batch_id = a.batch_id AND m.status = 'COMMITTED'
        AND m.transaction_type = 'Stock In' AND m.event_time > a.created_at), false) AS hit
  FROM inventory_alert a) a
"""


def _changes(t: Tables) -> DataFrame:
    return ops.quantity_changes(replay_movements(t.rows("stock_movement", *_REPLAY_COLS), t.rows("stock_batch")))


def stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.stock_alerts(_changes(t), t.rows("inventory_alert"))


def threshold_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.threshold_crossings(_changes(Tables(spark, data_dir)))


def expiry_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.expiry_alerts(Tables(spark, data_dir).rows("stock_batch"))


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.alert_feed(t.rows("inventory_alert"), t.rows("warehouse"), t.rows("product"))


def dashboard_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.dashboard_alerts(t.rows("inventory_alert"), t.rows("warehouse"), t.rows("product"))


def resolve_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.resolve_alerts(
        t.rows("inventory_alert"), t.rows("stock_movement", "batch_id", "status", "transaction_type", "event_time"), NOW
    )


def stock_alerts_into(spark: SparkSession, data_dir: str, target: str) -> str:
    """Append the raised alerts to the alert table, unresolved, with the lot's store and product."""
    t = Tables(spark, data_dir)
    alerts_in = t.rows("inventory_alert")
    raised = ops.new_alert_rows(ops.stock_alerts(_changes(t), alerts_in), t.rows("stock_batch"), NOW)
    return SnapshotStore(spark, target).commit({"inventory_alert": ops.append_alerts(alerts_in, raised)})


def resolve_alerts_into(spark: SparkSession, data_dir: str, target: str) -> str:
    """Publish the alert table with restocked lots' open alerts resolved."""
    t = Tables(spark, data_dir)
    alerts_in = t.rows("inventory_alert")
    resolved = resolve_alerts(spark, data_dir).select(
        "alert_id", F.col("is_resolved").alias("_r"), F.col("resolved_at").alias("_at")
    )
    out = alerts_in.join(resolved, "alert_id").withColumn("is_resolved", F.col("_r")).withColumn(
        "resolved_at", F.col("_at")
    )
    return SnapshotStore(spark, target).commit({"inventory_alert": out.select(*alerts_in.columns)})
