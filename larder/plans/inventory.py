"""Runnable stock and ledger jobs over a folder of operational tables, with their SQL statements."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import alerts as alert_ops
from larder.operators import catalog as catalog_ops
from larder.operators import inventory as ops
from larder.sources.load import Tables
from larder.sources.snapshots import SnapshotStore

AS_OF = dt.date(2026, 7, 1)
NOW = dt.datetime(2026, 7, 1, 0, 0, 0)

INVENTORY_SUMMARY_SQL = """
WITH b AS (SELECT DISTINCT * FROM stock_batch),
p AS (SELECT warehouse_id, product_id, CAST(SUM(current_quantity) AS BIGINT) AS t,
             CAST(SUM(reserved_quantity) AS BIGINT) AS r FROM b GROUP BY 1, 2)
SELECT p.warehouse_id, w.name AS warehouse_name, p.product_id, pr.name AS product_name,
       p.t AS total_quantity, p.r AS reserved_quantity, p.t - p.r AS available_quantity,
       CASE WHEN p.t - p.r = 0 THEN 'Out of Stock' WHEN p.t - p.r <= 20 THEN 'Low Stock' ELSE 'In Stock' END
         AS stock_status
FROM p JOIN warehouse w ON w.warehouse_id = p.warehouse_id JOIN product pr ON pr.product_id = p.product_id
"""

STOCK_STATUS_COUNTS_SQL = """
WITH b AS (SELECT DISTINCT * FROM stock_batch),
p AS (SELECT warehouse_id, product_id, SUM(current_quantity) - SUM(reserved_quantity) AS a FROM b GROUP BY 1, 2),
s AS (
  SELECT CASE WHEN a = 0 THEN 'Out of Stock' WHEN a <= 20 THEN 'Low Stock' ELSE 'In Stock' END AS st
  FROM p JOIN warehouse w USING (warehouse_id) JOIN product pr USING (product_id)),
k(stock_status) AS (VALUES ('Out of Stock'), ('Low Stock'), ('In Stock'))
SELECT k.stock_status, (SELECT COUNT(*) FROM s WHERE s.st = k.stock_status) AS pair_count FROM k
"""

_BATCH_DETAILS_BODY = """
SELECT b.batch_id, w.name AS warehouse_name, p.name AS product_name, b.batch_number, b.expiry_date,
       b.current_quantity, b.reorder_level,
       CASE WHEN b.expiry_date < DATE '2026-07-01' THEN 'Expired'
            WHEN b.expiry_date <= DATE '2026-07-04' THEN 'Expiring Soon'
            WHEN b.current_quantity = 0 THEN 'Out of Stock'
            WHEN b.current_quantity <= b.reorder_level THEN 'Low Stock'
            ELSE 'OK' END AS batch_status
FROM (SELECT DISTINCT * FROM stock_batch) b
JOIN product p ON p.product_id = b.product_id JOIN warehouse w ON w.warehouse_id = b.warehouse_id
"""

BATCH_DETAILS_SQL = _BATCH_DETAILS_BODY

EXPIRY_TIMELINE_SQL = f"SELECT * FROM ({_BATCH_DETAILS_BODY}) x WHERE batch_status <> 'Expired'"

EXPIRING_SOON_SQL = """
SELECT b.batch_id, p.name AS product_name, w.name AS warehouse_name, b.batch_number, b.expiry_date,
       b.current_quantity, CAST(b.expiry_date - DATE '2026-07-01' AS INTEGER) AS days_left
FROM (SELECT DISTINCT * FROM stock_batch) b
JOIN product p ON p.product_id = b.product_id JOIN warehouse w ON w.warehouse_id = b.warehouse_id
WHERE b.current_quantity > 0 AND b.expiry_date > DATE '2026-07-01' AND b.expiry_date <= DATE '2026-07-08'
"""

SALE_LEDGER_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_line),
x AS (
  SELECT l.*, b.initial_quantity,
         SUM(l.quantity) OVER (PARTITION BY l.batch_id ORDER BY l.order_item_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS through
  FROM l JOIN stock_batch b ON b.batch_id = l.batch_id)
SELECT order_item_id, batch_id, 'Sale' AS transaction_type, CAST(-quantity AS INTEGER) AS quantity_change,
       CAST(initial_quantity - through + quantity AS BIGINT) AS previous_quantity,
       CAST(initial_quantity - through AS BIGINT) AS new_quantity,
       'Order' AS reference_type, order_id AS reference_id, created_at AS transaction_date
FROM x
"""

REPLENISH_STOCK_SQL = """
WITH r AS (SELECT DISTINCT * FROM stock_movement WHERE status = 'COMMITTED' AND transaction_type = 'Stock In'),
x AS (
  SELECT r.movement_id, r.batch_id, b.batch_id IS NOT NULL AS accepted, r.quantity_change,
         b.current_quantity + SUM(r.quantity_change) OVER (PARTITION BY r.batch_id ORDER BY r.seq
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS new_q
  FROM r LEFT JOIN stock_batch b ON b.batch_id = r.batch_id)
SELECT movement_id, batch_id, accepted,
       CAST(CASE WHEN accepted THEN new_q - quantity_change END AS BIGINT) AS previous_quantity,
       CAST(CASE WHEN accepted THEN new_q END AS BIGINT) AS new_quantity
FROM x
"""

OPENING_LEDGER_SQL = """
SELECT batch_id, 'Stock In' AS transaction_type, initial_quantity AS quantity_change, 0 AS previous_quantity,
       initial_quantity AS new_quantity, 'Supplier' AS reference_type, CAST(NULL AS BIGINT) AS reference_id,
       'System' AS performed_by, TIMESTAMP '2026-07-01 00:00:00' AS transaction_date
FROM (SELECT DISTINCT * FROM stock_batch)
"""

STOCK_LEDGER_VIEW_SQL = """
WITH m AS (SELECT DISTINCT * FROM stock_movement),
k AS (
  SELECT m.*, p.name AS product_name, w.name AS warehouse_name
  FROM m JOIN stock_batch b ON b.batch_id = m.batch_id
  JOIN product p ON p.product_id = b.product_id JOIN warehouse w ON w.warehouse_id = b.warehouse_id
  ORDER BY m.event_time DESC, m.movement_id DESC LIMIT 100)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY event_time DESC, movement_id DESC) AS INTEGER) AS position,
       movement_id, batch_id, product_name, warehouse_name, transaction_type, quantity_change,
       CASE WHEN quantity_change > 0 THEN '+' || quantity_change ELSE CAST(quantity_change AS VARCHAR) END
         AS change_text,
       event_time, status
FROM k
"""

REPLAY_MOVEMENTS_SQL = """
WITH m AS (SELECT DISTINCT * FROM stock_movement),
x AS (
  SELECT m.movement_id, m.batch_id, m.seq, m.status,
         CASE WHEN m.status = 'COMMITTED' THEN m.quantity_change ELSE 0 END AS d,
         b.initial_quantity + SUM(CASE WHEN m.status = 'COMMITTED' THEN m.quantity_change ELSE 0 END)
           OVER (PARTITION BY m.batch_id ORDER BY m.seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a
  FROM m JOIN stock_batch b ON b.batch_id = m.batch_id)
SELECT movement_id, batch_id, seq, status, CAST(a - d AS BIGINT) AS before_quantity, CAST(a AS BIGINT) AS after_quantity
FROM x
"""

RECONCILE_STOCK_SQL = """
WITH m AS (SELECT batch_id, SUM(quantity_change) AS moved FROM (SELECT DISTINCT * FROM stock_movement)
           WHERE status = 'COMMITTED' GROUP BY 1),
s AS (SELECT batch_id, SUM(quantity) AS sold FROM (SELECT DISTINCT * FROM order_line)
      WHERE batch_id IS NOT NULL GROUP BY 1)
SELECT b.batch_id, CAST(b.initial_quantity + COALESCE(m.moved, 0) - COALESCE(s.sold, 0) AS BIGINT) AS expected_quantity,
       b.current_quantity,
       CAST(b.current_quantity - (b.initial_quantity + COALESCE(m.moved, 0) - COALESCE(s.sold, 0)) AS BIGINT)
         AS discrepancy
FROM stock_batch b LEFT JOIN m ON m.batch_id = b.batch_id LEFT JOIN s ON s.batch_id = b.batch_id
"""

LOT_LEDGER_SQL = """
WITH b AS (SELECT DISTINCT * FROM stock_batch),
e AS (
  SELECT batch_id, 0 AS kind, 'Stock In' AS transaction_type, CAST(NULL AS BIGINT) AS source_id,
         CAST(NULL AS TIMESTAMP) AS entry_time, initial_quantity AS quantity_change, initial_quantity AS moved FROM b
  UNION ALL
  SELECT batch_id, 1, transaction_type, movement_id, event_time, quantity_change,
         CASE WHEN status = 'COMMITTED' THEN quantity_change ELSE 0 END FROM (SELECT DISTINCT * FROM stock_movement)
  UNION ALL
  SELECT batch_id, 2, 'Sale', order_item_id, created_at, -quantity, -quantity FROM (SELECT DISTINCT * FROM order_line)),
r AS (
  SELECT e.*, b.warehouse_id, b.product_id, ROW_NUMBER() OVER w AS entry_no, SUM(moved) OVER w AS after
  FROM e JOIN b ON b.batch_id = e.batch_id
  WINDOW w AS (PARTITION BY e.batch_id ORDER BY kind > 0, entry_time NULLS LAST, kind, source_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT batch_id, entry_no, warehouse_id, product_id, transaction_type, source_id, entry_time,
       CAST(quantity_change AS INTEGER) AS quantity_change, CAST(after - moved AS BIGINT) AS previous_quantity,
       CAST(after AS BIGINT) AS new_quantity
FROM r
"""

WRITE_OFF_EXPIRED_STOCK_SQL = """
SELECT batch_id, warehouse_id, product_id, current_quantity AS previous_quantity, -current_quantity AS quantity_change,
       CAST(current_quantity * cost_price AS DECIMAL(22,2)) AS loss_value,
       NOT EXISTS (SELECT 1 FROM inventory_alert a WHERE a.batch_id = b.batch_id AND a.alert_type = 'Out of Stock'
                   AND a.is_resolved = false) AS alert_raised
FROM (SELECT DISTINCT * FROM stock_batch) b
WHERE expiry_date < DATE '2026-07-01' AND current_quantity > 0
"""

_LOT_COLS = ("product_id", "warehouse_id", "batch_number", "expiry_date", "current_quantity", "reorder_level")


def inventory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.inventory_summary(t.rows("stock_batch"), t.rows("product"), t.rows("warehouse"))


def stock_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.stock_status_counts(inventory_summary(spark, data_dir))


def batch_details(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.batch_details(t.rows("stock_batch", *_LOT_COLS), t.rows("product"), t.rows("warehouse"), AS_OF)


def expiry_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.batch_details(
        t.rows("stock_batch", *_LOT_COLS), t.rows("product"), t.rows("warehouse"), AS_OF, include_expired=False
    )


def expiring_soon(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.expiring_soon(t.rows("stock_batch", *_LOT_COLS), t.rows("product"), t.rows("warehouse"), AS_OF)


def sale_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.sale_ledger(
        t.rows("order_line", "order_id", "batch_id", "quantity", "created_at"),
        t.rows("stock_batch", "initial_quantity"),
    )


def replenish_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.replenish_stock(
        t.rows("stock_movement", "batch_id", "seq", "status", "transaction_type", "quantity_change", "event_time"),
        t.rows("stock_batch", "current_quantity"),
    )


def opening_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.opening_ledger(Tables(spark, data_dir).rows("stock_batch", "initial_quantity"), NOW)


def stock_ledger_view(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.stock_ledger_view(
        t.rows("stock_movement", "batch_id", "transaction_type", "quantity_change", "event_time", "status"),
        t.rows("stock_batch"),
        t.rows("product"),
        t.rows("warehouse"),
    )


def replay_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.replay_movements(
        t.rows("stock_movement", "batch_id", "seq", "status", "quantity_change"), t.rows("stock_batch")
    ).select(
        "movement_id", "batch_id", "seq", "status", "before_quantity", "after_quantity"
    )


def reconcile_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.reconcile_stock(
        t.rows("stock_batch"),
        t.rows("stock_movement", "batch_id", "status", "quantity_change"),
        t.rows("order_line", "batch_id", "quantity"),
    )


def replenish_stock_into(spark: SparkSession, data_dir: str, target: str) -> str:
    """Apply committed supplier receipts and publish lots, Stock In ledger rows, the rebuilt
    per-(store, product) inventory with its last restock time, and rejected receipts as one snapshot."""
    t = Tables(spark, data_dir)
    movements = t.rows("stock_movement")
    receipts = ops.replenish_stock(movements, t.rows("stock_batch", "current_quantity"))
    changed = ops.apply_receipts(t.rows("stock_batch"), receipts, movements)
    changed["inventory"] = catalog_ops.rebuild_inventory(changed["stock_batch"], movements)
    return SnapshotStore(spark, target).commit(changed, appended=("stock_ledger", "rejected_receipts"))


def sale_ledger_into(spark: SparkSession, data_dir: str, target: str) -> str:
    """Append the Sale ledger rows to the stock ledger table."""
    rows = sale_ledger(spark, data_dir).drop("order_item_id").withColumn("performed_by", F.lit(None).cast("string"))
    return SnapshotStore(spark, target).commit({"stock_ledger": rows}, appended=("stock_ledger",))


def replay_movements_into(spark: SparkSession, data_dir: str, target: str) -> str:
    """Publish the audit trail and the closing balance of every lot."""
    t = Tables(spark, data_dir)
    movements = t.rows("stock_movement", "batch_id", "seq", "status", "quantity_change")
    return SnapshotStore(spark, target).commit(
        {
            "movement_audit": replay_movements(spark, data_dir),
            "lot_balance": ops.closing_balances(movements, t.rows("stock_batch", "initial_quantity")),
        }
    )


def lot_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full history of every lot: opening, sales and movements in time order, with quantities before and after."""
    t = Tables(spark, data_dir)
    return ops.lot_ledger(
        t.rows("stock_batch"),
        t.rows("stock_movement", "batch_id", "transaction_type", "event_time", "quantity_change", "status"),
        t.rows("order_line", "batch_id", "quantity", "created_at"),
    )


def lot_ledger_into(spark: SparkSession, data_dir: str, target: str) -> str:
    """Publish the full ledger in files sorted by lot, so that readers of one lot skip the others' files."""
    rows = lot_ledger(spark, data_dir)
    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(files, "batch_id", "entry_no").sortWithinPartitions("batch_id", "entry_no")
    return SnapshotStore(spark, target).commit({"lot_ledger": rows})


def _open_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.where(F.col("is_resolved") == F.lit(False))


def write_off_expired_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expired lots that still hold stock: the units and the value lost, and whether an alert is due."""
    t = Tables(spark, data_dir)
    return ops.expired_lots(t.rows("stock_batch"), _open_alerts(t.rows("inventory_alert")), AS_OF)


def write_off_expired_stock_into(spark: SparkSession, data_dir: str, target: str) -> str:
    """Take expired lots out of stock and publish lots, store totals, Expiry ledger rows and alerts as one snapshot."""
    t = Tables(spark, data_dir)
    lots, alerts = t.rows("stock_batch"), t.rows("inventory_alert")
    expired = ops.expired_lots(lots, _open_alerts(alerts), AS_OF)
    changed = ops.write_off(lots, expired, NOW)
    changed["inventory"] = catalog_ops.rebuild_inventory(changed["stock_batch"], t.rows("stock_movement"))
    emptied = expired.where("alert_raised").select(
        F.lit(None).cast("bigint").alias("movement_id"),
        "batch_id",
        F.lit(0).alias("seq"),
        F.col("previous_quantity").alias("old_quantity"),
        F.lit(0).alias("new_quantity"),
        F.lit(None).cast("int").alias("level"),
    )
    raised = alert_ops.new_alert_rows(alert_ops.stock_alerts(emptied, alerts), lots, NOW)
    changed["inventory_alert"] = alert_ops.append_alerts(alerts, raised)
    return SnapshotStore(spark, target).commit(changed, appended=("stock_ledger",))
