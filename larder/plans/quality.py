"""Runnable data-integrity jobs over a folder of operational tables, with their SQL statements.

Jobs that change tables return their report; the ``*_into`` variants also
write the changed tables as one committed snapshot under a target folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import quality as ops
from larder.session import checkpoint_dir
from larder.sources.load import Tables
from larder.sources.schemas import KEYS, TABLES
from larder.sources.snapshots import SnapshotStore

PURGE_CUTOFF = dt.datetime(2026, 2, 1, 0, 0, 0)

CHECK_VIOLATIONS_SQL = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {KEYS[t]} AS row_id, '{name}' AS rule FROM {t} WHERE NOT ({sql})"
    for t, rules in ops.VALUE_RULES.items()
    for name, sql in rules
) + "\n) v"

UNIQUE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, v.row_id, g.n AS group_size
FROM (SELECT DISTINCT {KEYS[t]} AS row_id, lower(strip_accents({c})) AS k FROM {t} WHERE {c} IS NOT NULL) v
JOIN (SELECT lower(strip_accents({c})) AS k, COUNT(DISTINCT {KEYS[t]}) AS n FROM {t} WHERE {c} IS NOT NULL
      GROUP BY 1 HAVING COUNT(DISTINCT {KEYS[t]}) > 1) g ON g.k = v.k"""
    for t, c in ops.UNIQUE_COLUMNS
)

ORPHAN_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT DISTINCT '{child}' AS child_table, '{col}' AS column_name, {KEYS[child]} AS row_id, {col} AS missing_id
FROM {child} c WHERE {col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{KEYS[parent]} = c.{col})"""
    for child, col, parent in ops.FOREIGN_KEYS
)

TABLE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}" for t in TABLES
)

PURGE_CANCELLED_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT * FROM order_header),
p AS (SELECT order_id FROM o WHERE placed_at < TIMESTAMP '2026-02-01 00:00:00'
      AND lower(trim(order_status)) = 'cancelled')
SELECT 'order_header' AS table_name, COUNT(*) FILTER (WHERE order_id IN (SELECT order_id FROM p)) AS rows_deleted,
       COUNT(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM p)) AS rows_kept FROM o
UNION ALL
SELECT 'order_line', COUNT(*) FILTER (WHERE order_id IN (SELECT order_id FROM p)),
       COUNT(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM p)) FROM (SELECT DISTINCT * FROM order_line)
UNION ALL
SELECT 'feedback', COUNT(*) FILTER (WHERE order_id IN (SELECT order_id FROM p)),
       COUNT(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM p)) FROM (SELECT DISTINCT * FROM feedback)
"""

MERGE_DUPLICATE_SHOPPERS_SQL = """
WITH RECURSIVE s AS (SELECT DISTINCT customer_id, trim(phone) AS p, lower(trim(email)) AS e FROM shopper),
edges AS (
  SELECT a.customer_id AS a, b.customer_id AS b FROM s a JOIN s b
  ON (a.p = b.p OR a.e = b.e) AND a.customer_id <> b.customer_id),
reach(src, dst) AS (
  SELECT customer_id, customer_id FROM s
  UNION
  SELECT r.src, e.b FROM reach r JOIN edges e ON e.a = r.dst)
SELECT src AS customer_id, MIN(dst) AS survivor_id FROM reach GROUP BY src HAVING MIN(dst) <> src
"""

ONBOARD_SHOPPERS_SQL = """
WITH r AS (SELECT DISTINCT * FROM shopper),
d AS (
  SELECT customer_id,
    CASE WHEN name IS NULL OR trim(name) = '' OR phone IS NULL OR trim(phone) = ''
              OR email IS NULL OR trim(email) = '' THEN 'missing_field'
         WHEN preferred_warehouse_id IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM warehouse w WHERE w.warehouse_id = r.preferred_warehouse_id)
              THEN 'unknown_warehouse'
         WHEN EXISTS (SELECT 1 FROM r r2 WHERE r2.customer_id < r.customer_id AND trim(r2.phone) = trim(r.phone))
              THEN 'duplicate_phone'
         WHEN EXISTS (SELECT 1 FROM r r2 WHERE r2.customer_id < r.customer_id
                      AND lower(trim(r2.email)) = lower(trim(r.email))) THEN 'duplicate_email'
    END AS reason
  FROM r)
SELECT customer_id, reason IS NULL AS accepted, reason FROM d
"""

ONBOARD_COURIERS_SQL = """
WITH r AS (SELECT DISTINCT * FROM courier),
d AS (
  SELECT partner_id,
    CASE WHEN name IS NULL OR trim(name) = '' OR phone IS NULL OR trim(phone) = '' THEN 'missing_field'
         WHEN EXISTS (SELECT 1 FROM r r2 WHERE r2.partner_id < r.partner_id AND trim(r2.phone) = trim(r.phone))
              THEN 'duplicate_phone'
         WHEN r.email IS NOT NULL AND EXISTS (SELECT 1 FROM r r2 WHERE r2.partner_id < r.partner_id
                      AND lower(trim(r2.email)) = lower(trim(r.email))) THEN 'duplicate_email'
    END AS reason
  FROM r)
SELECT partner_id, reason IS NULL AS accepted, reason FROM d
"""


def check_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.check_violations(Tables(spark, data_dir).rows)


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.unique_violations(Tables(spark, data_dir).rows)


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.orphan_rows(t.rows, t.raw)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.table_counts(Tables(spark, data_dir).raw)


def _purge_plan(t: Tables, whole_rows: bool) -> dict[str, DataFrame]:
    if whole_rows:
        orders, lines, feedback = t.rows("order_header"), t.rows("order_line"), t.rows("feedback")
    else:  # counting needs ids only
        orders = t.rows("order_header", "placed_at", "order_status")
        lines, feedback = t.rows("order_line", "order_id"), t.rows("feedback", "order_id")
    return ops.purge_plan(orders, lines, feedback, PURGE_CUTOFF)


def purge_cancelled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.purge_counts(_purge_plan(Tables(spark, data_dir), whole_rows=False))


def purge_cancelled_orders_into(spark: SparkSession, data_dir: str, target: str) -> str:
    """Write the purged order, line and feedback tables as one new snapshot; returns its version."""
    plan = _purge_plan(Tables(spark, data_dir), whole_rows=True)
    return SnapshotStore(spark, target).commit(ops.purge_snapshots(plan))


def _checkpointer(spark: SparkSession):
    checkpoint_dir(spark)
    return lambda df: df.checkpoint(eager=True)


def merge_duplicate_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    groups = ops.shopper_groups(t.rows("shopper", "phone", "email"), _checkpointer(spark))
    return ops.merge_duplicate_shoppers(groups)


def merge_duplicate_shoppers_into(spark: SparkSession, data_dir: str, target: str) -> str:
    """Write shoppers without merged accounts and repointed orders, carts and feedback as one snapshot."""
    t = Tables(spark, data_dir)
    merged = merge_duplicate_shoppers(spark, data_dir)
    return SnapshotStore(spark, target).commit(
        ops.merged_snapshots(
            t.rows("shopper"), t.rows("order_header"), t.rows("cart_event"), t.rows("feedback"), merged
        )
    )


def onboard_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.onboard_shoppers(t.rows("shopper"), t.rows("warehouse"))


def onboard_shoppers_into(spark: SparkSession, data_dir: str, target: str) -> str:
    """Write accepted shoppers (active, zero counters) and all decisions with reasons."""
    t = Tables(spark, data_dir)
    decisions = onboard_shoppers(spark, data_dir)
    return SnapshotStore(spark, target).commit(
        {"shopper": ops.admitted_shoppers(t.rows("shopper"), decisions), "shopper_registration": decisions}
    )


def onboard_couriers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.onboard_couriers(Tables(spark, data_dir).rows("courier"))


def onboard_couriers_into(spark: SparkSession, data_dir: str, target: str) -> str:
    """Write accepted couriers (Available, rating 0, zero counters) and all decisions with reasons."""
    t = Tables(spark, data_dir)
    decisions = onboard_couriers(spark, data_dir)
    return SnapshotStore(spark, target).commit(
        {"courier": ops.admitted_couriers(t.rows("courier"), decisions), "courier_registration": decisions}
    )


RETIRE_CLOSED_WAREHOUSES_SQL = """
WITH closed AS (SELECT warehouse_id AS id FROM warehouse WHERE is_operational = false),
blocked AS (
  SELECT id FROM closed WHERE EXISTS (SELECT 1 FROM stock_batch b WHERE b.warehouse_id = closed.id)
     OR EXISTS (SELECT 1 FROM order_header o WHERE o.warehouse_id = closed.id)
     OR EXISTS (SELECT 1 FROM cart_event c WHERE c.warehouse_id = closed.id)),
gone AS (SELECT id FROM closed WHERE id NOT IN (SELECT id FROM blocked))
SELECT 'warehouse' AS table_name, (SELECT COUNT(*) FROM gone) AS rows_deleted, 0 AS rows_set_null,
       (SELECT COUNT(*) FROM blocked) AS rows_blocked
UNION ALL
SELECT 'shopper', 0, (SELECT COUNT(DISTINCT customer_id) FROM shopper WHERE preferred_warehouse_id IN (SELECT id FROM gone)), 0
UNION ALL
SELECT 'courier', 0, (SELECT COUNT(DISTINCT partner_id) FROM courier WHERE assigned_warehouse_id IN (SELECT id FROM gone)), 0
UNION ALL
SELECT 'inventory_alert', (SELECT COUNT(DISTINCT alert_id) FROM inventory_alert
                           WHERE warehouse_id IN (SELECT id FROM gone)), 0, 0
"""

MERGE_DUPLICATE_PRODUCTS_SQL = """
WITH k AS (SELECT product_id, lower(strip_accents(name)) AS n, lower(strip_accents(COALESCE(brand, ''))) AS b
           FROM product),
m AS (SELECT k.product_id AS old_id, f.new_id FROM k
      JOIN (SELECT n, b, MIN(product_id) AS new_id FROM k GROUP BY n, b) f ON f.n = k.n AND f.b = k.b
      WHERE k.product_id <> f.new_id)
SELECT 'product' AS table_name, 'product_id' AS column_name, (SELECT COUNT(*) FROM m) AS rows_changed
UNION ALL SELECT 'stock_batch', 'product_id', (SELECT COUNT(*) FROM stock_batch WHERE product_id IN (SELECT old_id FROM m))
UNION ALL SELECT 'order_line', 'product_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_line)
                                              WHERE product_id IN (SELECT old_id FROM m))
UNION ALL SELECT 'cart_event', 'product_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM cart_event)
                                              WHERE product_id IN (SELECT old_id FROM m))
UNION ALL SELECT 'feedback', 'product_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM feedback)
                                            WHERE product_id IN (SELECT old_id FROM m))
UNION ALL SELECT 'inventory_alert', 'product_id', (SELECT COUNT(*) FROM inventory_alert
                                                   WHERE product_id IN (SELECT old_id FROM m))
"""


def _closed_store_delete(t: Tables) -> dict:
    closed = t.rows("warehouse", "is_operational").where(F.col("is_operational") == F.lit(False))
    return ops.delete_rows(t.rows, "warehouse", closed.select(F.col("warehouse_id").alias("id")))


def retire_closed_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete closed stores along the foreign keys: lots, orders and carts block a store; shoppers'
    and couriers' store references become NULL; the store's alerts go with it. Reports per table."""
    return ops.delete_report(_closed_store_delete(Tables(spark, data_dir)))


def retire_closed_warehouses_into(spark: SparkSession, data_dir: str, target: str) -> str:
    t = Tables(spark, data_dir)
    return SnapshotStore(spark, target).commit(ops.apply_delete(t.rows, _closed_store_delete(t)))


def merge_duplicate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold products that share a name and brand into the smallest id; report rows changed per column."""
    t = Tables(spark, data_dir)
    mapping = ops.product_duplicates(t.rows("product", "name", "brand"))
    remapped = ops.remap_keys(t.rows, "product", mapping)
    return ops.remap_report("product", t.rows("product", "product_id"), remapped)


def merge_duplicate_products_into(spark: SparkSession, data_dir: str, target: str) -> str:
    t = Tables(spark, data_dir)
    remapped = ops.remap_keys(t.rows, "product", ops.product_duplicates(t.rows("product", "name", "brand")))
    return SnapshotStore(spark, target).commit(
        {name: df.drop(*[c for c in df.columns if c.startswith("_remapped_")]) for name, df in remapped.items()}
    )
