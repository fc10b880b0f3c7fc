"""Planning reports over a folder of operational tables, with their SQL statements."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from larder.operators import insights as ops
from larder.operators import lifecycle as lifecycle_ops
from larder.operators import transfers
from larder.plans import lifecycle
from larder.plans.inventory import AS_OF
from larder.sources.load import Tables
from larder.sources.snapshots import SnapshotStore
from larder.sources.staging import staged

BASKET_AFFINITY_SQL = """
WITH b AS (
  SELECT DISTINCT o.order_id, o.warehouse_id, CAST(date_trunc('month', o.placed_at) AS DATE) AS month, l.product_id
  FROM order_line l JOIN order_header o ON o.order_id = l.order_id WHERE l.quantity > 0),
n AS (SELECT warehouse_id, month, COUNT(DISTINCT order_id) AS n FROM b GROUP BY ALL),
s AS (SELECT warehouse_id, month, product_id, COUNT(*) AS c FROM b GROUP BY ALL),
p AS (SELECT x.warehouse_id, x.month, x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS together
      FROM b x JOIN b y ON y.order_id = x.order_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT p.warehouse_id, p.month, product_a, product_b, together AS orders_together, a.c AS orders_a, z.c AS orders_b,
       CAST(together AS DOUBLE) * n.n / (CAST(a.c AS DOUBLE) * z.c) AS lift
FROM p JOIN n ON n.warehouse_id = p.warehouse_id AND n.month = p.month
JOIN s a ON a.warehouse_id = p.warehouse_id AND a.month = p.month AND a.product_id = product_a
JOIN s z ON z.warehouse_id = p.warehouse_id AND z.month = p.month AND z.product_id = product_b
"""

_LATEST = "(SELECT arg_max(event_time, seq) FROM status_event e WHERE e.order_id = o.order_id AND lower(trim(new_status)) = '{}')"

DELIVERY_PROMISE_REPORT_SQL = f"""
WITH a AS (
  SELECT warehouse_id, placed_at, expected_delivery_time, COALESCE({_LATEST.format("packed")}, packed_at) AS p,
         COALESCE({_LATEST.format("out for delivery")}, dispatched_at) AS s, COALESCE({_LATEST.format("delivered")}, delivered_at) AS d
  FROM (SELECT DISTINCT * FROM order_header) o)
SELECT warehouse_id, CAST(placed_at AS DATE) AS order_date, COUNT(*) AS delivered_orders,
       COUNT(expected_delivery_time) AS promised_orders, COUNT(*) FILTER (WHERE d <= expected_delivery_time) AS on_time_orders,
       AVG(date_sub('microsecond', placed_at, p)) FILTER (WHERE p >= placed_at) / 6e7 AS packing_minutes,
       AVG(date_sub('microsecond', p, s)) FILTER (WHERE s >= p) / 6e7 AS waiting_minutes,
       AVG(date_sub('microsecond', s, d)) FILTER (WHERE d >= s) / 6e7 AS riding_minutes
FROM a WHERE d IS NOT NULL GROUP BY ALL
"""

COURIER_UTILISATION_SQL = f"""
WITH t AS (
  SELECT order_id, delivery_partner_id AS partner_id, {_LATEST.format("out for delivery")} AS a, {_LATEST.format("delivered")} AS z
  FROM (SELECT DISTINCT order_id, delivery_partner_id FROM order_header WHERE delivery_partner_id IS NOT NULL) o),
d AS (
  SELECT *, CAST(unnest(generate_series(date_trunc('day', a), z - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS DATE) AS work_date
  FROM t WHERE z > a),
p AS (
  SELECT *, greatest(a, work_date::TIMESTAMP) AS f, least(z, work_date::TIMESTAMP + INTERVAL 1 DAY) AS u,
         MAX(least(z, work_date::TIMESTAMP + INTERVAL 1 DAY)) OVER (PARTITION BY partner_id, work_date ORDER BY a, z, order_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
  FROM d),
m AS (SELECT partner_id, work_date, COUNT(*) FILTER (WHERE z <= work_date::TIMESTAMP + INTERVAL 1 DAY) AS deliveries,
             SUM(greatest(0, date_sub('microsecond', greatest(f, COALESCE(reached, f)), u))) / 6e7 AS busy
      FROM p GROUP BY ALL)
SELECT partner_id, work_date, deliveries, busy AS busy_minutes, (1440 - busy) / 1440 AS idle_share FROM m
"""

STORE_LOT_REGISTER_SQL = """
WITH live AS (
  SELECT batch_id, ROW_NUMBER() OVER (PARTITION BY warehouse_id, product_id ORDER BY expiry_date, batch_id) AS r
  FROM stock_batch WHERE current_quantity > 0 AND expiry_date > DATE '2026-07-01')
SELECT b.warehouse_id, b.batch_id, b.product_id, p.name AS product_name, b.supplier_id, b.shelf_location, b.expiry_date,
       b.current_quantity,
       CASE WHEN b.expiry_date < DATE '2026-07-01' THEN 'Expired' WHEN b.expiry_date <= DATE '2026-07-04' THEN 'Expiring Soon'
            WHEN b.current_quantity = 0 THEN 'Out of Stock' WHEN b.current_quantity <= b.reorder_level THEN 'Low Stock'
            ELSE 'OK' END AS batch_status,
       CAST(b.current_quantity * b.cost_price AS DECIMAL(22,2)) AS stock_value, CAST(live.r AS INTEGER) AS pick_order
FROM stock_batch b JOIN product p ON p.product_id = b.product_id JOIN warehouse w ON w.warehouse_id = b.warehouse_id
LEFT JOIN live ON live.batch_id = b.batch_id
"""

SALES_SINCE = dt.date(2026, 6, 1)

STOCK_OUTLOOK_SQL = f"""
WITH a AS ({lifecycle.APPLY_STATUS_EVENTS_SQL}),
s AS (
  SELECT o.warehouse_id, l.product_id, SUM(l.quantity) AS n
  FROM (SELECT DISTINCT * FROM order_line) l
  JOIN (SELECT DISTINCT order_id, warehouse_id, placed_at FROM order_header) o ON o.order_id = l.order_id
  JOIN a ON a.order_id = o.order_id
  WHERE l.quantity > 0 AND o.placed_at >= TIMESTAMP '2026-06-01' AND o.placed_at < TIMESTAMP '2026-07-01'
    AND lower(trim(COALESCE(a.order_status, ''))) NOT IN ('cancelled', 'returned')
  GROUP BY 1, 2),
b AS (SELECT DISTINCT * FROM stock_batch WHERE current_quantity > 0 AND expiry_date > DATE '2026-07-01'),
q AS (SELECT warehouse_id, product_id, SUM(current_quantity) AS q FROM b GROUP BY 1, 2),
u AS (
  SELECT e.warehouse_id, e.product_id, MAX(e.c - COALESCE(s.n, 0) * (e.expiry_date - DATE '2026-07-01') / 30.0) AS u
  FROM (SELECT x.warehouse_id, x.product_id, x.expiry_date,
               (SELECT SUM(y.current_quantity) FROM b y WHERE y.warehouse_id = x.warehouse_id AND y.product_id = x.product_id
                AND y.expiry_date <= x.expiry_date) AS c
        FROM b x) e
  LEFT JOIN s ON s.warehouse_id = e.warehouse_id AND s.product_id = e.product_id GROUP BY 1, 2)
SELECT warehouse_id, product_id, CAST(COALESCE(q.q, 0) AS BIGINT) AS sellable_quantity, CAST(COALESCE(s.n, 0) AS BIGINT) AS units_sold,
       COALESCE(q.q, 0) / (s.n / 30.0) AS days_of_cover, CAST(ROUND(GREATEST(COALESCE(u.u, 0), 0), 2) AS DECIMAL(22,2)) AS unsold_at_expiry
FROM q FULL JOIN s USING (warehouse_id, product_id) LEFT JOIN u USING (warehouse_id, product_id)
"""


def stock_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each store's stock of a product lasts at the pace of the last month, and what will expire unsold."""
    t = Tables(spark, data_dir)
    orders = lifecycle_ops.apply_status_events(
        t.rows("order_header", "warehouse_id", "placed_at", "order_status", *lifecycle_ops.STAMPS), t.rows("status_event")
    )
    return ops.stock_outlook(t.rows("stock_batch"), orders, t.rows("order_line", "order_id", "product_id", "quantity"), AS_OF, SALES_SINCE)


def rebalance_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lots to move to stores nearby that run short within a week, where they would otherwise expire unsold."""
    t = Tables(spark, data_dir)
    demand = staged(stock_outlook(spark, data_dir), "stock-outlook")
    return transfers.rebalance_stock(t.rows("stock_batch"), demand, t.rows("warehouse"), AS_OF, (AS_OF - SALES_SINCE).days)


def basket_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.basket_affinity(t.rows("order_header", "warehouse_id", "placed_at"), t.rows("order_line", "order_id", "product_id", "quantity"))


def delivery_promise_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    orders = t.rows("order_header", "warehouse_id", "placed_at", "expected_delivery_time", "order_status", *lifecycle_ops.STAMPS)
    events = t.rows("status_event", "order_id", "seq", "new_status", "event_time")
    return ops.delivery_promise_report(lifecycle_ops.apply_status_events(orders, events))


def courier_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.courier_utilisation(t.rows("order_header", "delivery_partner_id"), t.rows("status_event", "order_id", "seq", "new_status", "event_time"))


def store_lot_register(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.store_lot_register(t.rows("stock_batch"), t.rows("product"), t.rows("warehouse"), AS_OF)


def store_lot_register_into(spark: SparkSession, data_dir: str, target: str) -> str:
    """Publish the register in one folder per store, so that a store reads only its own lots."""
    register = store_lot_register(spark, data_dir)
    return SnapshotStore(spark, target).commit({"lot_register": register}, partition_by={"lot_register": "warehouse_id"})
