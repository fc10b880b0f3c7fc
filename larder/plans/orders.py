"""Runnable order listing jobs over a folder of operational tables, with their SQL statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import lifecycle as lifecycle_ops
from larder.operators import orders as ops
from larder.plans import lifecycle
from larder.sources.load import Tables

SEARCH_STATUS = "Delivered"
SEARCH_TEXT = "ord-2026-001"
RECENT_N = 10

_HEADER_COLS = (
    "order_number", "customer_id", "warehouse_id", "delivery_partner_id", "order_status", "payment_status",
    "total_amount", "placed_at", "delivered_at", "expected_delivery_time", "payment",
)

ORDER_HISTORY_SQL = """
WITH o AS (SELECT DISTINCT * FROM order_header)
SELECT o.order_id, o.order_number, o.order_status, o.payment_status, o.total_amount, o.placed_at,
       o.delivered_at, o.expected_delivery_time, s.name AS customer_name, w.name AS warehouse_name,
       c.name AS partner_name, o.payment.payment_method AS payment_method
FROM o JOIN shopper s ON s.customer_id = o.customer_id
JOIN warehouse w ON w.warehouse_id = o.warehouse_id
LEFT JOIN courier c ON c.partner_id = o.delivery_partner_id
"""

SEARCH_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT * FROM order_header)
SELECT o.order_id, o.order_number, o.order_status, o.total_amount, o.placed_at,
       s.name AS customer_name, w.name AS warehouse_name
FROM o JOIN shopper s ON s.customer_id = o.customer_id
JOIN warehouse w ON w.warehouse_id = o.warehouse_id
WHERE o.order_status = 'Delivered' AND contains(lower(o.order_number), 'ord-2026-001')
"""

RECENT_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT * FROM order_header),
k AS (
  SELECT o.order_id, o.order_number, s.name AS customer_name, o.order_status, o.total_amount, o.placed_at
  FROM o JOIN shopper s ON s.customer_id = o.customer_id JOIN warehouse w ON w.warehouse_id = o.warehouse_id
  ORDER BY o.placed_at DESC, o.order_id DESC LIMIT 10)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY placed_at DESC, order_id DESC) AS INTEGER) AS position,
       order_id, order_number, customer_name, order_status,
       '₹' || printf('%.2f', COALESCE(total_amount, 0)) AS amount_text,
       strftime(placed_at, '%d %b %H:%M') AS placed_text
FROM k
"""

ORDER_ITEMS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_line)
SELECT l.order_item_id, l.order_id, p.name AS product_name, p.brand, l.quantity, l.price_at_time,
       l.tax_at_time, CAST(l.quantity * l.price_at_time AS DECIMAL(12,2)) AS line_subtotal,
       b.batch_number, b.expiry_date
FROM l JOIN product p ON p.product_id = l.product_id JOIN stock_batch b ON b.batch_id = l.batch_id
"""

ORDER_SUMMARY_SQL = """
WITH o AS (SELECT DISTINCT * FROM order_header)
SELECT o.order_id, o.order_number, s.name AS customer_name, s.phone AS customer_phone,
       c.name AS partner_name, c.phone AS partner_phone, w.name AS warehouse_name,
       o.order_status, o.payment_status, o.total_amount, o.placed_at, o.delivered_at,
       CAST(date_sub('minute', o.placed_at, o.delivered_at) AS BIGINT) AS delivery_time_minutes
FROM o JOIN shopper s ON s.customer_id = o.customer_id
JOIN warehouse w ON w.warehouse_id = o.warehouse_id
LEFT JOIN courier c ON c.partner_id = o.delivery_partner_id
"""

ORDER_DETAILS_SQL = """
WITH o AS (SELECT DISTINCT * FROM order_header),
l AS (SELECT DISTINCT * FROM order_line),
it AS (
  SELECT l.order_id,
         list({'order_item_id': l.order_item_id, 'product_name': p.name, 'quantity': l.quantity,
               'price_at_time': l.price_at_time, 'tax_at_time': l.tax_at_time, 'batch_id': l.batch_id,
               'batch_number': b.batch_number, 'expiry_date': b.expiry_date} ORDER BY l.order_item_id) AS items
  FROM l JOIN product p ON p.product_id = l.product_id
  LEFT JOIN stock_batch b ON b.batch_id = l.batch_id
  GROUP BY l.order_id)
SELECT o.order_id, o.order_number, s.name AS customer_name, w.name AS warehouse_name, c.name AS partner_name,
       o.order_status, o.payment_status, o.total_amount, o.payment.payment_method AS payment_method,
       o.payment.payment_status AS payment_record_status, COALESCE(it.items, []) AS items
FROM o JOIN shopper s ON s.customer_id = o.customer_id
JOIN warehouse w ON w.warehouse_id = o.warehouse_id
LEFT JOIN courier c ON c.partner_id = o.delivery_partner_id
LEFT JOIN it ON it.order_id = o.order_id
"""

RECONCILE_PAYMENTS_SQL = f"""
WITH a AS ({lifecycle.APPLY_STATUS_EVENTS_SQL}),
s AS (
  SELECT o.order_id,
         CASE WHEN lower(trim(a.order_status)) IN ('cancelled', 'returned') THEN 0 ELSE o.total_amount END AS due,
         CASE WHEN lower(trim(o.payment.payment_status)) IN ('completed', 'refunded', 'partially refunded')
              THEN COALESCE(o.payment.amount, 0) - COALESCE(o.payment.refund_amount, 0) ELSE 0 END AS kept
  FROM (SELECT DISTINCT * FROM order_header) o JOIN a ON a.order_id = o.order_id)
SELECT order_id, due AS amount_due, kept AS amount_kept, kept - due AS balance,
       CASE sign(kept - due) WHEN 0 THEN 'Settled' WHEN 1 THEN 'Refund due' WHEN -1 THEN 'Payment due' END AS outcome
FROM s
"""


def _history(t: Tables) -> DataFrame:
    return ops.order_history(
        t.rows("order_header", *_HEADER_COLS), t.rows("shopper"), t.rows("warehouse"), t.rows("courier")
    )


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history(Tables(spark, data_dir))


def search_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.search_orders(_history(Tables(spark, data_dir)), SEARCH_STATUS, SEARCH_TEXT)


def recent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.recent_orders(t.rows("order_header", *_HEADER_COLS), t.rows("shopper"), t.rows("warehouse"), RECENT_N)


def order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.order_items(t.rows("order_line"), t.rows("product"), t.rows("stock_batch"))


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.order_summary(
        t.rows("order_header", *_HEADER_COLS), t.rows("shopper"), t.rows("courier"), t.rows("warehouse")
    )


def order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.order_details(
        t.rows("order_header", *_HEADER_COLS),
        t.rows("order_line"),
        t.rows("shopper"),
        t.rows("warehouse"),
        t.rows("courier"),
        t.rows("product"),
        t.rows("stock_batch"),
    )


def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose payment is missing or whose refund is still due, next to the settled ones."""
    t = Tables(spark, data_dir)
    orders = t.rows("order_header", "order_status", "total_amount", "payment")
    return ops.reconcile_payments(lifecycle_ops.with_latest_status(orders, t.rows("status_event", "order_id", "seq", "new_status")))
