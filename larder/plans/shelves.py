"""Shelf availability and the picking audit over a folder of operational tables, with their SQL statements."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from larder.operators import shelves as ops
from larder.plans.inventory import AS_OF
from larder.sources.load import Tables

FIRST_MONTH = dt.date(2026, 1, 1)

_CHANGES = """
b AS (SELECT DISTINCT * FROM stock_batch),
l AS (SELECT DISTINCT * FROM order_line),
e AS (
  SELECT batch_id, event_time AS moment, quantity_change AS change FROM (SELECT DISTINCT * FROM stock_movement) WHERE status = 'COMMITTED'
  UNION ALL SELECT batch_id, created_at, -quantity FROM l)
"""

SHELF_AVAILABILITY_SQL = f"""
WITH {_CHANGES},
listed AS (
  SELECT warehouse_id, product_id, greatest(MIN(COALESCE(created_at, TIMESTAMP '2026-01-01')), TIMESTAMP '2026-01-01') AS since
  FROM b GROUP BY ALL),
cuts AS (
  SELECT warehouse_id, product_id, since AS moment FROM listed
  UNION SELECT warehouse_id, product_id, unnest(generate_series(TIMESTAMP '2026-01-01', TIMESTAMP '2026-07-01', INTERVAL 1 MONTH)) FROM listed
  UNION SELECT warehouse_id, product_id, created_at FROM b
  UNION SELECT warehouse_id, product_id, CAST(expiry_date AS TIMESTAMP) FROM b
  UNION SELECT warehouse_id, product_id, e.moment FROM b JOIN e ON e.batch_id = b.batch_id),
pieces AS (
  SELECT c.warehouse_id, c.product_id, c.moment, lead(c.moment) OVER (PARTITION BY c.warehouse_id, c.product_id ORDER BY c.moment) AS until
  FROM cuts c JOIN listed i ON i.warehouse_id = c.warehouse_id AND i.product_id = c.product_id
  WHERE c.moment >= i.since AND c.moment <= TIMESTAMP '2026-07-01'),
held AS (
  SELECT p.warehouse_id, p.product_id, p.moment, b.batch_id, b.initial_quantity + COALESCE(SUM(e.change), 0) AS stock
  FROM pieces p
  JOIN b ON b.warehouse_id = p.warehouse_id AND b.product_id = p.product_id
    AND (b.created_at IS NULL OR b.created_at <= p.moment) AND CAST(b.expiry_date AS TIMESTAMP) > p.moment
  LEFT JOIN e ON e.batch_id = b.batch_id AND e.moment <= p.moment
  GROUP BY p.warehouse_id, p.product_id, p.moment, b.batch_id, b.initial_quantity),
sold_out AS (
  SELECT p.*, CAST(date_trunc('month', p.moment) AS DATE) AS month, date_sub('microsecond', p.moment, p.until) / 6e7 AS minutes,
         NOT EXISTS (SELECT 1 FROM held h WHERE h.warehouse_id = p.warehouse_id AND h.product_id = p.product_id AND h.moment = p.moment AND h.stock > 0) AS out
  FROM pieces p WHERE p.until IS NOT NULL),
numbered AS (
  SELECT *, COUNT(*) FILTER (WHERE NOT out) OVER (PARTITION BY warehouse_id, product_id, month ORDER BY moment) AS stretch FROM sold_out),
stretches AS (
  SELECT warehouse_id, product_id, month, stretch, SUM(minutes) AS listed, COALESCE(SUM(minutes) FILTER (WHERE out), 0) AS missing
  FROM numbered GROUP BY ALL)
SELECT warehouse_id, product_id, month, SUM(listed) AS listed_minutes, SUM(listed) - SUM(missing) AS available_minutes,
       COUNT(*) FILTER (WHERE missing > 0) AS outages, MAX(missing) AS longest_outage_minutes
FROM stretches GROUP BY ALL
"""

PICKING_AUDIT_SQL = f"""
WITH {_CHANGES},
s AS (
  SELECT l.order_item_id, l.created_at AS moment, b.* EXCLUDE (created_at)
  FROM l JOIN b ON b.batch_id = l.batch_id WHERE l.quantity > 0 AND l.created_at IS NOT NULL),
better AS (
  SELECT s.order_item_id, x.expiry_date, x.batch_id
  FROM s JOIN b x ON x.warehouse_id = s.warehouse_id AND x.product_id = s.product_id AND (x.created_at IS NULL OR x.created_at <= s.moment)
    AND x.expiry_date > CAST(s.moment AS DATE) AND x.expiry_date < s.expiry_date
  LEFT JOIN e ON e.batch_id = x.batch_id AND e.moment < s.moment
  GROUP BY s.order_item_id, x.expiry_date, x.batch_id, x.initial_quantity
  HAVING x.initial_quantity + COALESCE(SUM(e.change), 0) > 0),
best AS (SELECT order_item_id, MIN((expiry_date, batch_id)) AS lot FROM better GROUP BY 1)
SELECT s.order_item_id, s.batch_id, s.warehouse_id, s.product_id,
       CASE WHEN s.expiry_date <= CAST(s.moment AS DATE) THEN 'Expired' ELSE 'Passed over' END AS issue,
       lot[2] AS better_batch_id, CAST(s.expiry_date - lot[1] AS INTEGER) AS days_sooner
FROM s LEFT JOIN best ON best.order_item_id = s.order_item_id
WHERE s.expiry_date <= CAST(s.moment AS DATE) OR lot IS NOT NULL
"""


def _spans(t: Tables) -> DataFrame:
    movements = t.rows("stock_movement", "batch_id", "transaction_type", "event_time", "quantity_change", "status")
    return ops.stocked_spans(t.rows("stock_batch"), movements, t.rows("order_line", "batch_id", "quantity", "created_at"))


def shelf_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each month every product could be bought in every store, and its outages."""
    t = Tables(spark, data_dir)
    return ops.shelf_availability(_spans(t), t.rows("stock_batch", *ops.PAIR, "created_at"), FIRST_MONTH, AS_OF)


def picking_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales that broke first-expiry-first-out picking, with the lot that should have been taken."""
    t = Tables(spark, data_dir)
    return ops.picking_audit(_spans(t), t.rows("stock_batch"), t.rows("order_line", "batch_id", "quantity", "created_at"))
