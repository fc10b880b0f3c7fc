"""Runnable report jobs over a folder of operational tables, with their SQL statements."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from larder.operators import analytics as ops
from larder.sources.load import Tables

REPORT_DAY = dt.date(2026, 6, 30)
SALES_DAYS = 30

_ORDER_COLS = (
    "customer_id", "warehouse_id", "delivery_partner_id", "order_status", "total_amount", "placed_at",
    "delivered_at", "actual_delivery_time_minutes",
)

DASHBOARD_KPIS_SQL = """
WITH o AS (SELECT DISTINCT * FROM order_header)
SELECT
  (SELECT COUNT(*) FROM o WHERE CAST(placed_at AS DATE) = DATE '2026-06-30') AS orders_today,
  (SELECT CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(22,2)) FROM o
    WHERE CAST(placed_at AS DATE) = DATE '2026-06-30' AND lower(trim(order_status)) <> 'cancelled') AS revenue_today,
  (SELECT COUNT(*) FROM o WHERE lower(trim(order_status)) IN ('placed', 'confirmed', 'processing', 'packed'))
    AS active_orders,
  (SELECT COUNT(*) FROM inventory_alert WHERE is_resolved = false) AS open_alerts,
  (SELECT COUNT(*) FROM shopper WHERE is_active) AS total_customers,
  (SELECT COUNT(*) FROM courier WHERE is_active AND availability_status = 'Available') AS available_partners
"""

DAILY_SALES_SQL = """
SELECT CAST(placed_at AS DATE) AS sale_date, COUNT(*) AS num_orders,
       CAST(SUM(total_amount) AS DECIMAL(22,2)) AS revenue
FROM (SELECT DISTINCT * FROM order_header)
WHERE lower(trim(order_status)) NOT IN ('cancelled', 'returned')
  AND CAST(placed_at AS DATE) >= DATE '2026-06-30' - INTERVAL 30 DAY
GROUP BY 1
"""

_SALES = """
SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS total_qty,
       CAST(SUM(quantity * price_at_time) AS DECIMAL(22,2)) AS total_revenue,
       COUNT(DISTINCT order_id) AS order_count
FROM (SELECT DISTINCT * FROM order_line) GROUP BY product_id
"""

TOP_PRODUCTS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY s.total_revenue DESC, s.product_id) AS INTEGER) AS position,
       s.product_id, p.name, p.brand, s.total_qty, s.total_revenue, s.order_count
FROM ({_SALES}) s JOIN product p ON p.product_id = s.product_id
ORDER BY s.total_revenue DESC, s.product_id LIMIT 10
"""

CATALOG_SALES_RANKING_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY s.total_revenue DESC NULLS LAST, p.product_id) AS INTEGER) AS position,
       p.product_id, p.name, COALESCE(s.order_count, 0) AS order_count, s.total_qty AS units,
       s.total_revenue AS revenue
FROM product p LEFT JOIN ({_SALES}) s ON s.product_id = p.product_id
ORDER BY s.total_revenue DESC NULLS LAST, p.product_id LIMIT 5
"""

PRODUCT_PERFORMANCE_SQL = f"""
WITH r AS (
  SELECT product_id, AVG(rating) AS avg_rating, COUNT(*) AS review_count
  FROM (SELECT DISTINCT * FROM feedback)
  WHERE kind = 'product_review' AND is_approved AND rating BETWEEN 1 AND 5 GROUP BY product_id)
SELECT p.product_id, p.name, p.category_name, p.price, COALESCE(s.order_count, 0) AS order_count,
       s.total_qty AS units, s.total_revenue AS revenue, r.avg_rating, COALESCE(r.review_count, 0) AS review_count
FROM product p LEFT JOIN ({_SALES}) s ON s.product_id = p.product_id
LEFT JOIN r ON r.product_id = p.product_id
WHERE p.is_active
"""

_SEGMENT = """CASE WHEN total_orders = 0 THEN 'New' WHEN total_spent > 1000 THEN 'Premium'
                 WHEN total_orders > 3 THEN 'Regular' ELSE 'Occasional' END"""

CUSTOMER_SEGMENTS_SQL = f"""
SELECT s.customer_id, s.name, w.name AS warehouse_name, s.total_orders, s.total_spent, {_SEGMENT} AS segment
FROM shopper s LEFT JOIN warehouse w ON w.warehouse_id = s.preferred_warehouse_id
WHERE s.is_active
"""

SEGMENT_COUNTS_SQL = f"""
SELECT {_SEGMENT} AS segment, COUNT(*) AS customer_count,
       COUNT(*) / (SELECT COUNT(*) FROM shopper WHERE is_active) AS share
FROM shopper WHERE is_active GROUP BY 1
"""

TOP_CUSTOMERS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_spent DESC, customer_id) AS INTEGER) AS position,
       customer_id, name, total_orders, total_spent, {_SEGMENT} AS segment
FROM shopper WHERE is_active ORDER BY total_spent DESC, customer_id LIMIT 8
"""

WAREHOUSE_PERFORMANCE_SQL = """
WITH o AS (
  SELECT warehouse_id, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE lower(trim(order_status)) = 'delivered') AS delivered,
         COUNT(*) FILTER (WHERE lower(trim(order_status)) = 'cancelled') AS cancelled,
         SUM(actual_delivery_time_minutes) AS ms, COUNT(actual_delivery_time_minutes) AS mc,
         CAST(SUM(total_amount) AS DECIMAL(22,2)) AS revenue
  FROM (SELECT DISTINCT * FROM order_header) GROUP BY warehouse_id)
SELECT w.warehouse_id, w.name AS warehouse_name, COALESCE(o.n, 0) AS total_orders,
       COALESCE(o.delivered, 0) AS delivered, COALESCE(o.cancelled, 0) AS cancelled,
       CASE WHEN o.mc > 0 THEN sign(o.ms) * ((20 * abs(o.ms) + o.mc) // (2 * o.mc)) / 10.0 END
         AS avg_delivery_minutes,
       o.revenue
FROM warehouse w LEFT JOIN o ON o.warehouse_id = w.warehouse_id
"""

WAREHOUSE_REVENUE_SHARE_SQL = """
WITH r AS (
  SELECT w.warehouse_id, CAST(SUM(o.total_amount) AS DECIMAL(22,2)) AS revenue
  FROM warehouse w LEFT JOIN (SELECT DISTINCT * FROM order_header) o ON o.warehouse_id = w.warehouse_id
  GROUP BY w.warehouse_id)
SELECT warehouse_id, revenue,
       CASE WHEN (SELECT SUM(revenue) FROM r) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST((SELECT SUM(revenue) FROM r) AS DOUBLE) END AS share
FROM r
"""

PRODUCT_REVENUE_SHARE_SQL = f"""
WITH t AS (
  SELECT s.product_id, p.name, s.total_revenue
  FROM ({_SALES}) s JOIN product p ON p.product_id = s.product_id
  ORDER BY s.total_revenue DESC, s.product_id LIMIT 10)
SELECT product_id, name, total_revenue,
       CAST(total_revenue AS DOUBLE) / CAST((SELECT SUM(total_revenue) FROM t) AS DOUBLE) AS share
FROM t
"""

WAREHOUSE_DELIVERED_PERFORMANCE_SQL = """
SELECT w.warehouse_id, w.name AS warehouse_name, COUNT(*) AS delivered_orders,
       AVG(o.actual_delivery_time_minutes) AS avg_delivery_minutes,
       CAST(SUM(o.total_amount) AS DECIMAL(22,2)) AS revenue
FROM (SELECT DISTINCT * FROM order_header) o JOIN warehouse w ON w.warehouse_id = o.warehouse_id
WHERE lower(trim(o.order_status)) = 'delivered'
GROUP BY w.warehouse_id, w.name
"""

PARTNER_ROSTER_SQL = """
SELECT c.partner_id, c.name, c.phone, c.vehicle_type, c.rating, c.total_deliveries, c.successful_deliveries,
       c.availability_status, w.name AS warehouse_name
FROM courier c LEFT JOIN warehouse w ON w.warehouse_id = c.assigned_warehouse_id
WHERE c.is_active
"""

PARTNER_DELIVERY_PERFORMANCE_SQL = """
SELECT c.partner_id, c.name, c.total_deliveries, c.successful_deliveries, c.rating,
       (SELECT AVG(o.actual_delivery_time_minutes) FROM (SELECT DISTINCT * FROM order_header) o
        WHERE o.delivery_partner_id = c.partner_id AND lower(trim(o.order_status)) = 'delivered')
         AS avg_delivery_minutes
FROM courier c WHERE c.is_active
"""

CUSTOMER_COUNTER_DRIFT_SQL = """
WITH d AS (
  SELECT customer_id, COUNT(*) AS n, SUM(total_amount) AS spend
  FROM (SELECT DISTINCT * FROM order_header) WHERE lower(trim(order_status)) = 'delivered'
  GROUP BY customer_id)
SELECT s.customer_id, COALESCE(d.n, 0) AS delivered_orders,
       CAST(COALESCE(d.spend, 0) AS DECIMAL(22,2)) AS delivered_spend,
       CAST(s.total_orders - COALESCE(d.n, 0) AS BIGINT) AS orders_diff,
       CAST(s.total_spent - COALESCE(d.spend, 0) AS DECIMAL(23,2)) AS spend_diff
FROM shopper s LEFT JOIN d ON d.customer_id = s.customer_id
"""

LATE_STATUS_EVENTS_SQL = """
WITH e AS (SELECT DISTINCT * FROM status_event),
x AS (
  SELECT event_id, order_id, seq, event_time,
         MAX(event_time) OVER (PARTITION BY order_id ORDER BY seq
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_time
  FROM e)
SELECT * FROM x WHERE prior_max_time > event_time
"""


def _orders(t: Tables, *cols: str) -> DataFrame:
    """Distinct orders with just the columns a report reads, so the scan reads no more."""
    return t.rows("order_header", *(cols or _ORDER_COLS))


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.dashboard_kpis(
        _orders(t, "order_status", "total_amount", "placed_at"), t.rows("inventory_alert", "is_resolved"), t.rows("shopper", "is_active"),
        t.rows("courier", "is_active", "availability_status"), REPORT_DAY,
    )


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.daily_sales(
        _orders(Tables(spark, data_dir), "order_status", "total_amount", "placed_at"), REPORT_DAY, SALES_DAYS
    )


def _lines(t: Tables) -> DataFrame:
    return t.rows("order_line", "order_id", "product_id", "quantity", "price_at_time")


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.top_products(_lines(t), t.rows("product"))


def catalog_sales_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.catalog_sales_ranking(t.rows("product"), _lines(t))


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.product_performance(
        t.rows("product"), _lines(t), t.rows("feedback", "kind", "product_id", "rating", "is_approved")
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.customer_segments(t.rows("shopper"), t.rows("warehouse"))


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.segment_counts(Tables(spark, data_dir).rows("shopper"))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.top_customers(t.rows("shopper"), t.rows("warehouse"))


def warehouse_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.warehouse_performance(
        t.rows("warehouse"), _orders(t, "warehouse_id", "order_status", "actual_delivery_time_minutes", "total_amount")
    )


def warehouse_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.warehouse_revenue_share(t.rows("warehouse"), _orders(t, "warehouse_id", "total_amount"))


def product_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.product_revenue_share(top_products(spark, data_dir))


def warehouse_delivered_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.warehouse_delivered_performance(
        t.rows("warehouse"), _orders(t, "warehouse_id", "order_status", "actual_delivery_time_minutes", "total_amount")
    )


def partner_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.partner_roster(t.rows("courier"), t.rows("warehouse"))


def partner_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.partner_delivery_performance(
        t.rows("courier"), _orders(t, "delivery_partner_id", "order_status", "actual_delivery_time_minutes")
    )


def customer_counter_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.customer_counter_drift(t.rows("shopper"), _orders(t, "customer_id", "order_status", "total_amount"))


def approx_daily_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_daily_shoppers(_orders(Tables(spark, data_dir), "warehouse_id", "customer_id", "placed_at"))


def delivery_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.delivery_time_percentiles(_orders(t, "warehouse_id", "placed_at", "delivered_at"), t.rows("warehouse"))


def late_status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.late_status_events(Tables(spark, data_dir).rows("status_event"))
