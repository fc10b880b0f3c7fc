"""The sales cube and the demand forecast over a folder of operational tables, with their SQL statements."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from larder.operators import lifecycle as lifecycle_ops
from larder.operators import sales as ops
from larder.plans import lifecycle
from larder.plans.inventory import AS_OF
from larder.sources.load import Tables
from larder.sources.snapshots import SnapshotStore

# The last week of the data, forecast from what came before it, so that it can be held against the real sales.
KNOWN_WEEK = dt.date(2026, 6, 24)

SALES_CUBE_SQL = f"""
WITH a AS ({lifecycle.APPLY_STATUS_EVENTS_SQL}),
s AS (
  SELECT o.warehouse_id, CAST(date_trunc('month', o.placed_at) AS DATE) AS month, p.parent_category_name, p.category_name,
         l.quantity, l.price_at_time, o.order_id, o.customer_id
  FROM (SELECT DISTINCT * FROM order_line) l
  JOIN (SELECT DISTINCT order_id, warehouse_id, placed_at, customer_id FROM order_header) o ON o.order_id = l.order_id
  JOIN product p ON p.product_id = l.product_id
  JOIN a ON a.order_id = o.order_id
  WHERE lower(trim(COALESCE(a.order_status, ''))) NOT IN ('cancelled', 'returned'))
SELECT warehouse_id, month,
       CASE WHEN grouping(category_name) = 0 THEN 'category' WHEN grouping(parent_category_name) = 0 THEN 'parent' ELSE 'all' END
         AS category_level,
       parent_category_name, category_name, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM(quantity * price_at_time) AS DECIMAL(22,2)) AS revenue,
       COUNT(DISTINCT order_id) AS orders, COUNT(DISTINCT customer_id) AS shoppers
FROM s
GROUP BY GROUPING SETS (
  (warehouse_id, month, parent_category_name, category_name), (warehouse_id, month, parent_category_name), (warehouse_id, month),
  (warehouse_id, parent_category_name, category_name), (warehouse_id, parent_category_name), (warehouse_id),
  (month, parent_category_name, category_name), (month, parent_category_name), (month),
  (parent_category_name, category_name), (parent_category_name), ())
HAVING COUNT(*) > 0
"""


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by store, category and month with all subtotals, as one table for every sales report."""
    t = Tables(spark, data_dir)
    orders = t.rows("order_header", "customer_id", "warehouse_id", "placed_at", "order_status")
    return ops.sales_cube(
        lifecycle_ops.with_latest_status(orders, t.rows("status_event", "order_id", "seq", "new_status")),
        t.rows("order_line", "order_id", "product_id", "quantity", "price_at_time"),
        t.rows("product", "parent_category_name", "category_name"),
    )


def _forecast(t: Tables, first_day: dt.date) -> DataFrame:
    lines = t.rows("order_line", "order_id", "product_id", "quantity")
    return ops.demand_forecast(t.rows("order_header", "warehouse_id", "placed_at"), lines, first_day)


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily demand per store and product for the last week of the data, from the orders before it."""
    return _forecast(Tables(spark, data_dir), KNOWN_WEEK)


def demand_forecast_into(spark: SparkSession, data_dir: str, target: str) -> str:
    """Publish the forecast for the coming week, made from all orders."""
    return SnapshotStore(spark, target).commit({"demand_forecast": _forecast(Tables(spark, data_dir), AS_OF)})
