"""Runnable order lifecycle jobs over a folder of operational tables, with their SQL statements."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.status import ALLOWED_TRANSITIONS, ORDER_STATUSES
from larder.operators import lifecycle as ops
from larder.sources.load import Tables
from larder.sources.snapshots import SnapshotStore

NOW = dt.datetime(2026, 7, 1, 0, 0, 0)


def _canon_sql(col: str) -> str:
    whens = " ".join(f"WHEN '{s.lower()}' THEN '{s}'" for s in ORDER_STATUSES)
    return f"(CASE lower(trim({col})) {whens} END)"


_ALLOWED_SQL = " OR ".join(f"(old_status = '{a}' AND new_status = '{b}')" for a, b in ALLOWED_TRANSITIONS)

_TRANSITIONS = f"""
WITH e AS (SELECT DISTINCT event_id, order_id, seq, {_canon_sql('new_status')} AS new_status FROM status_event),
o AS (SELECT DISTINCT order_id, {_canon_sql('order_status')} AS st FROM order_header),
x AS (
  SELECT e.*, LAG(new_status) OVER (PARTITION BY order_id ORDER BY seq) AS prev,
         ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY seq) AS rn
  FROM e)
SELECT x.event_id, x.order_id, CASE WHEN x.rn = 1 THEN o.st ELSE x.prev END AS old_status, x.new_status,
       o.order_id IS NOT NULL AS known
FROM x LEFT JOIN o ON o.order_id = x.order_id
"""

_CHANGES = f"""
SELECT order_id FROM ({_TRANSITIONS}) t
WHERE known AND new_status = 'Delivered' AND (old_status IS NULL OR old_status <> 'Delivered')
"""

VALIDATE_TRANSITIONS_SQL = f"""
SELECT event_id, order_id, old_status, new_status, COALESCE({_ALLOWED_SQL}, false) AS allowed
FROM ({_TRANSITIONS}) t
"""

UPDATE_CUSTOMER_STATS_SQL = f"""
WITH a AS (
  SELECT o.customer_id, COUNT(*) AS n, SUM(COALESCE(o.total_amount, 0)) AS s
  FROM ({_CHANGES}) c JOIN (SELECT DISTINCT * FROM order_header) o ON o.order_id = c.order_id
  GROUP BY o.customer_id)
SELECT sh.customer_id, CAST(sh.total_orders + COALESCE(a.n, 0) AS INTEGER) AS total_orders,
       CAST(sh.total_spent + COALESCE(a.s, 0) AS DECIMAL(12,2)) AS total_spent
FROM shopper sh LEFT JOIN a ON a.customer_id = sh.customer_id
"""

UPDATE_PARTNER_STATS_SQL = f"""
WITH a AS (
  SELECT o.delivery_partner_id AS partner_id, COUNT(*) AS n
  FROM ({_CHANGES}) c JOIN (SELECT DISTINCT * FROM order_header) o ON o.order_id = c.order_id
  WHERE o.delivery_partner_id IS NOT NULL GROUP BY 1)
SELECT c.partner_id, CAST(c.total_deliveries + COALESCE(a.n, 0) AS INTEGER) AS total_deliveries,
       CAST(c.successful_deliveries + COALESCE(a.n, 0) AS INTEGER) AS successful_deliveries
FROM courier c LEFT JOIN a ON a.partner_id = c.partner_id
"""

UPDATE_PARTNER_RATINGS_SQL = """
WITH r AS (
  SELECT delivery_partner_id AS partner_id, SUM(rating) AS s, COUNT(*) AS n
  FROM (SELECT DISTINCT * FROM feedback)
  WHERE kind = 'delivery_rating' AND delivery_partner_id IS NOT NULL AND rating BETWEEN 1 AND 5
  GROUP BY 1)
SELECT c.partner_id,
       CAST(CASE WHEN r.n > 0 THEN ((200 * r.s + r.n) // (2 * r.n)) / 100.0 ELSE c.rating END AS DECIMAL(3,2))
         AS rating
FROM courier c LEFT JOIN r ON r.partner_id = c.partner_id
"""

BACKFILL_DELIVERY_MINUTES_SQL = """
SELECT order_id,
       CASE WHEN lower(trim(order_status)) = 'delivered' AND delivered_at IS NOT NULL
            THEN CAST(date_sub('minute', placed_at, delivered_at) AS INTEGER)
            ELSE actual_delivery_time_minutes END AS actual_delivery_time_minutes
FROM (SELECT DISTINCT * FROM order_header)
"""

_APPLIED = f"""
WITH e AS (SELECT DISTINCT *, {_canon_sql('new_status')} AS st FROM status_event),
l AS (
  SELECT order_id, arg_max(st, seq) AS st,
         arg_max(event_time, seq) FILTER (WHERE st = 'Packed') AS p,
         arg_max(event_time, seq) FILTER (WHERE st = 'Out for Delivery') AS d,
         arg_max(event_time, seq) FILTER (WHERE st = 'Delivered') AS v,
         arg_max(event_time, seq) FILTER (WHERE st = 'Cancelled') AS c
  FROM e GROUP BY order_id)
SELECT o.order_id, o.placed_at, o.actual_delivery_time_minutes,
       CASE WHEN l.order_id IS NOT NULL THEN l.st ELSE o.order_status END AS order_status,
       COALESCE(l.p, o.packed_at) AS packed_at, COALESCE(l.d, o.dispatched_at) AS dispatched_at,
       COALESCE(l.v, o.delivered_at) AS delivered_at, COALESCE(l.c, o.cancelled_at) AS cancelled_at
FROM (SELECT DISTINCT * FROM order_header) o LEFT JOIN l ON l.order_id = o.order_id
"""

APPLY_STATUS_EVENTS_SQL = f"""
SELECT order_id, order_status, packed_at, dispatched_at, delivered_at, cancelled_at FROM ({_APPLIED}) a
"""

ORDER_STATE_AFTER_EVENTS_SQL = f"""
SELECT a.order_id, a.order_status, a.packed_at, a.dispatched_at, a.delivered_at, a.cancelled_at,
       CASE WHEN lower(trim(a.order_status)) = 'delivered' AND a.delivered_at IS NOT NULL
            THEN CAST(date_sub('minute', a.placed_at, a.delivered_at) AS INTEGER)
            ELSE a.actual_delivery_time_minutes END AS actual_delivery_time_minutes,
       a.order_id IN (SELECT order_id FROM ({_CHANGES}) c) AS counted
FROM ({_APPLIED}) a
"""

RELEASE_PARTNERS_SQL = """
SELECT c.partner_id,
       CASE WHEN EXISTS (
         SELECT 1 FROM order_header o JOIN status_event e ON e.order_id = o.order_id
         WHERE o.delivery_partner_id = c.partner_id AND lower(trim(e.new_status)) IN ('delivered', 'cancelled'))
       THEN 'Available' ELSE c.availability_status END AS availability_status
FROM courier c
"""

ALLOCATE_PARTNERS_SQL = """
WITH w AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY warehouse_id ORDER BY placed_at, order_id) AS r
  FROM (SELECT DISTINCT * FROM order_header)
  WHERE delivery_partner_id IS NULL AND lower(trim(order_status)) IN ('placed', 'confirmed')),
c AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY assigned_warehouse_id
                               ORDER BY rating DESC NULLS LAST, total_deliveries NULLS LAST, partner_id) AS r
  FROM courier WHERE is_active AND availability_status = 'Available' AND assigned_warehouse_id IS NOT NULL)
SELECT w.order_id, c.partner_id AS delivery_partner_id,
       CASE WHEN c.partner_id IS NOT NULL THEN 'Processing' ELSE w.order_status END AS order_status,
       CASE WHEN c.partner_id IS NOT NULL THEN TIMESTAMP '2026-07-01 00:00:00' ELSE w.confirmed_at END AS confirmed_at,
       CASE WHEN c.partner_id IS NOT NULL THEN 'Partner Allocated' ELSE 'No Available Partner' END AS outcome
FROM w LEFT JOIN c ON c.assigned_warehouse_id = w.warehouse_id AND c.r = w.r
"""

_ORDER_COLS = (
    "customer_id", "warehouse_id", "delivery_partner_id", "order_status", "total_amount", "placed_at",
    "confirmed_at", "packed_at", "dispatched_at", "delivered_at", "cancelled_at", "actual_delivery_time_minutes",
)


def _orders(t: Tables, *cols: str) -> DataFrame:
    """Distinct orders with only the columns a job reads, so its scan and de-duplication carry no more."""
    return t.rows("order_header", *(cols or _ORDER_COLS))


def _changes(t: Tables, orders: DataFrame) -> DataFrame:
    """Changes into Delivered, judged against ``orders`` (which must carry order_status)."""
    return ops.delivered_changes(ops.transitions(t.rows("status_event"), orders))


def allocate_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    orders = _orders(t, "warehouse_id", "delivery_partner_id", "order_status", "placed_at", "confirmed_at")
    return ops.allocate_partners(orders, t.rows("courier"), NOW)


def validate_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.validate_transitions(ops.transitions(t.rows("status_event"), _orders(t, "order_status")))


def apply_status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.apply_status_events(_orders(t, "order_status", *ops.STAMPS), t.rows("status_event")).select(
        "order_id", "order_status", *ops.STAMPS
    )


def release_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.release_partners(
        t.rows("status_event", "order_id", "new_status"), _orders(t, "delivery_partner_id"), t.rows("courier")
    )


def update_customer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    orders = _orders(t, "order_status", "customer_id", "total_amount")
    return ops.update_customer_stats(t.rows("shopper"), orders, _changes(t, orders))


def update_partner_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    orders = _orders(t, "order_status", "delivery_partner_id")
    return ops.update_partner_stats(t.rows("courier"), orders, _changes(t, orders))


def update_partner_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.update_partner_ratings(
        t.rows("courier"), t.rows("feedback", "kind", "delivery_partner_id", "rating")
    )


def backfill_delivery_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.backfill_delivery_minutes(
        _orders(Tables(spark, data_dir), "order_status", "placed_at", "delivered_at", "actual_delivery_time_minutes")
    )


def order_state_after_events(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    orders = _orders(t, "order_status", "placed_at", "actual_delivery_time_minutes", *ops.STAMPS)
    return ops.order_state_after_events(orders, t.rows("status_event"), _changes(t, orders))


def apply_status_events_into(spark: SparkSession, data_dir: str, target: str) -> str:
    """Publish the order table brought up to date by the status events."""
    t = Tables(spark, data_dir)
    return SnapshotStore(spark, target).commit(
        {"order_header": ops.apply_status_events(t.rows("order_header"), t.rows("status_event"))}
    )


def order_state_after_events_into(spark: SparkSession, data_dir: str, target: str) -> str:
    """Nightly refresh: orders, courier availability, shopper and courier counters, all in one snapshot."""
    t = Tables(spark, data_dir)
    orders, events = t.rows("order_header"), t.rows("status_event")
    changes = ops.delivered_changes(ops.transitions(events, orders))
    refreshed = ops.apply_status_events(orders, events)
    refreshed = refreshed.withColumn(
        "actual_delivery_time_minutes",
        F.coalesce(ops.delivery_minutes(), F.col("actual_delivery_time_minutes")),
    )
    courier = t.rows("courier")
    released = ops.release_partners(events, orders, courier)
    counters = ops.update_partner_stats(courier, orders, changes)
    couriers = (
        courier.drop("availability_status", "total_deliveries", "successful_deliveries")
        .join(released, "partner_id")
        .join(counters, "partner_id")
        .select(*courier.columns)
    )
    shopper = t.rows("shopper")
    shoppers = (
        shopper.drop("total_orders", "total_spent")
        .join(ops.update_customer_stats(shopper, orders, changes), "customer_id")
        .select(*shopper.columns)
    )
    return SnapshotStore(spark, target).commit(
        {"order_header": refreshed.select(*orders.columns), "courier": couriers, "shopper": shoppers}
    )


def allocate_partners_into(spark: SparkSession, data_dir: str, target: str) -> str:
    """Publish orders with their allocated couriers and the couriers now Busy."""
    t = Tables(spark, data_dir)
    orders, courier = t.rows("order_header"), t.rows("courier")
    alloc = ops.allocate_partners(orders, courier, NOW).where(F.col("delivery_partner_id").isNotNull())
    a = alloc.select(
        "order_id",
        F.col("delivery_partner_id").alias("_p"),
        F.col("order_status").alias("_s"),
        F.col("confirmed_at").alias("_c"),
    )
    new_orders = orders.join(a, "order_id", "left").select(
        *[
            F.coalesce(F.col("_p"), F.col(c)).alias(c) if c == "delivery_partner_id"
            else F.coalesce(F.col("_s"), F.col(c)).alias(c) if c == "order_status"
            else F.coalesce(F.col("_c"), F.col(c)).alias(c) if c == "confirmed_at"
            else F.col(c)
            for c in orders.columns
        ]
    )
    busy = ops.mark_busy(courier, alloc.select(F.col("delivery_partner_id").alias("partner_id")))
    return SnapshotStore(spark, target).commit({"order_header": new_orders, "courier": busy})
