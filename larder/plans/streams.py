"""Runnable streaming jobs: each reads one table of a folder as a file stream to its end
(``availableNow``), keeps its state in the shared checkpoint folder, and returns the
table its sink holds afterwards, which equals the batch twin's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

import datetime as dt

from larder.plans import alerts, inventory, lifecycle
from larder.plans.checkout import AS_OF as CHECKOUT_AS_OF
from larder.sources.load import Tables
from larder.sources.snapshots import SnapshotStore
from larder.streaming import checkout as stream_checkout_job
from larder.streaming import alert_history, jobs, stock
from larder.streaming.common import RunFolders, run_to_end, table_stream

STREAM_ORDER_STATUS_SQL = lifecycle.APPLY_STATUS_EVENTS_SQL
STREAM_STOCK_LEDGER_SQL = inventory.REPLAY_MOVEMENTS_SQL
STREAM_STOCK_ALERTS_SQL = alerts.STOCK_ALERTS_SQL
STREAM_DELIVERY_STATS_SQL = lifecycle.UPDATE_CUSTOMER_STATS_SQL
STREAM_PARTNER_RATINGS_SQL = lifecycle.UPDATE_PARTNER_RATINGS_SQL
STREAM_EXPIRY_ALERTS_SQL = alerts.EXPIRY_ALERTS_SQL
STREAM_ORDER_VOLUME_SQL = """
SELECT warehouse_id, date_trunc('hour', placed_at) AS window_start, COUNT(*) AS order_count,
       CAST(SUM(total_amount) AS DECIMAL(22,2)) AS revenue
FROM (SELECT DISTINCT * FROM order_header) GROUP BY 1, 2
"""

STREAM_INVENTORY_LEVELS_SQL = """
WITH b AS (SELECT DISTINCT * FROM stock_batch),
m AS (SELECT DISTINCT * FROM stock_movement WHERE status = 'COMMITTED'),
l AS (SELECT DISTINCT * FROM order_line),
p AS (SELECT warehouse_id, product_id, SUM(initial_quantity) AS q, COALESCE(SUM(reserved_quantity), 0) AS r FROM b GROUP BY 1, 2),
i AS (SELECT b.warehouse_id, b.product_id, SUM(m.quantity_change) AS q,
             MAX(CASE WHEN m.transaction_type = 'Stock In' THEN m.event_time END) AS t
      FROM m JOIN b ON b.batch_id = m.batch_id GROUP BY 1, 2),
s AS (SELECT b.warehouse_id, l.product_id, SUM(l.quantity) AS q FROM l JOIN b ON b.batch_id = l.batch_id GROUP BY 1, 2)
SELECT p.warehouse_id, p.product_id, CAST(p.q + COALESCE(i.q, 0) - COALESCE(s.q, 0) AS BIGINT) AS total_quantity,
       CAST(p.r AS BIGINT) AS reserved_quantity,
       CAST(p.q + COALESCE(i.q, 0) - COALESCE(s.q, 0) - p.r AS BIGINT) AS available_quantity, i.t AS last_restocked_at
FROM p LEFT JOIN i ON i.warehouse_id = p.warehouse_id AND i.product_id = p.product_id
LEFT JOIN s ON s.warehouse_id = p.warehouse_id AND s.product_id = p.product_id
"""


def _source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return table_stream(spark, data_dir, name, glob=f"{name}.parquet")


def stream_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    run = RunFolders(spark, "order_status")
    orders = t.rows("order_header", "order_status", *jobs.STAMPS)
    run_to_end(jobs.start_order_status(_source(spark, data_dir, "status_event"), run.sink(), run.checkpoint()))
    return jobs.order_status_table(spark, orders, run.sink())


def stream_stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every movement with its lot's quantity before and after, whatever order the movements came in."""
    run = RunFolders(spark, "stock_ledger")
    run_to_end(stock.start_stock_ledger(_source(spark, data_dir, "stock_movement"), run.sink(), run.checkpoint()))
    return stock.ledger_table(spark, Tables(spark, data_dir).rows("stock_batch"), run.sink())


def stream_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lot's first alert of low and of no stock, whatever order the movements came in."""
    t = Tables(spark, data_dir)
    run = RunFolders(spark, "stock_alerts")
    run_to_end(
        stock.start_stock_alerts(
            _source(spark, data_dir, "stock_movement"), t.rows("stock_batch"), t.rows("inventory_alert"),
            run.sink(), run.checkpoint(),
        )
    )
    return stock.alerts_table(spark, run.sink())


def stream_inventory_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every store's stock per product, kept from the movement stream and the stream of sold lines together."""
    lots = Tables(spark, data_dir).rows("stock_batch")
    run = RunFolders(spark, "inventory_levels")
    movements, lines = (_source(spark, data_dir, name) for name in ("stock_movement", "order_line"))
    run_to_end(stock.start_inventory_levels(movements, lines, lots, run.sink(), run.checkpoint()))
    return stock.levels_table(spark, lots, run.sink())


def stream_alert_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stock alerts, stored and raised, with their resolution by restocks, kept from movements and sold lines."""
    t = Tables(spark, data_dir)
    alerts = t.rows("inventory_alert")
    run = RunFolders(spark, "alert_history")
    movements, lines = (_source(spark, data_dir, name) for name in ("stock_movement", "order_line"))
    run_to_end(alert_history.start_alert_history(movements, lines, t.rows("stock_batch"), alerts, run.sink(), run.checkpoint()))
    return alert_history.alert_history_table(spark, alerts, run.sink())


def _delivery_counters(spark: SparkSession, data_dir: str) -> tuple[Tables, DataFrame, DataFrame]:
    """The tables, and the shopper and courier counters after the status events were read as a stream."""
    t = Tables(spark, data_dir)
    run = RunFolders(spark, "delivery_stats")
    orders = t.rows("order_header", "customer_id", "delivery_partner_id", "total_amount", "order_status")
    run_to_end(jobs.start_delivery_stats(_source(spark, data_dir, "status_event"), run.sink(), run.checkpoint()))
    return (
        t,
        jobs.customer_totals(spark, t.rows("shopper"), orders, run.sink()),
        jobs.partner_totals(spark, t.rows("courier"), orders, run.sink()),
    )


def stream_delivery_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _delivery_counters(spark, data_dir)[1]


def stream_delivery_stats_into(spark: SparkSession, data_dir: str, target: str) -> str:
    """Publish shoppers and couriers with the counters that the stream brought up to date."""
    t, customers, partners = _delivery_counters(spark, data_dir)
    changed = {}
    for name, key, counters in (("shopper", "customer_id", customers), ("courier", "partner_id", partners)):
        rows = t.rows(name)
        changed[name] = rows.drop(*[c for c in counters.columns if c != key]).join(counters, key).select(*rows.columns)
    return SnapshotStore(spark, target).commit(changed)


def stream_partner_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    run = RunFolders(spark, "partner_ratings")
    run_to_end(jobs.start_partner_ratings(_source(spark, data_dir, "feedback"), run.sink(), run.checkpoint()))
    return jobs.ratings_table(spark, t.rows("courier"), run.sink())


def stream_order_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    run = RunFolders(spark, "order_volume")
    run_to_end(jobs.start_order_volume(_source(spark, data_dir, "order_header"), run.sink(), run.checkpoint()))
    return jobs.volume_table(spark, run.sink())


def stream_expiry_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = RunFolders(spark, "expiry_alerts")
    run_to_end(jobs.start_expiry_alerts(_source(spark, data_dir, "stock_batch"), run.sink(), run.checkpoint()))
    return jobs.expiry_table(spark, run.sink())


def stream_checkout(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    run = RunFolders(spark, "checkout")
    job = stream_checkout_job.StreamCheckout(
        spark, t, run.sink(), CHECKOUT_AS_OF, dt.datetime.combine(CHECKOUT_AS_OF, dt.time())
    )
    run_to_end(stream_checkout_job.start_checkout(_source(spark, data_dir, "cart_event"), job, run.checkpoint()))
    return stream_checkout_job.results_table(spark, job)
