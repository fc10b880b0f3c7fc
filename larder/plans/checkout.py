"""Runnable checkout jobs over a folder of operational tables, with SQL statements where SQL can say it.

``checkout_orders_into`` runs the whole checkout and publishes every changed
table (orders, lines, payments, lots, ledger, alerts, couriers) as one
snapshot: all of them or none.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import alerts as alert_ops
from larder.operators import catalog as catalog_ops
from larder.operators import checkout as ops
from larder.operators import inventory as inventory_ops
from larder.operators import lifecycle as lifecycle_ops
from larder.session import checkpoint_dir
from larder.functions.sequences import append_with_ids
from larder.sources.load import Tables
from larder.sources.snapshots import SnapshotStore

AS_OF = dt.date(2026, 7, 1)

# Replays every (cart, lot) line through its own events and its cart's clears, one step at a time.
CONSOLIDATE_CARTS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT * FROM cart_event),
lines AS (
  SELECT DISTINCT cart_id, batch_id FROM e
  WHERE batch_id IS NOT NULL AND (action = 'remove' OR (action IN ('add', 'set') AND quantity IS NOT NULL))),
steps AS (
  SELECT l.cart_id, l.batch_id, e.seq, e.action, e.product_id, e.quantity, e.price, e.tax_rate,
         ROW_NUMBER() OVER (PARTITION BY l.cart_id, l.batch_id ORDER BY e.seq) AS rn
  FROM lines l JOIN e ON e.cart_id = l.cart_id
   AND (e.action = 'clear' OR (e.batch_id = l.batch_id
        AND (e.action = 'remove' OR (e.action IN ('add', 'set') AND e.quantity IS NOT NULL))))),
run(cart_id, batch_id, rn, present, qty, product_id, price, tax_rate, created) AS (
  SELECT cart_id, batch_id, 0, false, 0, CAST(NULL AS BIGINT), CAST(NULL AS DECIMAL(12,2)),
         CAST(NULL AS DECIMAL(5,2)), CAST(NULL AS BIGINT)
  FROM lines
  UNION ALL
  SELECT r.cart_id, r.batch_id, s.rn,
         CASE WHEN s.action IN ('clear', 'remove') THEN false WHEN s.action = 'add' THEN true ELSE r.present END,
         CASE WHEN s.action IN ('clear', 'remove') THEN 0
              WHEN s.action = 'add' THEN (CASE WHEN r.present THEN r.qty ELSE 0 END) + s.quantity
              WHEN s.action = 'set' AND r.present THEN s.quantity ELSE r.qty END,
         CASE WHEN s.action IN ('clear', 'remove') THEN NULL
              WHEN s.action = 'add' AND NOT r.present THEN s.product_id ELSE r.product_id END,
         CASE WHEN s.action IN ('clear', 'remove') THEN NULL
              WHEN s.action = 'add' AND NOT r.present THEN s.price ELSE r.price END,
         CASE WHEN s.action IN ('clear', 'remove') THEN NULL
              WHEN s.action = 'add' AND NOT r.present THEN s.tax_rate ELSE r.tax_rate END,
         CASE WHEN s.action IN ('clear', 'remove') THEN NULL
              WHEN s.action = 'add' AND NOT r.present THEN s.seq ELSE r.created END
  FROM run r JOIN steps s ON s.cart_id = r.cart_id AND s.batch_id = r.batch_id AND s.rn = r.rn + 1),
final AS (SELECT * FROM run QUALIFY rn = MAX(rn) OVER (PARTITION BY cart_id, batch_id))
SELECT cart_id, CAST(ROW_NUMBER() OVER (PARTITION BY cart_id ORDER BY created, batch_id) AS INTEGER) AS line_no,
       batch_id, product_id, CAST(qty AS INTEGER) AS quantity, price, tax_rate
FROM final WHERE present AND qty > 0
"""

_CHECKED_OUT_LINES = f"""
SELECT l.*, c.warehouse_id
FROM ({CONSOLIDATE_CARTS_SQL}) l
JOIN (SELECT cart_id, arg_min(warehouse_id, seq) AS warehouse_id FROM (SELECT DISTINCT * FROM cart_event)
      WHERE action = 'checkout' GROUP BY cart_id) c ON c.cart_id = l.cart_id
"""

PRICE_CARTS_SQL = f"""
SELECT cart_id, CAST(round(SUM(quantity * price), 2) AS DECIMAL(12,2)) AS subtotal,
       CAST(round(SUM(quantity * price * tax_rate) * 0.01, 2) AS DECIMAL(12,2)) AS tax_amount,
       CAST(round(SUM(quantity * price) + SUM(quantity * price * tax_rate) * 0.01, 2) AS DECIMAL(12,2))
         AS total_amount
FROM ({_CHECKED_OUT_LINES}) l GROUP BY cart_id
"""

VALIDATE_CARTS_SQL = f"""
WITH j AS (
  SELECT l.cart_id, l.line_no, l.batch_id,
         CASE WHEN b.batch_id IS NULL THEN 'batch_not_found'
              WHEN b.expiry_date <= DATE '2026-07-01' THEN 'expired'
              WHEN b.current_quantity < l.quantity THEN 'insufficient_stock' END AS reason
  FROM ({_CHECKED_OUT_LINES}) l
  LEFT JOIN stock_batch b ON b.batch_id = l.batch_id AND b.product_id = l.product_id
   AND b.warehouse_id = l.warehouse_id)
SELECT cart_id, COUNT(reason) = 0 AS valid, arg_min(reason, line_no) FILTER (WHERE reason IS NOT NULL) AS reason,
       arg_min(batch_id, line_no) FILTER (WHERE reason IS NOT NULL) AS failing_batch_id
FROM j GROUP BY cart_id
"""


APPENDED = ("payment", "stock_ledger")


def _checkpointer(spark: SparkSession):
    checkpoint_dir(spark)
    return lambda df: df.checkpoint(eager=True)


class Checkout:
    """The checkout of every checked-out cart against one snapshot of the tables."""

    def __init__(self, spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF):
        self.t = Tables(spark, data_dir)
        self.as_of = as_of
        self.checkpoint = _checkpointer(spark)
        # Carts and lines branch many times off the distinct events; materialize them once so the
        # scan and the de-duplicating shuffle are not repeated per branch.
        events = self.checkpoint(self.t.rows("cart_event"))
        self.carts = ops.checked_out_carts(events)
        self.lines = ops.consolidate_carts(events)

    def cart_lines(self) -> DataFrame:
        if not hasattr(self, "_cart_lines"):
            self._cart_lines = self.checkpoint(ops.checkout_lines(self.lines, self.carts))
        return self._cart_lines

    def validation(self) -> DataFrame:
        return ops.validate_carts(self.cart_lines(), self.t.rows("stock_batch"), self.as_of)

    def decisions(self) -> DataFrame:
        if not hasattr(self, "_decisions"):
            self._decisions = self.checkpoint(
                ops.admit_carts(self.cart_lines(), self.validation(), self.t.rows("stock_batch"), self.checkpoint)
            )
        return self._decisions

    def new_orders(self) -> DataFrame:
        if not hasattr(self, "_new_orders"):
            accepted = self.carts.join(self.decisions().where(F.col("accepted")).select("cart_id"), "cart_id")
            numbered = ops.number_orders(accepted, ops.order_base(self.t.rows("order_header", "order_id")))
            self._new_orders = self.checkpoint(
                numbered.join(self.carts.select("cart_id", "warehouse_id", "customer_id"), "cart_id")
            )
        return self._new_orders

    def prices(self) -> DataFrame:
        return ops.price_carts(self.cart_lines())

    def payments(self) -> DataFrame:
        return ops.record_payments(self.new_orders(), self.prices(), self.carts)

    def confirmations(self) -> DataFrame:
        if not hasattr(self, "_confirmations"):
            self._confirmations = self.checkpoint(
                ops.confirm_orders(self.new_orders().select("order_id", "warehouse_id"), self.t.rows("courier"))
            )
        return self._confirmations

    def results(self) -> DataFrame:
        """One row per checked-out cart with lines: decision, and for accepted carts the new order."""
        orders = self.new_orders().select("cart_id", "order_id", "order_number")
        return (
            self.decisions()
            .join(orders, "cart_id", "left")
            .join(self.prices(), "cart_id", "left")
            .join(self.confirmations().select("order_id", "delivery_partner_id"), "order_id", "left")
            .select(
                "cart_id",
                "accepted",
                "reason",
                "order_id",
                "order_number",
                *[F.when(F.col("accepted"), F.col(c)).alias(c) for c in ("subtotal", "tax_amount", "total_amount")],
                "delivery_partner_id",
            )
        )

    def changed_tables(self, now: dt.datetime) -> dict[str, DataFrame]:
        """Every table the checkout changes: full new versions, but for ``APPENDED`` tables the new rows alone."""
        t = self.t
        orders_in = t.rows("order_header")
        new = self.new_orders().join(self.prices(), "cart_id").join(
            self.confirmations().select("order_id", "delivery_partner_id", "order_status", "payment_status"), "order_id"
        )
        pay = self.payments()
        header_rows = new.join(pay.select("order_id", "transaction_id", "payment_method"), "order_id").select(
            *[
                _order_column(c, orders_in.schema[c].dataType.simpleString())
                for c in orders_in.columns
            ]
        )
        accepted_lines = self.cart_lines().join(new.select("cart_id", "order_id", "placed_at"), "cart_id")
        new_lines = append_with_ids(
            t.rows("order_line", "order_item_id"),
            accepted_lines.select(
                F.lit(None).cast("bigint").alias("order_item_id"),
                "order_id",
                "product_id",
                "batch_id",
                "quantity",
                F.col("price").alias("price_at_time"),
                F.col("tax_rate").cast("decimal(6,2)").alias("tax_at_time"),
                F.lit(0).cast("decimal(12,2)").alias("discount_at_time"),
                F.col("placed_at").alias("created_at"),
                "line_no",
            ),
            "order_item_id",
            [F.asc("order_id"), F.asc("line_no")],
        ).drop("line_no")
        new_lines = self.checkpoint(new_lines)
        lots_in = t.rows("stock_batch")
        lots = inventory_ops.deduct_stock(lots_in, new_lines)
        stock = catalog_ops.rebuild_inventory(lots_in, t.rows("stock_movement"))
        sales = ops.sale_changes(new_lines, lots_in)
        ledger = sales.select(
            "batch_id",
            F.lit("Sale").alias("transaction_type"),
            "quantity_change",
            "previous_quantity",
            "new_quantity",
            F.lit("Order").alias("reference_type"),
            F.col("order_id").alias("reference_id"),
            F.lit(None).cast("string").alias("performed_by"),
            F.col("created_at").alias("transaction_date"),
        )
        changes = sales.select(
            F.col("order_item_id").alias("movement_id"),
            "batch_id",
            F.col("order_item_id").alias("seq"),
            F.col("previous_quantity").alias("old_quantity"),
            F.col("new_quantity").alias("new_quantity"),
            F.col("reorder_level").alias("level"),
        )
        alerts_in = t.rows("inventory_alert")
        raised = alert_ops.new_alert_rows(alert_ops.stock_alerts(changes, alerts_in), lots_in, now)
        raised = append_with_ids(
            alerts_in.select("alert_id"),
            raised.select(F.lit(None).cast("bigint").alias("alert_id"), *raised.columns),
            "alert_id",
            [F.asc("batch_id"), F.asc("alert_type")],
        ).select(*alerts_in.columns)
        couriers = lifecycle_ops.mark_busy(t.rows("courier"), new.select(F.col("delivery_partner_id").alias("partner_id")))
        return {
            "order_header": orders_in.unionByName(header_rows),
            "order_line": t.rows("order_line").unionByName(new_lines),
            "payment": pay,
            "stock_batch": lots,
            "inventory": inventory_ops.deduct_inventory(stock, new_lines, lots_in),
            "stock_ledger": ledger,
            "inventory_alert": alerts_in.unionByName(raised),
            "courier": couriers,
        }


def _order_column(name: str, dtype: str):
    """New order header rows in the stored layout; the payment record is nested as stored."""
    values = {
        "order_status": F.col("order_status"),
        "payment_status": F.col("payment_status"),
        "delivery_partner_id": F.col("delivery_partner_id"),
        "subtotal": F.col("subtotal"),
        "tax_amount": F.col("tax_amount"),
        "total_amount": F.col("total_amount"),
        "delivery_fee": F.lit(0),
        "discount_amount": F.lit(0),
        "confirmed_at": F.col("placed_at"),
        "created_at": F.col("placed_at"),
        "payment": F.struct(
            F.lit(None).cast("bigint").alias("payment_id"),
            F.col("transaction_id"),
            F.col("total_amount").alias("amount"),
            F.col("payment_method"),
            F.lit("Completed").alias("payment_status"),
            F.lit(None).cast("string").alias("payment_gateway"),
            F.col("placed_at").alias("paid_at"),
            F.lit(0).cast("decimal(12,2)").alias("refund_amount"),
        ),
    }
    passthrough = {"order_id", "order_number", "customer_id", "warehouse_id", "placed_at", "expected_delivery_time"}
    if name in values:
        return values[name].cast(dtype).alias(name)
    if name in passthrough:
        return F.col(name).cast(dtype).alias(name)
    return F.lit(None).cast(dtype).alias(name)


def consolidate_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.consolidate_carts(Tables(spark, data_dir).rows("cart_event"))


def price_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Checkout(spark, data_dir).prices()


def validate_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Checkout(spark, data_dir).validation()


def admit_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Checkout(spark, data_dir).decisions()


def number_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return Checkout(spark, data_dir).new_orders().select(
        "cart_id", "order_id", "order_number", "placed_at", "expected_delivery_time"
    )


def record_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return Checkout(spark, data_dir).payments()


def confirm_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return Checkout(spark, data_dir).confirmations()


def checkout_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return Checkout(spark, data_dir).results()


def checkout_orders_into(spark: SparkSession, data_dir: str, target: str, now: dt.datetime | None = None) -> str:
    """Run the whole checkout and publish all changed tables as one snapshot; returns its version."""
    c = Checkout(spark, data_dir)
    return SnapshotStore(spark, target).commit(
        c.changed_tables(now or dt.datetime.combine(AS_OF, dt.time())), appended=APPENDED
    )
