"""Continuous checkout: carts on the cart event stream are decided when their checkout arrives.

The job is a ``foreachBatch`` over the cart event stream. Its state lives in
Parquet tables under the run folder, one version per micro-batch
(``<state>/<table>/v=<n>``): batch n reads version n-1 and writes version n,
so a batch replayed after a failure rewrites the same version and no cart is
ever decided twice. State is kept small:

- open carts as their consolidated lines (a line replays exactly like one
  ``add`` at its creation seq with its current quantity) and last seq;
- remaining stock per lot, busy couriers, and order / line / alert counters;
- ids of decided carts and of alerts raised, to stay quiet on repeats, kept as
  append-only logs with one part per micro-batch.

Each batch decides its checked-out carts with the batch operators: validate
against the starting lot snapshot, admit in arrival order against the
remaining stock, number after the orders placed so far, assign the best
couriers still free, and write orders, lines, payments, ledger rows, alerts
and the per-cart results.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.functions.sequences import global_positions
from larder.operators import alerts as alert_ops
from larder.operators import checkout as ops
from larder.sources.load import Tables
from larder.streaming.common import read_batches

RESULT_DDL = (
    "cart_id long, accepted boolean, reason string, order_id long, order_number string, "
    "subtotal decimal(12,2), tax_amount decimal(12,2), total_amount decimal(12,2), delivery_partner_id long"
)
LINE_DDL = (
    "cart_id long, batch_id long, created_seq long, product_id long, quantity int, price decimal(12,2), "
    "tax_rate decimal(5,2)"
)
EVENT_COLS = ["cart_id", "seq", "action", "batch_id", "product_id", "quantity", "price", "tax_rate"]


class StreamCheckout:
    """The ``foreachBatch`` function of the continuous checkout, with its static inputs and folders."""

    def __init__(self, spark: SparkSession, tables: Tables, root: str, as_of: dt.date, now: dt.datetime):
        self.spark = spark
        self.root = root.rstrip("/")
        self.as_of = as_of
        self.now = now
        self.lots = tables.rows("stock_batch")
        self.couriers = tables.rows("courier")
        self.open_alerts0 = tables.rows("inventory_alert").where(
            (F.col("is_resolved") == F.lit(False)) & F.col("batch_id").isNotNull()
        ).select("batch_id", "alert_type")
        base = ops.order_base(tables.rows("order_header", "order_id")).first()
        lines = tables.rows("order_line", "order_item_id").agg(F.max("order_item_id")).first()[0] or 0
        alerts = tables.rows("inventory_alert", "alert_id").agg(F.max("alert_id")).first()[0] or 0
        self.start = {"max_id": base["_max_id"], "count": base["_count"], "lines": lines, "alerts": alerts}

    # -- state ------------------------------------------------------------------------------

    def state_path(self, name: str, version: int) -> str:
        return f"{self.root}/state/{name}/v={version}"

    def sink_path(self, name: str) -> str:
        return f"{self.root}/sink/{name}"

    def _read(self, name: str, version: int, ddl: str, initial):
        if version < 0:
            return initial()
        return self.spark.read.schema(ddl).parquet(self.state_path(name, version))

    def log_path(self, name: str) -> str:
        return f"{self.root}/state/{name}"

    def _read_log(self, name: str, before: int, ddl: str) -> DataFrame:
        """Rows appended by micro-batches before ``before``; each batch writes only its own part."""
        if before <= 0:
            return self.spark.createDataFrame([], ddl)
        return (
            self.spark.read.schema(f"{ddl}, micro_batch long")
            .parquet(self.log_path(name))
            .where(F.col("micro_batch") < F.lit(before))
            .drop("micro_batch")
        )

    def _checkpoint(self, df: DataFrame) -> DataFrame:
        return df.checkpoint(eager=True)

    # -- one micro-batch --------------------------------------------------------------------

    def __call__(self, batch: DataFrame, n: int) -> None:
        spark, prev = self.spark, n - 1

        def empty(ddl: str):
            return lambda: spark.createDataFrame([], ddl)

        open_lines = self._read("open_lines", prev, LINE_DDL, empty(LINE_DDL))
        open_carts = self._read("open_carts", prev, "cart_id long, last_seq long", empty("cart_id long, last_seq long"))
        # Decided carts and raised alerts only grow: each batch appends its own part instead of
        # rewriting the whole set.
        decided = self._read_log("decided", n, "cart_id long")
        raised = self._read_log("raised", n, "batch_id long, alert_type string")
        busy = self._read("busy", prev, "partner_id long", empty("partner_id long"))
        stock = self._read(
            "stock", prev, "batch_id long, current_quantity int",
            lambda: self.lots.select("batch_id", "current_quantity"),
        )
        counters = self._read(
            "counters", prev, "orders long, lines long, alerts long",
            lambda: spark.createDataFrame([(0, 0, 0)], "orders long, lines long, alerts long"),
        ).first()

        events = (
            batch.dropDuplicates(["event_id"])
            .join(decided, "cart_id", "left_anti")
            .join(open_carts, "cart_id", "left")
            .where(F.col("last_seq").isNull() | (F.col("seq") > F.col("last_seq")))
            .drop("last_seq")
        )
        events = self._checkpoint(events)
        carried = open_lines.select(
            "cart_id", F.col("created_seq").alias("seq"), F.lit("add").alias("action"), "batch_id", "product_id",
            "quantity", "price", "tax_rate",
        )
        lines_now = self._checkpoint(ops.present_lines(carried.unionByName(events.select(*EVENT_COLS))))
        carts = ops.checked_out_carts(events)
        cart_lines = ops.checkout_lines(
            ops.consolidate_carts(
                lines_now.join(carts.select("cart_id"), "cart_id", "left_semi").select(
                    "cart_id", F.col("created_seq").alias("seq"), F.lit("add").alias("action"), "batch_id",
                    "product_id", "quantity", "price", "tax_rate",
                )
            ),
            carts,
        )
        cart_lines = self._checkpoint(cart_lines)
        validation = ops.validate_carts(cart_lines, self.lots, self.as_of)
        decisions = self._checkpoint(ops.admit_carts(cart_lines, validation, stock, self._checkpoint))
        accepted = carts.join(decisions.where(F.col("accepted")).select("cart_id"), "cart_id")
        base = spark.createDataFrame(
            [(self.start["max_id"] + counters["orders"], self.start["count"] + counters["orders"])],
            "_max_id long, _count long",
        )
        new_orders = self._checkpoint(
            ops.number_orders(accepted, base).join(carts.select("cart_id", "warehouse_id", "customer_id"), "cart_id")
        )
        prices = ops.price_carts(cart_lines)
        free = self.couriers.join(busy, "partner_id", "left_anti")
        confirmed = ops.confirm_orders(new_orders.select("order_id", "warehouse_id"), free)
        results = (
            decisions.join(new_orders.select("cart_id", "order_id", "order_number"), "cart_id", "left")
            .join(prices, "cart_id", "left")
            .join(confirmed.select("order_id", "delivery_partner_id"), "order_id", "left")
            .select(
                "cart_id", "accepted", "reason", "order_id", "order_number",
                *[F.when(F.col("accepted"), F.col(c)).alias(c) for c in ("subtotal", "tax_amount", "total_amount")],
                "delivery_partner_id",
            )
        )
        payments = ops.record_payments(new_orders, prices, carts)

        written = cart_lines.join(new_orders.select("cart_id", "order_id", "placed_at"), "cart_id")
        written = global_positions(written, [F.asc("order_id"), F.asc("line_no")], "_pos").select(
            (F.lit(self.start["lines"] + counters["lines"]) + F.col("_pos")).alias("order_item_id"),
            "order_id", "product_id", "batch_id", "quantity", F.col("price").alias("price_at_time"),
            F.col("tax_rate").cast("decimal(6,2)").alias("tax_at_time"),
            F.lit(0).cast("decimal(12,2)").alias("discount_at_time"), F.col("placed_at").alias("created_at"),
        )
        written = self._checkpoint(written)
        stock_lots = stock.join(self.lots.select("batch_id", "reorder_level"), "batch_id")
        sales = ops.sale_changes(written, stock_lots)
        changes = sales.select(
            F.col("order_item_id").alias("movement_id"), "batch_id", F.col("order_item_id").alias("seq"),
            F.col("previous_quantity").alias("old_quantity"), "new_quantity", F.col("reorder_level").alias("level"),
        )
        alerts = alert_ops.new_alert_rows(
            alert_ops.stock_alerts(changes, self.open_alerts0.unionByName(raised).withColumn("is_resolved", F.lit(False))),
            self.lots, self.now,
        )
        alerts = global_positions(alerts, [F.asc("batch_id"), F.asc("alert_type")], "_pos")
        alerts = self._checkpoint(
            alerts.withColumn("alert_id", F.lit(self.start["alerts"] + counters["alerts"]) + F.col("_pos")).drop("_pos")
        )

        for name, df in {
            "results": results, "orders": new_orders.join(confirmed.select("order_id", "delivery_partner_id",
                                                                           "order_status", "payment_status"), "order_id"),
            "order_lines": written, "payments": payments, "ledger": sales, "alerts": alerts,
        }.items():
            df.write.mode("overwrite").parquet(f"{self.sink_path(name)}/micro_batch={n}")

        closing = carts.select("cart_id")
        sold = written.groupBy("batch_id").agg(F.sum("quantity").alias("_sold"))
        n_orders, n_lines, n_alerts = new_orders.count(), written.count(), alerts.count()
        state = {
            "open_lines": lines_now.join(closing, "cart_id", "left_anti"),
            "open_carts": open_carts.unionByName(events.groupBy("cart_id").agg(F.max("seq").alias("last_seq")))
            .groupBy("cart_id").agg(F.max("last_seq").alias("last_seq"))
            .join(closing, "cart_id", "left_anti"),
            "busy": busy.unionByName(
                confirmed.where(F.col("delivery_partner_id").isNotNull()).select(
                    F.col("delivery_partner_id").alias("partner_id")
                )
            ),
            "stock": stock.join(sold, "batch_id", "left").select(
                "batch_id", (F.col("current_quantity") - F.coalesce(F.col("_sold"), F.lit(0))).cast("int").alias(
                    "current_quantity"
                ),
            ),
            "counters": spark.createDataFrame(
                [(counters["orders"] + n_orders, counters["lines"] + n_lines, counters["alerts"] + n_alerts)],
                "orders long, lines long, alerts long",
            ),
        }
        for name, df in state.items():
            df.write.mode("overwrite").parquet(self.state_path(name, n))
        closing.write.mode("overwrite").parquet(f"{self.log_path('decided')}/micro_batch={n}")
        alerts.select("batch_id", "alert_type").write.mode("overwrite").parquet(
            f"{self.log_path('raised')}/micro_batch={n}"
        )


def start_checkout(
    events: DataFrame, job: StreamCheckout, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    return (
        events.writeStream.foreachBatch(job)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def results_table(spark: SparkSession, job: StreamCheckout) -> DataFrame:
    """One row per decided cart with lines, as ``checkout_orders`` reports it."""
    return read_batches(spark, job.sink_path("results"), RESULT_DDL).drop("micro_batch")
