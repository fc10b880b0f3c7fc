"""Order listings: history, search, dashboard feed, lines, summaries and nested details."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.status import canonical_status, folded
from larder.functions.text import money_text, short_time_text


def _named_orders(orders: DataFrame, shopper: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Orders whose shopper and store are known, with their names (others are dropped)."""
    shoppers = shopper.select("customer_id", F.col("name").alias("customer_name"), F.col("phone").alias("customer_phone"))
    stores = warehouse.select("warehouse_id", F.col("name").alias("warehouse_name"))
    return orders.join(shoppers, "customer_id").join(stores, "warehouse_id")


def _with_courier(orders: DataFrame, courier: DataFrame) -> DataFrame:
    couriers = courier.select(
        F.col("partner_id").alias("delivery_partner_id"),
        F.col("name").alias("partner_name"),
        F.col("phone").alias("partner_phone"),
    )
    return orders.join(couriers, "delivery_partner_id", "left")


def order_history(
    orders: DataFrame, shopper: DataFrame, warehouse: DataFrame, courier: DataFrame, customer_id: int | None = None
) -> DataFrame:
    """Orders, of all shoppers or of one, with statuses, amount, times, shopper, store and courier names and
    payment method; newest first."""
    if customer_id is not None:
        orders = orders.where(F.col("customer_id") == customer_id)
    o = _with_courier(_named_orders(orders, shopper, warehouse), courier)
    return o.select(
        "order_id",
        "order_number",
        "order_status",
        "payment_status",
        "total_amount",
        "placed_at",
        "delivered_at",
        "expected_delivery_time",
        "customer_name",
        "warehouse_name",
        "partner_name",
        F.col("payment.payment_method").alias("payment_method"),
    ).orderBy(F.desc("placed_at"), F.desc("order_id"))


def search_orders(history: DataFrame, status: str | None = None, text: str | None = None) -> DataFrame:
    """``order_history`` narrowed by exact status and a case-insensitive literal order-number fragment."""
    h = history
    if status is not None:
        h = h.where(F.col("order_status") == F.lit(status))
    if text is not None:
        h = h.where(F.lower(F.col("order_number")).contains(F.lit(text.lower())))
    return h.select(
        "order_id", "order_number", "order_status", "total_amount", "placed_at", "customer_name", "warehouse_name"
    )


def recent_orders(orders: DataFrame, shopper: DataFrame, warehouse: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest orders with display text for amount and time (a top-k, not a full sort)."""
    top = (
        _named_orders(orders, shopper, warehouse)
        .select("order_id", "order_number", "customer_name", "order_status", "total_amount", "placed_at")
        .orderBy(F.desc("placed_at"), F.desc("order_id"))
        .limit(n)
    )
    pos = F.row_number().over(Window.orderBy(F.desc("placed_at"), F.desc("order_id")))
    return top.select(
        pos.cast("int").alias("position"),
        "order_id",
        "order_number",
        "customer_name",
        "order_status",
        money_text(F.col("total_amount")).alias("amount_text"),
        short_time_text(F.col("placed_at")).alias("placed_text"),
    ).orderBy("position")


def order_items(lines: DataFrame, product: DataFrame, stock_batch: DataFrame) -> DataFrame:
    """Lines with a known product and lot: names, quantities, prices, pre-tax subtotal, lot number and expiry."""
    products = product.select("product_id", F.col("name").alias("product_name"), "brand")
    lots = stock_batch.select("batch_id", "batch_number", "expiry_date")
    return (
        lines.join(products, "product_id")
        .join(lots, "batch_id")
        .select(
            "order_item_id",
            "order_id",
            "product_name",
            "brand",
            "quantity",
            "price_at_time",
            "tax_at_time",
            (F.col("quantity") * F.col("price_at_time")).cast("decimal(12,2)").alias("line_subtotal"),
            "batch_number",
            "expiry_date",
        )
    )


def order_summary(orders: DataFrame, shopper: DataFrame, courier: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Orders with contacts, statuses, totals, times and whole delivery minutes (NULL until delivered)."""
    o = _with_courier(_named_orders(orders, shopper, warehouse), courier)
    return o.select(
        "order_id",
        "order_number",
        "customer_name",
        "customer_phone",
        "partner_name",
        "partner_phone",
        "warehouse_name",
        "order_status",
        "payment_status",
        "total_amount",
        "placed_at",
        "delivered_at",
        F.timestamp_diff("MINUTE", F.col("placed_at"), F.col("delivered_at")).alias("delivery_time_minutes"),
    )


ITEM_TYPE = (
    "array<struct<order_item_id:bigint,product_name:string,quantity:int,price_at_time:decimal(12,2),"
    "tax_at_time:decimal(6,2),batch_id:bigint,batch_number:string,expiry_date:date>>"
)


def order_details(
    orders: DataFrame,
    lines: DataFrame,
    shopper: DataFrame,
    warehouse: DataFrame,
    courier: DataFrame,
    product: DataFrame,
    stock_batch: DataFrame,
) -> DataFrame:
    """Full order header with its payment record and its lines nested as ``items``.

    Lines need a known product; the lot is optional. Items are sorted by line
    id; an order without such lines has an empty array. The payment's own
    status is ``payment_record_status``, beside the order's ``payment_status``.
    Nesting is the point of this report, so each order's lines are collected
    into its row; lines are grouped by order id (a few per order), never by
    product or store, so no hot product ends up in one array.
    """
    products = product.select("product_id", F.col("name").alias("product_name"))
    lots = stock_batch.select("batch_id", "batch_number", "expiry_date")
    items = (
        lines.join(products, "product_id")
        .join(lots, "batch_id", "left")
        .groupBy("order_id")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        "order_item_id",
                        "product_name",
                        "quantity",
                        "price_at_time",
                        "tax_at_time",
                        "batch_id",
                        "batch_number",
                        "expiry_date",
                    )
                )
            ).alias("items")
        )
    )
    o = _with_courier(_named_orders(orders, shopper, warehouse), courier)
    return o.join(items, "order_id", "left").select(
        "order_id",
        "order_number",
        "customer_name",
        "warehouse_name",
        "partner_name",
        "order_status",
        "payment_status",
        "total_amount",
        F.col("payment.payment_method").alias("payment_method"),
        F.col("payment.payment_status").alias("payment_record_status"),
        F.coalesce(F.col("items"), F.expr(f"CAST(array() AS {ITEM_TYPE})")).alias("items"),
    )


def reconcile_payments(orders: DataFrame) -> DataFrame:
    """What every order owes against what was paid and not refunded, with what is still to be done.

    ``orders`` carry their latest status. Cancelled and returned orders owe
    nothing. Only payments that went through count; an unknown total leaves the
    balance open.
    """
    undone = canonical_status("order_status").isin("Cancelled", "Returned")
    due = F.when(undone, F.lit(0)).otherwise(F.col("total_amount")).cast("decimal(12,2)")
    received = folded("payment.payment_status").isin("completed", "refunded", "partially refunded")
    net = F.coalesce("payment.amount", F.lit(0)) - F.coalesce("payment.refund_amount", F.lit(0))
    kept = F.when(received, net).otherwise(F.lit(0)).cast("decimal(13,2)")
    balance = F.col("balance")
    return (
        orders.select("order_id", due.alias("amount_due"), kept.alias("amount_kept"))
        .withColumn("balance", (F.col("amount_kept") - F.col("amount_due")).cast("decimal(14,2)"))
        .withColumn("outcome", F.when(balance == 0, "Settled").when(balance > 0, "Refund due").when(balance < 0, "Payment due"))
    )
