"""Checkout: carts replayed from shopper actions, priced, validated, admitted against stock,
numbered, paid and dispatched, as whole tables.

Admission is the only order-dependent step: carts compete for lots in
arrival order and a refused cart takes nothing. A cart whose lots are all
uncontended is always accepted. The others are decided in rounds of running
totals per lot, which stay parallel inside a busy store, until so few are
left that one task can go through them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.sequences import global_positions, match_by_rank, running_total, running_totals

PROMISE_MINUTES = 20  # promised delivery time after placement


def checked_out_carts(events: DataFrame) -> DataFrame:
    """One row per cart with a checkout: the first checkout's seq, time, method, shopper and store."""
    first = F.min(
        F.when(
            F.col("action") == "checkout",
            F.struct("seq", "event_time", "payment_method", "warehouse_id", "customer_id"),
        )
    )
    return (
        events.groupBy("cart_id")
        .agg(first.alias("c"))
        .where(F.col("c").isNotNull())
        .select(
            "cart_id",
            F.col("c.seq").alias("cart_seq"),
            F.col("c.event_time").alias("checkout_time"),
            F.col("c.payment_method").alias("payment_method"),
            F.col("c.warehouse_id").alias("warehouse_id"),
            F.col("c.customer_id").alias("customer_id"),
        )
    )


def consolidate_carts(events: DataFrame) -> DataFrame:
    """Final lines (quantity above 0) of every cart, numbered by when each line was created.

    Numbering is a window per cart over its final lines, at most one per lot
    of the cart's store; all event-level work before it is aggregation.
    """
    lines = present_lines(events).where(F.col("quantity") > 0)
    line_no = F.row_number().over(Window.partitionBy("cart_id").orderBy("created_seq", "batch_id"))
    return lines.select(
        "cart_id", line_no.cast("int").alias("line_no"), "batch_id", "product_id", "quantity", "price", "tax_rate"
    )


def present_lines(events: DataFrame) -> DataFrame:
    """Lines present in every cart after replaying add / set / remove / clear in seq order.

    A line is (cart, lot). The last clear of the cart or remove of the line
    resets it; the first add after that creates it (its product, price and
    tax stick), a set replaces the quantity of an existing line, later adds
    add to it. Computed with three aggregations instead of a per-cart replay.
    Lines whose quantity ended at or below 0 are still present (a later add
    keeps their first price).
    """
    action = F.col("action")
    usable = (action.isin("clear", "checkout")) | (
        F.col("batch_id").isNotNull() & ((action == "remove") | (action.isin("add", "set") & F.col("quantity").isNotNull()))
    )
    ev = events.where(usable)
    clears = ev.groupBy("cart_id").agg(F.max(F.when(action == "clear", F.col("seq"))).alias("_clear"))
    line_ev = ev.where(action.isin("add", "set", "remove"))
    removes = line_ev.groupBy("cart_id", "batch_id").agg(F.max(F.when(action == "remove", F.col("seq"))).alias("_remove"))
    reset = F.greatest(F.col("_clear"), F.col("_remove"))
    live = (
        line_ev.where(action.isin("add", "set"))
        .join(clears, "cart_id")
        .join(removes, ["cart_id", "batch_id"])
        .where(reset.isNull() | (F.col("seq") > reset))
        .select("cart_id", "batch_id", "seq", "action", "product_id", "quantity", "price", "tax_rate")
    )
    heads = live.groupBy("cart_id", "batch_id").agg(
        F.min(F.when(action == "add", F.struct("seq", "product_id", "price", "tax_rate"))).alias("_first"),
        F.max(F.when(action == "set", F.struct("seq", "quantity"))).alias("_set"),
    )
    # A set only counts once the line exists, i.e. after its first add.
    set_seq = F.when(F.col("_set.seq") > F.col("_first.seq"), F.col("_set.seq"))
    heads = heads.where(F.col("_first").isNotNull()).select(
        "cart_id",
        "batch_id",
        "_first",
        set_seq.alias("_set_seq"),
        F.when(set_seq.isNotNull(), F.col("_set.quantity")).alias("_set_qty"),
    )
    added = (
        live.where(action == "add")
        .join(heads.select("cart_id", "batch_id", "_set_seq"), ["cart_id", "batch_id"])
        .where(F.col("_set_seq").isNull() | (F.col("seq") > F.col("_set_seq")))
        .groupBy("cart_id", "batch_id")
        .agg(F.sum("quantity").alias("_added"))
    )
    return heads.join(added, ["cart_id", "batch_id"], "left").select(
        "cart_id",
        "batch_id",
        F.col("_first.seq").alias("created_seq"),
        F.col("_first.product_id").alias("product_id"),
        (F.coalesce(F.col("_set_qty"), F.lit(0)) + F.coalesce(F.col("_added"), F.lit(0))).cast("int").alias("quantity"),
        F.col("_first.price").alias("price"),
        F.col("_first.tax_rate").alias("tax_rate"),
    )


def checkout_lines(lines: DataFrame, carts: DataFrame) -> DataFrame:
    """Final lines of checked-out carts, with the cart's store and arrival order."""
    return lines.join(carts.select("cart_id", "cart_seq", "warehouse_id"), "cart_id")


def price_carts(lines: DataFrame) -> DataFrame:
    """Per cart: subtotal, tax and total in exact decimals, each rounded half up once per cart."""
    gross = F.col("quantity") * F.col("price")
    agg = lines.groupBy("cart_id").agg(
        F.sum(gross).alias("_sub"), F.sum(gross * F.col("tax_rate")).alias("_tax100")
    )
    tax = F.col("_tax100") / F.lit(100)
    return agg.select(
        "cart_id",
        F.round(F.col("_sub"), 2).cast("decimal(12,2)").alias("subtotal"),
        F.round(tax, 2).cast("decimal(12,2)").alias("tax_amount"),
        F.round(F.col("_sub") + tax, 2).cast("decimal(12,2)").alias("total_amount"),
    )


def validate_carts(cart_lines: DataFrame, stock_batch: DataFrame, as_of: dt.date) -> DataFrame:
    """Each line alone against the lot snapshot; the failing line with the smallest line_no decides.

    Reasons in order: batch_not_found (no lot with that id, product and the
    cart's store), expired (expiry on or before ``as_of``), insufficient_stock.
    """
    lots = stock_batch.select(
        "batch_id",
        F.col("product_id").alias("_lot_product"),
        F.col("warehouse_id").alias("_lot_store"),
        "expiry_date",
        "current_quantity",
    )
    found = (F.col("_lot_product") == F.col("product_id")) & (F.col("_lot_store") == F.col("warehouse_id"))
    reason = (
        F.when(~F.coalesce(found, F.lit(False)), F.lit("batch_not_found"))
        .when(F.col("expiry_date") <= F.lit(as_of), F.lit("expired"))
        .when(F.col("current_quantity") < F.col("quantity"), F.lit("insufficient_stock"))
    )
    judged = cart_lines.join(lots, "batch_id", "left").withColumn("_reason", reason)
    first_fail = F.min(F.when(F.col("_reason").isNotNull(), F.struct("line_no", "_reason", "batch_id")))
    return (
        judged.groupBy("cart_id")
        .agg(first_fail.alias("_f"))
        .select(
            "cart_id",
            F.col("_f").isNull().alias("valid"),
            F.col("_f._reason").alias("reason"),
            F.col("_f.batch_id").alias("failing_batch_id"),
        )
    )


LAST_LINES = 50_000  # contended cart lines that one task goes through in order
MERGED_ROUNDS = 16  # verdicts of so many rounds are written as one table, so that plans stay short


def _open_lines(lines: DataFrame) -> DataFrame:
    """Lines of undecided carts, with what carts accepted in the round before took of their lots off ``left``.

    ``_fits`` says whether the lot has enough even when every earlier undecided cart is accepted.
    """
    totals = running_totals(
        lines, "batch_id", "place", {"_most": "quantity", "_taken": F.when(F.col("accepted"), F.col("quantity"))}
    )
    return totals.where(F.col("accepted").isNull()).select(
        "cart_id", "warehouse_id", "place", "batch_id", "quantity", (F.col("left") - F.col("_taken")).alias("left"),
        (F.col("_most") <= F.col("left")).alias("_fits"),
    )


def _admit_round(lines: DataFrame) -> DataFrame:
    """One round over ``lines``, whose ``accepted`` is NULL for undecided carts.

    An undecided cart is accepted if it fits even when every earlier undecided
    cart is accepted too, and refused if a lot lacks its quantity already. So
    every cart that is the first undecided one on all its lots is decided.
    """
    rest = _open_lines(lines)
    verdict = rest.groupBy("cart_id").agg(
        F.when(F.bool_and("_fits"), F.lit(True))
        .when(F.bool_or(F.col("quantity") > F.col("left")), F.lit(False))
        .alias("accepted")
    )
    return rest.drop("_fits").join(verdict, "cart_id")


def _one_by_one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(cart_id, accepted) for open lines in the order of their places, a cart's lines together."""
    taken: dict[int, int] = {}
    cart, lines, carts, verdicts = None, [], [], []

    def decide() -> None:
        fits = all(taken.get(x["batch_id"], 0) + x["quantity"] <= x["left"] for x in lines)
        for x in lines if fits else ():
            taken[x["batch_id"]] = taken.get(x["batch_id"], 0) + x["quantity"]
        carts.append(cart)
        verdicts.append(fits)

    for batch in batches:
        for line in batch.to_pylist():
            if lines and line["cart_id"] != cart:
                decide()
                lines = []
            cart = line["cart_id"]
            lines.append(line)
    if lines:
        decide()
    yield pa.RecordBatch.from_arrays([pa.array(carts, pa.int64()), pa.array(verdicts, pa.bool_())], ["cart_id", "accepted"])


def admit_carts(
    cart_lines: DataFrame,
    validation: DataFrame,
    stock_batch: DataFrame,
    checkpoint: Callable[[DataFrame], DataFrame],
    last_lines: int = LAST_LINES,
) -> DataFrame:
    """Admit valid carts in arrival order while stock lasts; a refused cart consumes nothing.

    1. Lots whose total demand from valid carts fits their stock never refuse
       anyone; a cart with only such lots is accepted outright.
    2. The other carts are decided in rounds (see ``_admit_round``), each over
       what the one before left open. Running totals per lot settle most carts
       of a busy lot at once, and no round brings the carts of a lot or store
       together in one task.
    3. Once no more than ``last_lines`` lines are open in all stores together,
       one task goes through them in cart order. Chains of carts that wait for
       each other would take a round for each link.
    """
    valid = cart_lines.join(validation.where(F.col("valid")).select("cart_id"), "cart_id", "left_semi")
    stock = stock_batch.select("batch_id", F.col("current_quantity").cast("bigint").alias("left"))
    contended = (
        valid.groupBy("batch_id")
        .agg(F.sum("quantity").alias("_demand"))
        .join(stock, "batch_id")
        .where(F.col("_demand") > F.col("left"))
        .select("batch_id", "left")
    )
    tight = valid.join(contended, "batch_id").select("cart_id", "warehouse_id", "cart_seq", "batch_id", "quantity", "left")
    placed = global_positions(tight, [F.asc("cart_seq"), F.asc("cart_id"), F.asc("batch_id")], "place")
    lines = placed.drop("cart_seq").withColumn("accepted", F.lit(None).cast("boolean"))
    decided = lines.sparkSession.createDataFrame([], "cart_id bigint, accepted boolean")
    rounds = 0
    while lines.where(F.col("accepted").isNull()).count() > last_lines:
        judged = checkpoint(_admit_round(lines))
        decided = decided.unionByName(judged.where(F.col("accepted").isNotNull()).select("cart_id", "accepted").distinct())
        lines = judged.where(F.coalesce(F.col("accepted"), F.lit(True)))
        rounds += 1
        if rounds % MERGED_ROUNDS == 0:
            decided = checkpoint(decided)
    last = _open_lines(lines).repartition(1).sortWithinPartitions("place").select("cart_id", "batch_id", "quantity", "left")
    decided = decided.unionByName(last.mapInArrow(_one_by_one, "cart_id bigint, accepted boolean"))
    return validation.join(decided, "cart_id", "left").select(
        "cart_id",
        (F.col("valid") & F.coalesce(F.col("accepted"), F.lit(True))).alias("accepted"),
        F.when(~F.col("valid"), F.col("reason"))
        .when(F.col("accepted") == F.lit(False), F.lit("insufficient_stock"))
        .alias("reason"),
    )


def order_base(orders: DataFrame) -> DataFrame:
    """One row: the largest existing order id and the number of existing orders."""
    return orders.agg(
        F.coalesce(F.max("order_id"), F.lit(0)).alias("_max_id"), F.count_distinct("order_id").alias("_count")
    )


def number_orders(accepted: DataFrame, base: DataFrame) -> DataFrame:
    """New order ids and numbers for accepted carts, ranked by arrival; promised time = placement + 20 min.

    ``base`` is ``order_base``: ids continue after the largest existing id and
    the number's counter after the count of existing orders, padded to at
    least 5 digits and never cut.
    """
    ranked = global_positions(accepted, [F.asc("cart_seq"), F.asc("cart_id")], "_rank")
    placed = F.col("checkout_time")
    return ranked.crossJoin(base).select(
        "cart_id",
        (F.col("_max_id") + F.col("_rank")).alias("order_id"),
        F.concat(
            F.lit("ORD-"), F.year(placed).cast("string"), F.lit("-"),
            F.format_string("%05d", F.col("_count") + F.col("_rank")),
        ).alias("order_number"),
        placed.alias("placed_at"),
        (placed + F.expr(f"INTERVAL {PROMISE_MINUTES} MINUTES")).alias("expected_delivery_time"),
    )


def record_payments(new_orders: DataFrame, prices: DataFrame, carts: DataFrame) -> DataFrame:
    """One Completed payment per new order for its total, with a transaction id unique per order."""
    o = new_orders.join(prices, "cart_id").join(carts.select("cart_id", "payment_method"), "cart_id")
    txn = F.concat(
        F.lit("TXN-"),
        F.upper(F.substring("payment_method", 1, 3)),
        F.lit("-"),
        F.date_format("placed_at", "yyyyMMddHHmmss"),
        F.lit("-"),
        F.col("order_id").cast("string"),
    )
    return o.select(
        "order_id",
        txn.alias("transaction_id"),
        F.col("total_amount").alias("amount"),
        "payment_method",
        F.lit("Completed").alias("payment_status"),
    )


def confirm_orders(new_orders: DataFrame, courier: DataFrame) -> DataFrame:
    """Per store, the k-th new order (by id) gets the k-th free courier (best rating, then id).

    Every new order is Confirmed and Paid, with or without a courier.
    """
    free = courier.where(
        F.col("is_active") & (F.col("availability_status") == "Available") & F.col("assigned_warehouse_id").isNotNull()
    ).select("partner_id", F.col("assigned_warehouse_id").alias("warehouse_id"), "rating")
    matched = match_by_rank(
        new_orders.select("order_id", "warehouse_id"),
        free,
        "warehouse_id",
        [F.asc("order_id")],
        [F.desc_nulls_last("rating"), F.asc("partner_id")],
    ).select("order_id", "partner_id")
    return new_orders.join(matched, "order_id", "left").select(
        "order_id",
        "warehouse_id",
        F.col("partner_id").alias("delivery_partner_id"),
        F.lit("Confirmed").alias("order_status"),
        F.lit("Paid").alias("payment_status"),
    )


def sale_changes(new_lines: DataFrame, stock_batch: DataFrame) -> DataFrame:
    """Sale ledger rows for newly written lines, per lot in line order from its current quantity."""
    lots = stock_batch.select("batch_id", "current_quantity", "reorder_level")
    l = running_total(new_lines, "batch_id", "order_item_id", "quantity", "_sold", per_key=lots)
    after = F.col("current_quantity").cast("bigint") - F.col("_sold")
    return l.select(
        "order_item_id",
        "order_id",
        "batch_id",
        "created_at",
        (-F.col("quantity")).cast("int").alias("quantity_change"),
        (after + F.col("quantity")).alias("previous_quantity"),
        after.alias("new_quantity"),
        "reorder_level",
    )
