"""Stock views, lot status, the stock ledger and stock reconciliation.

Running balances per lot use ``running_total``: a lot that takes a third of
all sales is still summed by many tasks, chunk by chunk.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.rules import LOW_STOCK_THRESHOLD, batch_status, stock_status
from larder.functions.sequences import global_positions, ordered_totals, running_total
from larder.functions.text import signed_change_text

PAIR = ["warehouse_id", "product_id"]
STOCK_STATUSES = ("Out of Stock", "Low Stock", "In Stock")


def _names(df: DataFrame, product: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Attach product and store names; rows whose product or store is unknown are dropped."""
    return df.join(product.select("product_id", F.col("name").alias("product_name")), "product_id").join(
        warehouse.select("warehouse_id", F.col("name").alias("warehouse_name")), "warehouse_id"
    )


def inventory_summary(
    stock_batch: DataFrame, product: DataFrame, warehouse: DataFrame, threshold: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    """Per known (store, product): quantities over all lots and Out of Stock / Low Stock / In Stock."""
    pairs = stock_batch.groupBy(*PAIR).agg(
        F.sum("current_quantity").alias("total_quantity"), F.sum("reserved_quantity").alias("reserved_quantity")
    )
    avail = F.col("total_quantity") - F.col("reserved_quantity")
    return (
        _names(pairs, product, warehouse)
        .select(
            "warehouse_id",
            "warehouse_name",
            "product_id",
            "product_name",
            "total_quantity",
            "reserved_quantity",
            avail.alias("available_quantity"),
            stock_status(avail, threshold).alias("stock_status"),
        )
        .orderBy("stock_status", "warehouse_name", "product_name", "warehouse_id", "product_id")
    )


def stock_status_counts(summary: DataFrame) -> DataFrame:
    """Exactly three rows: pairs per stock status, zeros included (one aggregate, then unpivot)."""
    counts = summary.agg(
        *[F.count_if(F.col("stock_status") == s).alias(f"c{i}") for i, s in enumerate(STOCK_STATUSES)]
    )
    pairs = ", ".join(f"'{s}', c{i}" for i, s in enumerate(STOCK_STATUSES))
    return counts.selectExpr(f"stack({len(STOCK_STATUSES)}, {pairs}) AS (stock_status, pair_count)")


def batch_details(
    stock_batch: DataFrame,
    product: DataFrame,
    warehouse: DataFrame,
    as_of: dt.date,
    include_expired: bool = True,
    warehouse_id: int | None = None,
) -> DataFrame:
    """Every known lot with names and Expired / Expiring Soon / Out of Stock / Low Stock / OK, by expiry.

    ``include_expired=False`` is the expiry timeline: lots expiring on or after ``as_of``.
    ``warehouse_id`` narrows the list to one store.
    """
    if warehouse_id is not None:
        stock_batch = stock_batch.where(F.col("warehouse_id") == warehouse_id)
    lots = stock_batch if include_expired else stock_batch.where(F.col("expiry_date") >= F.lit(as_of))
    return (
        _names(lots, product, warehouse)
        .select(
            "batch_id",
            "warehouse_name",
            "product_name",
            "batch_number",
            "expiry_date",
            "current_quantity",
            "reorder_level",
            batch_status(F.col("expiry_date"), F.col("current_quantity"), F.col("reorder_level"), as_of).alias(
                "batch_status"
            ),
        )
        .orderBy("expiry_date", "batch_id")
    )


def expiring_soon(
    stock_batch: DataFrame, product: DataFrame, warehouse: DataFrame, as_of: dt.date, days: int = 7
) -> DataFrame:
    """Known lots with stock expiring in (as_of, as_of + days], with days left; by expiry."""
    day = F.lit(as_of)
    lots = stock_batch.where(
        (F.col("current_quantity") > 0)
        & (F.col("expiry_date") > day)
        & (F.col("expiry_date") <= F.date_add(day, days))
    )
    return (
        _names(lots, product, warehouse)
        .select(
            "batch_id",
            "product_name",
            "warehouse_name",
            "batch_number",
            "expiry_date",
            "current_quantity",
            F.datediff(F.col("expiry_date"), day).cast("int").alias("days_left"),
        )
        .orderBy("expiry_date", "batch_id")
    )


def sale_ledger(lines: DataFrame, stock_batch: DataFrame) -> DataFrame:
    """One Sale ledger row per line on a known lot, running per lot from its initial quantity.

    Lines of a lot are taken by ascending line id; quantities are used as
    stored, so each row starts where the previous one ended.
    """
    l = lines.select("order_item_id", "order_id", "batch_id", "quantity", "created_at")
    lots = stock_batch.select("batch_id", "initial_quantity")
    l = running_total(l, "batch_id", "order_item_id", "quantity", "_sold_through", per_key=lots)
    new_q = F.col("initial_quantity").cast("bigint") - F.col("_sold_through")
    return l.select(
        "order_item_id",
        "batch_id",
        F.lit("Sale").alias("transaction_type"),
        (-F.col("quantity")).cast("int").alias("quantity_change"),
        (new_q + F.col("quantity")).alias("previous_quantity"),
        new_q.alias("new_quantity"),
        F.lit("Order").alias("reference_type"),
        F.col("order_id").alias("reference_id"),
        F.col("created_at").alias("transaction_date"),
    )


def replenish_stock(stock_movement: DataFrame, stock_batch: DataFrame) -> DataFrame:
    """Committed supplier receipts applied per lot in arrival order from the stored current quantity.

    Receipts for unknown lots are rejected with NULL quantities. No cap: a
    lot may end above its initial quantity.
    """
    receipts = stock_movement.where(
        (F.col("status") == "COMMITTED") & (F.col("transaction_type") == "Stock In")
    ).select("movement_id", "batch_id", "seq", "quantity_change", "event_time")
    lots = stock_batch.select("batch_id", "current_quantity")
    known = running_total(receipts, "batch_id", "seq", "quantity_change", "_in_through", per_key=lots)
    new_q = F.col("current_quantity").cast("bigint") + F.col("_in_through")
    accepted = known.select(
        "movement_id",
        "batch_id",
        F.lit(True).alias("accepted"),
        (new_q - F.col("quantity_change")).alias("previous_quantity"),
        new_q.alias("new_quantity"),
    )
    rejected = receipts.join(lots, "batch_id", "left_anti").select(
        "movement_id",
        "batch_id",
        F.lit(False).alias("accepted"),
        F.lit(None).cast("bigint").alias("previous_quantity"),
        F.lit(None).cast("bigint").alias("new_quantity"),
    )
    return accepted.unionByName(rejected)


def apply_receipts(stock_batch: DataFrame, receipts: DataFrame, stock_movement: DataFrame) -> dict[str, DataFrame]:
    """The tables changed by ``replenish_stock``: new lot quantities and Stock In ledger rows.

    ``receipts`` is the output of ``replenish_stock``; lots keep their last
    ``new_quantity``; ledger rows carry the receipt time and who received it.
    """
    ok = receipts.where(F.col("accepted"))
    received = ok.groupBy("batch_id").agg(F.sum(F.col("new_quantity") - F.col("previous_quantity")).alias("_in"))
    lots = (
        stock_batch.join(received, "batch_id", "left")
        .withColumn("current_quantity", (F.col("current_quantity") + F.coalesce(F.col("_in"), F.lit(0))).cast("int"))
        .drop("_in")
    )
    ledger = ok.join(stock_movement.select("movement_id", "event_time", "performed_by"), "movement_id").select(
        "batch_id",
        F.lit("Stock In").alias("transaction_type"),
        (F.col("new_quantity") - F.col("previous_quantity")).cast("int").alias("quantity_change"),
        "previous_quantity",
        "new_quantity",
        F.lit("Supplier").alias("reference_type"),
        F.lit(None).cast("bigint").alias("reference_id"),
        "performed_by",
        F.col("event_time").alias("transaction_date"),
    )
    return {"stock_batch": lots, "stock_ledger": ledger, "rejected_receipts": receipts.where(~F.col("accepted"))}


def opening_ledger(stock_batch: DataFrame, now: dt.datetime) -> DataFrame:
    """One opening Stock In row per lot, from 0 to its initial quantity."""
    return stock_batch.select(
        "batch_id",
        F.lit("Stock In").alias("transaction_type"),
        F.col("initial_quantity").alias("quantity_change"),
        F.lit(0).alias("previous_quantity"),
        F.col("initial_quantity").alias("new_quantity"),
        F.lit("Supplier").alias("reference_type"),
        F.lit(None).cast("bigint").alias("reference_id"),
        F.lit("System").alias("performed_by"),
        F.lit(now).cast("timestamp_ntz").alias("transaction_date"),
    )


def stock_ledger_view(
    stock_movement: DataFrame,
    stock_batch: DataFrame,
    product: DataFrame,
    warehouse: DataFrame,
    n: int = 100,
    batch_id: int | None = None,
) -> DataFrame:
    """The ``n`` newest movements on known lots, or on one lot, with names and the signed change as text."""
    if batch_id is not None:
        stock_movement = stock_movement.where(F.col("batch_id") == batch_id)
    lots = stock_batch.select("batch_id", "product_id", "warehouse_id")
    m = _names(stock_movement.join(lots, "batch_id"), product, warehouse)
    top = m.orderBy(F.desc("event_time"), F.desc("movement_id")).limit(n)
    return global_positions(top, [F.desc("event_time"), F.desc("movement_id")], "position", partitions=1).select(
        F.col("position").cast("int").alias("position"),
        "movement_id",
        "batch_id",
        "product_name",
        "warehouse_name",
        "transaction_type",
        "quantity_change",
        signed_change_text(F.col("quantity_change")).alias("change_text"),
        "event_time",
        "status",
    ).orderBy("position")


def replay_movements(stock_movement: DataFrame, stock_batch: DataFrame) -> DataFrame:
    """Audit trail per lot from its initial quantity: COMMITTED moves the balance, others log before = after."""
    m = stock_movement.select("movement_id", "batch_id", "seq", "status", "quantity_change")
    lots = stock_batch.select("batch_id", "initial_quantity", "reorder_level")
    moved = F.when(F.col("status") == "COMMITTED", F.col("quantity_change")).otherwise(F.lit(0))
    m = running_total(m.withColumn("_moved", moved), "batch_id", "seq", "_moved", "_through", per_key=lots)
    after = F.col("initial_quantity").cast("bigint") + F.col("_through")
    return m.select(
        "movement_id",
        "batch_id",
        "seq",
        "status",
        (after - F.col("_moved")).alias("before_quantity"),
        after.alias("after_quantity"),
        "reorder_level",
    )


def lot_entries(stock_movement: DataFrame, lines: DataFrame) -> DataFrame:
    """Movements and sold lines as entries of one ledger, for tables and streams.

    Entries of a lot are ordered by ``entry_time`` (unknown times last), ``kind``
    (movements before sales) and ``source_id``. ``moved`` is what an entry does
    to the quantity, and ``restocks`` marks committed Stock In movements.
    """
    committed = F.col("status") == "COMMITTED"
    movements = stock_movement.select(
        "batch_id",
        F.lit(1).alias("kind"),
        "transaction_type",
        F.col("movement_id").alias("source_id"),
        F.col("event_time").alias("entry_time"),
        "quantity_change",
        F.when(committed, F.col("quantity_change")).otherwise(F.lit(0)).alias("moved"),
        (committed & (F.col("transaction_type") == "Stock In")).alias("restocks"),
    )
    sales = lines.where(F.col("batch_id").isNotNull()).select(
        "batch_id",
        F.lit(2).alias("kind"),
        F.lit("Sale").alias("transaction_type"),
        F.col("order_item_id").alias("source_id"),
        F.col("created_at").alias("entry_time"),
        (-F.col("quantity")).alias("quantity_change"),
        (-F.col("quantity")).alias("moved"),
        F.lit(False).alias("restocks"),
    )
    return movements.unionByName(sales)


def lot_ledger(stock_batch: DataFrame, stock_movement: DataFrame, lines: DataFrame) -> DataFrame:
    """Everything that happened to every lot, numbered from 1 in time order, with its quantity before and after.

    A lot starts with its opening Stock In; ``lot_entries`` follow in their
    order. Movements that weren't committed leave the quantity as it is.
    Entries of unknown lots are left out.
    """
    none = F.lit(None)
    opening = stock_batch.select(
        "batch_id",
        F.lit(0).alias("kind"),
        F.lit("Stock In").alias("transaction_type"),
        none.cast("bigint").alias("source_id"),
        none.cast("timestamp_ntz").alias("entry_time"),
        F.col("initial_quantity").alias("quantity_change"),
        F.col("initial_quantity").alias("moved"),
    )
    entries = opening.unionByName(lot_entries(stock_movement, lines).drop("restocks"))
    order = [F.least(F.col("kind"), F.lit(1)), F.asc_nulls_last("entry_time"), F.col("kind"), F.col("source_id")]
    lots = stock_batch.select("batch_id", *PAIR)
    return ordered_totals(entries, "batch_id", order, {"entry_no": F.lit(1), "new_quantity": "moved"}, per_key=lots).select(
        "batch_id",
        "entry_no",
        *PAIR,
        "transaction_type",
        "source_id",
        "entry_time",
        F.col("quantity_change").cast("int").alias("quantity_change"),
        (F.col("new_quantity") - F.col("moved")).alias("previous_quantity"),
        "new_quantity",
    )


def expired_lots(stock_batch: DataFrame, open_alerts: DataFrame, as_of: dt.date) -> DataFrame:
    """Lots to write off: expired before ``as_of`` and not empty, with the loss and whether an alert is due.

    ``open_alerts`` holds ``batch_id`` and ``alert_type`` of unresolved alerts.
    """
    told = open_alerts.where((F.col("alert_type") == "Out of Stock") & F.col("batch_id").isNotNull())
    lots = stock_batch.where((F.col("expiry_date") < F.lit(as_of)) & (F.col("current_quantity") > 0))
    return lots.join(told.select("batch_id", F.lit(True).alias("_told")).distinct(), "batch_id", "left").select(
        "batch_id",
        *PAIR,
        F.col("current_quantity").alias("previous_quantity"),
        (-F.col("current_quantity")).alias("quantity_change"),
        (F.col("current_quantity") * F.col("cost_price")).cast("decimal(22,2)").alias("loss_value"),
        F.col("_told").isNull().alias("alert_raised"),
    )


def write_off(stock_batch: DataFrame, expired: DataFrame, now: dt.datetime) -> dict[str, DataFrame]:
    """The lots after ``expired_lots`` were emptied, and an Expiry ledger row for each."""
    gone = expired.select("batch_id", F.lit(0).alias("_left"))
    lots = stock_batch.join(gone, "batch_id", "left").withColumn("current_quantity", F.coalesce("_left", "current_quantity"))
    ledger = expired.select(
        "batch_id",
        F.lit("Expiry").alias("transaction_type"),
        "quantity_change",
        F.col("previous_quantity").cast("bigint").alias("previous_quantity"),
        F.lit(0).cast("bigint").alias("new_quantity"),
        F.lit("System").alias("reference_type"),
        F.lit(None).cast("bigint").alias("reference_id"),
        F.lit("System").alias("performed_by"),
        F.lit(now).cast("timestamp_ntz").alias("transaction_date"),
    )
    return {"stock_batch": lots.select(*stock_batch.columns), "stock_ledger": ledger}


def closing_balances(stock_movement: DataFrame, stock_batch: DataFrame) -> DataFrame:
    """Closing balance per lot: initial quantity plus its committed movements (no ordering needed)."""
    moved = (
        stock_movement.where(F.col("status") == "COMMITTED")
        .groupBy("batch_id")
        .agg(F.sum("quantity_change").alias("_moved"))
    )
    return stock_batch.join(moved, "batch_id", "left").select(
        "batch_id",
        (F.col("initial_quantity").cast("bigint") + F.coalesce(F.col("_moved"), F.lit(0))).alias("closing_quantity"),
    )


def reconcile_stock(stock_batch: DataFrame, stock_movement: DataFrame, lines: DataFrame) -> DataFrame:
    """Per lot: initial + committed movements - sold, against the stored current quantity."""
    moved = (
        stock_movement.where(F.col("status") == "COMMITTED")
        .groupBy("batch_id")
        .agg(F.sum("quantity_change").alias("moved"))
    )
    sold = lines.where(F.col("batch_id").isNotNull()).groupBy("batch_id").agg(F.sum("quantity").alias("sold"))
    expected = (
        F.col("initial_quantity").cast("bigint")
        + F.coalesce(F.col("moved"), F.lit(0))
        - F.coalesce(F.col("sold"), F.lit(0))
    )
    return (
        stock_batch.select("batch_id", "initial_quantity", "current_quantity")
        .join(moved, "batch_id", "left")
        .join(sold, "batch_id", "left")
        .select(
            "batch_id",
            expected.alias("expected_quantity"),
            "current_quantity",
            (F.col("current_quantity") - expected).alias("discrepancy"),
        )
    )


def deduct_stock(stock_batch: DataFrame, lines: DataFrame) -> DataFrame:
    """Lots after subtracting sold quantities (summed per lot first, so a hot lot is one row)."""
    sold = lines.where(F.col("batch_id").isNotNull()).groupBy("batch_id").agg(F.sum("quantity").alias("_sold"))
    return (
        stock_batch.join(sold, "batch_id", "left")
        .withColumn("current_quantity", (F.col("current_quantity") - F.coalesce(F.col("_sold"), F.lit(0))).cast("int"))
        .drop("_sold")
    )


def deduct_inventory(inventory: DataFrame, lines: DataFrame, stock_batch: DataFrame) -> DataFrame:
    """The per-(store, product) aggregate after a sale: each line counts at its lot's store and its own product."""
    sold = (
        lines.where(F.col("batch_id").isNotNull())
        .join(stock_batch.select("batch_id", "warehouse_id"), "batch_id")
        .groupBy("warehouse_id", "product_id")
        .agg(F.sum("quantity").alias("_sold"))
    )
    out = inventory.join(sold, PAIR, "left")
    for c in ("total_quantity", "available_quantity"):
        out = out.withColumn(c, F.col(c) - F.coalesce(F.col("_sold"), F.lit(0)))
    return out.drop("_sold")
