"""Display text and alert messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CURRENCY = "₹"


def money_text(amount: Column) -> Column:
    """'₹' and the amount with exactly two decimals and no grouping; NULL shows as ₹0.00."""
    return F.concat(F.lit(CURRENCY), F.coalesce(amount, F.lit(0)).cast("decimal(22,2)").cast("string"))


def short_time_text(ts: Column) -> Column:
    """Day, English month abbreviation and 24-hour time, e.g. '03 Feb 10:30'."""
    return F.date_format(ts, "dd MMM HH:mm")


def signed_change_text(change: Column) -> Column:
    """'+5' for gains, '-2' for losses, '0' for no change."""
    return F.when(change > 0, F.concat(F.lit("+"), change.cast("string"))).otherwise(change.cast("string"))


def out_of_stock_message(batch_id: Column) -> Column:
    return F.concat(F.lit("CRITICAL: Batch "), batch_id.cast("string"), F.lit(" is completely out of stock."))


def low_stock_message(batch_id: Column, current: Column, level: Column) -> Column:
    return F.concat(
        F.lit("LOW STOCK: Batch "),
        batch_id.cast("string"),
        F.lit(" — Current: "),
        current.cast("string"),
        F.lit(", Reorder Level: "),
        level.cast("string"),
    )


def crossing_low_message(batch_id: Column, current: Column, level: Column) -> Column:
    return F.concat(
        F.lit("Product batch "),
        batch_id.cast("string"),
        F.lit(" is below reorder level. Current: "),
        current.cast("string"),
        F.lit(", Reorder Level: "),
        level.cast("string"),
    )


def crossing_out_message(batch_id: Column) -> Column:
    return F.concat(F.lit("Product batch "), batch_id.cast("string"), F.lit(" is out of stock"))


def expiry_message(batch_id: Column, expiry: Column, days: Column) -> Column:
    return F.concat(
        F.lit("Batch "),
        batch_id.cast("string"),
        F.lit(" expires on "),
        F.date_format(expiry, "yyyy-MM-dd"),
        F.lit(" ("),
        days.cast("string"),
        F.lit(" days remaining)"),
    )
