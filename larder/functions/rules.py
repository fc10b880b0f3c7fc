"""Business classifications shared by several reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

LOW_STOCK_THRESHOLD = 20  # store-product availability at or below this is low
EXPIRING_SOON_DAYS = 3  # lot status window
PREMIUM_SPEND = 1000  # customer segment: spend above this is premium
REGULAR_ORDERS = 3  # customer segment: more orders than this is regular

# Alert severities, most severe first; anything else sorts after them.
SEVERITY_ORDER = ("Critical", "High", "Medium")


def stock_status(available: Column, threshold: int = LOW_STOCK_THRESHOLD) -> Column:
    """Out of Stock at 0, Low Stock at or below the threshold (negatives included), else In Stock."""
    return (
        F.when(available == 0, "Out of Stock")
        .when(available <= threshold, "Low Stock")
        .otherwise("In Stock")
    )


def batch_status(
    expiry: Column, current: Column, reorder_level: Column, as_of: dt.date, soon_days: int = EXPIRING_SOON_DAYS
) -> Column:
    """First that holds: Expired, Expiring Soon, Out of Stock, Low Stock, OK."""
    day = F.lit(as_of)
    return (
        F.when(expiry < day, "Expired")
        .when(expiry <= F.date_add(day, soon_days), "Expiring Soon")
        .when(current == 0, "Out of Stock")
        .when(current <= reorder_level, "Low Stock")
        .otherwise("OK")
    )


def customer_segment(total_orders: Column, total_spent: Column) -> Column:
    """First that holds: New (no orders), Premium (spend > 1000), Regular (> 3 orders), Occasional."""
    return (
        F.when(total_orders == 0, "New")
        .when(total_spent > PREMIUM_SPEND, "Premium")
        .when(total_orders > REGULAR_ORDERS, "Regular")
        .otherwise("Occasional")
    )


def severity_rank(severity: Column) -> Column:
    rank = F.lit(len(SEVERITY_ORDER))
    for i, s in reversed(list(enumerate(SEVERITY_ORDER))):
        rank = F.when(severity == s, i).otherwise(rank)
    return rank


def half_up_mean(total: Column, count: Column, scale: int = 2) -> Column:
    """Exact mean of integers rounded half away from zero to ``scale`` decimals, as ``decimal(20, scale)``.

    Integer arithmetic only: floor((2 * |total| * 10^s + count) / (2 * count)),
    signed and scaled back. NULL when count is 0.
    """
    m = 10**scale
    t = total.cast("bigint")
    num = F.lit(2 * m) * F.abs(t) + count
    den = F.lit(2) * count
    floor_q = ((num - F.pmod(num, den)).cast("decimal(38,0)") / den).cast("decimal(38,0)")
    signed = F.when(t < 0, -floor_q).otherwise(floor_q)
    return F.when(count > 0, (signed / F.lit(m)).cast(f"decimal(20,{scale})"))
