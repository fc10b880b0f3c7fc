"""Order states, the allowed transitions between them, and status text clean-up."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight order states, in lifecycle order.
ORDER_STATUSES = (
    "Placed",
    "Confirmed",
    "Processing",
    "Packed",
    "Out for Delivery",
    "Delivered",
    "Cancelled",
    "Returned",
)

# Allowed (old, new) status changes of the order state machine.
ALLOWED_TRANSITIONS = (
    ("Placed", "Confirmed"),
    ("Confirmed", "Processing"),
    ("Processing", "Packed"),
    ("Packed", "Out for Delivery"),
    ("Out for Delivery", "Delivered"),
    ("Placed", "Cancelled"),
    ("Confirmed", "Cancelled"),
    ("Processing", "Cancelled"),
)

# Statuses an order still being worked on can have (the dashboard's "active").
ACTIVE_STATUSES = ("Placed", "Confirmed", "Processing", "Packed")

# Lifecycle stamp column set when an order enters a status.
STAMP_FOR_STATUS = {
    "Packed": "packed_at",
    "Out for Delivery": "dispatched_at",
    "Delivered": "delivered_at",
    "Cancelled": "cancelled_at",
}

PAYMENT_STATUSES = ("Pending", "Paid", "Failed", "Refunded")


def folded(c: Column | str) -> Column:
    """Status text trimmed and lower-cased, for case- and space-insensitive tests."""
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


def canonical_status(c: Column | str) -> Column:
    """Map status text to its canonical spelling, ignoring case and edge spaces; unknown text is NULL."""
    f = folded(c)
    expr = None
    for s in ORDER_STATUSES:
        expr = (F.when(f == s.lower(), F.lit(s))) if expr is None else expr.when(f == s.lower(), F.lit(s))
    return expr


def is_allowed(old: Column, new: Column) -> Column:
    """True when (old, new) is an allowed change; False otherwise, also for NULLs."""
    terms = [(old == a) & (new == b) for a, b in ALLOWED_TRANSITIONS]
    return F.coalesce(reduce(lambda x, y: x | y, terms), F.lit(False))
