"""Order lifecycle: status events, courier dispatch and release, and the counters they drive.

Status events are applied as whole tables. Per-order "previous event" is a
chunked lag (``previous_value``), and per-order "latest event" an aggregate of
``max(struct(seq, ...))``, so neither needs all of one order's events in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.rules import half_up_mean
from larder.functions.sequences import match_by_rank, previous_value
from larder.functions.status import STAMP_FOR_STATUS, canonical_status, folded, is_allowed

STAMPS = tuple(STAMP_FOR_STATUS.values())


def free_couriers(courier: DataFrame) -> DataFrame:
    """Couriers who can take an order: active and exactly 'Available', with a store."""
    return courier.where(
        F.col("is_active") & (F.col("availability_status") == "Available") & F.col("assigned_warehouse_id").isNotNull()
    ).withColumnRenamed("assigned_warehouse_id", "warehouse_id")


def allocate_partners(orders: DataFrame, courier: DataFrame, now: dt.datetime) -> DataFrame:
    """Waiting orders (no courier, Placed or Confirmed) get their store's k-th best free courier.

    Orders rank by placement time then id; couriers by rating (high first),
    fewest deliveries, then id. Matched orders become Processing, confirmed
    at ``now``; the others keep their state and report No Available Partner.
    """
    waiting = orders.where(
        F.col("delivery_partner_id").isNull() & folded("order_status").isin("placed", "confirmed")
    ).select("order_id", "warehouse_id", "placed_at", "order_status", "confirmed_at")
    matched = match_by_rank(
        waiting.select("order_id", "warehouse_id", "placed_at"),
        free_couriers(courier).select("partner_id", "warehouse_id", "rating", "total_deliveries"),
        "warehouse_id",
        [F.asc("placed_at"), F.asc("order_id")],
        [F.desc_nulls_last("rating"), F.asc_nulls_last("total_deliveries"), F.asc("partner_id")],
    ).select("order_id", "partner_id")
    hit = F.col("partner_id").isNotNull()
    return waiting.join(matched, "order_id", "left").select(
        "order_id",
        F.col("partner_id").alias("delivery_partner_id"),
        F.when(hit, F.lit("Processing")).otherwise(F.col("order_status")).alias("order_status"),
        F.when(hit, F.lit(now).cast("timestamp_ntz")).otherwise(F.col("confirmed_at")).alias("confirmed_at"),
        F.when(hit, F.lit("Partner Allocated")).otherwise(F.lit("No Available Partner")).alias("outcome"),
    )


def mark_busy(courier: DataFrame, assigned_ids: DataFrame) -> DataFrame:
    """The courier table with the given partner ids set to Busy."""
    busy = assigned_ids.select(F.col("partner_id").alias("_busy")).distinct()
    return (
        courier.join(busy, courier["partner_id"] == busy["_busy"], "left")
        .withColumn(
            "availability_status",
            F.when(F.col("_busy").isNotNull(), F.lit("Busy")).otherwise(F.col("availability_status")),
        )
        .drop("_busy")
    )


def transitions(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Each event as (old_status, new_status) in canonical spelling, with allowed.

    old_status is the previous event's status by seq, or for an order's first
    event its stored status (NULL for unknown orders). Also carries whether
    the order is known.
    """
    stored = orders.select(
        "order_id", canonical_status("order_status").alias("_stored"), F.lit(True).alias("known_order")
    )
    e = events.select("event_id", "order_id", "seq", "event_time", canonical_status("new_status").alias("new_status"))
    e = previous_value(e, "order_id", "seq", "new_status", "_prev", "_first")
    return (
        e.join(stored, "order_id", "left")
        .withColumn("old_status", F.when(F.col("_first"), F.col("_stored")).otherwise(F.col("_prev")))
        .select(
            "event_id",
            "order_id",
            "seq",
            "event_time",
            "old_status",
            "new_status",
            is_allowed(F.col("old_status"), F.col("new_status")).alias("allowed"),
            F.coalesce(F.col("known_order"), F.lit(False)).alias("known_order"),
        )
    )


def validate_transitions(trans: DataFrame) -> DataFrame:
    return trans.select("event_id", "order_id", "old_status", "new_status", "allowed")


def delivered_changes(trans: DataFrame) -> DataFrame:
    """Changes into Delivered on known orders: new is Delivered and old is not (NULL old counts)."""
    return trans.where(
        F.col("known_order")
        & (F.col("new_status") == "Delivered")
        & (F.col("old_status").isNull() | (F.col("old_status") != "Delivered"))
    ).select("event_id", "order_id")


def update_customer_stats(shopper: DataFrame, orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Each shopper's stored counters plus their orders' changes into Delivered (NULL amounts add 0)."""
    add = (
        changes.join(orders.select("order_id", "customer_id", "total_amount"), "order_id")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(F.coalesce("total_amount", F.lit(0))).alias("_spend"))
    )
    return shopper.select("customer_id", "total_orders", "total_spent").join(add, "customer_id", "left").select(
        "customer_id",
        (F.col("total_orders") + F.coalesce(F.col("_n"), F.lit(0))).cast("int").alias("total_orders"),
        (F.col("total_spent") + F.coalesce(F.col("_spend"), F.lit(0))).cast("decimal(12,2)").alias("total_spent"),
    )


def update_partner_stats(courier: DataFrame, orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Each courier's stored delivery counters plus changes into Delivered on their orders."""
    add = (
        changes.join(orders.select("order_id", "delivery_partner_id"), "order_id")
        .where(F.col("delivery_partner_id").isNotNull())
        .groupBy(F.col("delivery_partner_id").alias("partner_id"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    n = F.coalesce(F.col("_n"), F.lit(0))
    return courier.select("partner_id", "total_deliveries", "successful_deliveries").join(
        add, "partner_id", "left"
    ).select(
        "partner_id",
        (F.col("total_deliveries") + n).cast("int").alias("total_deliveries"),
        (F.col("successful_deliveries") + n).cast("int").alias("successful_deliveries"),
    )


def delivery_ratings(feedback: DataFrame) -> DataFrame:
    """Valid courier ratings: delivery ratings with a courier and a rating from 1 to 5."""
    return feedback.where(
        (F.col("kind") == "delivery_rating") & F.col("delivery_partner_id").isNotNull() & F.col("rating").between(1, 5)
    ).select("feedback_id", F.col("delivery_partner_id").alias("partner_id"), "rating")


def rating_totals(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("partner_id").agg(
        F.sum("rating").cast("bigint").alias("rating_sum"), F.count(F.lit(1)).alias("rating_count")
    )


def apply_rating_totals(courier: DataFrame, totals: DataFrame) -> DataFrame:
    """Couriers with ratings get the exact mean rounded half up to 2 places; others keep theirs."""
    mean = half_up_mean(F.col("rating_sum"), F.col("rating_count"), 2)
    return courier.select("partner_id", "rating").join(totals, "partner_id", "left").select(
        "partner_id", F.coalesce(mean, F.col("rating")).cast("decimal(3,2)").alias("rating")
    )


def update_partner_ratings(courier: DataFrame, feedback: DataFrame) -> DataFrame:
    return apply_rating_totals(courier, rating_totals(delivery_ratings(feedback)))


def delivery_minutes(status: str = "order_status", placed: str = "placed_at", delivered: str = "delivered_at"):
    """Whole minutes from placement to delivery for delivered orders (elapsed seconds / 60, truncated)."""
    return F.when(
        (folded(status) == "delivered") & F.col(delivered).isNotNull(),
        F.timestamp_diff("MINUTE", F.col(placed), F.col(delivered)).cast("int"),
    )


def backfill_delivery_minutes(orders: DataFrame) -> DataFrame:
    return orders.select(
        "order_id",
        F.coalesce(delivery_minutes(), F.col("actual_delivery_time_minutes")).alias("actual_delivery_time_minutes"),
    )


def latest_per_order(events: DataFrame) -> DataFrame:
    """Per order: latest canonical status by seq, and the latest stamp time per lifecycle status."""
    status = canonical_status("new_status")
    aggs = [F.max(F.struct("seq", status.alias("s"))).alias("_latest"), F.max("seq").alias("last_seq")]
    for st, stamp in STAMP_FOR_STATUS.items():
        aggs.append(F.max(F.when(status == st, F.struct("seq", "event_time"))).alias(f"_{stamp}"))
    return events.groupBy("order_id").agg(*aggs)


def apply_status_events(orders: DataFrame, events: DataFrame) -> DataFrame:
    """The order snapshot brought up to date: latest status and lifecycle stamps per known order.

    Transitions are not validated; events for unknown orders are ignored.
    """
    latest = latest_per_order(events)
    cols = [
        F.when(F.col("_latest").isNotNull(), F.col("_latest.s")).otherwise(F.col("order_status")).alias("order_status")
    ]
    for stamp in STAMPS:
        cols.append(F.coalesce(F.col(f"_{stamp}.event_time"), F.col(stamp)).alias(stamp))
    keep = [c for c in orders.columns if c not in ("order_status", *STAMPS)]
    return orders.join(latest, "order_id", "left").select(*keep, *cols)


def with_latest_status(orders: DataFrame, events: DataFrame) -> DataFrame:
    """``orders`` with only their status brought up to date, for jobs that need no lifecycle stamps."""
    latest = events.groupBy("order_id").agg(F.max(F.struct("seq", canonical_status("new_status").alias("s"))).alias("_latest"))
    status = F.when(F.col("_latest").isNotNull(), F.col("_latest.s")).otherwise(F.col("order_status"))
    return orders.join(latest, "order_id", "left").withColumn("order_status", status).drop("_latest")


def release_partners(events: DataFrame, orders: DataFrame, courier: DataFrame) -> DataFrame:
    """Couriers of orders with a Delivered or Cancelled event become Available; others keep their status."""
    finished = events.where(folded("new_status").isin("delivered", "cancelled")).select("order_id").distinct()
    released = (
        orders.select("order_id", "delivery_partner_id")
        .where(F.col("delivery_partner_id").isNotNull())
        .join(finished, "order_id", "left_semi")
        .select(F.col("delivery_partner_id").alias("partner_id"))
        .distinct()
        .withColumn("_released", F.lit(True))
    )
    return courier.join(released, "partner_id", "left").select(
        "partner_id",
        F.when(F.col("_released"), F.lit("Available")).otherwise(F.col("availability_status")).alias(
            "availability_status"
        ),
    )


def order_state_after_events(orders: DataFrame, events: DataFrame, changes: DataFrame) -> DataFrame:
    """Refreshed status and stamps, delivery minutes over the refreshed state, and whether a delivery counted."""
    refreshed = apply_status_events(orders, events)
    counted = changes.select("order_id").distinct().withColumn("counted", F.lit(True))
    return refreshed.join(counted, "order_id", "left").select(
        "order_id",
        "order_status",
        *STAMPS,
        F.coalesce(delivery_minutes(), F.col("actual_delivery_time_minutes")).alias("actual_delivery_time_minutes"),
        F.coalesce(F.col("counted"), F.lit(False)).alias("counted"),
    )
