"""Stock alerts: raising on quantity changes, threshold crossings, expiry, feeds and resolution."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.rules import severity_rank
from larder.functions.sequences import append_with_ids, global_positions
from larder.functions.text import (
    crossing_low_message,
    crossing_out_message,
    expiry_message,
    low_stock_message,
    out_of_stock_message,
)

OUT_OF_STOCK = ("Out of Stock", "Critical")
LOW_STOCK = ("Low Stock", "High")
EXPIRING = ("Expiring Soon", "High")


def quantity_changes(replayed: DataFrame) -> DataFrame:
    """Committed changes of lot stock from ``replay_movements``: (movement, lot, seq, old, new, level)."""
    return replayed.where(F.col("status") == "COMMITTED").select(
        "movement_id",
        "batch_id",
        "seq",
        F.col("before_quantity").alias("old_quantity"),
        F.col("after_quantity").alias("new_quantity"),
        F.col("reorder_level").alias("level"),
    )


def fallen_to(old: Column, new: Column, level: Column) -> Column:
    """The type of alert due when a lot's quantity changes: fallen to zero, or to its level but not to zero; else NULL."""
    return F.when((new == 0) & (old > 0), F.lit(OUT_OF_STOCK[0])).when((new > 0) & (new <= level) & (old > level), F.lit(LOW_STOCK[0]))


def stock_alerts(changes: DataFrame, inventory_alert: DataFrame) -> DataFrame:
    """Alerts on quantity changes, quiet while an alert of the same type is open for the lot.

    Out of Stock when the lot falls to 0; otherwise Low Stock when it falls
    from above its level to at or below it (staying above 0). Only the first
    qualifying change per (lot, type) alerts: one aggregate, no window.
    """
    old, new, level = F.col("old_quantity"), F.col("new_quantity"), F.col("level")
    candidates = changes.where(new != old).withColumn("alert_type", fallen_to(old, new, level)).where(F.col("alert_type").isNotNull())
    open_alerts = (
        inventory_alert.where((F.col("is_resolved") == F.lit(False)) & F.col("batch_id").isNotNull())
        .select("batch_id", "alert_type")
        .distinct()
    )
    first = (
        candidates.join(open_alerts, ["batch_id", "alert_type"], "left_anti")
        .groupBy("batch_id", "alert_type")
        .agg(F.min(F.struct("seq", "new_quantity", "level")).alias("c"))
    )
    b = F.col("batch_id")
    return first.select(
        "batch_id",
        "alert_type",
        F.when(F.col("alert_type") == OUT_OF_STOCK[0], F.lit(OUT_OF_STOCK[1])).otherwise(F.lit(LOW_STOCK[1])).alias(
            "severity"
        ),
        F.col("c.seq").alias("seq"),
        F.when(F.col("alert_type") == OUT_OF_STOCK[0], out_of_stock_message(b))
        .otherwise(low_stock_message(b, F.col("c.new_quantity"), F.col("c.level")))
        .alias("alert_message"),
    )


def threshold_crossings(changes: DataFrame) -> DataFrame:
    """Every reorder-level and zero crossing, unsuppressed; a fall from above the level to 0 gives both."""
    old, new, level, b = F.col("old_quantity"), F.col("new_quantity"), F.col("level"), F.col("batch_id")
    low = F.when(
        (new <= level) & (old > level),
        F.struct(
            F.lit(LOW_STOCK[0]).alias("alert_type"),
            F.lit(LOW_STOCK[1]).alias("severity"),
            crossing_low_message(b, new, level).alias("alert_message"),
        ),
    )
    out = F.when(
        (new == 0) & (old > 0),
        F.struct(
            F.lit(OUT_OF_STOCK[0]).alias("alert_type"),
            F.lit(OUT_OF_STOCK[1]).alias("severity"),
            crossing_out_message(b).alias("alert_message"),
        ),
    )
    return (
        changes.select("movement_id", "batch_id", F.explode(F.array_compact(F.array(low, out))).alias("a"))
        .select("movement_id", "batch_id", "a.alert_type", "a.severity", "a.alert_message")
    )


def expiry_alerts(stock_batch: DataFrame) -> DataFrame:
    """Lots that arrive with 1 to 3 days of shelf life left (stateless, so it also runs on a stream)."""
    days = F.datediff(F.col("expiry_date"), F.to_date(F.col("created_at")))
    return stock_batch.where(days.between(1, 3)).select(
        "batch_id",
        "warehouse_id",
        "product_id",
        F.lit(EXPIRING[0]).alias("alert_type"),
        F.lit(EXPIRING[1]).alias("severity"),
        expiry_message(F.col("batch_id"), F.col("expiry_date"), days).alias("alert_message"),
    )


def feed_order() -> list:
    """Critical, High, Medium, then others; newest first; larger id first."""
    return [F.col("_sev"), F.desc_nulls_last("created_at"), F.desc("alert_id")]


def _feed(inventory_alert: DataFrame, warehouse: DataFrame, product: DataFrame) -> DataFrame:
    return (
        inventory_alert.join(warehouse.select("warehouse_id", F.col("name").alias("warehouse_name")), "warehouse_id")
        .join(product.select("product_id", F.col("name").alias("product_name")), "product_id", "left")
        .withColumn("_sev", severity_rank(F.col("severity")))
    )


def alert_feed(inventory_alert: DataFrame, warehouse: DataFrame, product: DataFrame) -> DataFrame:
    """Alerts of known stores, most severe first, then newest, numbered from 1."""
    return (
        global_positions(_feed(inventory_alert, warehouse, product), feed_order(), "position")
        .select(
            "position",
            "alert_id",
            "warehouse_name",
            "product_name",
            "alert_type",
            "severity",
            "alert_message",
            "is_resolved",
            "created_at",
        )
        .orderBy("position")
    )


def dashboard_alerts(
    inventory_alert: DataFrame, warehouse: DataFrame, product: DataFrame, n: int = 8, message_chars: int = 80
) -> DataFrame:
    """The ``n`` top open alerts in feed order, messages cut to ``message_chars`` characters (a top-k)."""
    top = (
        _feed(inventory_alert.where(F.col("is_resolved") == F.lit(False)), warehouse, product)
        .orderBy(*feed_order())
        .limit(n)
    )
    return (
        global_positions(top, feed_order(), "position", partitions=1)
        .select(
            F.col("position").cast("int").alias("position"),
            "alert_id",
            "warehouse_name",
            "product_name",
            "alert_type",
            "severity",
            F.substring("alert_message", 1, message_chars).alias("alert_message"),
            "created_at",
        )
        .orderBy("position")
    )


def resolve_alerts(inventory_alert: DataFrame, stock_movement: DataFrame, now: dt.datetime) -> DataFrame:
    """Open alerts on lots restocked (committed Stock In) after the alert was raised become resolved at ``now``."""
    last_in = (
        stock_movement.where((F.col("status") == "COMMITTED") & (F.col("transaction_type") == "Stock In"))
        .groupBy("batch_id")
        .agg(F.max("event_time").alias("_last_in"))
    )
    hit = (
        (F.col("is_resolved") == F.lit(False))
        & F.col("batch_id").isNotNull()
        & (F.col("_last_in") > F.col("created_at"))
    )
    hit = F.coalesce(hit, F.lit(False))
    return inventory_alert.join(last_in, "batch_id", "left").select(
        "alert_id",
        F.when(hit, F.lit(True)).otherwise(F.col("is_resolved")).alias("is_resolved"),
        F.when(hit, F.lit(now).cast("timestamp_ntz")).otherwise(F.col("resolved_at")).alias("resolved_at"),
    )


def new_alert_rows(raised: DataFrame, stock_batch: DataFrame, now: dt.datetime) -> DataFrame:
    """Alerts from ``stock_alerts`` shaped as unresolved inventory_alert rows (ids are assigned on append)."""
    return raised.join(stock_batch.select("batch_id", "warehouse_id", "product_id"), "batch_id").select(
        "warehouse_id",
        "product_id",
        "batch_id",
        "alert_type",
        "alert_message",
        "severity",
        F.lit(False).alias("is_resolved"),
        F.lit(None).cast("timestamp_ntz").alias("resolved_at"),
        F.lit(now).cast("timestamp_ntz").alias("created_at"),
    )


def append_alerts(inventory_alert: DataFrame, raised: DataFrame) -> DataFrame:
    """The alert table with the rows of ``new_alert_rows`` added, numbered after its largest id."""
    numbered = append_with_ids(
        inventory_alert.select("alert_id"),
        raised.select(F.lit(None).cast("bigint").alias("alert_id"), *raised.columns),
        "alert_id",
        [F.asc("batch_id"), F.asc("alert_type")],
    )
    return inventory_alert.unionByName(numbered.select(*inventory_alert.columns))
