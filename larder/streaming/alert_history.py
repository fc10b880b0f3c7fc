"""Stock alerts that are raised, resolved by a restock and raised again, kept from movements and sold lines.

The entries of both streams make up each lot's ledger in time order. When some arrive late, the lot's
alerts are worked out again from the day on which the earliest of them falls, starting with the
alerts that were open then. Alerts that no longer hold are corrected or withdrawn.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.operators import alerts as alert_ops
from larder.operators.inventory import lot_entries
from larder.streaming.common import latest_by, read_batches
from larder.streaming.stock import LotLog, start

DAYS = 1  # covered by a chunk of the ledger
_UNDATED = 1 << 40  # the chunk of entries without a time, behind all others

# An alert is named by the entry that raised it (kind 1 and 2, as in the ledger) or by its own id if it was
# stored (kind 0). Withdrawn ones have no type.
_KEY = ["kind", "id"]
_ALERTS = "kind int, id bigint, batch_id bigint, alert_type string, created_at timestamp_ntz, resolved_at timestamp_ntz"
_ARROW = pa.schema(
    [("kind", pa.int32()), ("id", pa.int64()), ("batch_id", pa.int64()), ("alert_type", pa.string()), ("created_at", pa.timestamp("us")), ("resolved_at", pa.timestamp("us"))]
)


class EntryLog(LotLog):
    """Movements and sold lines in time order. A chunk covers ``width`` days, so its times are all known or all unknown."""

    columns = "kind int, source_id bigint, entry_time timestamp_ntz, restocks boolean"
    key = ["kind", "source_id"]
    order = ["entry_time", "kind", "source_id"]

    def day_chunk(self, time: str) -> Column:
        return F.coalesce(F.floor(F.unix_date(F.to_date(time)) / F.lit(self.rows.width)), F.lit(_UNDATED))

    def entries(self, rows: DataFrame) -> DataFrame:
        moved = F.col("moved").cast("bigint").alias("moved")
        return rows.select(*self.key, "entry_time", "restocks", "batch_id", moved, self.day_chunk("entry_time").alias("chunk"))


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Raise and resolve alerts along the steps of each lot, holding only the open alerts of one lot.

    A restock resolves what was created before it. Then a step may raise an
    alert, unless one of its type is open. Steps of kind 0 are alerts that are open already.
    """
    lot, still_open = None, []
    for batch in batches:
        done = []
        for step in batch.to_pylist():
            if step["batch_id"] != lot:
                done += still_open
                lot, still_open = step["batch_id"], []
            now = step.pop("restocks") and step["created_at"]
            if now:
                for alert in still_open:
                    if alert["created_at"] and alert["created_at"] < now:
                        alert["resolved_at"] = now
                        done.append(alert)
                still_open = [a for a in still_open if "resolved_at" not in a]
            kind = step["alert_type"]
            if kind and (step["kind"] == 0 or all(a["alert_type"] != kind for a in still_open)):
                still_open.append(step)
        yield pa.RecordBatch.from_pylist(done, _ARROW)
    yield pa.RecordBatch.from_pylist(still_open, _ARROW)


class AlertHistory:
    def __init__(self, path: str, stock_batch: DataFrame, inventory_alert: DataFrame, days: int = DAYS):
        self.path = f"{path}/alerts"
        self.ledger = EntryLog(f"{path}/ledger", days)
        self.stock_batch = stock_batch
        self.stored = inventory_alert.where((F.col("is_resolved") == F.lit(False)) & F.col("batch_id").isNotNull()).select(
            F.lit(0).alias("kind"), F.col("alert_id").alias("id"), "batch_id", "alert_type", "created_at"
        )

    def apply(self, entries: DataFrame, micro_batch: int) -> None:
        spark = entries.sparkSession
        self.ledger.apply(entries, micro_batch)
        touched, first = self.ledger.touched(spark, micro_batch)
        if first is None:  # only repeats
            return
        since = F.col("_from")
        written = latest_by(read_batches(spark, self.path, _ALERTS).where(F.col("micro_batch") < micro_batch), _KEY)
        resolved = written.where(F.col("kind") == 0).select(*_KEY, "resolved_at")
        known = self.stored.join(resolved, _KEY, "left").unionByName(written.where(F.col("kind") > 0)).join(touched, "batch_id")
        raised_before = (F.col("kind") == 0) | (self.ledger.day_chunk("created_at") < since)
        settled = raised_before & F.col("resolved_at").isNotNull() & (self.ledger.day_chunk("resolved_at") < since)
        undecided = known.where(~settled)
        already_open = undecided.where(raised_before & F.col("alert_type").isNotNull())

        fallen = alert_ops.fallen_to(F.col("before_quantity"), F.col("after_quantity"), F.col("reorder_level"))
        steps = (
            self.ledger.replayed(touched, first, self.stock_batch)
            .select("kind", F.col("source_id").alias("id"), "batch_id", fallen.alias("alert_type"), F.col("entry_time").alias("created_at"), "restocks")
            .where(F.col("restocks") | F.col("alert_type").isNotNull())
            .unionByName(already_open.select(*_KEY, "batch_id", "alert_type", "created_at", F.lit(False).alias("restocks")))
            .repartition("batch_id")
            .sortWithinPartitions("batch_id", F.col("kind") > 0, F.asc_nulls_last("created_at"), *_KEY)
        )
        values = F.struct("alert_type", "created_at", "resolved_at")
        before = undecided.select(*_KEY, F.col("batch_id").alias("_lot"), values.alias("_before"))
        changed = (
            steps.mapInArrow(_follow, _ALERTS)
            .join(before, _KEY, "full")
            .where(~values.eqNullSafe(F.col("_before")))
            .withColumn("batch_id", F.coalesce("batch_id", "_lot"))
            .drop("_lot", "_before")
        )
        changed.write.mode("overwrite").parquet(f"{self.path}/micro_batch={micro_batch}")


def start_alert_history(
    movements: DataFrame,
    lines: DataFrame,
    stock_batch: DataFrame,
    inventory_alert: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
    days: int = DAYS,
) -> StreamingQuery:
    """Raise and resolve stock alerts from the streams of movements and sold lines. ``alert_history_table`` reads them.

    A committed Stock In resolves the alerts of its lot that were created
    before it; the lot can then alert again. Repeated entries change nothing,
    and late ones count in their place. ``days`` must stay the same over the life of a sink.
    """
    return start(lot_entries(movements, lines), AlertHistory(sink, stock_batch, inventory_alert, days).apply, checkpoint, trigger)


def alert_history_table(spark: SparkSession, inventory_alert: DataFrame, sink: str) -> DataFrame:
    """Stored alerts and those raised so far, with when each was resolved."""
    alerts = latest_by(read_batches(spark, f"{sink}/alerts", _ALERTS), _KEY)
    now = alerts.where(F.col("kind") == 0).select(F.col("id").alias("alert_id"), F.col("resolved_at").alias("_resolved"))
    stored = inventory_alert.join(now, "alert_id", "left").select(
        "alert_id",
        F.lit(None).cast("bigint").alias("source_id"),
        "batch_id",
        "alert_type",
        "created_at",
        F.when(F.col("_resolved").isNotNull(), F.lit(True)).otherwise(F.col("is_resolved")).alias("is_resolved"),
        F.coalesce("_resolved", "resolved_at").alias("resolved_at"),
    )
    raised = alerts.where((F.col("kind") > 0) & F.col("alert_type").isNotNull()).select(
        F.lit(None).cast("bigint").alias("alert_id"),
        F.col("id").alias("source_id"),
        "batch_id",
        "alert_type",
        "created_at",
        F.col("resolved_at").isNotNull().alias("is_resolved"),
        "resolved_at",
    )
    return stored.unionByName(raised)
