"""Stock kept current from streams whose rows may arrive late, repeated and in any order.

The ledger of a lot is kept in chunks of the movements' ``seq``. Each row knows its running total
within the chunk, and each chunk its sum. A late movement therefore changes rows of one chunk and one
sum; the balances of everything after it follow from the sums when the ledger is read. Alerts are
decided again from the first chunk of a lot that changed, and those already written are
corrected or withdrawn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.operators import alerts as alert_ops
from larder.streaming.common import latest_by, read_batches
from larder.streaming.logs import ChunkLog, SummedLog

CHUNK = 1 << 20
_ALERTS = "batch_id bigint, alert_type string, severity string, seq bigint, alert_message string"
_CHANGES = "kind string, id bigint, batch_id bigint, product_id bigint, change bigint, restocked_at timestamp_ntz"
_LEVELS = "warehouse_id bigint, product_id bigint, change bigint, restocked_at timestamp_ntz"


def start(stream: DataFrame, step, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return (
        stream.writeStream.foreachBatch(step)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


# ---------------------------------------------------------------- ledger


class LotLog:
    """Entries of all lots with running totals, under ``path``.

    A subclass names its ``columns``, the ``key`` that tells repeated entries,
    and the ``order`` of a lot's entries, which must agree with their chunks.
    """

    columns: str
    key: list[str]
    order: list[str]

    def __init__(self, path: str, width: int = CHUNK):
        self.rows = ChunkLog(f"{path}/rows", f"{self.columns}, batch_id bigint, moved bigint, through bigint, is_new boolean", width)
        self.sums = SummedLog(f"{path}/sums", "batch_id bigint, chunk bigint, moved bigint", ["batch_id", "chunk"], ["moved"])

    def entries(self, rows: DataFrame) -> DataFrame:
        """What arrives, with this log's columns, ``batch_id``, ``moved`` and ``chunk``."""
        raise NotImplementedError

    def apply(self, arrived: DataFrame, micro_batch: int) -> None:
        """Add the entries that aren't there yet, and correct the running totals behind them."""
        spark = arrived.sparkSession
        came = self.entries(arrived).dropDuplicates(self.key).persist()
        lots = came.select("chunk", "batch_id").distinct()
        chunks = [r.chunk for r in came.select("chunk").distinct().collect()]
        known = latest_by(self.rows.read(spark, micro_batch, chunks).join(lots, ["chunk", "batch_id"], "left_semi"), self.key)
        new = came.join(known, self.key, "left_anti").withColumns({"through": F.lit(None).cast("bigint"), "is_new": F.lit(True)})
        order = Window.partitionBy("batch_id", "chunk").orderBy(*self.order).rowsBetween(Window.unboundedPreceding, 0)
        changed = (
            known.withColumn("is_new", F.lit(False))
            .unionByName(new)
            .withColumn("_now", F.sum("moved").over(order))
            .where(F.col("is_new") | (F.col("through") != F.col("_now")))
            .withColumn("through", F.col("_now"))
            .drop("_now")
        )
        self.rows.write(changed, micro_batch)
        self.sums.add(self.new_rows(spark, micro_batch), micro_batch)
        came.unpersist()

    def new_rows(self, spark: SparkSession, micro_batch: int) -> DataFrame:
        """The entries that a micro-batch added, without repeats and corrections."""
        return self.rows.read(spark).where((F.col("micro_batch") == micro_batch) & F.col("is_new"))

    def touched(self, spark: SparkSession, micro_batch: int) -> tuple[DataFrame, int | None]:
        """Lots that a micro-batch added entries to, each with the first chunk that changed, and the smallest such chunk."""
        lots = self.new_rows(spark, micro_batch).groupBy("batch_id").agg(F.min("chunk").alias("_from"))
        return lots, lots.agg(F.min("_from")).first()[0]

    def balances(self, rows: DataFrame, stock_batch: DataFrame) -> DataFrame:
        """``rows`` of this log with the quantity of their lot before and after, and its reorder level.

        Rows of lots that ``stock_batch`` lacks are left out.
        """
        before = Window.partitionBy("batch_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
        lots = stock_batch.select("batch_id", "initial_quantity", "reorder_level")
        starts = self.sums.read(rows.sparkSession).join(lots, "batch_id").select(
            "batch_id", "chunk", "reorder_level", (F.col("initial_quantity") + F.coalesce(F.sum("moved").over(before), F.lit(0))).alias("_start")
        )
        after = F.col("_start") + F.col("through")
        return (
            latest_by(rows, self.key)
            .join(starts, ["batch_id", "chunk"])
            .withColumns({"before_quantity": after - F.col("moved"), "after_quantity": after})
            .drop("chunk", "moved", "through", "is_new", "_start")
        )

    def replayed(self, touched: DataFrame, first: int, stock_batch: DataFrame) -> DataFrame:
        """``balances`` of the touched lots' entries from the first chunk that changed."""
        behind = self.rows.read(touched.sparkSession).where(F.col("chunk") >= first)
        return self.balances(
            behind.join(touched, "batch_id").where(F.col("chunk") >= F.col("_from")).drop("_from"),
            stock_batch.join(touched, "batch_id", "left_semi"),
        )


class MovementLog(LotLog):
    """Movements in the order of their ``seq``."""

    columns = "movement_id bigint, seq bigint, status string"
    key = ["movement_id"]
    order = ["seq", "movement_id"]

    def entries(self, rows: DataFrame) -> DataFrame:
        moved = F.when(F.col("status") == "COMMITTED", F.col("quantity_change")).otherwise(F.lit(0))
        return rows.select("movement_id", "seq", "status", "batch_id", moved.cast("bigint").alias("moved"), self.rows.chunk("seq").alias("chunk"))


def start_stock_ledger(
    movements: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None, width: int = CHUNK
) -> StreamingQuery:
    """Keep the ledger of all lots from the movement stream. ``ledger_table`` reads it.

    A repeated movement changes nothing, and one that arrives after others of
    its lot with a larger ``seq`` corrects theirs. ``width`` is the range of
    ``seq`` values in a chunk and must stay the same over the life of a sink.
    """
    return start(movements, MovementLog(sink, width).apply, checkpoint, trigger)


def ledger_table(spark: SparkSession, stock_batch: DataFrame, sink: str) -> DataFrame:
    """Every movement so far on a known lot, with its quantity before and after."""
    log = MovementLog(sink)
    return log.balances(log.rows.read(spark), stock_batch).select(
        "movement_id", "batch_id", "seq", "status", "before_quantity", "after_quantity"
    )


# ---------------------------------------------------------------- alerts


class AlertLog:
    """Low-stock and out-of-stock alerts, decided on top of a ``MovementLog``. An alert without ``seq`` is withdrawn."""

    def __init__(self, path: str, stock_batch: DataFrame, inventory_alert: DataFrame, width: int = CHUNK):
        self.path = f"{path}/alerts"
        self.ledger = MovementLog(f"{path}/ledger", width)
        self.stock_batch, self.inventory_alert = stock_batch, inventory_alert

    def apply(self, movements: DataFrame, micro_batch: int) -> None:
        spark = movements.sparkSession
        self.ledger.apply(movements, micro_batch)
        touched, first = self.ledger.touched(spark, micro_batch)
        if first is None:  # only repeats
            return
        # What was decided in a lot's chunks before the first changed one still holds.
        replayed = self.ledger.replayed(touched, first, self.stock_batch)
        raised = alert_ops.stock_alerts(alert_ops.quantity_changes(replayed), self.inventory_alert)
        written = latest_by(read_batches(spark, self.path, _ALERTS).where(F.col("micro_batch") < micro_batch), ["batch_id", "alert_type"])
        old = written.join(touched, "batch_id").select(
            "batch_id", "alert_type", F.struct("seq", "alert_message").alias("_old"), (F.col("seq") < F.col("_from") * self.ledger.rows.width).alias("_holds")
        )
        same = F.struct("seq", "alert_message").eqNullSafe(F.col("_old"))
        changed = raised.join(old, ["batch_id", "alert_type"], "full").where(~F.coalesce("_holds", F.lit(False)) & ~same)
        changed.drop("_old", "_holds").write.mode("overwrite").parquet(f"{self.path}/micro_batch={micro_batch}")


def start_stock_alerts(
    movements: DataFrame,
    stock_batch: DataFrame,
    inventory_alert: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
    width: int = CHUNK,
) -> StreamingQuery:
    """Alert on each lot's first fall to its reorder level and to zero, unless such an alert is open. ``alerts_table`` reads them.

    The first fall is the one with the smallest ``seq``. When a late movement
    changes which one that is, the alert is changed, added or withdrawn.
    """
    return start(movements, AlertLog(sink, stock_batch, inventory_alert, width).apply, checkpoint, trigger)


def alerts_table(spark: SparkSession, sink: str) -> DataFrame:
    """The alerts that hold after all movements so far."""
    return latest_by(read_batches(spark, f"{sink}/alerts", _ALERTS), ["batch_id", "alert_type"]).where(F.col("seq").isNotNull())


# ---------------------------------------------------------------- store levels


def stock_changes(movements: DataFrame, lines: DataFrame) -> DataFrame:
    """Committed movements and sold lines as changes of lots, each named by ``kind`` and ``id``.

    A line counts for its own product and a movement for its lot's, so ``product_id`` is null for movements.
    """
    moved = movements.where(F.col("status") == "COMMITTED").select(
        F.lit("movement").alias("kind"),
        F.col("movement_id").alias("id"),
        "batch_id",
        F.lit(None).cast("bigint").alias("product_id"),
        F.col("quantity_change").cast("bigint").alias("change"),
        F.when(F.col("transaction_type") == "Stock In", F.col("event_time")).alias("restocked_at"),
    )
    sold = lines.where(F.col("batch_id").isNotNull()).select(
        F.lit("line").alias("kind"),
        F.col("order_item_id").alias("id"),
        "batch_id",
        "product_id",
        (-F.col("quantity")).cast("bigint").alias("change"),
        F.lit(None).cast("timestamp_ntz").alias("restocked_at"),
    )
    return moved.unionByName(sold)


class LevelLog:
    """Changes of every store's stock per product, with the ids of all that was counted, filed by ranges of ids."""

    def __init__(self, path: str, stock_batch: DataFrame | None = None, width: int = CHUNK):
        self.counted = ChunkLog(f"{path}/counted", _CHANGES, width)
        self.levels = SummedLog(f"{path}/levels", _LEVELS, ["warehouse_id", "product_id"], ["change"], ("restocked_at",))
        self.stock_batch = stock_batch

    def apply(self, changes: DataFrame, micro_batch: int) -> None:
        spark = changes.sparkSession
        came = changes.dropDuplicates(["kind", "id"]).withColumn("chunk", self.counted.chunk("id")).persist()
        chunks = [r.chunk for r in came.select("chunk").distinct().collect()]
        known = self.counted.read(spark, micro_batch, chunks).select("chunk", "kind", "id")
        self.counted.write(came.join(known, ["chunk", "kind", "id"], "left_anti"), micro_batch)
        came.unpersist()
        new = self.counted.read(spark).where(F.col("micro_batch") == micro_batch)
        lots = self.stock_batch.select("batch_id", "warehouse_id", F.col("product_id").alias("_held"))
        self.levels.add(new.join(lots, "batch_id").withColumn("product_id", F.coalesce("product_id", "_held")), micro_batch)


def start_inventory_levels(
    movements: DataFrame,
    lines: DataFrame,
    stock_batch: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
    width: int = CHUNK,
) -> StreamingQuery:
    """Keep every store's stock per product from the streams of movements and of sold lines. ``levels_table`` reads it.

    Every movement and line counts once, however often and in whatever order
    it arrives. ``width`` is the range of ids that are filed together and must
    stay the same over the life of a sink.
    """
    return start(stock_changes(movements, lines), LevelLog(sink, stock_batch, width).apply, checkpoint, trigger)


def levels_table(spark: SparkSession, stock_batch: DataFrame, sink: str) -> DataFrame:
    """Stock per store and product that has a lot there, after everything that arrived so far."""
    pair = ["warehouse_id", "product_id"]
    opening = stock_batch.groupBy(*pair).agg(
        F.sum("initial_quantity").alias("_opening"), F.coalesce(F.sum("reserved_quantity"), F.lit(0)).alias("reserved_quantity")
    )
    total = F.col("_opening") + F.coalesce(F.col("change"), F.lit(0))
    return opening.join(LevelLog(sink).levels.read(spark), pair, "left").select(
        *pair,
        total.alias("total_quantity"),
        "reserved_quantity",
        (total - F.col("reserved_quantity")).alias("available_quantity"),
        F.col("restocked_at").alias("last_restocked_at"),
    )
