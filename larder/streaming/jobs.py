"""Continuous versions of the order and rating jobs (those on stock are in ``streaming.stock``).

Each job reads a table as a stream of files, keeps per-key state in the
checkpoint, writes every micro-batch through an idempotent sink, and has a
reader that turns the sink into the same table its batch twin computes.
Per-key logic uses ``applyInPandasWithState``, with the state of a range of
ids (``ID_RANGE`` lots or orders) in one row and each range processed with
vectorized pandas; events of a key are sorted by ``seq`` inside each micro-batch.
Order status and delivery counters merge by ``seq``, so their result is the same
however events are cut or ordered, and meet the order table only when their
result is read, so no micro-batch scans it. Counters use Spark's streaming
aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from larder.functions.status import STAMP_FOR_STATUS, canonical_status
from larder.operators import alerts as alert_ops
from larder.operators import lifecycle
from larder.streaming.common import batch_sink, latest_by, read_batches

STAMPS = tuple(STAMP_FOR_STATUS.values())
_TS = "timestamp_ntz"


def _none(v):
    return None if v is None or (not isinstance(v, str) and pd.isna(v)) else v


# ---------------------------------------------------------------- order status

# Keyed state is kept per range of ID_RANGE consecutive ids (orders, lots): ids are unique, so one
# state row never holds more than ID_RANGE keys, and each Python call handles a whole range with
# vectorized pandas instead of one call per key.
ID_RANGE = 1024

ARRIVAL = ["file_time", "file", "row"]  # the order in which events came, inside a micro-batch
_STATUS_COLS = ["last_seq", "order_status"] + [c for s in STAMPS for c in (f"{s}_seq", f"{s}_us")]
ORDER_STATE = (
    "seen_order array<long>, seen_seq array<long>, order_id array<long>, last_seq array<long>, order_status array<string>, "
    + ", ".join(f"{s}_seq array<long>, {s}_us array<long>" for s in STAMPS)
)
ORDER_OUT = (
    "kind string, order_id long, event_id long, seq long, order_status string, "
    + ", ".join(f"{s} {_TS}" for s in STAMPS)
)


def _nullable(values) -> list:
    return [None if v is None or (not isinstance(v, str) and pd.isna(v)) else v for v in values]


def _longs(values) -> list:
    """Integers or None: state arrays with NULLs come back as floats and must be saved as longs."""
    return [None if v is None or pd.isna(v) else int(v) for v in values]


def _state_values(st: pd.DataFrame, cols: list[str], strings: set[str]) -> list[list]:
    return [_nullable(st[c].tolist()) if c in strings else _longs(st[c].tolist()) for c in cols]


def _order_status_step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Merge a range of orders' events into (latest status by seq, latest stamp by seq per status).

    Every field is a "value at the largest seq", so the result does not
    depend on how events are cut into micro-batches or in which order they
    arrive. An event is late when one of its order with a larger seq arrived
    before it; a repeat, known by a seq seen before, changes and reports nothing.
    """
    frames = list(batches)
    ev = frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)
    ev = ev.sort_values(ARRIVAL).drop_duplicates(["order_id", "seq"])
    if state.exists:
        seen_order, seen_seq, *values = state.get
        seen = pd.MultiIndex.from_arrays([_longs(seen_order), _longs(seen_seq)])
        ev = ev[~pd.MultiIndex.from_frame(ev[["order_id", "seq"]]).isin(seen)]
        st = pd.DataFrame(dict(zip(["order_id", *_STATUS_COLS], values)))
    else:
        seen = pd.MultiIndex.from_arrays([[], []])
        st = pd.DataFrame({c: pd.Series(dtype="object") for c in ["order_id", *_STATUS_COLS]})
    # naive timestamps as microseconds, so the state holds plain integers
    ev = ev.assign(event_us=ev["event_time"].astype("datetime64[us]").astype("int64"))
    st = st.set_index("order_id").astype("object")
    prior = pd.to_numeric(ev["order_id"].map(st["last_seq"]), errors="coerce")
    largest = ev.groupby("order_id")["seq"].cummax().groupby(ev["order_id"]).shift()
    late = ev[(ev["seq"] < prior) | (ev["seq"] < largest)]
    fresh = ev[~(ev["seq"] < prior)]
    changed: set = set()
    if len(fresh):
        top = fresh.sort_values("seq").drop_duplicates("order_id", keep="last").set_index("order_id")
        st = st.reindex(st.index.union(top.index))
        st.loc[top.index, "last_seq"] = top["seq"].astype("object")
        st.loc[top.index, "order_status"] = top["new_status"].astype("object")
        changed.update(top.index)
    for status, stamp in STAMP_FOR_STATUS.items():
        hits = ev[ev["new_status"] == status]
        if not len(hits):
            continue
        best = hits.sort_values("seq").drop_duplicates("order_id", keep="last").set_index("order_id")
        st = st.reindex(st.index.union(best.index))
        cur = pd.to_numeric(st.loc[best.index, f"{stamp}_seq"], errors="coerce")
        better = (cur.isna() | (best["seq"] > cur)).to_numpy()
        idx = best.index[better]
        st.loc[idx, f"{stamp}_seq"] = best["seq"][better].astype("object")
        st.loc[idx, f"{stamp}_us"] = best["event_us"][better].astype("object")
        changed.update(idx)
    if len(ev):
        st = st.sort_index()
        seen_order, seen_seq = ([*_longs(seen.get_level_values(n)), *_longs(ev[c])] for n, c in enumerate(["order_id", "seq"]))
        state.update((seen_order, seen_seq, [int(i) for i in st.index], *_state_values(st, _STATUS_COLS, {"order_status"})))
    rows = {
        "kind": ["late"] * len(late),
        "order_id": late["order_id"].tolist(),
        "event_id": late["event_id"].tolist(),
        "seq": late["seq"].tolist(),
        "order_status": [None] * len(late),
        **{s: [None] * len(late) for s in STAMPS},
    }
    if changed:
        ch = st.loc[sorted(changed)]
        rows["kind"] += ["state"] * len(ch)
        rows["order_id"] += [int(i) for i in ch.index]
        rows["event_id"] += [None] * len(ch)
        rows["seq"] += _longs(ch["last_seq"].tolist())
        rows["order_status"] += _nullable(ch["order_status"].tolist())
        for s in STAMPS:
            rows[s] += _longs(ch[f"{s}_us"].tolist())
    if rows["kind"]:
        out = {k: pd.Series(v, dtype="object") for k, v in rows.items() if k not in STAMPS}
        for s in STAMPS:
            out[s] = pd.to_datetime(pd.Series(rows[s], dtype="Int64"), unit="us").astype("datetime64[us]")
        yield pd.DataFrame(out)


def start_order_status(
    events: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep each order's latest status and lifecycle stamps from the status event stream.

    ``events`` is read from Parquet files. Inside a micro-batch, events arrived
    in the order of the files' times and of their rows. Writes state rows (one
    per changed order per micro-batch) and late events to ``sink``;
    ``order_status_table`` merges them with the starting snapshot.
    """
    arrived = [F.col(f"_metadata.{name}").alias(column) for name, column in zip(("file_modification_time", "file_path", "row_index"), ARRIVAL)]
    ev = events.where(F.col("order_id").isNotNull()).select(
        "event_id", "order_id", "seq", "event_time", canonical_status("new_status").alias("new_status"), *arrived
    ).withColumn("id_range", F.floor(F.col("order_id") / F.lit(ID_RANGE)))
    states = (
        ev.groupBy("id_range")
        .applyInPandasWithState(_order_status_step, ORDER_OUT, ORDER_STATE, "update", GroupStateTimeout.NoTimeout)
    )
    return (
        states.writeStream.outputMode("update")
        .foreachBatch(batch_sink(sink))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def order_status_table(spark: SparkSession, orders: DataFrame, sink: str) -> DataFrame:
    """The order snapshot after the stream: latest applied state over the stored values."""
    rows = read_batches(spark, sink, ORDER_OUT)
    latest = latest_by(
        rows.where(F.col("kind") == "state").select("order_id", "seq", "order_status", *STAMPS, "micro_batch"),
        ["order_id"],
    ).select("order_id", F.lit(True).alias("_seen"), *[F.col(c).alias(f"_{c}") for c in ("order_status", *STAMPS)])
    o = orders.join(latest, "order_id", "left")
    return o.select(
        "order_id",
        F.when(F.col("_seen"), F.col("_order_status")).otherwise(F.col("order_status")).alias("order_status"),
        *[F.coalesce(F.col(f"_{s}"), F.col(s)).alias(s) for s in STAMPS],
    )


def late_events(spark: SparkSession, orders: DataFrame, sink: str) -> DataFrame:
    """Events of known orders that arrived after one with a larger seq."""
    late = read_batches(spark, sink, ORDER_OUT).where(F.col("kind") == "late").select("event_id", "order_id", "seq")
    return late.join(orders.select("order_id"), "order_id", "left_semi")


# ---------------------------------------------------------------- delivery counters

DELIVERY_STATE = (
    "order_id array<long>, changes array<long>, opens array<long>, event_order array<long>, event_seq array<long>, "
    "event_status array<string>"
)
CHANGE_OUT = "order_id long, changes long, opens long"


def _delivery_step(key, batches, state: GroupState):
    """Count each order's changes into Delivered over all its distinct events in seq order.

    The state of a range of order ids is every order's (seq, status) list,
    a handful of rows per order, and the counts emitted so far. A repeated
    event has a seq already in the list and is dropped. Orders that received
    events are recounted with vectorized pandas; when a count moves, the
    difference is emitted, so totals stay exact whatever order events arrive in.
    ``opens`` is 1 when an order's first event is into Delivered: whether that
    is a change depends on the stored status, which the reader knows.
    """
    frames = list(batches)
    ev = frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)
    new = ev[["order_id", "seq", "new_status"]].astype({"order_id": "int64", "seq": "int64"})
    if state.exists:
        ids, changes, opens, e_order, e_seq, e_status = state.get
        counts = pd.DataFrame({"changes": _longs(changes), "opens": _longs(opens)}, index=_longs(ids), dtype="int64")
        old = pd.DataFrame({"order_id": _longs(e_order), "seq": _longs(e_seq), "new_status": list(e_status)})
        every = pd.concat([old, new], ignore_index=True)
    else:
        counts, every = pd.DataFrame({"changes": [], "opens": []}, dtype="int64"), new
    every = every.drop_duplicates(["order_id", "seq"], keep="first").sort_values(["order_id", "seq"], kind="stable")
    touched = every[every["order_id"].isin(new["order_id"])]
    first = touched["order_id"].ne(touched["order_id"].shift(1))
    into = touched["new_status"].eq("Delivered")
    moved = into & ~first & touched["new_status"].shift(1).ne("Delivered")
    now = pd.DataFrame({"changes": moved, "opens": into & first}).groupby(touched["order_id"]).sum().astype("int64")
    delta = now - counts.reindex(now.index).fillna(0).astype("int64")
    counts = pd.concat([counts.drop(now.index, errors="ignore"), now]).sort_index()
    state.update((
        _longs(counts.index),
        _longs(counts["changes"]),
        _longs(counts["opens"]),
        _longs(every["order_id"]),
        _longs(every["seq"]),
        _nullable(every["new_status"].tolist()),
    ))
    delta = delta[(delta != 0).any(axis=1)]
    if len(delta):
        yield delta.rename_axis("order_id").reset_index()


def start_delivery_stats(
    events: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Changes into Delivered per order, counted once per change, from the status event stream.

    A repeated event carries its original's ``seq``, so keying each order's
    event list by ``seq`` drops repeated event ids across micro-batches.
    State is kept per range of ``ID_RANGE`` order ids, like the order status.
    """
    changes = (
        events.where(F.col("order_id").isNotNull())
        .select("order_id", "seq", canonical_status("new_status").alias("new_status"))
        .withColumn("id_range", F.floor(F.col("order_id") / F.lit(ID_RANGE)))
        .groupBy("id_range")
        .applyInPandasWithState(_delivery_step, CHANGE_OUT, DELIVERY_STATE, "append", GroupStateTimeout.NoTimeout)
    )
    return (
        changes.writeStream.outputMode("append")
        .foreachBatch(batch_sink(sink))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def delivery_changes(spark: SparkSession, orders: DataFrame, sink: str) -> DataFrame:
    """``orders`` that changed into Delivered, with the net number of ``changes`` (corrections add up).

    An order's first event counts unless the order was stored as Delivered.
    """
    net = read_batches(spark, sink, CHANGE_OUT).groupBy("order_id").agg(
        F.sum("changes").alias("_changes"), F.sum("opens").alias("_opens")
    )
    stored = F.coalesce(canonical_status("order_status") == "Delivered", F.lit(False))
    counted = F.col("_changes") + F.when(stored, F.lit(0)).otherwise(F.col("_opens"))
    return orders.join(net, "order_id").withColumn("changes", counted).where("changes > 0").drop("_changes", "_opens")


def customer_totals(spark: SparkSession, shopper: DataFrame, orders: DataFrame, sink: str) -> DataFrame:
    """Stored shopper counters plus the delivered orders counted by the stream."""
    add = (
        delivery_changes(spark, orders.select("order_id", "customer_id", "total_amount", "order_status"), sink)
        .groupBy("customer_id")
        .agg(
            F.sum("changes").alias("_n"),
            F.sum(F.col("changes") * F.coalesce(F.col("total_amount"), F.lit(0))).alias("_spend"),
        )
    )
    return shopper.select("customer_id", "total_orders", "total_spent").join(add, "customer_id", "left").select(
        "customer_id",
        (F.col("total_orders") + F.coalesce(F.col("_n"), F.lit(0))).cast("int").alias("total_orders"),
        (F.col("total_spent") + F.coalesce(F.col("_spend"), F.lit(0))).cast("decimal(12,2)").alias("total_spent"),
    )


def partner_totals(spark: SparkSession, courier: DataFrame, orders: DataFrame, sink: str) -> DataFrame:
    """Stored courier counters plus the delivered orders counted by the stream."""
    add = (
        delivery_changes(spark, orders.select("order_id", "delivery_partner_id", "order_status"), sink)
        .where(F.col("delivery_partner_id").isNotNull())
        .groupBy(F.col("delivery_partner_id").alias("partner_id"))
        .agg(F.sum("changes").alias("_n"))
    )
    n = F.coalesce(F.col("_n"), F.lit(0))
    return courier.select("partner_id", "total_deliveries", "successful_deliveries").join(
        add, "partner_id", "left"
    ).select(
        "partner_id",
        (F.col("total_deliveries") + n).cast("int").alias("total_deliveries"),
        (F.col("successful_deliveries") + n).cast("int").alias("successful_deliveries"),
    )


# ---------------------------------------------------------------- courier ratings

RATING_OUT = "partner_id long, rating_sum long, rating_count long"


def start_partner_ratings(
    feedback: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running rating sum and count per courier; a feedback id counts once across micro-batches."""
    totals = lifecycle.rating_totals(lifecycle.delivery_ratings(feedback).dropDuplicates(["feedback_id"]))
    return (
        totals.writeStream.outputMode("update")
        .foreachBatch(batch_sink(sink))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def ratings_table(spark: SparkSession, courier: DataFrame, sink: str) -> DataFrame:
    totals = latest_by(read_batches(spark, sink, RATING_OUT), ["partner_id"])
    return lifecycle.apply_rating_totals(courier, totals)


# ---------------------------------------------------------------- hourly order volume

VOLUME_OUT = "warehouse_id long, window_start timestamp_ntz, order_count long, revenue decimal(22,2)"


def start_order_volume(
    orders: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Orders and revenue per store and hour of placement; late-loaded orders update their own hour.

    No watermark: a window stays open for orders loaded any time later. The
    state is one row per (store, hour) plus the seen order ids.
    """
    volume = (
        orders.select("order_id", "warehouse_id", "placed_at", "total_amount")
        .dropDuplicates(["order_id"])
        .groupBy("warehouse_id", F.window("placed_at", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").cast("decimal(22,2)").alias("revenue"))
        .select("warehouse_id", F.col("w.start").alias("window_start"), "order_count", "revenue")
    )
    return (
        volume.writeStream.outputMode("update")
        .foreachBatch(batch_sink(sink))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def volume_table(spark: SparkSession, sink: str) -> DataFrame:
    return latest_by(read_batches(spark, sink, VOLUME_OUT), ["warehouse_id", "window_start"])


# ---------------------------------------------------------------- expiry alerts on arrival

EXPIRY_OUT = "batch_id long, warehouse_id long, product_id long, alert_type string, severity string, alert_message string"


def start_expiry_alerts(lots: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Expiring Soon alerts as lots arrive; each lot alerts at most once, also across restarts."""
    alerts = alert_ops.expiry_alerts(lots).dropDuplicates(["batch_id"])
    return (
        alerts.writeStream.outputMode("append")
        .foreachBatch(batch_sink(sink))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def expiry_table(spark: SparkSession, sink: str) -> DataFrame:
    return read_batches(spark, sink, EXPIRY_OUT).drop("micro_batch")
