"""Streaming jobs over several micro-batches, and across a stop and restart, equal their batch twins."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

import pyarrow.parquet as pq
import pytest

from larder.plans import alerts as alert_plans
from larder.plans import inventory as inventory_plans
from larder.plans import lifecycle as lifecycle_plans
from larder.sources.load import Tables
from larder.sources.schemas import schema
from larder.streaming import alert_history, jobs, stock
from larder.streaming.common import run_to_end, table_stream
from tests.oracle import assert_same_rows, duck
from larder.plans import streams as stream_plans


def _split(src: str, name: str, dest: str, parts: int = 3) -> list[str]:
    """Cut a table file into ``parts`` files in file order, with increasing modification times."""
    table = pq.read_table(f"{src}/{name}.parquet")
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    files = []
    for i in range(parts):
        f = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), f)
        os.utime(f, (1_000_000 + i * 100, 1_000_000 + i * 100))
        files.append(f)
    return files


def _jobs(spark, data_dir):
    t = Tables(spark, data_dir)
    orders = t.rows("order_header")
    return {
        "status": (
            "status_event",
            lambda s, sink, ck: jobs.start_order_status(s, sink, ck),
            lambda sink: jobs.order_status_table(spark, orders, sink),
            lifecycle_plans.APPLY_STATUS_EVENTS_SQL,
        ),
        "ledger": (
            "stock_movement",
            lambda s, sink, ck: stock.start_stock_ledger(s, sink, ck, width=60),
            lambda sink: stock.ledger_table(spark, t.rows("stock_batch"), sink),
            inventory_plans.REPLAY_MOVEMENTS_SQL,
        ),
        "alerts": (
            "stock_movement",
            lambda s, sink, ck: stock.start_stock_alerts(s, t.rows("stock_batch"), t.rows("inventory_alert"), sink, ck, width=60),
            lambda sink: stock.alerts_table(spark, sink),
            alert_plans.STOCK_ALERTS_SQL,
        ),
        "delivery": (
            "status_event",
            lambda s, sink, ck: jobs.start_delivery_stats(s, sink, ck),
            lambda sink: jobs.customer_totals(spark, t.rows("shopper"), orders, sink),
            lifecycle_plans.UPDATE_CUSTOMER_STATS_SQL,
        ),
        "courier deliveries": (
            "status_event",
            lambda s, sink, ck: jobs.start_delivery_stats(s, sink, ck),
            lambda sink: jobs.partner_totals(spark, t.rows("courier"), orders, sink),
            lifecycle_plans.UPDATE_PARTNER_STATS_SQL,
        ),
        "ratings": (
            "feedback",
            lambda s, sink, ck: jobs.start_partner_ratings(s, sink, ck),
            lambda sink: jobs.ratings_table(spark, t.rows("courier"), sink),
            lifecycle_plans.UPDATE_PARTNER_RATINGS_SQL,
        ),
        "volume": (
            "order_header",
            lambda s, sink, ck: jobs.start_order_volume(s, sink, ck),
            lambda sink: jobs.volume_table(spark, sink),
            stream_plans.STREAM_ORDER_VOLUME_SQL,
        ),
        "expiry": (
            "stock_batch",
            lambda s, sink, ck: jobs.start_expiry_alerts(s, sink, ck),
            lambda sink: jobs.expiry_table(spark, sink),
            alert_plans.EXPIRY_ALERTS_SQL,
        ),
    }


JOBS = ("status", "ledger", "alerts", "delivery", "courier deliveries", "ratings", "volume", "expiry")
CASES = [(job, dataset) for dataset in ("sf0.01", "odd") for job in JOBS]


@pytest.mark.parametrize("job,dataset", CASES)
def test_stream_over_batches_and_restart(spark, root, tmp_path, job, dataset):
    data_dir = os.path.join(root, dataset)
    table, start, read, sql = _jobs(spark, data_dir)[job]
    staged = tmp_path / "staged"
    staged.mkdir()
    files = _split(data_dir, table, str(staged))
    live = tmp_path / "live"
    live.mkdir()
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    # first run sees two files, one micro-batch each
    for f in files[:2]:
        shutil.copy2(f, live)
    q = start(table_stream(spark, str(live), table, 1), sink, ck)
    q.awaitTermination()
    assert q.exception() is None
    # a restart from the checkpoint picks up only the new file
    shutil.copy2(files[2], live)
    q = start(table_stream(spark, str(live), table, 1), sink, ck)
    q.awaitTermination()
    assert q.exception() is None
    assert_same_rows(read(sink), duck(data_dir), sql)


def test_two_streams_over_batches_and_restart(spark, root, tmp_path):
    """Store levels and alert histories read movements and lines side by side; both are stopped and go on."""
    data_dir = os.path.join(root, "odd")
    t = Tables(spark, data_dir)
    lots, alerts = t.rows("stock_batch"), t.rows("inventory_alert")
    files, live = {}, {}
    for name in ("stock_movement", "order_line"):
        for folders, part in ((files, "staged"), (live, "live")):
            folders[name] = tmp_path / part / name
            folders[name].mkdir(parents=True)
        files[name] = _split(data_dir, name, str(files[name]))
    jobs_of = {
        "levels": lambda streams, sink, ck: stock.start_inventory_levels(*streams, lots, sink, ck, width=500),
        "history": lambda streams, sink, ck: alert_history.start_alert_history(*streams, lots, alerts, sink, ck, days=20),
    }
    for run in (slice(0, 2), slice(2, 3)):
        for name in live:
            for f in files[name][run]:
                shutil.copy2(f, live[name])
        for job, start in jobs_of.items():
            q = start([table_stream(spark, str(live[n]), n, 1) for n in live], str(tmp_path / job), str(tmp_path / f"{job}-checkpoint"))
            q.awaitTermination()
            assert q.exception() is None
    assert_same_rows(stock.levels_table(spark, lots, str(tmp_path / "levels")), duck(data_dir), stream_plans.STREAM_INVENTORY_LEVELS_SQL)
    at_once = stream_plans.stream_alert_resolution(spark, data_dir)
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    assert rows(alert_history.alert_history_table(spark, alerts, str(tmp_path / "history"))) == rows(at_once)


def test_stream_checkout_equals_batch_checkout(spark, root, tmp_path):
    from larder.plans import checkout as checkout_plans
    from larder.streaming import checkout as sc

    data_dir = os.path.join(root, "sf0.01")
    staged = tmp_path / "staged"
    staged.mkdir()
    files = _split(data_dir, "cart_event", str(staged))
    live = tmp_path / "live"
    live.mkdir()
    job = sc.StreamCheckout(spark, Tables(spark, data_dir), str(tmp_path / "run"), checkout_plans.AS_OF,
                            dt.datetime(2026, 7, 1))
    ck = str(tmp_path / "ck")
    for f in files[:2]:
        shutil.copy2(f, live)
    q = sc.start_checkout(table_stream(spark, str(live), "cart_event", 1), job, ck)
    q.awaitTermination()
    assert q.exception() is None
    shutil.copy2(files[2], live)
    q = sc.start_checkout(table_stream(spark, str(live), "cart_event", 1), job, ck)
    q.awaitTermination()
    assert q.exception() is None
    got = sorted(tuple(r) for r in sc.results_table(spark, job).collect())
    want = sorted(tuple(r) for r in checkout_plans.checkout_orders(spark, data_dir).collect())
    assert got == want


@pytest.mark.parametrize("files_at_once", [1, 3])
def test_late_events_are_told_from_repeats(spark, tmp_path, files_at_once):
    at = dt.datetime(2026, 3, 1)
    event = lambda i, order, seq, status: (i, order, seq, status, at + dt.timedelta(minutes=seq), "app")
    files = [
        [event(1, 1, 1, "Confirmed"), event(2, 1, 3, "Packed"), event(3, 2, 5, "Delivered")],
        [event(2, 1, 3, "Packed"), event(4, 1, 2, "Processing"), event(1, 1, 1, "Confirmed")],  # made-up repeats and one late event
        [event(4, 1, 2, "Processing"), event(5, 2, 4, "Packed"), event(6, 1, 4, "Delivered")]
        + [event(7, 3, 1, "Packed"), event(8, 9, 2, "Packed"), event(9, 9, 1, "Packed")],
    ]
    folder = tmp_path / "events"
    for n, rows in enumerate(files):
        part = str(tmp_path / f"part{n}")
        spark.createDataFrame(rows, schema("status_event")).coalesce(1).write.parquet(part)
        folder.mkdir(exist_ok=True)
        (path,) = glob.glob(f"{part}/*.parquet")
        shutil.copy(path, folder / f"{n}.parquet")
        os.utime(folder / f"{n}.parquet", (1_700_000_000 + n, 1_700_000_000 + n))
    sink = str(tmp_path / "sink")
    run_to_end(jobs.start_order_status(table_stream(spark, str(folder), "status_event", files_at_once), sink, str(tmp_path / "ck")))
    stamps = ", ".join(f"{c} timestamp_ntz" for c in jobs.STAMPS)
    orders = spark.createDataFrame([(n, *[None] * 5) for n in (1, 2, 3)], f"order_id bigint, order_status string, {stamps}")
    assert sorted(r.event_id for r in jobs.late_events(spark, orders, sink).collect()) == [4, 5]  # order 9 is unknown
    got = {r.order_id: (r.order_status, r.packed_at) for r in jobs.order_status_table(spark, orders, sink).collect()}
    minute = lambda n: at + dt.timedelta(minutes=n)
    assert got == {1: ("Delivered", minute(3)), 2: ("Delivered", minute(4)), 3: ("Packed", minute(1))}
