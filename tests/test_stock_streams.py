"""Stock streams on made-up movements in random order, with repeats, small chunks and repeated micro-batches."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from larder.operators import alerts as alert_ops
from larder.operators import inventory as inventory_ops
from larder.streaming import alert_history, stock
from larder.streaming.logs import SummedLog

START = dt.datetime(2026, 5, 1)
WIDTH = 16


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def tables(spark):
    """A few lots, one with most movements; quantities hover around the reorder level and zero."""
    r = random.Random(8)
    lots = [(b, 1 + b % 2, 10 + b % 3, r.randint(3, 12), r.choice([None, 0, 2]), r.choice([None, 3, 5])) for b in range(1, 7)]
    moves = []
    for n in range(1, 161):
        change = r.choice([-4, -3, -2, -1, -1, 0, 2, 4, 5])
        kind = "Stock In" if change > 0 else "Damage"
        moves.append((n, r.choice([1, 1, 1, 2, 3, 4, 99]), n, START + dt.timedelta(hours=n), kind, change, r.choice(["COMMITTED"] * 4 + ["ROLLED BACK"])))
    sold = [(1000 + n, r.choice([1, 1, 2, 5, 98, None]), r.choice([10, 11, 12]), r.randint(-1, 4)) for n in range(120)]
    alerts = [(1, 3, "Low Stock", False), (2, 1, "Out of Stock", True), (3, None, "Low Stock", False)]
    return {
        "lots": spark.createDataFrame(lots, "batch_id long, warehouse_id long, product_id long, initial_quantity int, reserved_quantity int, reorder_level int"),
        "moves": moves,
        "sold": sold,
        "alerts": spark.createDataFrame(alerts, "alert_id long, batch_id long, alert_type string, is_resolved boolean"),
    }


def _moves(spark, rows):
    return spark.createDataFrame(
        rows, "movement_id long, batch_id long, seq long, event_time timestamp_ntz, transaction_type string, quantity_change int, status string"
    )


def _sold(spark, rows):
    return spark.createDataFrame(rows, "order_item_id long, batch_id long, product_id long, quantity int")


def _arrivals(rows, seed, most=5):
    """Rows shuffled, a fifth of them twice, and cut into micro-batches."""
    r = random.Random(seed)
    rows = rows + r.sample(rows, len(rows) // 5)
    r.shuffle(rows)
    cuts = [0, *sorted(r.sample(range(1, len(rows)), r.randint(2, most - 1))), len(rows)]
    return [rows[a:b] for a, b in zip(cuts, cuts[1:])]


@pytest.mark.parametrize("seed", [1, 2])
def test_ledger_and_alerts_follow_late_movements(spark, tables, tmp_path, seed):
    log = stock.AlertLog(str(tmp_path), tables["lots"], tables["alerts"], WIDTH)
    ledger = str(tmp_path / "ledger")
    came = []
    for n, rows in enumerate(_arrivals(tables["moves"], seed)):
        log.apply(_moves(spark, rows), n)
        if n == 1:  # stopped before the checkpoint was written, so the micro-batch runs again
            log.apply(_moves(spark, rows), n)
        came += rows
        so_far = inventory_ops.replay_movements(_moves(spark, came).distinct(), tables["lots"])
        assert _rows(stock.ledger_table(spark, tables["lots"], ledger)) == _rows(so_far.drop("reorder_level"))
        want = alert_ops.stock_alerts(alert_ops.quantity_changes(so_far), tables["alerts"])
        assert _rows(stock.alerts_table(spark, str(tmp_path))) == _rows(want)
    assert stock.alerts_table(spark, str(tmp_path)).count() > 2


def test_movements_in_order_write_no_corrections(spark, tables, tmp_path):
    log = stock.MovementLog(str(tmp_path), WIDTH)
    for n in range(4):
        log.apply(_moves(spark, tables["moves"][n * 40 : n * 40 + 40]), n)
    assert log.rows.read(spark).count() == 160
    late = (500, 1, 1, START, "Damage", -1, "COMMITTED")  # shares its seq with another movement
    log.apply(_moves(spark, [late]), 4)
    changed = log.rows.read(spark).where("micro_batch = 4")
    assert {r.chunk for r in changed.collect()} == {0} and changed.count() <= WIDTH


def _levels(lots, moves, sold):
    """Levels by plain loops over distinct rows."""
    held = {b: (w, p) for b, w, p, *_ in lots}
    out = {}
    for b, w, p, initial, reserved, _ in lots:
        have = out.setdefault((w, p), [0, 0, None])
        have[0] += initial
        have[1] += reserved or 0
    for _, b, _, at, kind, change, status in set(moves):
        if status == "COMMITTED" and b in held:
            have = out[held[b]]
            have[0] += change
            if kind == "Stock In":
                have[2] = max(have[2] or at, at)
    for _, b, p, quantity in set(sold):
        if b in held and (held[b][0], p) in out:
            out[held[b][0], p][0] -= quantity
    return sorted((*pair, total, kept, total - kept, last) for pair, (total, kept, last) in out.items())


def test_levels_count_every_row_of_both_streams_once(spark, tables, tmp_path):
    log = stock.LevelLog(str(tmp_path), tables["lots"], WIDTH)
    log.levels.merge_every = 2
    moves, sold = _arrivals(tables["moves"], 4), _arrivals(tables["sold"], 14)
    lots = [tuple(r) for r in tables["lots"].collect()]
    for n in range(max(len(moves), len(sold))):
        changes = stock.stock_changes(_moves(spark, sum(moves[n : n + 1], [])), _sold(spark, sum(sold[n : n + 1], [])))
        for _ in range(1 + n % 2):  # every second micro-batch runs twice
            log.apply(changes, n)
        want = _levels(lots, sum(moves[: n + 1], []), sum(sold[: n + 1], []))
        assert sorted(map(tuple, stock.levels_table(spark, tables["lots"], str(tmp_path)).collect()), key=lambda r: r[:2]) == want


def test_merged_totals_equal_all_changes(spark, tmp_path):
    log = SummedLog(str(tmp_path), "k bigint, n bigint, top bigint", ["k"], ["n"], ("top",), merge_every=3)
    r, want = random.Random(1), {}
    for n in range(8):
        rows = [(r.randrange(4), r.randint(-5, 5), r.randint(0, 99)) for _ in range(6)]
        for _ in range(2):
            log.add(spark.createDataFrame(rows, "k long, n long, top long"), n)
        for k, v, top in rows:
            total, most = want.get(k, (0, 0))
            want[k] = (total + v, max(most, top))
        assert {row.k: (row.n, row.top) for row in log.read(spark).collect()} == want


def _history(ledger, alerts):
    """Alerts by following every entry of every lot in order."""
    out = [dict(a, source_id=None) for a in alerts]
    for entry in ledger:
        lot = [a for a in out if a["batch_id"] == entry["batch_id"] and a["is_resolved"] is False]
        if entry["restocks"]:
            for alert in lot:
                if alert["created_at"] and alert["created_at"] < entry["entry_time"]:
                    alert.update(is_resolved=True, resolved_at=entry["entry_time"])
        old, new, level = entry["previous_quantity"], entry["new_quantity"], entry["reorder_level"]
        kind = "Out of Stock" if new == 0 < old else "Low Stock" if level is not None and 0 < new <= level < old else None
        if kind and all(a["alert_type"] != kind or a["is_resolved"] for a in lot):
            out.append(dict(alert_id=None, source_id=entry["source_id"], batch_id=entry["batch_id"], alert_type=kind, created_at=entry["entry_time"], is_resolved=False, resolved_at=None))
    names = ["alert_id", "source_id", "batch_id", "alert_type", "created_at", "is_resolved", "resolved_at"]
    return sorted((tuple(a[n] for n in names) for a in out), key=repr)


@pytest.mark.parametrize("seed", [6, 7])
def test_alerts_are_resolved_and_raised_again_in_any_arrival_order(spark, tables, tmp_path, seed):
    r = random.Random(seed)
    hours = lambda: START + dt.timedelta(hours=6 * r.randrange(60))  # many entries share their time
    moves = [(n, b, n, hours(), kind, change, status) for n, b, _, _, kind, change, status in tables["moves"]]
    sold = [(i, b, p, r.randint(-3, 3), None if r.random() < 0.05 else hours()) for i, b, p, _ in tables["sold"]]
    stored = [
        (1, 1, "Low Stock", False, START, None),
        (2, 1, "Low Stock", False, None, None),
        (3, 2, "Out of Stock", False, START + dt.timedelta(days=5), None),
        (4, 2, "Low Stock", True, START, START),
        (5, 99, "Low Stock", False, START, None),
        (6, None, "Low Stock", False, START, None),
        (7, 3, "Expiring Soon", False, START, None),
        (8, 4, "Low Stock", None, START, None),
    ]
    alerts = spark.createDataFrame(stored, "alert_id long, batch_id long, alert_type string, is_resolved boolean, created_at timestamp_ntz, resolved_at timestamp_ntz")
    lines = lambda rows: spark.createDataFrame(rows, "order_item_id long, batch_id long, product_id long, quantity int, created_at timestamp_ntz")
    log = alert_history.AlertHistory(str(tmp_path), tables["lots"], alerts, days=2)
    batches = list(itertools.zip_longest(_arrivals(moves, seed, 4), _arrivals(sold, seed + 1, 4), fillvalue=[]))
    for n, (some_moves, some_lines) in enumerate(batches):
        for _ in range(1 + n % 2):  # every second micro-batch runs twice
            log.apply(inventory_ops.lot_entries(_moves(spark, some_moves), lines(some_lines)), n)
        came = [sorted(set(sum((b[k] for b in batches[: n + 1]), [])), key=repr) for k in (0, 1)]
        ledger = inventory_ops.lot_ledger(tables["lots"], _moves(spark, came[0]), lines(came[1]))
        levels = {row.batch_id: row.reorder_level for row in tables["lots"].collect()}
        restocks = {m[0] for m in came[0] if m[4] == "Stock In" and m[6] == "COMMITTED"}
        entries = [row.asDict() | {"reorder_level": levels[row.batch_id], "restocks": row.source_id in restocks} for row in ledger.orderBy("batch_id", "entry_no").collect() if row.entry_no > 1]
        want = _history(entries, [row.asDict() for row in alerts.collect()])
        assert _rows(alert_history.alert_history_table(spark, alerts, str(tmp_path))) == want
    raised = [row for row in want if row[1]]
    assert len(raised) > 3 and {row[5] for row in raised} == {True, False}
