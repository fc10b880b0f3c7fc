"""Lot ledger files, the expiry write-off with all tables it changes, and the outlook day by day."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from larder.functions.sequences import ordered_totals
from larder.operators import insights as insight_ops
from larder.operators import inventory as ops
from larder.plans import inventory
from larder.sources.load import Tables
from larder.sources.snapshots import SnapshotStore


def test_ordered_totals_spread_a_hot_key(spark):
    r = random.Random(3)
    rows = [(r.choice("aaaab"), r.choice([None, 1, 2]), n, r.randint(-9, 9)) for n in range(400)]
    df = spark.createDataFrame(rows, "k string, t int, id int, v int").repartition(4)
    got = ordered_totals(df, "k", [F.asc_nulls_last("t"), F.col("id")], {"n": F.lit(1), "total": "v"}, partitions=7)
    want, run = {}, {}
    for k, t, i, v in sorted(rows, key=lambda x: (x[0], x[1] is None, x[1] or 0, x[2])):
        n, total = run.get(k, (0, 0))
        run[k] = want[i] = (n + 1, total + v)
    assert {row.id: (row.n, row.total) for row in got.collect()} == want


def test_ledger_ends_at_the_reconciled_quantity_and_one_lot_skips_files(spark, root, tmp_path):
    data, target = os.path.join(root, "sf0.01"), str(tmp_path / "snap")
    version = inventory.lot_ledger_into(spark, data, target)
    store = SnapshotStore(spark, target)
    ledger = store.read("lot_ledger")
    last = ledger.groupBy("batch_id").agg(F.max(F.struct("entry_no", "new_quantity")).alias("e")).select("batch_id", "e.new_quantity")
    expected = inventory.reconcile_stock(spark, data).select("batch_id", "expected_quantity")
    assert sorted(map(tuple, last.collect())) == sorted(map(tuple, expected.collect()))
    files = glob.glob(f"{store.table_path('lot_ledger', version)}/*.parquet")
    lots = [r.batch_id for r in ledger.groupBy("batch_id").count().orderBy("count").collect()]
    small = lots[len(lots) // 2]
    holding = 0
    for file in files:
        meta = pq.ParquetFile(file).metadata
        place = meta.schema.names.index("batch_id")
        spans = [meta.row_group(g).column(place).statistics for g in range(meta.num_row_groups)]
        holding += any(s.min <= small <= s.max for s in spans)
    assert len(files) > 4 and holding <= 2


def test_write_off_publishes_lots_totals_ledger_and_alerts(spark, root, tmp_path):
    data, target = os.path.join(root, "sf0.01"), str(tmp_path / "snap")
    inventory.write_off_expired_stock_into(spark, data, target)
    store, t = SnapshotStore(spark, target), Tables(spark, data)
    gone = {r.batch_id: r for r in inventory.write_off_expired_stock(spark, data).collect()}
    before = {r.batch_id: r for r in t.rows("stock_batch").collect()}
    after = {r.batch_id: r for r in store.read("stock_batch").collect()}
    assert gone and before.keys() == after.keys()
    for b, old in before.items():
        assert after[b].current_quantity == (0 if b in gone else old.current_quantity)
        assert after[b].reserved_quantity == old.reserved_quantity
    ledger = {r.batch_id: (r.transaction_type, r.previous_quantity, r.quantity_change, r.new_quantity) for r in store.read("stock_ledger").collect()}
    assert ledger == {b: ("Expiry", r.previous_quantity, -r.previous_quantity, 0) for b, r in gone.items()}
    totals = {(r.warehouse_id, r.product_id): r.total_quantity for r in store.read("inventory").collect()}
    for pair in totals:
        assert totals[pair] == sum(r.current_quantity for r in after.values() if (r.warehouse_id, r.product_id) == pair)
    known = {r.alert_id for r in t.rows("inventory_alert").collect()}
    alerts = store.read("inventory_alert").collect()
    new = [a for a in alerts if a.alert_id not in known]
    assert len(alerts) == len(known) + len(new) and len({a.alert_id for a in alerts}) == len(alerts)
    assert {a.batch_id for a in new} == {b for b, r in gone.items() if r.alert_raised}
    assert {(a.alert_type, a.severity, a.is_resolved, a.resolved_at) for a in new} <= {("Out of Stock", "Critical", False, None)}
    again = ops.expired_lots(store.read("stock_batch"), store.read("inventory_alert"), inventory.AS_OF)
    assert again.count() == 0


def test_write_off_boundaries(spark):
    day = dt.date(2026, 7, 1)
    lots = [(1, day - dt.timedelta(1), 5, 2.5), (2, day, 5, 1.0), (3, day - dt.timedelta(1), 0, 1.0), (4, day - dt.timedelta(9), 3, None)]
    df = spark.createDataFrame([(b, 1, 1, e, q, c) for b, e, q, c in lots], "batch_id long, warehouse_id long, product_id long, expiry_date date, current_quantity int, cost_price double")
    open_alerts = spark.createDataFrame([(4, "Out of Stock"), (4, "Out of Stock"), (1, "Low Stock"), (None, "Out of Stock")], "batch_id long, alert_type string")
    got = {r.batch_id: (r.quantity_change, r.loss_value, r.alert_raised) for r in ops.expired_lots(df, open_alerts, day).collect()}
    assert got == {1: (-5, Decimal("12.50"), True), 4: (-3, None, False)}


def _sell(lots, sold, days, as_of):
    """Units thrown away when ``sold / days`` units sell every day, oldest lots first."""
    stock = {}
    for expiry, units in lots:
        stock[expiry] = stock.get(expiry, 0) + Fraction(units)
    lost, day = Fraction(0), as_of
    while stock:
        wanted = Fraction(sold, days)
        for expiry in sorted(stock):
            taken = min(stock[expiry], wanted)
            stock[expiry] -= taken
            wanted -= taken
        day += dt.timedelta(1)
        lost += stock.pop(day, 0)
    return lost


def test_outlook_equals_selling_day_by_day(spark):
    r, day = random.Random(6), dt.date(2026, 7, 1)
    lots, orders, lines, want = [], [], [], {}
    for pair in range(60):
        mine = [(day + dt.timedelta(r.randint(-1, 12)), r.randint(0, 30)) for _ in range(r.randint(0, 5))]
        lots += [(pair, 7, expiry, units) for expiry, units in mine]
        sold = 0
        for n in range(r.randint(0, 6)):
            status = r.choice(["Delivered", " returned", "CANCELLED ", None, "Placed"])
            placed = dt.datetime(2026, 6, 1) + dt.timedelta(days=r.choice([-1, 0, 12, 29, 30]))
            units = r.randint(-2, 40)
            orders.append((pair * 10 + n, pair, placed, status))
            lines.append((pair * 10 + n, 7, units))
            if units > 0 and status in ("Delivered", None, "Placed") and dt.datetime(2026, 6, 1) <= placed < dt.datetime(2026, 7, 1):
                sold += units
        live = [(e, q) for e, q in mine if e > day and q > 0]
        if live or sold:
            have = sum(q for _, q in live)
            lost = _sell(live, sold, 30, day)
            want[pair] = (have, sold, have * 30 / sold if sold else None, (Decimal(lost.numerator) / lost.denominator).quantize(Decimal("0.01"), ROUND_HALF_UP))
    got = insight_ops.stock_outlook(
        spark.createDataFrame(lots, "warehouse_id long, product_id long, expiry_date date, current_quantity int"),
        spark.createDataFrame(orders, "order_id long, warehouse_id long, placed_at timestamp_ntz, order_status string"),
        spark.createDataFrame(lines, "order_id long, product_id long, quantity int"),
        day,
        dt.date(2026, 6, 1),
    )
    found = {r.warehouse_id: (r.sellable_quantity, r.units_sold, r.days_of_cover, r.unsold_at_expiry) for r in got.collect()}
    assert found.keys() == want.keys()
    for pair, (have, sold, cover, lost) in want.items():
        assert found[pair][:2] == (have, sold) and found[pair][3] == lost, pair
        assert (found[pair][2] is None) == (cover is None) and abs((found[pair][2] or 0) - (cover or 0)) < 1e-9
