"""Deletes along foreign keys and key remapping on small made-up tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from larder.plans import quality as plan
from larder.sources.snapshots import SnapshotStore
from tests.tables import write_tables

T0 = dt.datetime(2026, 1, 1)


def _store(wid, open_):
    # Made-up store for the test.
    return (wid, f"Store {wid}", "Town", "1 Road", 100, None, None, Decimal("5.00"), open_, "06:00:00", "23:59:59",
            None, None, T0, None)


def _shopper(cid, store):
    # Made-up shopper for the test.
    return (cid, f"Shopper {cid}", f"+1-555-{cid:04d}", f"s{cid}@example.test", "addr", None, None, None, True,
            store, 0, Decimal("0.00"), T0, None)


def _lot(bid, store):
    # Made-up lot for the test.
    return (bid, 1, store, 1, None, dt.date(2026, 1, 1), dt.date(2026, 9, 1), 5, 5, 0, 1, None, None, False, T0, None)


def _alert(aid, store):
    # Made-up alert for the test.
    return (aid, store, None, None, "Low Stock", "msg", "High", False, None, T0)


def test_closed_store_delete_follows_rules(spark, tmp_path):
    d = write_tables(spark, str(tmp_path / "t"), {
        "warehouse": [_store(1, True), _store(2, False), _store(3, False)],
        "shopper": [_shopper(10, 2), _shopper(11, 3), _shopper(12, 1)],
        "stock_batch": [_lot(100, 3)],
        "inventory_alert": [_alert(500, 2), _alert(501, 3)],
    })
    got = {r.table_name: (r.rows_deleted, r.rows_set_null, r.rows_blocked)
           for r in plan.retire_closed_warehouses(spark, d).collect()}
    assert got["warehouse"] == (1, 0, 1)
    assert got["shopper"] == (0, 1, 0)
    assert got["inventory_alert"] == (1, 0, 0)
    store = SnapshotStore(spark, str(tmp_path / "snap"))
    plan.retire_closed_warehouses_into(spark, d, store.root)
    assert sorted(r.warehouse_id for r in store.read("warehouse").collect()) == [1, 3]
    shoppers = {r.customer_id: r.preferred_warehouse_id for r in store.read("shopper").collect()}
    assert shoppers == {10: None, 11: 3, 12: 1}
    assert [r.alert_id for r in store.read("inventory_alert").collect()] == [501]
