"""Checkout jobs against a sequential model, on real tables and on small made-up carts."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from larder.operators import checkout as ops
from larder.plans import checkout as plan
from larder.sources.snapshots import SnapshotStore
from tests.sequential_checkout import checkout as model_checkout
from tests.sequential_checkout import replay_carts
from tests.tables import write_tables

AS_OF = dt.date(2026, 7, 1)


def _read(d: str, t: str) -> pd.DataFrame:
    return pq.read_table(f"{d}/{t}.parquet").to_pandas()


def _model(d: str) -> pd.DataFrame:
    return model_checkout(_read(d, "cart_event"), _read(d, "stock_batch"), _read(d, "order_header"),
                          _read(d, "courier"), AS_OF)


def _same_frame(got: pd.DataFrame, want: pd.DataFrame, key: str):
    got = got.sort_values(key).reset_index(drop=True)
    want = want[got.columns].sort_values(key).reset_index(drop=True)
    assert len(got) == len(want)
    for col in got.columns:
        for a, b in zip(got[col].tolist(), want[col].tolist()):
            na, nb = a is None or (isinstance(a, float) and pd.isna(a)), b is None or (isinstance(b, float) and pd.isna(b))
            assert na == nb and (na or (Decimal(str(a)) == Decimal(str(b)) if isinstance(b, Decimal) else a == b)), (
                col, a, b)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_checkout_matches_sequential_model(spark, root, name):
    d = os.path.join(root, name)
    got = plan.checkout_orders(spark, d).toPandas()
    _same_frame(got, _model(d), "cart_id")


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_consolidated_lines_match_replay(spark, root, name):
    d = os.path.join(root, name)
    got = {(r.cart_id, r.batch_id): (r.line_no, r.quantity) for r in plan.consolidate_carts(spark, d).collect()}
    want = {(c, l["batch_id"]): (l["line_no"], l["quantity"])
            for c, ls in replay_carts(_read(d, "cart_event")).items() for l in ls}
    assert got == want


def _write_tables(spark, d: str, rows: dict[str, list[tuple]]):
    write_tables(spark, d, rows)


def _lot(batch_id, qty, product=1, store=1, expiry=dt.date(2026, 8, 1), level=2):
    # Made-up lot for the test.
    return (batch_id, product, store, 1, f"B{batch_id}", dt.date(2026, 6, 1), expiry, qty, qty, 0, level, None,
            None, False, dt.datetime(2026, 6, 1), None)


def _event(event_id, cart_id, seq, action, batch_id=None, qty=None, price="10.00", product=1, store=1):
    # Made-up shopper action for the test.
    return (event_id, cart_id, seq, dt.datetime(2026, 6, 30, 10, 0, seq), 7, store, action,
            product if batch_id else None, batch_id, qty, Decimal(price) if batch_id else None,
            Decimal("5.00") if batch_id else None, "UPI" if action == "checkout" else None)


def test_refused_cart_gives_stock_back(spark, tmp_path):
    d = str(tmp_path / "tables")
    events = [
        _event(1, 100, 1, "add", 1, 6), _event(2, 100, 2, "checkout"),
        _event(3, 200, 3, "add", 1, 6), _event(4, 200, 4, "checkout"),
        _event(5, 300, 5, "add", 1, 3), _event(6, 300, 6, "checkout"),
        # a two-lot cart that fits lot 2 but not lot 1 any more
        _event(7, 400, 7, "add", 2, 1), _event(8, 400, 8, "add", 1, 2), _event(9, 400, 9, "checkout"),
        _event(10, 500, 10, "add", 2, 4), _event(11, 500, 11, "checkout"),
    ]
    _write_tables(spark, d, {"cart_event": events, "stock_batch": [_lot(1, 10), _lot(2, 4)]})
    got = {r.cart_id: r.accepted for r in plan.admit_carts(spark, d).collect()}
    assert got == {100: True, 200: False, 300: True, 400: False, 500: True}


@pytest.mark.parametrize("last_lines", [0, 150, ops.LAST_LINES])
@pytest.mark.parametrize("lots,stock,most", [(1, 40, 9), (3, 60, 6), (40, 12, 5)])
def test_contended_carts_match_one_by_one_admission(spark, lots, stock, most, last_lines):
    # Made-up carts of one store that want far more than its lots hold.
    rng = random.Random(lots)
    carts = {c: {b: rng.randint(1, most) for b in rng.sample(range(lots), rng.randint(1, min(lots, 3)))} for c in range(300)}
    order = sorted(carts, key=lambda c: (c * 7 % 100, c))  # several carts share an arrival number
    left, want = dict.fromkeys(range(lots), stock), {}
    for c in order:
        want[c] = all(left[b] >= q for b, q in carts[c].items())
        if want[c]:
            for b, q in carts[c].items():
                left[b] -= q
    lines = spark.createDataFrame(
        [(c, 1, c * 7 % 100, b, q) for c, need in carts.items() for b, q in need.items()],
        "cart_id long, warehouse_id long, cart_seq long, batch_id long, quantity int",
    )
    valid = lines.select("cart_id", F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason")).distinct()
    stocked = spark.createDataFrame([(b, stock) for b in range(lots)], "batch_id long, current_quantity int")
    got = ops.admit_carts(lines, valid, stocked, lambda df: df.checkpoint(), last_lines)
    assert {r.cart_id: r.accepted for r in got.collect()} == want
    assert len(set(want.values())) == 2


def test_chained_carts_are_decided_in_order(spark):
    # Made-up chain: each cart shares a lot of 1 with the next one, so a round settles only the first few.
    lines = spark.createDataFrame(
        [(c, 1, c, b, 1) for c in range(200) for b in (c, c + 1)],
        "cart_id long, warehouse_id long, cart_seq long, batch_id long, quantity int",
    )
    valid = lines.select("cart_id", F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason")).distinct()
    stocked = spark.createDataFrame([(b, 1) for b in range(201)], "batch_id long, current_quantity int")
    got = ops.admit_carts(lines, valid, stocked, lambda df: df.checkpoint())
    assert {r.cart_id: r.accepted for r in got.collect()} == {c: c % 2 == 0 for c in range(200)}


def test_price_rounds_once_per_cart(spark, tmp_path):
    d = str(tmp_path / "tables")
    events = [_event(1, 1, 1, "add", 1, 2, price="26.25"), _event(2, 1, 2, "checkout")]
    _write_tables(spark, d, {"cart_event": events, "stock_batch": [_lot(1, 10)]})
    (row,) = plan.price_carts(spark, d).collect()
    assert (row.subtotal, row.tax_amount, row.total_amount) == (Decimal("52.50"), Decimal("2.63"), Decimal("55.13"))


def test_cart_replay_rules(spark, tmp_path):
    d = str(tmp_path / "tables")
    events = [
        _event(1, 1, 1, "set", 1, 9),  # set before the line exists: nothing
        _event(2, 1, 2, "add", 1, 2, price="10.00"),
        _event(3, 1, 3, "add", 1, 3, price="99.00"),  # keeps the first price
        _event(4, 1, 4, "add", 2, 1),
        _event(5, 1, 5, "remove", 2),
        _event(6, 1, 6, "add", 3, 1),
        _event(7, 1, 7, "set", 3, 0),  # quantity 0: no line
        _event(8, 2, 8, "add", 1, 5),
        _event(9, 2, 9, "clear"),
        _event(10, 2, 10, "add", 2, 1),
        _event(11, 2, 11, "set", 2, 4),
        _event(12, 2, 12, "add", 2, 1),
    ]
    _write_tables(spark, d, {"cart_event": events})
    got = sorted((r.cart_id, r.line_no, r.batch_id, r.quantity, r.price) for r in plan.consolidate_carts(spark, d).collect())
    assert got == [(1, 1, 1, 5, Decimal("10.00")), (2, 1, 2, 5, Decimal("10.00"))]


def test_checkout_snapshot_is_consistent(spark, root, tmp_path):
    d = os.path.join(root, "sf0.01")
    target = str(tmp_path / "snap")
    plan.checkout_orders_into(spark, d, target)
    store = SnapshotStore(spark, target)
    results = plan.checkout_orders(spark, d)
    accepted = results.where("accepted")
    lots = store.read("stock_batch")
    before = spark.read.parquet(f"{d}/stock_batch.parquet")
    # accepted carts never take a lot below zero through their own demand
    assert lots.join(before.select("batch_id", before.current_quantity.alias("old")), "batch_id").where(
        "current_quantity < 0 AND old >= 0").count() == 0
    new_orders = store.read("order_header").join(accepted.select("order_id"), "order_id", "left_semi")
    assert new_orders.count() == accepted.count()
    assert store.read("payment").count() == accepted.count()
    ledger = store.read("stock_ledger")
    lines = store.read("order_line").join(accepted.select("order_id"), "order_id", "left_semi")
    assert ledger.count() == lines.count()
    assert ledger.where("new_quantity <> previous_quantity + quantity_change").count() == 0
