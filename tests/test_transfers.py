"""Transfers move only what would be lost, only where it is missing, and leave nothing that could still be moved."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from larder.operators import transfers as ops
from larder.plans import insights

NOW, DAYS, HORIZON = dt.date(2026, 7, 1), 30, 7
LOT = "batch_id bigint, warehouse_id bigint, product_id bigint, expiry_date date, current_quantity int"
STORE = "warehouse_id bigint, latitude decimal(10,8), longitude decimal(11,8), is_operational boolean"
DEMAND = "warehouse_id bigint, product_id bigint, sellable_quantity bigint, units_sold bigint"


def _lost_day_by_day(lots, sold):
    """Units of each lot left at its expiry when a day's demand is taken from the lots that expire first."""
    left = {lot: Decimal(n) for lot, _, n in lots}
    for day in range(max((expiry for _, expiry, _ in lots), default=0)):
        wanted = Decimal(sold) / DAYS
        for lot, expiry, _ in sorted(lots, key=lambda x: (x[1], x[0])):
            if expiry > day:
                taken = min(wanted, left[lot])
                left[lot], wanted = left[lot] - taken, wanted - taken
    return left


def test_transfers_between_random_stores(spark):
    r = random.Random(5)
    # Made-up stores along a line of longitude, about 11 km apart; the last one is closed.
    stores = [(s, Decimal(s) / 10, Decimal(77), s != 9) for s in range(10)]
    lots, demand = [], []
    for store in range(10):
        for product in range(12):
            own = [(len(lots) + n, store, product, NOW + dt.timedelta(r.randint(1, 40)), r.randint(1, 60)) for n in range(r.randint(0, 3))]
            lots += own
            demand.append((store, product, sum(x[4] for x in own), r.choice([None, 3, 30, 90, 300])))
    frames = spark.createDataFrame(lots, LOT), spark.createDataFrame(demand, DEMAND), spark.createDataFrame(stores, STORE)
    moves = ops.rebalance_stock(*frames, NOW, DAYS, HORIZON, radius_km=25.0).collect()
    spare, missing = {}, {}
    for store, product, stock, sold in demand:
        own = [(i, (expiry - NOW).days, n) for i, s, p, expiry, n in lots if (s, p) == (store, product)]
        for lot, left in _lost_day_by_day(own, sold or 0).items():
            if dict((i, e) for i, e, _ in own)[lot] > HORIZON:
                spare[lot] = left
        missing[store, product] = max(0, -(-(sold or 0) * HORIZON // DAYS) - stock)
    gone, got = defaultdict(int), defaultdict(int)
    for m in moves:
        assert m.quantity > 0 and m.distance_km <= 25 and 9 not in (m.from_warehouse_id, m.to_warehouse_id)
        gone[m.batch_id] += m.quantity
        got[m.to_warehouse_id, m.product_id] += m.quantity
    assert len(moves) > 10
    assert all(n <= spare[lot] + 1 for lot, n in gone.items())  # whole units are rounded over a store's lots
    assert all(n <= missing[pair] for pair, n in got.items())
    for lot, store, product, _, _ in lots:  # nothing is left that a store in reach still lacks
        if store != 9 and spare.get(lot, 0) - gone[lot] >= 2:
            assert all(missing[s, product] == got[s, product] for s in range(9) if 0 < abs(s - store) <= 2)
    assert ops.rebalance_stock(frames[0].limit(0), *frames[1:], NOW, DAYS).count() == 0


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_transfers_of_real_tables(spark, root, size):
    moves = insights.rebalance_stock(spark, os.path.join(root, size)).collect()
    assert all(m.quantity > 0 and m.from_warehouse_id != m.to_warehouse_id for m in moves)
    assert len({(m.batch_id, m.to_warehouse_id) for m in moves}) == len(moves)
