"""Approximate reports stay within their stated error of exact answers computed on DuckDB."""

from __future__ import annotations

import math
import os

import pytest

from larder.plans import analytics
from tests.oracle import duck


@pytest.mark.parametrize("name", ["sf0.01", "odd", "sf0.1"])
def test_daily_shoppers_within_five_percent(spark, root, name):
    d = os.path.join(root, name)
    exact = {
        (w, day): (n, c)
        for w, day, n, c in duck(d).execute(
            "SELECT warehouse_id, CAST(placed_at AS DATE), COUNT(*), COUNT(DISTINCT customer_id) "
            "FROM (SELECT DISTINCT * FROM order_header) GROUP BY 1, 2"
        ).fetchall()
    }
    got = {(r.warehouse_id, r.order_date): (r.order_count, r.approx_shoppers)
           for r in analytics.approx_daily_shoppers(spark, d).collect()}
    assert got.keys() == exact.keys()
    for k, (n, est) in got.items():
        assert n == exact[k][0]
        assert abs(est - exact[k][1]) <= 0.05 * exact[k][1]


@pytest.mark.parametrize("name", ["sf0.01", "odd", "sf0.1"])
def test_delivery_percentiles_within_rank_tolerance(spark, root, name):
    d = os.path.join(root, name)
    rows = duck(d).execute(
        "SELECT o.warehouse_id, epoch_us(o.delivered_at) - epoch_us(o.placed_at) "
        "FROM (SELECT DISTINCT * FROM order_header) o JOIN warehouse w ON w.warehouse_id = o.warehouse_id "
        "WHERE o.delivered_at IS NOT NULL"
    ).fetchall()
    by_store: dict[int, list[float]] = {}
    for w, us in rows:
        by_store.setdefault(w, []).append(us / 60_000_000)
    got = {r.warehouse_id: r for r in analytics.delivery_time_percentiles(spark, d).collect()}
    assert got.keys() == by_store.keys()
    for w, values in by_store.items():
        values.sort()
        n = len(values)
        assert got[w].delivered_orders == n
        for q, est in ((0.5, got[w].p50_minutes), (0.9, got[w].p90_minutes)):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, est, rel_tol=1e-9, abs_tol=1e-9)]
            assert ranks and min(abs(r - target) for r in ranks) <= slack
