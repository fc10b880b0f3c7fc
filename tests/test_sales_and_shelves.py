"""The forecast against real sales and a plain mean, and shelves and picks at the boundaries of their rules."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest

from larder.operators import orders as order_ops
from larder.operators import sales as sales_ops
from larder.operators import shelves as ops
from larder.plans import sales
from larder.sources.load import Tables
from larder.sources.snapshots import SnapshotStore

WEEK = sales.KNOWN_WEEK


def _day(n: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 1, 1, hour, minute) + dt.timedelta(n - 1)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_the_mean_of_four_weeks(spark, root, size):
    data = os.path.join(root, size)
    t = Tables(spark, data)
    placed = {r.order_id: (r.warehouse_id, r.placed_at.date()) for r in t.rows("order_header", "warehouse_id", "placed_at").collect()}
    units = defaultdict(int)
    for r in t.rows("order_line", "order_id", "product_id", "quantity").collect():
        if r.order_id in placed and (r.quantity or 0) > 0:
            store, day = placed[r.order_id]
            units[store, r.product_id, day] += r.quantity
    days = [WEEK + dt.timedelta(n) for n in range(7)]
    recent = defaultdict(int)
    for (store, product, day), n in units.items():
        recent[store, product] += n if WEEK - dt.timedelta(28) <= day < WEEK else 0
    forecast = {(r.warehouse_id, r.product_id, r.sale_date): r.expected_units for r in sales.demand_forecast(spark, data).collect()}
    pairs = {(store, product) for store, product, day in units if day < WEEK}
    assert set(forecast) == {(*pair, day) for pair in pairs for day in days}
    assert all(v >= 0 for v in forecast.values())
    error = sum((v - units.get(k, 0)) ** 2 for k, v in forecast.items())
    plain = sum((recent[k[:2]] / 28 - units.get(k, 0)) ** 2 for k in forecast)
    assert error <= plain


def test_forecast_ignores_later_orders_and_follows_a_clear_week(spark):
    # Made-up sales: 100 units each Saturday and none on other days, and a large order after the forecast was made.
    first = dt.date(2026, 6, 1)  # a Monday
    saturdays = [dt.datetime(2026, 5, 30, 9) - dt.timedelta(7 * n) for n in range(20)]
    orders = [(n, 1, day) for n, day in enumerate(saturdays)] + [(99, 1, dt.datetime(2026, 6, 1, 0, 0))]
    lines = [(n, 7, 100) for n in range(20)] + [(99, 7, 5000), (99, 8, 1), (3, 7, None), (3, 9, 0)]
    got = sales_ops.demand_forecast(
        spark.createDataFrame(orders, "order_id bigint, warehouse_id bigint, placed_at timestamp_ntz"),
        spark.createDataFrame(lines, "order_id bigint, product_id bigint, quantity int"),
        first,
    ).collect()
    assert {r.product_id for r in got} == {7} and len(got) == 7
    by_day = {r.sale_date.weekday(): r.expected_units for r in got}
    assert by_day[5] > 3 * max(v for d, v in by_day.items() if d != 5)
    assert 80 < sum(by_day.values()) < 120


def test_forecast_of_the_coming_week_is_published(spark, root, tmp_path):
    target = str(tmp_path / "snap")
    sales.demand_forecast_into(spark, os.path.join(root, "sf0.001"), target)
    days = {r.sale_date for r in SnapshotStore(spark, target).read("demand_forecast").select("sale_date").distinct().collect()}
    assert days == {dt.date(2026, 7, n) for n in range(1, 8)}


def _cube(spark):
    # Made-up sales: shopper 1 comes back in another month and store, and to an order that was stored twice with other stores.
    orders = [
        (1, 1, 10, dt.datetime(2026, 1, 5), "Delivered"),
        (2, 1, 10, dt.datetime(2026, 2, 5), None),
        (3, 1, 20, dt.datetime(2026, 2, 6), "Placed"),
        (3, 1, None, dt.datetime(2026, 2, 6), "Placed"),
        (4, 2, 10, None, "Placed"),
        (5, None, 10, dt.datetime(2026, 1, 7), "Placed"),
        (6, 3, 10, dt.datetime(2026, 1, 7), " cancelled"),
    ]
    lines = [(n, order, product, 2, Decimal("1.50")) for n, (order, product) in enumerate([(1, 1), (1, 2), (1, 3), (2, 1), (3, 1), (4, 3), (5, 2), (6, 1)])]
    products = [(1, "Food", "Milk"), (2, "Food", None), (3, None, "Milk")]
    return sales_ops.sales_cube(
        spark.createDataFrame(orders, "order_id bigint, customer_id bigint, warehouse_id bigint, placed_at timestamp_ntz, order_status string"),
        spark.createDataFrame(lines, "order_item_id bigint, order_id bigint, product_id bigint, quantity int, price_at_time decimal(10,2)"),
        spark.createDataFrame(products, "product_id bigint, parent_category_name string, category_name string"),
    )


def test_cube_counts_a_shopper_once_in_every_total(spark):
    rows = _cube(spark).collect()
    jan, feb = dt.date(2026, 1, 1), dt.date(2026, 2, 1)
    got = defaultdict(list)
    for r in rows:
        got[r.warehouse_id, r.month, r.category_level, r.parent_category_name, r.category_name].append((r.units, r.orders, r.shoppers))
    assert got[10, jan, "all", None, None] == [(8, 2, 1)]  # the order without a shopper adds none
    assert got[10, jan, "category", "Food", None] == [(4, 2, 1)]
    assert got[10, jan, "parent", "Food", None] == [(6, 2, 1)]
    assert got[20, None, "all", None, None] == [(2, 1, 1)]
    assert got[None, jan, "parent", None, None] == [(2, 1, 1)]
    # An unknown store or month has a row of its own beside the total.
    assert sorted(got[None, feb, "category", "Food", "Milk"]) == [(2, 1, 1), (6, 3, 1)]
    assert sorted(got[None, None, "all", None, None]) == [(2, 1, 1), (2, 1, 1), (16, 6, 2)]


def test_cube_shuffles_no_shopper_once_for_every_total(spark, capsys):
    cube = _cube(spark)
    capsys.readouterr()
    cube.explain()
    exchanges = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert any("customer_id" in line for line in exchanges)
    assert not any("customer_id" in line and "all_stores" in line for line in exchanges)


# Made-up lots of one store and product: (id, created, expiry, initial quantity).
def _spans(spark, lots, movements=(), lines=()):
    stock = spark.createDataFrame(
        [(i, 1, 1, created, expiry, n) for i, created, expiry, n in lots],
        "batch_id bigint, warehouse_id bigint, product_id bigint, created_at timestamp_ntz, expiry_date date, initial_quantity int",
    )
    moved = spark.createDataFrame(
        [(n, lot, "Stock In", at, change, status) for n, (lot, at, change, status) in enumerate(movements)],
        "movement_id bigint, batch_id bigint, transaction_type string, event_time timestamp_ntz, quantity_change int, status string",
    )
    sold = spark.createDataFrame(
        [(n, lot, q, at) for n, (lot, q, at) in enumerate(lines)],
        "order_item_id bigint, batch_id bigint, quantity int, created_at timestamp_ntz",
    )
    return ops.stocked_spans(stock, moved, sold), stock, sold


def _shelf(spark, *tables, until=dt.date(2026, 3, 1)):
    spans, stock, _ = _spans(spark, *tables)
    rows = ops.shelf_availability(spans, stock, dt.date(2026, 1, 1), until).orderBy("month").collect()
    return [(r.month.month, r.listed_minutes, r.available_minutes, r.outages, r.longest_outage_minutes) for r in rows]


def test_lots_that_follow_each_other_leave_no_outage(spark):
    lots = [(1, _day(30), dt.date(2026, 2, 3), 5), (2, _day(34), dt.date(2026, 2, 10), 5)]
    day = 1440.0
    assert _shelf(spark, lots) == [(1, 2 * day, 2 * day, 0, 0.0), (2, 28 * day, 9 * day, 1, 19 * day)]


def test_outages_end_with_a_restock_and_are_cut_at_month_ends(spark):
    lots = [(1, None, dt.date(2027, 1, 1), 2)]
    lines = [(1, 2, _day(10)), (1, 9, None), (1, 4, _day(32, 12))]
    moves = [(1, _day(11), 4, "COMMITTED"), (1, _day(10, 5), 9, "ROLLED BACK"), (5, _day(3), 1, "COMMITTED")]
    day = 1440.0
    assert _shelf(spark, lots, moves, lines) == [(1, 31 * day, 30 * day, 1, day), (2, 28 * day, 0.5 * day, 1, 27.5 * day)]


def test_no_lots_and_lots_of_later_months_give_no_rows(spark):
    assert _shelf(spark, []) == []
    assert _shelf(spark, [(1, dt.datetime(2026, 3, 1), dt.date(2026, 5, 1), 3)]) == []


def test_picking_audit_sees_the_shelf_just_before_each_sale(spark):
    lots = [
        (1, None, dt.date(2026, 3, 1), 9),  # sold from
        (2, _day(5), dt.date(2026, 1, 20), 2),  # better from the 5th until its two units are sold
        (3, _day(5), dt.date(2026, 1, 20), 1),  # as good, with a larger id
        (4, None, None, 9),  # no known expiry
    ]
    lines = [
        (1, 1, _day(4, 23, 59)),  # 0: nothing better yet
        (1, 1, _day(5)),  # 1: passes over lot 2
        (2, 2, _day(6)),  # 2: right
        (1, 1, _day(6)),  # 3: at the very time of that sale lot 2 still counts
        (1, 1, _day(7)),  # 4: lot 3 is left
        (1, 1, _day(20)),  # 5: lot 3 expires that day
        (3, 1, _day(20)),  # 6: expired
        (1, 0, _day(8)),  # 7: no sale
        (1, 1, None),  # 8: no time
        (77, 1, _day(8)),  # 9: unknown lot
        (4, 1, _day(8)),  # 10: can't be compared
    ]
    spans, stock, sold = _spans(spark, lots, (), lines)
    got = {r.order_item_id: (r.issue, r.better_batch_id, r.days_sooner) for r in ops.picking_audit(spans, stock, sold).collect()}
    assert got == {1: ("Passed over", 2, 40), 3: ("Passed over", 2, 40), 4: ("Passed over", 3, 40), 6: ("Expired", None, None)}


def test_changes_at_the_same_time_are_one_change(spark):
    # Lot 1 is sold out and refilled at once, lot 2 is refilled and sold out at once, lot 3 runs out with two sales at once.
    lots = [(1, None, dt.date(2027, 1, 1), 2), (2, None, dt.date(2027, 1, 1), 0), (3, None, dt.date(2027, 1, 1), 2)]
    moves = [(1, _day(3), 2, "COMMITTED"), (2, _day(3), 5, "COMMITTED"), (1, _day(4), 1, "COMMITTED"), (1, _day(4), -1, "COMMITTED")]
    lines = [(1, 2, _day(3)), (2, 5, _day(3)), (3, 1, _day(5)), (3, 1, _day(5)), (1, 2, _day(9))]
    spans, _, _ = _spans(spark, lots, moves, lines)
    got = sorted((r.batch_id, r.stocked_from, r.stocked_until) for r in spans.collect())
    assert got == [(1, None, _day(9)), (3, None, _day(5))]


def test_only_sales_with_sooner_stock_left_look_at_a_shelf(spark, capsys):
    # Lot 3 was never in stock but was sold all the same, before and after lot 1 ran out. Lot 2 expires last.
    lots = [(1, None, dt.date(2026, 1, 20), 1), (2, None, dt.date(2026, 3, 1), 9), (3, None, dt.date(2026, 2, 1), 0)]
    lines = [(3, 1, _day(5)), (1, 1, _day(6)), (3, 1, _day(7)), (2, 1, _day(7)), (2, 1, _day(6))]
    audit = ops.picking_audit(*_spans(spark, lots, (), lines))
    assert {(r.order_item_id, r.better_batch_id, r.days_sooner) for r in audit.collect()} == {(0, 1, 12), (4, 1, 40)}
    capsys.readouterr()
    audit.explain("simple")
    plan = capsys.readouterr().out.splitlines()
    shuffled = next(n for n, line in enumerate(plan) if "Exchange hashpartitioning" in line and "week" in line)
    assert any("Filter" in line or "Join" in line for line in plan[shuffled:] if "_sooner_until" in line)


def test_payments_of_odd_orders(spark):
    # Made-up orders and payments.
    pay = lambda status, amount, refund=None: (status, None if amount is None else Decimal(amount), refund and Decimal(refund))
    rows = [
        (1, " cancelled ", Decimal(10), pay("Completed", 10)),
        (2, "Returned", None, pay("refunded", 10, 10)),
        (3, "Delivered", None, pay("Completed", 10)),
        (4, None, Decimal(10), None),
        (5, "Delivered", Decimal(10), pay(" PARTIALLY REFUNDED", 12, 2)),
        (6, "Delivered", Decimal(10), pay("Pending", 10)),
    ]
    payment = "struct<payment_status: string, amount: decimal(12,2), refund_amount: decimal(12,2)>"
    orders = spark.createDataFrame(rows, f"order_id bigint, order_status string, total_amount decimal(12,2), payment {payment}")
    got = {r.order_id: (r.balance, r.outcome) for r in order_ops.reconcile_payments(orders).collect()}
    assert got == {
        1: (10, "Refund due"), 2: (0, "Settled"), 3: (None, None), 4: (-10, "Payment due"), 5: (0, "Settled"), 6: (-10, "Payment due"),
    }
