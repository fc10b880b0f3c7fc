"""Boundary cases of the stock, alert and report rules, on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from larder.operators import alerts, analytics, inventory
from larder.sources.schemas import schema

AS_OF = dt.date(2026, 7, 1)
T0 = dt.datetime(2026, 6, 1)


def _lot(bid, expiry, current, level=10, product=1, store=1, reserved=0, initial=None, arrived=T0):
    # Made-up lot for the test.
    return (bid, product, store, 1, f"B{bid}", dt.date(2026, 1, 1), expiry, initial if initial is not None else current,
            current, reserved, level, None, None, False, arrived, None)


def _lots(spark, rows):
    return spark.createDataFrame(rows, schema("stock_batch"))


def _names(spark):
    product = spark.createDataFrame(
        [(1, "Milk", None, "Dairy Co", 10, "Dairy", None, Decimal("1.00"), Decimal("1.00"), None, None, 1, 10,
          Decimal("5.00"), None, True, T0, None)],
        schema("product"),
    )
    store = spark.createDataFrame(
        [(1, "Store", "Town", "Road", 10, None, None, Decimal("5.00"), True, "06:00:00", "23:59:59", None, None, T0, None)],
        schema("warehouse"),
    )
    return product, store


def test_lot_status_boundaries(spark):
    product, store = _names(spark)
    lots = _lots(spark, [
        _lot(1, AS_OF - dt.timedelta(days=1), 50), _lot(2, AS_OF, 50), _lot(3, AS_OF + dt.timedelta(days=3), 50),
        _lot(4, AS_OF + dt.timedelta(days=4), 50), _lot(5, AS_OF + dt.timedelta(days=3), 12, level=15),
        _lot(6, AS_OF + dt.timedelta(days=9), 0), _lot(7, AS_OF + dt.timedelta(days=9), 15, level=15),
    ])
    got = {r.batch_id: r.batch_status for r in inventory.batch_details(lots, product, store, AS_OF).collect()}
    assert got == {1: "Expired", 2: "Expiring Soon", 3: "Expiring Soon", 4: "OK", 5: "Expiring Soon",
                   6: "Out of Stock", 7: "Low Stock"}
    timeline = {r.batch_id for r in inventory.batch_details(lots, product, store, AS_OF, include_expired=False).collect()}
    assert timeline == {2, 3, 4, 5, 6, 7}


def test_expiring_soon_window(spark):
    product, store = _names(spark)
    lots = _lots(spark, [_lot(i, AS_OF + dt.timedelta(days=d), 5) for i, d in [(1, 0), (2, 1), (3, 7), (4, 8)]])
    got = {r.batch_id: r.days_left for r in inventory.expiring_soon(lots, product, store, AS_OF).collect()}
    assert got == {2: 1, 3: 7}


def test_stock_status_thresholds(spark):
    product, store = _names(spark)
    lots = _lots(spark, [_lot(1, AS_OF, 5, reserved=6, product=1)])
    # availability -1, 0, 20, 21 on four (store, product) pairs
    pairs = spark.createDataFrame(
        [(1, p, a) for p, a in [(1, -1), (2, 0), (3, 20), (4, 21)]], "warehouse_id long, product_id long, a long"
    )
    status = {r.product_id: r.s for r in pairs.select("product_id", inventory.stock_status(F.col("a")).alias("s")).collect()}
    assert status == {1: "Low Stock", 2: "Out of Stock", 3: "Low Stock", 4: "In Stock"}
    summary = inventory.inventory_summary(lots, product, store).collect()
    assert [(r.available_quantity, r.stock_status) for r in summary] == [(-1, "Low Stock")]


def _changes(spark, steps, level=10):
    # Made-up quantity changes of one lot, replayed in order.
    rows = [(i, 1, i, old, new, level) for i, (old, new) in enumerate(steps, 1)]
    return spark.createDataFrame(
        rows, "movement_id long, batch_id long, seq long, old_quantity long, new_quantity long, level int"
    )


def _no_alerts(spark):
    return spark.createDataFrame([], schema("inventory_alert"))


def test_fall_to_zero_gives_one_suppressed_alert_and_two_crossings(spark):
    c = _changes(spark, [(15, 0)])
    assert [r.alert_type for r in alerts.stock_alerts(c, _no_alerts(spark)).collect()] == ["Out of Stock"]
    assert sorted(r.alert_type for r in alerts.threshold_crossings(c).collect()) == ["Low Stock", "Out of Stock"]


def test_repeated_low_stock_alerts_once_but_crosses_twice(spark):
    c = _changes(spark, [(15, 10), (10, 30), (30, 9)])
    raised = alerts.stock_alerts(c, _no_alerts(spark)).collect()
    assert [(r.alert_type, r.seq) for r in raised] == [("Low Stock", 1)]
    assert [r.movement_id for r in alerts.threshold_crossings(c).orderBy("movement_id").collect()] == [1, 3]


def test_open_alert_keeps_lot_quiet(spark):
    c = _changes(spark, [(15, 5)])
    open_alert = spark.createDataFrame([(9, 1, 1, 1, "Low Stock", "old", "High", False, None, T0)], schema("inventory_alert"))
    assert alerts.stock_alerts(c, open_alert).count() == 0


def test_expiry_alert_on_arrival_days(spark):
    lots = _lots(spark, [_lot(i, dt.date(2026, 6, 1) + dt.timedelta(days=d), 5) for i, d in [(1, 0), (2, 1), (3, 3), (4, 4)]])
    got = {r.batch_id: r.alert_message for r in alerts.expiry_alerts(lots).collect()}
    assert got == {2: "Batch 2 expires on 2026-06-02 (1 days remaining)", 3: "Batch 3 expires on 2026-06-04 (3 days remaining)"}


def test_replay_committed_and_rolled_back(spark):
    lots = _lots(spark, [_lot(1, AS_OF, 40, initial=40), _lot(2, AS_OF, 18, initial=18), _lot(3, AS_OF, 25, initial=25)])
    moves = spark.createDataFrame(
        [(1, 1, 1, -4, "COMMITTED"), (2, 2, 2, 6, "COMMITTED"), (3, 1, 3, -7, "ROLLED BACK"),
         (4, 3, 4, -5, "COMMITTED"), (5, 3, 5, -3, "ROLLED BACK")],
        "movement_id long, batch_id long, seq long, quantity_change int, status string",
    )
    closing = {r.batch_id: r.closing_quantity for r in inventory.closing_balances(moves, lots).collect()}
    assert closing == {1: 36, 2: 24, 3: 20}
    rows = {r.movement_id: (r.before_quantity, r.after_quantity) for r in inventory.replay_movements(moves, lots).collect()}
    assert rows[3] == (36, 36) and rows[5] == (20, 20)


def test_product_performance_counts_without_fan_out(spark):
    product, _ = _names(spark)
    lines = spark.createDataFrame([(1, 100, 1, 2, Decimal("1.00")), (2, 101, 1, 3, Decimal("1.00"))],
                                  "order_item_id long, order_id long, product_id long, quantity int, price_at_time decimal(12,2)")
    reviews = spark.createDataFrame([(i, "product_review", 1, 4, True) for i in range(3)],
                                    "feedback_id long, kind string, product_id long, rating int, is_approved boolean")
    (plain,) = analytics.product_performance(product, lines, reviews).collect()
    assert (plain.units, plain.review_count, plain.order_count) == (5, 3, 2)
    (fan,) = analytics.product_performance(product, lines, reviews, fanout=True).collect()
    assert (fan.units, fan.review_count, fan.revenue) == (15, 6, Decimal("15.00"))
