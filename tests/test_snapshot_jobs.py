"""Every job that changes tables publishes them as one committed, readable snapshot."""

from __future__ import annotations

import importlib
import inspect
import os
import pkgutil

import pytest
from pyspark.sql import functions as F

import larder.plans
from larder.operators import inventory as inventory_ops
from larder.operators import orders as order_ops
from larder.plans import checkout, inventory
from larder.sources.load import Tables
from larder.sources.snapshots import SnapshotStore


def _into_jobs():
    out = []
    for m in pkgutil.iter_modules(larder.plans.__path__):
        mod = importlib.import_module(f"larder.plans.{m.name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and name.endswith("_into"):
                out.append(pytest.param(fn, id=f"{m.name}.{name}"))
    return out


@pytest.mark.parametrize("job", _into_jobs())
def test_job_publishes_a_committed_snapshot(spark, root, tmp_path, job):
    target = str(tmp_path / "snap")
    job(spark, os.path.join(root, "sf0.001"), target)
    store = SnapshotStore(spark, target)
    (row,) = store.versions().collect()
    for table in row.tables:
        store.read(table, row.version).count()


def test_ledger_and_payments_keep_the_rows_of_earlier_jobs(spark, root, tmp_path):
    data, target = os.path.join(root, "sf0.01"), str(tmp_path / "snap")
    store = SnapshotStore(spark, target)
    checkout.checkout_orders_into(spark, data, target)
    sold = store.read("stock_ledger").count()
    payments = store.read("payment").count()
    first = store.latest("stock_ledger")
    inventory.replenish_stock_into(spark, data, target)
    kinds = {r.transaction_type: r["count"] for r in store.read("stock_ledger").groupBy("transaction_type").count().collect()}
    assert sold > 0 and kinds == {"Sale": sold, "Stock In": inventory.replenish_stock(spark, data).where("accepted").count()}
    assert store.read("payment").count() == payments > 0
    assert store.read("stock_ledger", first).count() == sold


def test_listings_of_one_shopper_lot_and_store(spark, root):
    t = Tables(spark, os.path.join(root, "sf0.01"))
    orders, movements, lots = t.rows("order_header"), t.rows("stock_movement"), t.rows("stock_batch")
    names = [t.rows("product"), t.rows("warehouse")]
    one = orders.groupBy("customer_id").count().orderBy(F.desc("count"), "customer_id").first()
    history = order_ops.order_history(orders, t.rows("shopper"), names[1], t.rows("courier"), customer_id=one.customer_id)
    assert history.count() == one["count"]
    lot = movements.join(lots, "batch_id").groupBy("batch_id").count().orderBy("count", "batch_id").first()
    ledger = inventory_ops.stock_ledger_view(movements, lots, *names, batch_id=lot.batch_id)
    assert {r.batch_id for r in ledger.collect()} == {lot.batch_id} and ledger.count() == lot["count"]
    store = lots.first().warehouse_id
    details = inventory_ops.batch_details(lots, *names, inventory.AS_OF, warehouse_id=store)
    assert details.count() == lots.where(F.col("warehouse_id") == store).count()
