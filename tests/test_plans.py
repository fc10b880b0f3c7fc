"""Plan shape and partitioning independence of the jobs."""

from __future__ import annotations

import importlib
import inspect
import os
import pkgutil

import pytest

import larder.plans
from larder.plans import alerts, analytics, checkout, inventory, lifecycle


def _batch_jobs():
    out = []
    for m in pkgutil.iter_modules(larder.plans.__path__):
        if m.name == "streams":
            continue
        mod = importlib.import_module(f"larder.plans.{m.name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_") and not name.endswith("_into"):
                out.append(pytest.param(fn, id=f"{m.name}.{name}"))
    return out


def _plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", _batch_jobs())
def test_no_row_at_a_time_python(spark, root, capsys, job):
    text = _plan_text(job(spark, os.path.join(root, "sf0.001")), capsys)
    assert "BatchEvalPython" not in text


def test_courier_ranking_is_limited_before_the_shuffle(spark, root, capsys):
    text = _plan_text(lifecycle.allocate_partners(spark, os.path.join(root, "sf0.01")), capsys)
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize(
    "job",
    [inventory.sale_ledger, alerts.alert_feed, alerts.stock_alerts, lifecycle.validate_transitions,
     analytics.late_status_events, checkout.checkout_orders, analytics.top_products],
    ids=lambda f: f.__name__,
)
def test_results_ignore_shuffle_partitions(spark, root, job):
    d = os.path.join(root, "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, job(spark, d).collect()), key=repr)
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(map(tuple, job(spark, d).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
