"""Every job that states its result in SQL must match that SQL run on DuckDB.

Runs on the 0.01 scale tables and on the small table set with nulls,
repeated rows and repeated keys.
"""

import importlib
import os
import pkgutil

import pytest

import larder.plans
from tests.oracle import assert_same_rows, duck


def _pairs():
    out = []
    for m in pkgutil.iter_modules(larder.plans.__path__):
        mod = importlib.import_module(f"larder.plans.{m.name}")
        for attr in dir(mod):
            if not attr.startswith("_") and attr.endswith("_SQL") and isinstance(getattr(mod, attr), str):
                job = attr[: -len("_SQL")].lower()
                if hasattr(mod, job):
                    out.append(pytest.param(mod, job, attr, id=f"{m.name}.{job}"))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, root):
    d = os.path.join(root, request.param)
    return d, duck(d)


@pytest.mark.parametrize("mod,job,sql_attr", _pairs())
def test_matches_sql(spark, dataset, mod, job, sql_attr):
    data_dir, con = dataset
    df = getattr(mod, job)(spark, data_dir)
    assert_same_rows(df, con, getattr(mod, sql_attr))
