"""Compare a Spark DataFrame with the rows of a SQL statement run on DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from larder.sources.schemas import TABLES


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict(recursive=False).values())
    return v


def _sort_key(row):
    out = []
    for x in row:
        if x is None:
            out.append("~")
        elif isinstance(x, bool):
            out.append(str(x))
        elif isinstance(x, (int, float, decimal.Decimal)):
            out.append(f"{float(x):.6f}")
        else:
            out.append(repr(x))
    return out


def _same(a, b, tol=1e-6):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, decimal.Decimal) or isinstance(b, decimal.Decimal):
        if a is None or b is None:
            return a is None and b is None
        return decimal.Decimal(str(a)) == decimal.Decimal(str(b))
    return a == b


def rows_of_sql(con, sql):
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def assert_same_rows(df, con, sql, tol=1e-6):
    cols, expected = rows_of_sql(con, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = [tuple(_norm(x) for x in r) for r in df.collect()]
    assert len(got) == len(expected), f"row count {len(got)} vs expected {len(expected)}"
    got.sort(key=_sort_key)
    expected.sort(key=_sort_key)
    for g, e in zip(got, expected):
        assert _same(g, e, tol), f"row differs:\n got {g}\n exp {e}"
