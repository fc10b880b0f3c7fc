"""Shared helpers against brute force: ordered helpers with tiny chunk widths (so carries across chunks
are exercised), connected groups against union-find, and the radius search against a full distance check."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from larder.functions.graph import connected_groups
from larder.functions.sequences import global_positions, match_by_rank, previous_value, prior_max, running_total
from larder.sources.schemas import schema


def _rows(seed: int, n: int = 120, keys: int = 4):
    rnd = random.Random(seed)
    orders = rnd.sample(range(1, 10 * n), n)
    # one hot key takes most rows; values may be NULL or negative
    return [
        (0 if rnd.random() < 0.6 else rnd.randrange(1, keys), o, rnd.choice([None, -3, 0, 1, 2, 7]))
        for o in orders
    ]


@pytest.mark.parametrize("seed,width", [(1, 3), (2, 7), (3, 1000)])
def test_running_total_matches_brute_force(spark, seed, width):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "k long, o long, v int")
    got = {r.o: r.t for r in running_total(df, "k", "o", "v", "t", width=width).collect()}
    want = {o: sum(v or 0 for k2, o2, v in rows if k2 == k and o2 <= o) for k, o, _ in rows}
    assert got == want


@pytest.mark.parametrize("seed,width", [(4, 2), (5, 9), (6, 1000)])
def test_previous_value_matches_brute_force(spark, seed, width):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "k long, o long, v int")
    got = {r.o: (r.p, r.first) for r in previous_value(df, "k", "o", "v", "p", "first", width=width).collect()}
    want = {}
    for k, o, _ in rows:
        before = sorted((o2, v) for k2, o2, v in rows if k2 == k and o2 < o)
        want[o] = (before[-1][1], False) if before else (None, True)
    assert got == want


@pytest.mark.parametrize("seed,width", [(7, 3), (8, 1000)])
def test_prior_max_matches_brute_force(spark, seed, width):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "k long, o long, v int")
    got = {r.o: r.m for r in prior_max(df, "k", "o", "v", "m", width=width).collect()}
    want = {}
    for k, o, _ in rows:
        vals = [v for k2, o2, v in rows if k2 == k and o2 < o and v is not None]
        want[o] = max(vals) if vals else None
    assert got == want


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_global_positions_are_gapless_in_order(spark, parts):
    rows = _rows(9)
    df = spark.createDataFrame(rows, "k long, o long, v int")
    got = sorted((r.pos, r.k, r.o) for r in global_positions(df, [F.asc("k"), F.desc("o")], "pos", parts).collect())
    want = sorted(((k, -o) for k, o, _ in rows))
    assert [p for p, _, _ in got] == list(range(1, len(rows) + 1))
    assert [(k, -o) for _, k, o in got] == want


def test_match_by_rank_pairs_kth_with_kth(spark):
    demand = spark.createDataFrame([(s, i) for s in (1, 2) for i in range(50)] + [(3, 0)], "store long, id long")
    supply = spark.createDataFrame([(1, 10, 4.5), (1, 11, 4.9), (2, 20, 3.0)], "store long, sid long, r double")
    got = sorted(
        (r.store, r.id, r.sid)
        for r in match_by_rank(demand, supply, "store", [F.asc("id")], [F.desc("r"), F.asc("sid")]).collect()
    )
    assert got == [(1, 0, 11), (1, 1, 10), (2, 0, 20)]


def test_connected_groups_match_union_find(spark):
    rnd = random.Random(11)
    pairs = [(n, rnd.randrange(40)) for n in range(200) for _ in range(rnd.randrange(0, 3))] + [(500, None)]
    df = spark.createDataFrame(pairs, "node long, key long")
    got = {r.node: r.group for r in connected_groups(df, "node", "key", lambda d: d.checkpoint()).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_key = {}
    for node, key in pairs:
        find(node)
        if key is not None:
            by_key.setdefault(key, []).append(node)
    for nodes in by_key.values():
        for n in nodes[1:]:
            a, b = find(nodes[0]), find(n)
            parent[max(a, b)] = min(a, b)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    want = {n: min(members) for members in groups.values() for n in members}
    assert got == want


def test_global_positions_stay_exact_beyond_the_range_sample(spark):
    n = 200_000
    df = spark.range(0, n, numPartitions=7).select(
        F.xxhash64("id").alias("k"), "id", F.concat(F.lit("payload"), F.col("id").cast("string")).alias("text")
    )
    got = global_positions(df, [F.asc("k"), F.asc("id")], "pos", 8)
    assert got.agg(F.min("pos"), F.max("pos"), F.count_distinct("pos")).first()[:] == (1, n, n)
    want = {r.id: i for i, r in enumerate(df.select("k", "id").orderBy("k", "id").collect(), 1)}
    assert all(want[r.id] == r.pos for r in got.select("id", "pos").collect())


def test_connected_groups_merge_a_long_chain(spark):
    n = 1000
    order = [(i * 617) % n for i in range(n)]  # neighbours in the chain have distant ids
    links = [(order[i], i) for i in range(n)] + [(order[i + 1], i) for i in range(n - 1)]
    rounds = []

    def checkpoint(df):
        rounds.append(1)
        return df.checkpoint()

    df = spark.createDataFrame([*links, (n, None)], "node long, key long")
    got = {r.node: r.group for r in connected_groups(df, "node", "key", checkpoint).collect()}
    assert got == {**dict.fromkeys(range(n), 0), n: n}
    assert len(rounds) <= 60
