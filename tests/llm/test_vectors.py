"""Vector codes and clusters against plain loops over all vectors and entries."""

import hashlib
import math

import numpy as np
import pytest

from larder.llm.vector_clusters import cluster_vectors
from larder.llm.vector_codes import Balls, compress, nearest_of_all

SCHEMA = "vec_id long, embedding array<float>, label int, _codes string, _id int, cluster int, codes int, error int"


def _lloyd(points, centres, rounds):
    """Clusters, squared distances and final centres in whole numbers."""

    def assign():
        apart = [[sum((a - b) ** 2 for a, b in zip(p, c)) for c in centres] for p in points]
        return [(min(range(len(row)), key=lambda k: (row[k], k)), min(row)) for row in apart]

    for _ in range(rounds):
        found = assign()
        for k in range(len(centres)):
            mine = [p for p, (c, _) in zip(points, found) if c == k]
            if mine:
                centres[k] = [sum(x) // len(mine) for x in zip(*mine)]
    return assign(), centres


def _whole(vector, scale):
    return [math.floor(scale * x) for x in vector]


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors of 8 components around a few centres, with repeated ones and rows that can't be used."""
    r = np.random.default_rng(3)
    middle = r.normal(0, 0.4, (6, 8))
    made = (middle[r.integers(0, 6, 300)] + r.normal(0, 0.08, (300, 8))).astype("f4")
    made[20:40] = made[0]
    made[250:] = np.round(made[250:], 1)
    rows = {int(i): v.tolist() for i, v in zip(r.permutation(1000)[:300], made)}
    odd = {2001: None, 2002: [0.5] * 7 + [None], 2003: [float("nan")] * 8, 2004: [0.5] * 7 + [float("inf")], 2005: [], 2006: [0.5] * 9}
    return rows, odd


def _table(spark, rows):
    data = [(i, v, i % 3 or None, "a", 1, 2, 3, 4) for i, v in rows.items()]
    return spark.createDataFrame(data, SCHEMA).repartition(5)


def test_codes_equal_plain_k_means(spark, vectors):
    rows, odd = vectors
    coded, books = compress(_table(spark, rows | odd), keep=("label",), dimensions=8, parts=2, entries=40)
    ids = sorted(rows)
    whole = [_whole(rows[i], 1024) for i in ids]
    parts = []
    for part in range(2):
        points = [v[4 * part : 4 * part + 4] for v in whole]
        found, centres = _lloyd(points, [list(p) for p in points[:40]], 4)
        assert books[part].tolist() == centres
        parts.append(found)
    want = {i: (i % 3 or None, [p[n][0] for p in parts], sum(p[n][1] for p in parts)) for n, i in enumerate(ids)}
    assert {r.vec_id: (r.label, r.codes, r.error) for r in coded.collect()} == want


@pytest.mark.parametrize("width", [1, 2, 3, 8])
def test_clusters_equal_plain_k_means(spark, vectors, width):
    rows, odd = vectors
    assigned, centroids = cluster_vectors(_table(spark, rows | odd), dimensions=8, clusters=12, width=width)
    ids = sorted(rows)
    whole = [_whole(rows[i], 256) for i in ids]
    first = sorted(range(len(ids)), key=lambda n: hashlib.sha256(f"2:{ids[n]}".encode()).hexdigest())[:12]
    found, centres = _lloyd(whole, [whole[n] for n in first], 5)
    assert centroids.tolist() == centres
    assert {r.vec_id: (r.cluster, r.distance) for r in assigned.collect()} == dict(zip(ids, found))


def test_repeated_ids_few_and_no_vectors(spark, vectors):
    rows = [(1, [1.0, 2.0], 1, "", 1, 1, 1, 1), (1, [1.0, 2.0], 1, "", 1, 1, 1, 1), (7, [1e30, -1e30], None, "", 1, 1, 1, 1)]
    few = spark.createDataFrame(rows, SCHEMA)
    coded, books = compress(few, dimensions=2, parts=2)
    assert sorted((r.vec_id, r.error) for r in coded.collect()) == [(1, 0), (1, 0), (7, 0)] and books.shape == (2, 3, 1)
    assigned, centroids = cluster_vectors(few, dimensions=2)
    assert sorted((r.vec_id, r.distance) for r in assigned.collect()) == [(1, 0), (1, 0), (7, 0)] and len(centroids) == 3
    for none in (few.limit(0), few.where("vec_id is null"), spark.createDataFrame([(1, None, None, "", 1, 1, 1, 1)], SCHEMA)):
        assert compress(none, dimensions=2, parts=2)[0].count() == 0
        assert cluster_vectors(none, dimensions=2)[0].count() == 0
    with pytest.raises(ValueError):
        compress(few, dimensions=2, parts=3)


def test_balls_find_the_nearest_entry_after_any_move():
    r = np.random.default_rng(11)
    for _ in range(60):
        span, width = int(r.integers(2, 40)), int(r.integers(1, 5))  # small grids give many ties and equal entries
        points = r.integers(0, span, (400, width)).astype(float)
        before = r.integers(0, span, (60, width)).astype(float)
        after = before + r.integers(-1, 2, before.shape) * (r.random((60, 1)) < r.random())
        assert (Balls(after, before).reassign(points, nearest_of_all(points, before)) == nearest_of_all(points, after)).all()
