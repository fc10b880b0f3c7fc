"""Near-duplicate texts and vectors against comparisons of all pairs."""

import random

import numpy as np
import pytest

import corpus_pipeline
from larder.llm import near_text, near_vectors
from larder.llm.near_text import near_duplicates
from larder.llm.near_vectors import near_vectors as link_vectors


def _components(ids, links):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def _shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _changed(r, words, share):
    return [r.choice("pqrst") * 3 if r.random() < share else w for w in words]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, copies with changed words, a long one, and odd rows."""
    r = random.Random(5)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(4))
    rows = [None, "", " \t\n", "one", "ONE", "one two", "one\ntwo", "two one", "É é", "é é", "a b c", "a b c"]
    for _ in range(25):
        base = [word() for _ in range(r.choice([6, 30, 90]))]
        rows += [" ".join(base)] * r.randint(1, 3)
        rows += [" ".join(_changed(r, base, share)) for share in (0.01, 0.03, 0.05, 0.08)]
    hot = [word() for _ in range(60)]
    rows += [" ".join(hot)] * 60 + [" ".join(_changed(r, hot, 0.03)) for _ in range(80)]
    rows += [" ".join(word() for _ in range(30_000))] * 2
    r.shuffle(rows)
    return dict(enumerate(rows))


@pytest.mark.parametrize("block", [512, 16])
def test_texts_equal_comparison_of_all_pairs(spark, texts, monkeypatch, block):
    monkeypatch.setattr(near_text, "BLOCK_DOCS", block)
    sets = {i: _shingles(t) for i, t in texts.items()}
    links = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    group = _components(sets, links)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], "doc_id long, text string, component_id string, kept int")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_texts_without_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (3, "a b"), (2, "a b")], "doc_id long, text string")
    got = sorted(map(tuple, near_duplicates(docs).collect()), key=str)
    assert got == sorted([(None, 1, None, True), (3, 1, 2, False), (2, 1, 2, True)], key=str)
    assert near_duplicates(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(2)
    rows = [(None, 1), ([0.0] * 16, 1), ([float("nan")] + [1.0] * 15, 1), ([None] + [1.0] * 15, 1), ([float("inf")] + [1.0] * 15, 1), ([1.0, 2.0], 1), ([2.0, 4.0], 1)]
    for label in (1, 2, None):
        for _ in range(30):
            base = rng.standard_normal(16)
            rows += [((base + rng.standard_normal(16) * s).tolist(), label) for s in (0, 0, 0.02, 0.15, 0.2, 0.3)]
            rows.append(((base * 7).tolist(), label))
    hot = rng.standard_normal(16)
    rows += [((hot + rng.standard_normal(16) * 0.1).tolist(), 1) for _ in range(60)]
    return dict(enumerate(rows))


@pytest.mark.parametrize("block", [512, 16])
def test_vectors_equal_comparison_of_all_pairs(spark, vectors, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    single = {i: (np.array(v, np.float32).astype(float) if v and None not in v else None, label) for i, (v, label) in vectors.items()}
    unit = {i: (v / np.sqrt(v @ v), label) for i, (v, label) in single.items() if v is not None and np.isfinite(v).all() and v.any() and label}
    links = [(a, b) for a in unit for b in unit if a < b and unit[a][1] == unit[b][1] and len(unit[a][0]) == len(unit[b][0]) and unit[a][0] @ unit[b][0] >= 0.98]
    group = _components(vectors, links)
    counts = {i: sum(i in pair for pair in links) for i in vectors}
    rows = spark.createDataFrame([(i, v, label) for i, (v, label) in vectors.items()], "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_vectors(rows).collect()}
    assert got == {i: (counts[i], group[i], group[i] == i) for i in vectors}
    assert link_vectors(rows.limit(0)).count() == 0


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in "abcd"]
    rows = [(7, texts[0]), (7, texts[0]), (None, texts[1]), (None, texts[1]), (None, texts[2]), (5, texts[2]), (3, texts[2]), (7, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert sorted(map(tuple, got.collect()), key=lambda r: r[1]) == [(7, texts[0]), (None, texts[1]), (3, texts[2]), (7, texts[3])]
