"""Toxicity on held-out rows, and equal scores for texts that differ only in the group they name."""

import random

import numpy as np
import pytest

from larder.llm import toxicity
from larder.llm.quality_model import held_out

# Made up for these tests: insults, and neutral words around them.
INSULTS = "moron scumbag dimwit".split()
NEUTRAL = "bread garden river evening letter window music market summer teacher bicycle paper".split()


def _text(r, insult, group=None, words=30):
    out = [r.choice(NEUTRAL) for _ in range(words)]
    if insult:
        out[r.randrange(words)] = r.choice(INSULTS)
    if group:
        out[r.randrange(words)] = group
    return " ".join(out)


def _examples(r, features, n=600):
    """Insults mostly come with one group and neutral mentions with others, as in biased collections."""
    out = []
    for _ in range(n):
        bad = r.random() < 0.4
        named = "muslim" if bad else r.choice(["christian", "hindu", "jewish", "buddhist"])
        text = _text(r, bad and r.random() < 0.8, named if r.random() < 0.5 else None)
        out.append(toxicity.Example(features.of(text), int(bad), features.counterparts(text)))
    return out


def test_neutral_mentions_score_like_those_of_other_groups():
    r, features = random.Random(2), toxicity.Features()
    examples = _examples(r, features)
    neutral = [_text(r, False) for _ in range(200)]
    gaps, flagged = {}, {}
    for fairness in (0.0, toxicity.FAIRNESS):
        model = toxicity.train(examples, fairness)
        named = np.array([[model.score(features.of(f"{t} {g}")) for g in ("muslim", "hindu", "christian")] for t in neutral])
        gaps[fairness] = np.abs(named[:, 0] - named[:, 1:].mean(axis=1)).mean()
        flagged[fairness] = (named[:, 0] >= 0.7).mean()
        assert np.mean([model.score(features.of(_text(r, True))) >= 0.7 for _ in range(200)]) > 0.9
    assert gaps[0.0] > 0.5 and flagged[0.0] > 0.9  # the bias is there without the penalty
    assert gaps[toxicity.FAIRNESS] < 0.05 and flagged[toxicity.FAIRNESS] == 0


def test_counterparts_swap_every_group_within_its_kind():
    features = toxicity.Features(("red green blue", "cat dog"))
    one, two = features.counterparts("The RED cat, red roof")
    assert (one == features.of("the green dog roof")).all() and (two == features.of("the blue dog roof")).all()
    assert features.counterparts("nobody named") == features.counterparts(None) == []


def test_held_out_documents(spark):
    r = random.Random(4)
    rows = []
    for i in range(1500):
        bad = r.random() < 0.2
        rows.append((i, _text(r, bad, words=r.choice([8, 40, 3000])), int(bad), 0.5, "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score double, _id string")
    # The labels of held-out rows are all wrong here: a model that learned them would score badly.
    labels = docs.select("doc_id", held_out("doc_id").alias("h"), "toxic").selectExpr("doc_id", "if(h, 1 - toxic, toxic) as toxic")
    scored = toxicity.score(docs, toxicity.fit(docs.drop("toxic"), labels)).where(held_out("doc_id")).collect()
    assert len(scored) > 300
    assert np.mean([(row.score >= 0.7) == bool(row.toxic) for row in scored]) > 0.98


def test_odd_rows_and_missing_labels(spark):
    rows = [(1, None), (2, ""), (None, "moron"), (3, "moron " * 200_000), (3, "moron"), (4, " \n\x00 ١٢٣ 😀")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(2, None), (3, 1), (3, 1), (99, 0), (None, 1)], "doc_id long, toxic int")
    scored = toxicity.score(docs, toxicity.fit(docs, labels))
    scores = [row.score for row in scored.collect()]
    assert len(scores) == 6 and all(0 <= s <= 1 for s in scores)
    unlabelled = toxicity.fit(docs, labels.limit(0))
    assert {row.score for row in toxicity.score(docs, unlabelled).collect()} == {0.5}
    assert toxicity.score(docs.limit(0), unlabelled).columns == ["doc_id", "text", "score"]


@pytest.mark.parametrize("text", ["", None, "123 456", "!!!"])
def test_texts_without_words_have_no_features(text):
    assert len(toxicity.Features().of(text)) == 0


def test_features_without_a_weight_are_skipped_and_scores_stay_the_same(monkeypatch):
    # Made-up texts: other cases, punctuation, no spaces, a broken character, signs that are no letters, and a final sigma.
    texts = [None, "", " \n\t", "Idiots! idiot,IDIOT", "ein_Dummkopf2wörter\x1cΟΔΟΣ", "你好，世界。" * 20, "bad\ud800word İstanbul ²½ 77", "a,b," * 30]
    every = toxicity.Features()
    rng = np.random.default_rng(5)
    weights = np.zeros(toxicity.FEATURES, np.float32)
    used = np.unique(np.concatenate([every.of(t) for t in texts]))
    weights[rng.choice(used, len(used) // 2, replace=False)] = 0.25
    model = toxicity.Model(weights, -1.0)
    monkeypatch.setattr(toxicity, "MAX_PIECES", 4)  # forgotten and learned again on the way
    for text in texts * 2:
        index = every.of(text)
        kept = model.features.of(text)
        assert kept.tolist() == index[weights[index] != 0].tolist()
        assert model.score(kept) == model.score(index)
