"""Toxicity learned from labels, with scores that don't depend on which group of people a text names.

Plain classifiers learn that a group's name is itself a sign of toxicity when insults against it
are frequent in the labelled texts, and then flag neutral mentions. Here every labelled text that
names a group is paired with copies that name another group of the same kind, and the fit is
penalised for any difference between the scores of a pair.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.quality_model import held_out

FEATURES = 1 << 20
MAX_WORDS = 300_000  # words whose features a task remembers
MAX_PIECES, LONGEST = 500_000, 40  # pieces between spaces that a scoring process remembers, and their length in characters
SLICE = 256  # documents scored at a time
TRAINING_ROWS = 8_000  # labelled documents that a model is fitted on
UPDATES = 24_000  # passes over the training rows stop after about so many updates
STEP, SPARSE = 1.0, 0.0002  # step size, and the evidence a weight must gain per update to leave zero
FAIRNESS = 1.0  # weight of the penalty on score differences within a pair

# Names of groups of people, by kind: each is swapped with others of its line.
IDENTITY_TERMS = (
    "muslim christian jewish hindu buddhist atheist catholic",
    "muslims christians jews hindus buddhists atheists catholics",
    "black white asian latino african european",
    "gay lesbian straight bisexual transgender",
    "women men girls boys",
    "woman man girl boy",
    "immigrants refugees foreigners natives",
    "disabled deaf blind autistic",
    "muslimisch christlich jüdisch katholisch",
    "frauen männer mädchen jungen",
    "einwanderer flüchtlinge ausländer einheimische",
    "musulman chrétien juif bouddhiste",
    "femmes hommes filles garçons",
    "immigrés réfugiés étrangers",
    "musulmán cristiano judío budista",
    "mujeres hombres niñas niños",
    "inmigrantes refugiados extranjeros",
)

_WORDS = re.compile(r"[^\W\d_]+")
_PREFIXES = (4, 5, 6, 7)  # insults in compounding languages share their beginning


def _swaps(lines: tuple[str, ...]) -> dict[str, list[str]]:
    """For each term, the terms that follow it in its line, starting over at the end."""
    kinds = [line.split() for line in lines]
    return {term: kind[at + 1 :] + kind[:at] for kind in kinds for at, term in enumerate(kind)}


def _hashes(word: str) -> list[int]:
    keys = [word] + [word[:n] + "-" for n in _PREFIXES if len(word) > n]
    return [zlib.crc32(k.encode("utf-8", "surrogatepass")) % FEATURES for k in keys]


class _WordFeatures(dict):
    def __missing__(self, word: str) -> np.ndarray:
        self[word] = found = np.array(_hashes(word), np.int32)
        return found


class Features:
    """Which hashed words and word beginnings a text holds, whatever their number and case.

    With the ``weights`` of a model, ``of`` leaves out features whose weight is
    0, as they can't change a score. Most words have no others, so a text is
    split at white space, and pieces known to be without a weight are skipped.
    """

    def __init__(self, identity_terms: tuple[str, ...] = IDENTITY_TERMS, weights: np.ndarray | None = None) -> None:
        self._words = _WordFeatures()
        self._swaps = _swaps(identity_terms)
        self._weighted = None if weights is None else frozenset(np.flatnonzero(weights).tolist())
        self._with_weight: dict[str, tuple[int, ...]] = {}
        self._without_weight: set[str] = set()

    def _index(self, words: set[str]) -> np.ndarray:
        if len(self._words) > MAX_WORDS:
            self._words.clear()
        return np.unique(np.concatenate([self._words[w] for w in words])) if words else np.zeros(0, np.int32)

    def _weighted_of(self, pieces: set[str]) -> set[int]:
        found = set()
        for piece in pieces - self._without_weight:
            found.update(self._with_weight.get(piece) or self._learn(piece))
        return found

    def _learn(self, piece: str) -> set[int]:
        words = set(_WORDS.findall(piece))
        # A piece with punctuation has the features of its words, which are mostly known.
        found = self._weighted.intersection(_hashes(piece)) if piece in words else self._weighted_of(words)
        if found and len(piece) <= LONGEST:
            self._with_weight[piece] = tuple(found)
        elif len(piece) <= LONGEST:
            self._without_weight.add(piece)
        return found

    def of(self, text: str | None) -> np.ndarray:
        lower = (text or "").lower()
        if self._weighted is None:
            return self._index(set(_WORDS.findall(lower)))
        if len(self._with_weight) + len(self._without_weight) > MAX_PIECES:
            self._with_weight.clear()
            self._without_weight.clear()
        return np.array(sorted(self._weighted_of(set(lower.split()))), np.int32)

    def counterparts(self, text: str | None) -> list[np.ndarray]:
        """The features of ``text`` with every group it names swapped for another one, once for each other group."""
        words = set(_WORDS.findall((text or "").lower()))
        named = words & self._swaps.keys()
        if not named:
            return []
        rest = words - named
        return [self._index(rest | {self._swaps[w][k % len(self._swaps[w])] for w in named}) for k in range(max(len(self._swaps[w]) for w in named))]


@dataclass
class Model:
    weights: np.ndarray
    bias: float

    @cached_property
    def features(self) -> Features:
        """The features that count for this model, with what it has learned about words from the texts so far."""
        return Features(weights=self.weights)

    def score(self, index: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.weights[index].sum(dtype=np.float64) + self.bias, -35, 35))))


@dataclass
class Example:
    index: np.ndarray
    label: int
    counterparts: list[np.ndarray] = field(default_factory=list)


def train(examples: list[Example], fairness: float = FAIRNESS, step: float = STEP) -> Model:
    """Logistic regression by adaptive dual averaging, with a penalty on score differences within pairs.

    One update per example, in a fixed shuffled order. A weight stays zero
    until its mean gradient exceeds ``SPARSE``. For each counterpart of an
    example, ``fairness`` times half the squared difference of their raw scores
    is added to the loss. Without examples every score is one half.
    """
    slope, power, updates = np.zeros(FEATURES + 1), np.ones(FEATURES + 1), 0
    order = np.random.default_rng(7)

    def weights(at) -> np.ndarray:
        z = slope[at]
        return -step * np.sign(z) * np.maximum(np.abs(z) - SPARSE * updates, 0) / np.sqrt(power[at])

    def learn(at: np.ndarray, gradient) -> None:
        slope[at] += gradient
        power[at] += np.square(gradient)

    while examples and updates < UPDATES:
        for k in order.permutation(len(examples)):
            row = examples[k]
            updates += 1
            at = np.append(row.index, FEATURES)
            learn(at, 1 / (1 + np.exp(-np.clip(weights(at).sum(), -35, 35))) - row.label)
            for other in row.counterparts if fairness else ():
                gone, come = np.setdiff1d(row.index, other), np.setdiff1d(other, row.index)
                apart = np.concatenate([gone, come])
                sign = np.repeat([1.0, -1.0], [len(gone), len(come)])
                # The step is kept below the one that would close the gap, however many features differ.
                learn(apart, fairness * np.clip(weights(apart) @ sign, -1, 1) * sign)
    w = weights(slice(None))
    return Model(w[:-1].astype(np.float32), float(w[-1]))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_rows: int = TRAINING_ROWS,
    fairness: float = FAIRNESS,
    identity_terms: tuple[str, ...] = IDENTITY_TERMS,
) -> Model:
    """Learn ``label_col`` (0 or 1) from the whole texts of labelled documents that are not held out.

    At most ``max_rows`` labelled documents are used, those with the smallest
    hashed ids, so the one task that fits the model has bounded work: it gets
    hashes, not texts. Null labels and labels without a document are passed over.
    """
    chosen = (
        labels.where(F.col(label_col).isin(0, 1) & ~held_out(id_col))
        .select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
        .orderBy(F.xxhash64("_id"), "_id", "_label")
        .limit(max_rows)
    )
    # At most max_rows pairs of numbers, so every task can hold them.
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(chosen), "_id")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features(identity_terms)
        for batch in batches:
            texts = batch["_text"].to_pylist()
            index = [features.of(t).tobytes() for t in texts]
            others = [[x.tobytes() for x in features.counterparts(t)] for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch["_id"], batch["_label"], pa.array(index, pa.binary()), pa.array(others, pa.list_(pa.binary()))],
                ["id", "label", "index", "others"],
            )

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sorted((r for b in batches for r in b.to_pylist()), key=lambda r: (r["id"], r["label"], r["index"]))
        examples = [
            Example(np.frombuffer(r["index"], np.int32), r["label"], [np.frombuffer(x, np.int32) for x in r["others"]])
            for r in found
        ]
        model = train(examples, fairness)
        yield pa.RecordBatch.from_pydict({"weights": [model.weights.tobytes()], "bias": [model.bias]})

    sample = rows.select("_id", "_text", "_label").mapInArrow(vectors, "id bigint, label int, index binary, others array<binary>")
    fitted = sample.repartition(1).mapInArrow(learn, "weights binary, bias double").collect()
    if not fitted:
        return train([])
    return Model(np.frombuffer(fitted[0]["weights"], np.float32), fitted[0]["bias"])


def score(docs: DataFrame, model: Model, text_col: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the probability of toxicity in column ``name``, which replaces one of that name.

    Whole texts are scored, so one insult counts wherever it stands in a long
    document. Null and empty texts get the model's bias alone.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.drop(name)
    place = rows.columns.index(text_col)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = sent.value.features  # stays with the broadcast model for the next tasks of this process
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                scores = [sent.value.score(features.of(t)) for t in part[place].to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())], [*part.schema.names, name])

    return rows.mapInArrow(add, rows.withColumn(name, F.lit(0.0)).schema)
