"""Text quality as learned from labels: logistic regression on hashed word n-grams."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 20
MAX_WORDS = 500_000  # word hashes a task remembers
SLICE = 256  # documents scored at a time
TRAINING_ROWS = 8_000  # labelled documents that a model is fitted on
EPOCHS = 3

# Per-coordinate step size and penalties of follow-the-regularised-leader.
STEP, SMOOTH, SPARSE, RIDGE = 1.0, 1.0, 0.01, 0.0001

_WORDS = re.compile(r"[^\W_]+|[^\w\s]+|_+")  # runs of letters and digits, or of other signs
_PAIR = np.uint64(0x9E3779B97F4A7C15)
_TWICE = 7  # the feature of a word that follows itself, whichever word it is


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        self[word] = h = zlib.crc32(word.encode("utf-8", "surrogatepass"))
        return h


class NGrams:
    """Sparse vectors of hashed words and word pairs, each valued by the root of its share; their length is about one."""

    def __init__(self) -> None:
        self._hashes = _WordHashes()

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        words = _WORDS.findall(text or "")
        if len(self._hashes) > MAX_WORDS:
            self._hashes.clear()
        one = np.fromiter(map(self._hashes.__getitem__, words), np.uint64, len(words))
        two = (one[:-1] * _PAIR + one[1:]) >> np.uint64(20)
        two[one[:-1] == one[1:]] = _TWICE
        index, count = np.unique(np.concatenate([one, two]) % np.uint64(FEATURES), return_counts=True)
        return index.astype(np.int32), np.sqrt(count / max(1, len(words))).astype(np.float32)


@dataclass
class Model:
    weights: np.ndarray
    bias: float

    def score(self, index: np.ndarray, value: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.weights[index] @ value + self.bias, -35, 35))))


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray, int]]) -> Model:
    """Fit by follow-the-regularised-leader: one update per row, ``EPOCHS`` times, in a fixed shuffled order.

    Each weight keeps the sum of its squared gradients, which sets its own step
    size, and stays zero until its evidence exceeds ``SPARSE``. The last place
    is the bias. Without rows every score is one half.
    """
    lead, power = np.zeros((2, FEATURES + 1))
    order = np.random.default_rng(7)

    def weights(at) -> np.ndarray:
        z = lead[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - SPARSE, 0)
        return -shrunk / ((SMOOTH + np.sqrt(power[at])) / STEP + RIDGE)

    for _ in range(EPOCHS):
        for k in order.permutation(len(rows)):
            index, value, label = rows[k]
            at, x = np.append(index, FEATURES), np.append(value, 1.0)
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            grown = power[at] + gradient**2
            lead[at] += gradient - (np.sqrt(grown) - np.sqrt(power[at])) / STEP * w
            power[at] = grown
    w = weights(slice(None))
    return Model(w[:-1].astype(np.float32), float(w[-1]))


def held_out(id_col: str) -> Column:
    """Rows whose labels no model may see: those whose id, as text, has a CRC-32 of 1 modulo 3."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", max_rows: int = TRAINING_ROWS) -> Model:
    """Learn ``label_col`` (0 or 1) from the text of labelled documents that are not held out.

    At most ``max_rows`` labelled documents are used, those with the smallest
    hashed ids, so the one task that fits the model has bounded work. Null
    labels are passed over.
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
        grams = NGrams()
        for batch in batches:
            found = [grams.vector(t) for t in batch[1].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch[0], batch[2], *(pa.array([x[k].tobytes() for x in found], pa.binary()) for k in (0, 1))],
                ["id", "label", "index", "value"],
            )

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((r for b in batches for r in b.to_pylist()), key=lambda r: (r["id"], r["label"], r["index"]))
        rows = [(np.frombuffer(r["index"], np.int32), np.frombuffer(r["value"], np.float32), r["label"]) for r in rows]
        model = follow_the_leader(rows)
        yield pa.RecordBatch.from_pydict({"weights": [model.weights.tobytes()], "bias": [model.bias]})

    sample = rows.select("_id", "_text", "_label").mapInArrow(vectors, "id bigint, label int, index binary, value binary")
    fitted = sample.repartition(1).mapInArrow(train, "weights binary, bias double").collect()
    if not fitted:
        return follow_the_leader([])
    return Model(np.frombuffer(fitted[0]["weights"], np.float32), fitted[0]["bias"])


def score(docs: DataFrame, model: Model, text_col: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the probability of label 1 in column ``name``, which replaces one of that name.

    Whole texts are scored as sparse dot products; null and empty texts get the
    model's bias alone.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.drop(name)
    place = rows.columns.index(text_col)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = NGrams()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                scores = [sent.value.score(*grams.vector(t)) for t in part[place].to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())], [*part.schema.names, name])

    return rows.mapInArrow(add, rows.withColumn(name, F.lit(0.0)).schema)
