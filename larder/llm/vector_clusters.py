"""Clusters of vectors around centroids, by distances between centroids and the distinct pieces of vectors.

Vectors are cut into short blocks of neighbouring components. The same small blocks occur in many
vectors, so each distinct one is stored once, and vectors hold numbers that name them. In every
round, a distinct block's distances to the centroids are computed once, and a vector's distances are
sums of its blocks' distances. Nothing is rounded on the way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.vector_blocks import blocks, matrix, whole_vectors
from larder.sources.staging import staged

SCALE = 256
LIMIT = 1 << 27  # of a scaled component: squared distances of up to 128 components fit 64 bits
CLUSTERS, ROUNDS = 40, 5
WIDTH = 2  # components of a block
CHUNK_ROWS = 20_000

_CHUNK = "ids array<bigint>, sizes array<int>, words array<int>, codes array<int>"


def dictionary_encode(vectors: DataFrame, dimensions: int, width: int = WIDTH) -> DataFrame:
    """Chunks of about ``CHUNK_ROWS`` vectors (``_id``, ``_vector``) with dictionaries of their distinct blocks.

    A dictionary belongs to one chunk, as in columnar files, so it fits the
    task that reads it however many distinct blocks the whole table has, and no
    code has to be joined back. ``words`` holds the blocks of all positions,
    ``sizes`` how many each position has, and ``codes`` one number per vector for each position.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, CHUNK_ROWS):
            values = matrix(block[1], dimensions)
            sizes, words, codes = [], [], []
            for at in range(0, dimensions, width):
                distinct, code = np.unique(values[:, at : at + width], axis=0, return_inverse=True)
                sizes.append(len(distinct))
                words.append(distinct.ravel())
                codes.append(code.ravel())
            rows = [block[0].to_numpy(zero_copy_only=False), np.array(sizes), np.concatenate(words), np.concatenate(codes)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r], pa.list_(kind)) for r, kind in zip(rows, (pa.int64(), *[pa.int32()] * 3))],
                ["ids", "sizes", "words", "codes"],
            )

    return vectors.select("_id", "_vector").mapInArrow(encode, _CHUNK)


class Chunk:
    """One chunk of encoded vectors."""

    def __init__(self, batch: pa.RecordBatch, row: int, dimensions: int, width: int) -> None:
        self.ids, sizes, words, codes = (batch[name][row].values.to_numpy(zero_copy_only=False) for name in ("ids", "sizes", "words", "codes"))
        spans = [min(width, dimensions - at) for at in range(0, dimensions, width)]
        ends = np.cumsum(sizes * spans)
        self.words = [words[e - n * s : e].reshape(n, s).astype(np.int64) for e, n, s in zip(ends, sizes, spans)]
        self.codes = codes.reshape(len(sizes), len(self.ids))
        self.starts = np.cumsum([0, *spans])

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid, the lowest on ties, and its squared distance."""
        total = np.zeros((len(self.ids), len(centroids)), np.int64)
        for at, words, codes in zip(self.starts, self.words, self.codes):
            apart = np.zeros((len(words), len(centroids)), np.int64)
            for i in range(words.shape[1]):
                apart += (words[:, i, None] - centroids[:, at + i]) ** 2
            total += apart[codes]
        cluster = total.argmin(axis=1)
        return cluster, total[np.arange(len(total)), cluster]

    def sums(self, cluster: np.ndarray, clusters: int) -> np.ndarray:
        """Componentwise sums by cluster: how often each distinct block falls in a cluster, times the block."""
        out = np.zeros((clusters, self.starts[-1]), np.int64)
        for at, words, codes in zip(self.starts, self.words, self.codes):
            times = np.bincount(cluster * len(words) + codes, minlength=clusters * len(words)).reshape(clusters, len(words))
            out[:, at : at + words.shape[1]] = times @ words
        return out


def _chunks(batches: Iterator[pa.RecordBatch], dimensions: int, width: int) -> Iterator[Chunk]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield Chunk(batch, row, dimensions, width)


def _moved(encoded: DataFrame, centroids: np.ndarray, width: int) -> np.ndarray:
    """Every centroid as the componentwise floor of its vectors' mean; those without vectors stay.

    Tasks send one sum per centroid, so the driver gets one row for each.
    """
    clusters, dimensions = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(clusters, np.int64), np.zeros((clusters, dimensions), np.int64)
        for chunk in _chunks(batches, dimensions, width):
            cluster, _ = chunk.nearest(centroids)
            counts += np.bincount(cluster, minlength=clusters)
            sums += chunk.sums(cluster, clusters)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))], ["cluster", "n", "total"]
        )

    partial = encoded.mapInArrow(add, "cluster bigint, n bigint, total array<bigint>")
    totals = partial.groupBy("cluster").agg(
        F.sum("n").alias("n"), *[F.sum(F.element_at("total", i + 1)).alias(f"t{i}") for i in range(dimensions)]
    )
    new = centroids.copy()
    for row in totals.collect():
        new[row.cluster] = [row[f"t{i}"] // row.n for i in range(dimensions)]
    return new


def first_by_hash(prefix: str) -> Column:
    """An order that scatters ids: the SHA-256, in hexadecimal, of ``prefix`` and the id."""
    return F.sha2(F.concat(F.lit(prefix), F.col("_id").cast("string")).cast("binary"), 256)


def cluster_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    dimensions: int = 64,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    scale: int = SCALE,
    seed: str = "2:",
    width: int = WIDTH,
) -> tuple[DataFrame, np.ndarray]:
    """The cluster of every vector, and the centroids.

    Components become ``floor(scale * x)``. Centroids start as the vectors whose
    ids come first by the SHA-256 of ``seed`` and the id. Each round assigns all
    vectors to their nearest centroid and moves every centroid that has some to
    the floor of their mean. Returns ``id_col``, ``cluster`` and ``distance``
    (squared, in scaled units), and an array with one centroid per row.

    Null vectors and vectors with a null or non-finite component, or with
    another number of components than ``dimensions``, are left out. Rows that
    share an id are all kept. With fewer vectors than ``clusters``, there are as
    few centroids; an empty table gives none. Components beyond
    ``LIMIT / scale`` count as that. Other columns aren't read, whatever their
    names.
    """
    chosen = vectors.select(F.col(id_col).cast("bigint").alias("_id"), F.col(vector_col).alias("_vector"))
    rows = whole_vectors(chosen, "_vector", dimensions, scale, LIMIT)
    first = rows.orderBy(first_by_hash(seed), "_id", "_vector").limit(clusters).collect()
    centroids = np.array([r._vector for r in first], np.int64).reshape(len(first), dimensions)
    encoded = staged(dictionary_encode(rows, dimensions, width), "vector-dictionaries")
    for _ in range(rounds if first else 0):
        centroids = _moved(encoded, centroids, width)
    last = centroids

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches, dimensions, width):
            cluster, distance = chunk.nearest(last)
            yield pa.RecordBatch.from_arrays([pa.array(chunk.ids), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    assigned = staged(encoded.mapInArrow(assign, "id bigint, cluster int, distance bigint"), "vector-clusters")
    return assigned.withColumnRenamed("id", id_col), centroids
