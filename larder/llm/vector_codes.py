"""Short codes for vectors: each part of a vector is replaced by its nearest entry in a learned codebook.

The codebooks are learned by ball k-means. All parts that share an entry form a ball around it. Moving
on from one round to the next, a part is compared only with entries that can be nearer than its own:
by the triangle inequality, those within twice the part's distance from its own entry.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.vector_blocks import blocks, matrix, whole_vectors
from larder.sources.staging import staged

SCALE = 1024
LIMIT = 1 << 22  # of a scaled component: squared distances stay exact in double precision
PARTS, ENTRIES, ROUNDS = 4, 256, 4
BLOCK_ROWS = 50_000
RING = 32  # neighbours by which the rings of a ball grow


def nearest_of_all(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Each point's nearest entry by squared Euclidean distance, the lowest on ties."""
    found = np.empty(len(points), np.int64)
    for at in range(0, len(points), 8192):
        part = points[at : at + 8192]
        found[at : at + 8192] = np.argmin((entries**2).sum(1) - 2 * (part @ entries.T), axis=1)
    return found


class Balls:
    """The entries of one part's codebook with their distances to each other, nearest first."""

    def __init__(self, entries: np.ndarray, before: np.ndarray) -> None:
        self.entries = entries
        self.squares = (entries**2).sum(1)
        apart = self.squares[:, None] - 2 * (entries @ entries.T) + self.squares
        self.order = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.order, axis=1)
        self.moved = (entries != before).any(axis=1)

    def reassign(self, points: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The nearest entry of every point, given the nearest ones before the entries moved.

        A point closer to its entry than half the way to the next one lies in
        the ball's stable core and keeps it. The others lie in rings: each ring
        is compared with the neighbours that its farthest point can reach. A
        ball is passed over whole when no entry within its reach has moved.
        """
        codes = codes.copy()
        reach = 4 * ((points - self.entries[codes]) ** 2).sum(1)
        by_entry = np.argsort(codes, kind="stable")
        ends = np.searchsorted(codes[by_entry], np.arange(len(self.entries) + 1))
        for entry in np.flatnonzero(np.diff(ends)):
            members = by_entry[ends[entry] : ends[entry + 1]]
            within = np.searchsorted(self.apart[entry], reach[members], side="right")
            if not self.moved[self.order[entry, : within.max()]].any():
                continue
            rings = -(-within // RING)
            rings[within == 1] = 0
            for ring in np.unique(rings[rings > 0]):
                some = members[rings == ring]
                near = np.sort(self.order[entry, : ring * RING])
                codes[some] = near[np.argmin(self.squares[near] - 2 * (points[some] @ self.entries[near].T), axis=1)]
        return codes


def _split(vectors: np.ndarray, parts: int) -> np.ndarray:
    return vectors.reshape(len(vectors), parts, vectors.shape[1] // parts).transpose(1, 0, 2)


def _assigned(rows: DataFrame, vector_col: str, books: np.ndarray, before: np.ndarray | None) -> DataFrame:
    """``rows`` with the code and error of their parts under ``books``, starting from their codes under ``before``."""
    parts, _, width = books.shape
    place = rows.columns.index(vector_col)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        balls = None if before is None else [Balls(new, old) for new, old in zip(books, before)]
        for block in blocks(batches, BLOCK_ROWS):
            points = _split(matrix(block[place], parts * width, np.float64), parts)
            if balls is None:
                codes = np.stack([nearest_of_all(p, b) for p, b in zip(points, books)])
            else:
                old = matrix(block["_codes"], parts).T
                codes = np.stack([ball.reassign(p, c) for ball, p, c in zip(balls, points, old)])
            errors = sum(((p - b[c]) ** 2).sum(1) for p, b, c in zip(points, books, codes)).astype(np.int64)
            kept = [block[i] for i, name in enumerate(block.schema.names) if name not in ("_codes", "_error")]
            offsets = np.arange(0, codes.size + 1, parts, dtype=np.int32)
            listed = pa.ListArray.from_arrays(offsets, codes.T.astype(np.int32).ravel())
            yield pa.RecordBatch.from_arrays([*kept, listed, pa.array(errors)], names)

    plain = rows.drop("_codes", "_error")
    names = [*plain.columns, "_codes", "_error"]
    none = F.lit(None)
    return rows.mapInArrow(assign, plain.withColumns({"_codes": none.cast("array<int>"), "_error": none.cast("bigint")}).schema)


def _moved(rows: DataFrame, vector_col: str, books: np.ndarray) -> np.ndarray:
    """Every entry as the componentwise floor of its parts' mean; unused entries stay.

    Tasks send one sum per entry that they use, so at most parts * entries rows reach the driver.
    """
    parts, entries, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        for block in blocks(batches, BLOCK_ROWS):
            for part, (points, codes) in enumerate(zip(_split(matrix(block[0], parts * width), parts), matrix(block[1], parts).T)):
                order = np.argsort(codes, kind="stable")
                used, first = np.unique(codes[order], return_index=True)
                sums[part, used] += np.add.reduceat(points[order], first, axis=0)
                counts[part] += np.bincount(codes, minlength=entries)
        part, entry = np.nonzero(counts)
        total = pa.array(list(sums[part, entry]), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(counts[part, entry]), total], ["part", "entry", "n", "total"])

    partial = rows.select(vector_col, "_codes").mapInArrow(add, "part bigint, entry bigint, n bigint, total array<bigint>")
    totals = partial.groupBy("part", "entry").agg(
        F.sum("n").alias("n"), *[F.sum(F.element_at("total", i + 1)).alias(f"t{i}") for i in range(width)]
    )
    new = books.copy()
    for row in totals.collect():
        new[row.part, row.entry] = [row[f"t{i}"] // row.n for i in range(width)]
    return new


def compress(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    keep: tuple[str, ...] = (),
    dimensions: int = 64,
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: int = SCALE,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks that turn codes back into vectors.

    Components become ``floor(scale * x)``, and vectors are cut into ``parts``
    equal parts. Each part's codebook starts as that part of the vectors with
    the smallest ids; each round assigns all parts to their nearest entries and
    moves every used entry to the floor of its parts' mean. Returns
    ``id_col``, the columns named in ``keep``, ``codes`` (one index per part)
    and ``error`` (squared distance to the decoded vector, in scaled units),
    and an array of shape (parts, entries, width).

    Null vectors and vectors with a null or non-finite component, or with
    another number of components than ``dimensions``, are left out. Rows that
    share an id are all kept. With fewer vectors than ``entries``, codebooks are
    as short as that; an empty table gives empty codebooks. Components beyond
    ``LIMIT / scale`` count as that. Other columns aren't read, whatever
    their names.

    Each round writes the vectors with their codes once to the shared
    checkpoint folder.
    """
    if dimensions % parts:
        raise ValueError(f"{dimensions} components can't be cut into {parts} equal parts")
    chosen = vectors.select(
        F.col(id_col).alias("_id"), F.col(vector_col).alias("_vector"), *[F.col(c).alias(f"_keep_{i}") for i, c in enumerate(keep)]
    )
    rows = staged(whole_vectors(chosen, "_vector", dimensions, scale, LIMIT), "vectors")
    first = rows.select("_id", "_vector").orderBy("_id", "_vector").limit(entries).collect()
    start = np.array([r._vector for r in first], np.float64).reshape(len(first), dimensions)
    books, before = np.ascontiguousarray(_split(start, parts)), None
    for _ in range(rounds if first else 0):
        rows = staged(_assigned(rows, "_vector", books, before), "vector-codes")
        before, books = books, _moved(rows, "_vector", books)
    coded = staged(_assigned(rows, "_vector", books, before).drop("_vector"), "vector-codes")
    kept = [F.col(f"_keep_{i}").alias(c) for i, c in enumerate(keep)]
    return coded.select(F.col("_id").alias(id_col), *kept, F.col("_codes").alias("codes"), F.col("_error").alias("error")), books.astype(np.int64)
