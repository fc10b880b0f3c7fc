"""Near-duplicate documents by min-max hashing of word shingles, confirmed on the full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.candidates import block_count, candidate_groups, facing_blocks, joined_components, lowest_reached
from larder.sources.staging import staged

SLICE = 512  # documents hashed at a time
MAX_WORDS = 500_000  # word hashes a task remembers
BLOCK_DOCS = 512  # documents of a group that one task compares with as many others
BLOCK_SHINGLES = 2_000_000
COLUMNS = 2048  # shingles compared in one matrix product
_MIX = np.uint64(0x9E3779B97F4A7C17)
_SPREAD = np.uint64(0xBF58476D1CE4E5B9)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = h = xxhash.xxh3_64_intdigest(word)
        return h


class Shingler:
    """Turns texts into sets of hashed word shingles.

    A-Z is lower-cased, words are runs of anything but space and the control
    characters 9 to 13. Texts with fewer than ``width`` words have their whole
    sequence as one shingle, texts without words have none.
    """

    def __init__(self, width: int):
        self.width = width
        self._hashes = _WordHashes()

    def _fold(self, columns: list[np.ndarray], count: int) -> np.ndarray:
        h = np.full(count, len(columns), np.uint64)
        for c in columns:
            h = h * _MIX + c
        h ^= h >> np.uint64(31)
        h *= _SPREAD
        return h ^ (h >> np.uint64(29))

    def sets(self, texts: list[str | None]) -> list[np.ndarray]:
        """One ascending uint64 array without repeats per text."""
        if len(self._hashes) > MAX_WORDS:
            self._hashes.clear()
        out = []
        for text in texts:
            # On bytes, lower() and split() know ASCII letters and ASCII white space only.
            words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
            n, w = len(words), self.width
            h = np.fromiter(map(self._hashes.__getitem__, words), np.uint64, n)
            if n >= w:
                out.append(np.unique(self._fold([h[i : n - w + 1 + i] for i in range(w)], n - w + 1)))
            else:
                out.append(self._fold([h[i : i + 1] for i in range(n)], 1) if n else h)
        return out


def band_keys(sets: list[np.ndarray], bands: int) -> np.ndarray:
    """(texts, bands) int64 keys; each joins the minima and maxima under two permutations of the shingles.

    Smallest and largest value under one permutation agree between two sets
    each with a probability equal to their Jaccard similarity, so a pass over
    the shingles gives two signature values.
    """
    rng = np.random.default_rng(20_260_701)
    factor = rng.integers(0, 1 << 31, 2 * bands, np.uint32) * np.uint32(2) + np.uint32(1)
    shift = rng.integers(0, 1 << 32, 2 * bands, np.uint64).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    x = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    keys = np.zeros((len(sets), bands), np.uint64)
    for b in range(bands):
        h = np.full(len(sets), b + 1, np.uint64)
        for k in (2 * b, 2 * b + 1):
            v = (x ^ shift[k]) * factor[k]
            for extreme in (np.minimum, np.maximum):
                h = (h ^ (h >> np.uint64(32))) * _MIX + extreme.reduceat(v, starts)
        keys[:, b] = (h ^ (h >> np.uint64(29))) * _SPREAD
    return keys.view(np.int64)


def _signatures(docs: DataFrame, width: int, bands: int) -> DataFrame:
    """(id, n_shingles, set_a, set_b, keys): the size and 128-bit hash of every set, and its band keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(width)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                sets = shingler.sets(part[1].to_pylist())
                filled = [i for i, s in enumerate(sets) if len(s)]
                digests = np.zeros((len(sets), 2), np.int64)
                keys: list = [None] * len(sets)
                if filled:
                    for i, row in zip(filled, band_keys([sets[i] for i in filled], bands)):
                        digests[i] = np.frombuffer(xxhash.xxh3_128_digest(sets[i].tobytes()), np.int64)
                        keys[i] = row
                empty = np.array([not len(s) for s in sets])
                yield pa.RecordBatch.from_arrays(
                    [
                        part[0],
                        pa.array(map(len, sets), pa.int64()),
                        pa.array(digests[:, 0], mask=empty),
                        pa.array(digests[:, 1], mask=empty),
                        pa.array(keys, pa.list_(pa.int64())),
                    ],
                    ["id", "n_shingles", "set_a", "set_b", "keys"],
                )

    return docs.mapInArrow(sign, "id bigint, n_shingles bigint, set_a bigint, set_b bigint, keys array<bigint>")


def _full_sets(docs: DataFrame, width: int) -> DataFrame:
    """(id, group, blocks, n, shingles) with the whole set of every document as bytes."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(width)
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                sets = [s.tobytes() for s in shingler.sets(part[1].to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part[0], part[2], part[3], pa.array(sets, pa.binary())], ["id", "group", "blocks", "shingles"]
                )

    return docs.mapInArrow(collect, "id bigint, group bigint, blocks int, shingles binary")


def _links(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``left`` and ``right`` of the pairs whose sets are similar enough, counted on all shingles."""
    owner = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen[column] > 1
    owner, column = owner[shared], (np.cumsum(seen > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(left), len(right)), np.float32)
    total = int(column[-1]) + 1 if len(column) else 0
    for first in range(0, total, COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        has = np.zeros((len(sets), min(COLUMNS, total - first)), np.float32)
        has[owner[a:b], column[a:b] - first] = 1
        common += has[left] @ has[right].T
    size = np.fromiter(map(len, sets), np.int64, len(sets))
    both = common.astype(np.int64)
    return np.nonzero(100 * both >= percent * (size[left][:, None] + size[right][None, :] - both))


def _compare(percent: int):
    def compare(table: pa.Table) -> pa.Table:
        """Link the documents of two blocks; a document is linked to the smallest one it reaches here."""
        rows = table.to_pydict()
        ids = np.array(rows["id"], np.int64)
        block = np.array(rows["block"])
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        one, other = rows["one"][0], rows["other"][0]
        left, right = np.flatnonzero(block == one), np.flatnonzero(block == other)
        if not len(left) or not len(right):
            return pa.table({"id": ids[:0], "to": ids[:0]})
        i, j = _links(sets, left, right, percent)
        lowest = lowest_reached(ids, left[i], right[j])
        moved = lowest < ids
        return pa.table({"id": ids[moved], "to": lowest[moved]})

    return compare


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 75, bands: int = 40
) -> DataFrame:
    """Group documents that share at least ``percent`` % of their distinct ``width``-word shingles.

    Documents with equal sets form one class and go on as one. Classes that
    agree in any of ``bands`` keys of four signature values are candidates: at
    a similarity of 0.75 two classes are missed once in four million. Candidates
    that hang together form a group; inside it every two sets are compared in
    full, block against block, so a large group is spread over many tasks and
    never leaves them as pairs. Links found there join into components.

    Returns per row: ``id_col``, n_shingles, component_id (the smallest id
    reachable over links, the row's own included) and kept (the row has that
    id). Null and empty texts have no shingles and link with nothing. Rows
    without an id can't be named by others: they have no component and are
    kept. Rows that repeat an id count as one document with either text. Other
    columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    signed = staged(_signatures(rows, width, bands), "signatures")
    classes = staged(
        signed.where("id is not null and n_shingles > 0")
        .groupBy("set_a", "set_b")
        .agg(F.min(F.struct("id", "n_shingles", "keys")).alias("first"), F.count(F.lit(1)).alias("copies"))
        .select("set_a", "set_b", "copies", "first.*"),
        "classes",
    )
    keys = classes.select("id", F.explode("keys").alias("key"))
    groups = candidate_groups(keys, "text-groups")
    sized = groups.join(classes.select("id", "n_shingles"), "id")
    blocks = block_count(sized, F.count(F.lit(1)) / BLOCK_DOCS, F.sum("n_shingles") / BLOCK_SHINGLES)
    full = _full_sets(rows.join(groups.join(blocks, "group"), "id").select("id", "text", "group", "blocks"), width)
    found = facing_blocks(full).groupBy("group", "one", "other").applyInArrow(_compare(percent), "id bigint, to bigint")
    linked = joined_components(staged(found, "text-links"), "text-components")
    known = classes.join(linked, "id", "left").where("copies > 1 or group is not null")
    found = known.select(F.col("set_a").alias("_a"), F.col("set_b").alias("_b"), F.coalesce("group", "id").alias("_component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("_component", "id"))
    return signed.join(found, (F.col("set_a") == F.col("_a")) & (F.col("set_b") == F.col("_b")), "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
