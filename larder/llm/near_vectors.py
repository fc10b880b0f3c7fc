"""Near-duplicate embeddings by Euclidean p-stable hashing, confirmed by exact cosines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.candidates import block_count, candidate_groups, facing_blocks, joined_components, lowest_reached
from larder.sources.staging import staged

BLOCK = 512  # vectors of a group that one task compares with as many others
SLICE = 1024  # vectors hashed at a time

# At a cosine of 0.98 two unit vectors lie 0.2 apart and share a cell of width 2 under one random
# projection with a probability of 0.92, unrelated ones with 0.49. With 24 projections in each of 60
# tables, a pair at the limit is missed once in 6,000 times, and unrelated vectors hardly ever meet.
TABLES, PROJECTIONS, WIDTH = 60, 24, 2.0


def _keys(vectors: np.ndarray, group: np.ndarray) -> np.ndarray:
    """(vectors, TABLES) int64 keys from quantised random projections of unit vectors, set apart by ``group``."""
    dims = vectors.shape[1]
    rng = np.random.default_rng([dims, TABLES, PROJECTIONS])
    lines = rng.standard_normal((dims, TABLES * PROJECTIONS))
    shift = rng.uniform(0, WIDTH, TABLES * PROJECTIONS)
    cells = np.floor((vectors @ lines + shift) / WIDTH).astype(np.int64).view(np.uint64)
    cells = cells.reshape(-1, TABLES, PROJECTIONS)
    h = group.view(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + np.arange(TABLES, dtype=np.uint64) + np.uint64(dims << 20)
    for k in range(PROJECTIONS):
        h = ((h ^ (h >> np.uint64(31))) + cells[:, :, k]) * np.uint64(0xBF58476D1CE4E5B9)
    return (h ^ (h >> np.uint64(32))).view(np.int64)


def _units(rows: list[list[float]]) -> np.ndarray:
    v = np.array(rows, np.float64)
    v /= np.abs(v).max(axis=1, keepdims=True)  # so that no square leaves the range of a double
    return v / np.sqrt((v * v).sum(axis=1, keepdims=True))


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE):
            part = batch.slice(at, SLICE)
            rows, ids, labels = part[1].to_pylist(), part[0].to_numpy(), part[2].to_numpy()
            sizes = np.fromiter(map(len, rows), np.int64, len(rows))
            for size in np.unique(sizes):
                of = np.flatnonzero(sizes == size)
                keys = _keys(_units([rows[i] for i in of]), labels[of])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids[of], TABLES)), pa.array(keys.ravel())], ["id", "key"]
                )


def _compare(least: float):
    schema = pa.schema([("id", pa.int64()), ("links", pa.int64()), ("to", pa.int64())])

    def compare(table: pa.Table) -> pa.Table:
        """Count every vector's links between two blocks, and name the smallest id it reaches here."""
        ids, block, copies = (table[c].to_numpy() for c in ("id", "block", "copies"))
        rows, labels = table["vector"].to_pylist(), table["label"].to_numpy()
        one, other = table["one"][0].as_py(), table["other"][0].as_py()
        sizes = np.fromiter(map(len, rows), np.int64, len(rows))
        links, lowest = np.zeros(len(ids), np.int64), ids.copy()
        for size in np.unique(sizes):  # a group holds one length and label, but for clashes of hashes
            for label in np.unique(labels[sizes == size]):
                of = np.flatnonzero((sizes == size) & (labels == label))
                left, right = of[block[of] == one], of[block[of] == other]
                if not len(left) or not len(right):
                    continue
                near = _units([rows[i] for i in left]) @ _units([rows[i] for i in right]).T >= least
                near &= ids[left][:, None] != ids[right][None, :]
                links[left] += near @ copies[right]
                if one != other:
                    links[right] += copies[left] @ near
                i, j = np.nonzero(near)
                lowest = np.minimum(lowest, lowest_reached(ids, left[i], right[j]))
        linked = links > 0
        return pa.Table.from_arrays([pa.array(x[linked]) for x in (ids, links, lowest)], schema=schema)

    return compare


def near_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", least: float = 0.98
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least``, and group what is linked.

    Equal vectors of a label form one class with a count. Classes that fall
    into one cell in any hash table are candidates, and candidates that hang
    together form a group. Inside it every two classes are compared exactly in
    double precision, block against block, so a large group is spread over many
    tasks and leaves them as counts, not as pairs.

    Returns per row: ``id_col``, n_links (other vectors linked directly),
    component_id (the smallest id reachable over links, the row's own included)
    and kept (the row has that id). Vectors that are null, zero or hold null or
    non-finite numbers, and those without a label, link with nothing; so do
    vectors of different lengths. Rows without an id have no component and are
    kept. Other columns are ignored.
    """
    vector = F.col("vector")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists(vector, lambda x: x != 0) & F.col("label").isNotNull() & F.col("id").isNotNull(), F.lit(False))
    rows = vectors.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).cast("bigint").alias("label")
    ).withColumn("usable", usable)
    digest = [F.when(F.col("usable"), F.xxhash64(F.lit(seed), "label", "vector")).alias(name) for seed, name in ((1, "set_a"), (2, "set_b"))]
    marked = staged(rows.select("id", *digest), "vector-digests")
    classes = staged(
        rows.where("usable")
        .select("id", "vector", "label", *digest)
        .groupBy("set_a", "set_b")
        .agg(F.min(F.struct("id", "vector", "label")).alias("first"), F.count(F.lit(1)).alias("copies"))
        .select("set_a", "set_b", "copies", "first.*"),
        "vector-classes",
    )
    keys = staged(classes.select("id", "vector", "label").mapInArrow(_hash, "id bigint, key bigint"), "vector-keys")
    groups = candidate_groups(keys, "vector-groups")
    members = groups.join(block_count(groups, F.count(F.lit(1)) / BLOCK), "group").join(classes.drop("set_a", "set_b"), "id")
    found = staged(
        facing_blocks(members).groupBy("group", "one", "other").applyInArrow(_compare(least), "id bigint, links bigint, to bigint"),
        "vector-links",
    )
    components = joined_components(found, "vector-components")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = (
        classes.select("id", "set_a", "set_b", "copies")
        .join(counts, "id", "left")
        .join(components, "id", "left")
        .where("copies > 1 or links is not null")
        .select(
            F.col("set_a").alias("_a"),
            F.col("set_b").alias("_b"),
            F.coalesce("group", "id").alias("_component"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("_links"),
        )
    )
    component = F.when(F.col("id").isNotNull(), F.coalesce("_component", "id"))
    return marked.join(known, (F.col("set_a") == F.col("_a")) & (F.col("set_b") == F.col("_b")), "left").select(
        F.col("id").alias(id_col),
        F.coalesce("_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
