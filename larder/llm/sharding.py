"""Shards of bounded size by extendible hashing."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.sources.staging import staged

SPARE_BITS = 4  # the first directory has this many more bits than evenly filled shards need
NEXT_BITS = 8  # bits added for cells that are still too large


@dataclass
class Directory:
    """Which shard the leading hash bits of a row name.

    ``levels`` holds (bits, table) with one table row per prefix of that many
    bits: _prefix, shard, shard_bytes. A prefix that is missing from one level
    is split further and found on the next.
    """

    key: tuple[str, ...]
    levels: list[tuple[int, DataFrame]]


def _hash(key: tuple[str, ...]) -> Column:
    return F.xxhash64(*key)


def _prefix(value: Column | str, drop: int) -> Column:
    return F.shiftrightunsigned(value, drop)


def _leaves(cells: DataFrame, above: int, bits: int, limit: int) -> DataFrame:
    """The largest buckets below ``above`` bits that fit the limit: (level, top, shard, shard_bytes).

    ``cells`` holds the bytes of every prefix of ``bits`` bits. A bucket is in
    the list if it fits and the one it was split from does not. A cell of equal
    hashes can't be split and is listed whatever its size.
    """
    levels = F.explode(F.sequence(F.lit(above), F.lit(bits))).alias("level")
    sums = (
        cells.select("*", levels)
        .groupBy("level", F.expr("shiftrightunsigned(cell, CAST({} - level AS INT))".format(bits)).alias("top"))
        .agg(F.sum("bytes").alias("shard_bytes"), (F.min("low") == F.max("high")).alias("_one"))
    )
    sums = staged(sums, "shard-sizes")
    fits = (F.col("shard_bytes") <= limit) | ((F.col("level") == bits) & F.col("_one"))
    split = sums.where(F.col("shard_bytes") > limit).select((F.col("level") + 1).alias("level"), F.col("top").alias("_parent"))
    below = sums.where(fits & (F.col("level") > above)).withColumn("_parent", _prefix("top", 1)).join(split, ["level", "_parent"], "left_semi")
    # Buckets at the top level have no parent there: the whole table, or a cell that was found too large before.
    kept = below.select("level", "top", "shard_bytes").unionByName(
        sums.where(fits & (F.col("level") == above)).select("level", "top", "shard_bytes")
    )
    name = F.concat(F.lit("b"), F.when(F.col("level") > 0, F.lpad(F.bin("top"), F.col("level"), F.lit("0"))).otherwise(""))
    return staged(kept.withColumn("shard", name), "shards")


def build_directory(
    docs: DataFrame, max_bytes: int, text_col: str = "text", key: tuple[str, ...] = ("doc_id", "text")
) -> Directory:
    """Split the hash space on one more bit wherever a bucket holds more than ``max_bytes`` of text.

    A row counts the UTF-8 bytes of its text, a null text none. Only rows equal
    in all of ``key`` can't be told apart by any bit: they stay together even if
    they exceed the limit, and so does a text that is longer than the limit.
    Bytes are summed per hash prefix, so the work on buckets doesn't depend on
    how many rows they hold.
    """
    rows = staged(docs.select(_hash(key).alias("hash"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint").alias("bytes")), "row-sizes")
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    above, bits = 0, max(1, (total // max_bytes).bit_length() + SPARE_BITS)
    levels: list[tuple[int, DataFrame]] = []
    while True:
        cells = staged(
            rows.groupBy(_prefix("hash", 64 - bits).alias("cell")).agg(
                F.sum("bytes").alias("bytes"), F.min("hash").alias("low"), F.max("hash").alias("high")
            ),
            "hash-cells",
        )
        leaves = _leaves(cells, above, bits, max_bytes)
        depths = sorted(r[0] for r in leaves.select("level").distinct().collect())  # at most 64
        table = None
        for depth in depths:
            part = cells.select(F.col("cell").alias("_prefix"), _prefix("cell", bits - depth).alias("top")).join(
                leaves.where(F.col("level") == depth), "top"
            )
            part = part.select("_prefix", "shard", "shard_bytes")
            table = part if table is None else table.unionByName(part)
        if table is not None:
            levels.append((bits, staged(table, "shard-directory")))
        large = cells.where((F.col("bytes") > max_bytes) & (F.col("low") != F.col("high"))).select("cell")
        if large.isEmpty():
            return Directory(key, levels)
        rows = staged(rows.withColumn("cell", _prefix("hash", 64 - bits)).join(large, "cell", "left_semi").drop("cell"), "row-sizes")
        above, bits = bits + 1, min(64, bits + NEXT_BITS)


def assign_shards(docs: DataFrame, directory: Directory) -> DataFrame:
    """``docs`` with shard (the leading hash bits its rows share, after a b) and shard_bytes.

    Columns of ``docs`` under these names are replaced.
    """
    out = docs.drop("shard", "shard_bytes").withColumn("_hash", _hash(directory.key))
    found: list[tuple[Column, Column]] = []
    for k, (bits, table) in enumerate(directory.levels):
        level = table.select(F.col("_prefix").alias(f"_p{k}"), F.col("shard").alias(f"_s{k}"), F.col("shard_bytes").alias(f"_b{k}"))
        out = out.join(level, _prefix("_hash", 64 - bits) == F.col(f"_p{k}"), "left")
        found.append((F.col(f"_s{k}"), F.col(f"_b{k}")))
    names, sizes = zip(*found) if found else ([F.lit(None).cast("string")], [F.lit(None).cast("bigint")])
    own = [F.col(c) for c in docs.columns if c not in ("shard", "shard_bytes")]
    return out.select(*own, F.coalesce(*names).alias("shard"), F.coalesce(*sizes).alias("shard_bytes"))


def write_shards(docs: DataFrame, directory: Directory, path: str) -> None:
    """Write every shard as one Parquet folder ``shard=...`` under ``path``, each by a single task."""
    placed = assign_shards(docs, directory).drop("shard_bytes")
    placed.repartition("shard").write.partitionBy("shard").option("compression", "zstd").parquet(path)
