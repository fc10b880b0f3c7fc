"""Groups of candidate rows, compared in full block against block."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.graph import connected_groups
from larder.sources.staging import staged


def candidate_groups(keys: DataFrame, label: str) -> DataFrame:
    """(id, group) of every id that shares a key with another; rows that hang together over keys form a group.

    ``keys`` holds (id, key). A key held by many ids costs one row an id: no pairs are made.
    """
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("key")
    return connected_groups(keys.join(shared, "key"), "id", "key", lambda df: staged(df, label))


def block_count(groups: DataFrame, *needed: Column) -> DataFrame:
    """(group, blocks): the blocks a group is cut into, the largest of the aggregates ``needed``, rounded up."""
    return groups.groupBy("group").agg(F.greatest(F.lit(1), *[F.ceil(n) for n in needed]).cast("int").alias("blocks"))


def facing_blocks(rows: DataFrame) -> DataFrame:
    """Every row once for each block of its group, so that each pair of blocks can meet in a task of its own.

    ``rows`` holds id, group, blocks and more. Adds block, and the pair (one,
    other) of blocks that a copy of the row is for, with one <= other.
    """
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    faced = rows.withColumn("block", block).withColumn("_k", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return (
        faced.withColumn("one", F.least("block", "_k")).withColumn("other", F.greatest("block", "_k")).drop("_k", "blocks")
    )


def lowest_reached(ids: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``ids`` the smallest one it reaches over the links between places ``i`` and ``j``."""
    lowest = ids.copy()
    while True:
        new = lowest.copy()
        np.minimum.at(new, i, lowest[j])
        np.minimum.at(new, j, lowest[i])
        if (new == lowest).all():
            return lowest
        lowest = new


def joined_components(links: DataFrame, label: str) -> DataFrame:
    """(id, group) over links (id, to), where group is the smallest id reachable."""
    edges = links.select("id", "to").unionByName(links.select(F.col("to").alias("id"), "to"))
    return connected_groups(edges, "id", "to", lambda df: staged(df, label))
