"""Connected groups of rows that share keys, by hooking and shortcutting labels on DataFrames."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_groups(
    members: DataFrame,
    node: str,
    key: str,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Label every node with the smallest node id of its connected group.

    ``members`` holds (node, key) pairs; two nodes are linked when they share
    a key (keys act as hyper-edges, so no pairs are ever generated). A label is
    a node of the same group, at first the node itself. Each round, a node
    takes the smallest label found through its keys, hands it on to the node
    that its old label names, and then takes its label's own label. Whole trees
    of labels merge at once that way, so the rounds grow with the logarithm of
    the longest chain, and they go on until nothing changes. ``checkpoint``
    cuts the lineage of each round (use the cluster's shared folder). All steps
    are aggregations and equi-joins, so a key shared by a third of all nodes is
    still combined map-side. Returns (node, group).
    """
    every = checkpoint(members.select(node, key).distinct())
    m = every.where(F.col(key).isNotNull())
    labels = every.select(node).distinct().withColumn("_label", F.col(node))
    while True:
        key_min = m.join(labels, node).groupBy(key).agg(F.min("_label").alias("_key_label"))
        found = m.join(key_min, key).groupBy(node).agg(F.min("_key_label").alias("_found"))
        seen = checkpoint(
            labels.join(found, node, "left").select(
                node, "_label", F.coalesce(F.least("_label", "_found"), "_label").alias("_found")
            )
        )
        handed = (
            seen.where(F.col("_found") < F.col("_label"))
            .groupBy(F.col("_label").alias(node))
            .agg(F.min("_found").alias("_handed"))
        )
        hooked = checkpoint(
            seen.join(handed, node, "left").select(
                node, F.col("_label").alias("_old"), F.coalesce(F.least("_found", "_handed"), "_found").alias("_label")
            )
        )
        if hooked.where(F.col("_label") < F.col("_old")).isEmpty():
            return hooked.select(node, F.col("_label").alias("group"))
        parents = hooked.select(F.col(node).alias("_parent"), F.col("_label").alias("_grand"))
        labels = checkpoint(
            hooked.join(parents, F.col("_label") == F.col("_parent")).select(node, F.col("_grand").alias("_label"))
        )
