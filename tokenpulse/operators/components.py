"""Connected components of a link table, by repeated joins that shrink it to stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _toward_smallest(pairs: DataFrame) -> DataFrame:
    """Link every neighbour of a node, and the node, to the smallest of them."""
    least = pairs.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("least"))
    return pairs.join(least, "src")


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every id in ``links``; the component is its smallest id.

    ``links`` has two id columns; direction, repeats and self-links do not
    matter. Each step joins every node with the smallest id in its
    neighbourhood. Hot nodes are safe: minima are pre-aggregated, and adaptive
    execution splits the joins. Steps are checkpointed, so a lost executor
    costs one step. The number of steps grows with the logarithm of the
    longest chain, and an empty table gives an empty result.
    """
    a, b = links.columns[:2]
    edges = links.select(F.greatest(a, b).alias("src"), F.least(a, b).alias("dst")) \
        .where("src <> dst").distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("dst", "src"))
        larger = _toward_smallest(both).where("dst > src").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
        larger = larger.where("src <> dst").distinct()
        smaller = _toward_smallest(larger)
        edges = smaller.select(F.col("dst").alias("src"), F.col("least").alias("dst")) \
            .union(smaller.select("src", F.col("least").alias("dst"))) \
            .where("src <> dst").distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("src").alias("id"), F.col("dst").alias("component_id")) \
        .union(edges.select(F.col("dst").alias("id"), F.col("dst").alias("component_id")).distinct())
