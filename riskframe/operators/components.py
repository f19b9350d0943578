"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.session import checkpoint_root


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, where a lost executor takes nothing with it."""
    checkpoint_root(df.sparkSession)
    held = df.persist(StorageLevel.DISK_ONLY)
    kept = held.checkpoint()
    held.unpersist()
    return kept


def connected_components(links: DataFrame, max_steps: int = 50) -> DataFrame:
    """Every linked node and the smallest node that it can reach, as ``node`` and ``component``.

    ``links`` has two columns of one orderable type; direction, repeated links
    and loops don't matter. Each step hangs every node's neighbours under the
    smallest of them, first the larger neighbours, then the smaller ones, until
    all components are stars: the steps grow with the logarithm of the longest
    path. The smallest node of a component has itself as its component.
    """
    one, other = links.columns
    stars = settled(links.select(F.greatest(one, other).alias("node"), F.least(one, other).alias("low"))
                    .where("node > low").distinct())
    before = None
    for _ in range(max_steps):
        both = stars.union(stars.select("low", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("low")).alias("least"))
        larger = both.join(least, "node").where("low > node and low > least") \
            .select(F.col("low").alias("node"), F.col("least").alias("low")).distinct()
        least = larger.groupBy("node").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "node").where("low > least") \
            .select(F.col("low").alias("node"), F.col("least").alias("low"))
        stars = smaller.union(least.select("node", "least")).distinct()
        stars = settled(stars)
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    else:
        raise RuntimeError(f"components did not settle within {max_steps} steps")
    roots = stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return stars.select("node", F.col("low").alias("component")).union(roots)
