"""Connected components of a large graph by alternating large-star and small-star.

Both operations rewire the neighbours of each node to the smallest node around
it (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). No
step gathers a node's neighbours in one place: minima are aggregated first and
joined back. Every round is checkpointed, so a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.session import checkpoint_root


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("neighbour")).union(
        edges.select(F.col("low").alias("node"), F.col("high").alias("neighbour"))
    )
    nearest = both.groupBy("node").agg(F.min("neighbour").alias("least"))
    larger = both.join(nearest, "node").where("neighbour > node")
    return larger.select(F.col("neighbour").alias("high"), F.least("least", "node").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    nearest = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(nearest, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(nearest.select("high", F.col("least").alias("low"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a and b); a component is named after its smallest node.

    Nulls and loops are ignored. Without edges there are no rows.
    """
    checkpoint_root(edges.sparkSession)
    current = edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct().checkpoint()
    seen = None
    while True:
        digest = current.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if digest == seen or not digest[0]:
            break
        seen = digest
        current = _small_star(_large_star(current)).checkpoint()
    stars = current.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.union(current.select("low", "low").distinct())
