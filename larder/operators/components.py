"""Connected components of a graph held as a DataFrame of links.

Every round points the neighbours of a node at the smallest node among them:
first the larger neighbours, then the smaller ones and the node itself. The
graph turns into stars around each component's smallest node in few rounds,
whatever its shape, and no node's neighbours are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import state_root


def saved(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared checkpoint folder and read it from there."""
    state_root(df.sparkSession)
    return df.checkpoint()


def _point_at_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours to the smallest node around; links are (a, b) with a < b."""
    if larger:
        around = links.unionByName(links.select(F.col("a").alias("b"), F.col("b").alias("a")))
        around = around.select(F.col("a").alias("node"), F.col("b").alias("near"))
    else:
        around = links.select(F.col("b").alias("node"), F.col("a").alias("near"))
    smallest = around.groupBy("node").agg(F.min("near").alias("low"))
    if larger:
        moved = (around.where("near > node").join(smallest, "node")
                 .select(F.least("low", "node").alias("a"), F.col("near").alias("b")))
    else:
        moved = (around.join(smallest, "node")
                 .select(F.col("low").alias("a"), F.explode(F.array("near", "node")).alias("b")))
    return moved.where("a < b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Nodes are non-null numbers. Links of a node to itself and repeated links
    are harmless; an empty table of links gives an empty result.
    """
    links = saved(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                  .where("a < b").distinct())
    state = None
    while True:
        links = saved(_point_at_smallest(_point_at_smallest(links, larger=True), larger=False))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return (links.select(F.col("b").alias("node"), F.col("a").alias("component"))
            .unionByName(links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()))
