"""Connected components of a table of links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.stored import Stored


def connected(links: DataFrame, stored: Stored) -> DataFrame:
    """Rows (node, root) for every node of the links (a, b); root is the same for linked nodes.

    Each round maps every node to the smallest node next to it and keeps only links between
    different images, which at least halves the nodes; the maps are then composed. No rows
    reach the driver, and a node with very many links is combined before the shuffle.
    """
    maps = []
    links = stored(links.select("a", "b").where("a <> b").distinct())
    while not links.isEmpty():
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                      .select("node", F.least("node", "b").alias("root")))
        maps.append(near)
        images = (links.join(near.select(F.col("node").alias("a"), F.col("root").alias("ra")), "a")
                  .join(near.select(F.col("node").alias("b"), F.col("root").alias("rb")), "b"))
        links = stored(images.where("ra <> rb").select(F.col("ra").alias("a"), F.col("rb").alias("b")).distinct())
    if not maps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))

    def compose(later: DataFrame, earlier: DataFrame) -> DataFrame:
        onward = later.select(F.col("node").alias("root"), F.col("root").alias("last"))
        return earlier.join(onward, "root", "left").select("node", F.coalesce("last", "root").alias("root"))

    return reduce(compose, reversed(maps))
