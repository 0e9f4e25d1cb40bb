"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.stored import stored


def _toward_smallest(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """pairs: node, other. For each node, link its neighbours and itself to its smallest neighbour."""
    smallest = stored(pairs.groupBy("node").agg(F.min("other").alias("low"))
                      .withColumn("low", F.least("node", "low")), "smallest-neighbours")
    return smallest, pairs.join(smallest, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches.

    links: a and b (long), in any order and with repeats. Returns node and
    root, one row per node that has a link to another node. Each round
    replaces links by links to smaller nodes and ends when nothing changes,
    which takes a number of rounds logarithmic in the size of a component. A
    node with very many links is aggregated by tasks first, and its join is
    one that adaptive execution can split.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
                   .distinct(), "links")
    before = None
    while True:
        mark = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, other))")).first()
        if mark == before:
            return edges.select("node", F.col("other").alias("root")).unionByName(
                edges.select(F.col("other").alias("node"), F.col("other").alias("root")).distinct())
        before = mark
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        _, near = _toward_smallest(both)
        larger = near.where("other > node AND other > low").select(F.col("other").alias("node"), F.col("low").alias("other"))
        larger = stored(larger.distinct(), "links-of-larger")
        smallest, near = _toward_smallest(larger)
        edges = stored(near.where("other > low").select(F.col("other").alias("node"), F.col("low").alias("other"))
                       .unionByName(smallest.select("node", F.col("low").alias("other"))).distinct(), "links")
