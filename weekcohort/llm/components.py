"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcohort.llm.shared import stored


def _nearest(edges: DataFrame) -> DataFrame:
    """Smallest neighbour of each node ``a``, itself included.

    Stored, so that a join shuffles it anew. Only between two fresh shuffles can
    Spark split the edges of a very common node. The merge hint rules out a
    broadcast: most nodes share few neighbours, so the files are far smaller than
    the rows would be in the driver's memory.
    """
    low = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return stored(low, "nearest-nodes").hint("merge")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a``, ``b``, both long).

    A component is named by its smallest node. Each round hangs every larger
    neighbour, then every smaller one, onto the smallest neighbour of a node,
    which keeps components as they are and ends with each node tied to its
    component's smallest. The number of rounds grows with the logarithm of the
    longest path. Smallest neighbours are found with partial aggregation, so a
    node with most of the edges is no burden to one task, and its edges are joined in split parts. Rows with a null end
    and edges from a node to itself join nothing.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen[0] == 0 or seen == state:
            break
        state = seen
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(_nearest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = stored(larger.distinct(), "larger-neighbours")
        low = _nearest(larger)
        smaller = larger.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(smaller.unionByName(low.select("a", F.col("low").alias("b"))).distinct(), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
