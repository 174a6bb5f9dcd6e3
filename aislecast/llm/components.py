"""Connected components of an edge list, using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislecast.llm.corpus import settle
from aislecast.operators.keys import join_key_aggregates


def connected_components(links: DataFrame) -> DataFrame:
    """Given edges ``a, b``, return each non-root ``node`` with the smallest node connected to it as ``component``.

    The number of iterations is logarithmic in the longest path. No step collects a node's adjacency list: minima use
    map-side partial aggregation, and Spark can split the skewed join partitions of high-degree nodes.
    """
    edges = links.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges = edges.filter(F.col("high") != F.col("low"))
    while True:
        edges = settle(_small_star(settle(_large_star(edges))))
        if _is_star_forest(edges):
            return edges.toDF("node", "component")


def with_component(
    rows: DataFrame, components: DataFrame, node_col: str = "node"
) -> DataFrame:
    """Add the ``component`` of each row's ``node_col``, defaulting to the node itself for roots and isolated nodes."""
    joined = rows.join(components.toDF(node_col, "component"), node_col, "left")
    return joined.withColumn("component", F.coalesce("component", node_col))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each edge's higher endpoint to the minimum of its lower endpoint and that endpoint's neighbours."""
    parents = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("parent")
    )
    return join_key_aggregates(edges, parents, "low", "left").select(
        "high", F.coalesce("parent", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
    child = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        join_key_aggregates(edges, parents, "high")
        .select(child.alias("high"), F.col("parent").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one parent and no node is both a child and a parent."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("hangs", "node")
    )
    role_counts = endpoints.groupBy("node").agg(
        (F.sum("hangs") + F.max(1 - F.col("hangs"))).alias("roles")
    )
    return role_counts.filter(F.col("roles") > 1).count() == 0
