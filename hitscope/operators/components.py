"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitscope.operators.joins import skew_aware_join
from hitscope.operators.materialize import materialize, materialize_with_metrics


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with the smallest reachable node as its ``component``.

    The smallest node of each component is omitted, and edges with a null endpoint are ignored. The steps repeat until
    every component is a star, in a number of iterations roughly logarithmic in the longest path. They use aggregations
    and salted joins, so the edges of a high-degree node are never concentrated in one task.
    """
    edges = edge_list.select(
        F.greatest(*edge_list.columns).alias("high"),
        F.least(*edge_list.columns).alias("low"),
    )
    edges = edges.filter("high <> low")
    while True:
        edges = materialize(edges.distinct())
        endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
        # Convergence check: in a star, no node has both a smaller neighbour and more than one edge.
        internal_nodes, metrics = materialize_with_metrics(
            _branching_nodes(endpoints, "node").filter("least < node"),
            nodes=F.count("*"),
        )
        if not metrics["nodes"]:
            return edges.toDF("node", "component")
        edges = _small_star(_large_star(edges, internal_nodes))


def _branching_nodes(edges: DataFrame, node_col: str) -> DataFrame:
    """Return the nodes with more than one edge, each with its degree and the smallest endpoint of those edges."""
    return (
        edges.groupBy(node_col)
        .agg(F.min("low").alias("least"), F.count("*").alias("degree"))
        .filter("degree > 1")
    )


def _large_star(edges: DataFrame, internal_nodes: DataFrame) -> DataFrame:
    """Replace the low endpoint of each edge with that endpoint's smallest neighbour, if that is smaller."""
    joined_df = skew_aware_join(
        edges,
        internal_nodes.withColumnRenamed("node", "low"),
        ["low"],
        "degree",
        "left",
    )
    return materialize(
        joined_df.select("high", F.coalesce("least", "low").alias("low"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined_df = skew_aware_join(
        edges, materialize(_branching_nodes(edges, "high")), ["high"], "degree", "left"
    )
    high = F.when(F.col("low") > F.col("least"), F.col("low")).otherwise(F.col("high"))
    return joined_df.select(high.alias("high"), F.coalesce("least", "low").alias("low"))
