"""Compute connected components of a graph of any size using only DataFrame operations.

Large-star and small-star steps (Kiveris et al., 2014) alternate until every component is a star
centred on its minimum node. The graph never grows, and a path converges in O(log n) steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from epipanel.llm.workspace import Workspace
from epipanel.operators.skew import find_skewed_keys, salted_join


def _summarize_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return the minimum of each node and its neighbours, and whether it is a centre or leaf."""
    endpoints = edges.selectExpr("explode(array(high, low)) AS node", "low")
    min_node = F.min("low")
    is_converged = (min_node == col("node")) | (count("*") == 1)
    return endpoints.groupBy("node").agg(
        min_node.alias("least"), is_converged.alias("settled")
    )


def _contract_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's higher, then lower, neighbours to its neighbourhood's minimum node."""
    large_star = salted_join(edges, nodes.selectExpr("node AS low", "least"), "low")
    large_star = large_star.selectExpr("high", "least AS low").distinct()
    min_neighbours = large_star.groupBy("high").agg(F.min("low").alias("least"))
    small_star = salted_join(
        large_star, min_neighbours, "high", crowded=find_skewed_keys(edges, "high")
    )
    return small_star.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node of its ``component``, omitting those minimum nodes.

    ``edges`` must have two columns of the same orderable type. Edge direction, duplicates,
    self-loops and edges with a null endpoint are ignored.
    """
    workspace = Workspace(edges.sparkSession)
    endpoints = greatest(*edges.columns).alias("high"), least(*edges.columns).alias(
        "low"
    )
    current_edges = workspace.store(
        edges.select(*endpoints).filter("high > low").distinct(), "links"
    )
    while True:
        nodes = workspace.store(_summarize_neighbourhoods(current_edges), "nodes")
        if nodes.filter("NOT settled").isEmpty():
            workspace.release(nodes)
            return current_edges.toDF("node", "component")
        current_edges = workspace.finish(_contract_edges(current_edges, nodes), "links")


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with the minimum node of its component."""
    joined = salted_join(df, components.toDF(column, "_component"), column, "left")
    return joined.withColumn(column, coalesce("_component", column)).drop("_component")
