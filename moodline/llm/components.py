"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, greatest, least, lit, when

from moodline.llm.frames import stored, with_group_minimum


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``input_edges`` has two columns, the endpoints of undirected edges. The edge count never grows,
    the number of iterations is roughly logarithmic in the longest path, and each iteration is
    materialized.
    """
    endpoint_cols = input_edges.columns
    edges = input_edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    edges = edges.filter(col("node") > col("root"))
    while not _is_star_forest(edges):
        edges = stored(_small_star(_large_star(edges)), "components")
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    symmetric_edges = edges.union(edges.select("root", "node")).toDF(
        "neighbour", "centre"
    )
    return (
        with_group_minimum(symmetric_edges, "centre", "neighbour", "smallest")
        .filter(col("neighbour") > col("centre"))
        .select(
            col("neighbour").alias("node"), least("centre", "smallest").alias("root")
        )
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    return (
        with_group_minimum(edges, "node", "root", "smallest")
        .select(source_node.alias("node"), col("smallest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has no other edge."""
    sources = edges.select("node", lit(True).alias("points"))
    endpoints = sources.union(edges.select("root", lit(False)))
    nodes = endpoints.groupBy("node").agg(
        (bool_or("points") & (count("*") > 1)).alias("unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
