"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, greatest, least, posexplode

from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``component``, its minimum reachable node.

    The minimum node of each component gets no row. The algorithm alternates the large-star and
    small-star steps of Kiveris et al. (2014) until every component is a star, which takes a number
    of iterations polylogarithmic in its size. No step adds edges or collects a node's neighbours,
    so a high-degree node costs only a partial min aggregation and a splittable join.
    """
    endpoint_cols = edges.columns
    oriented_edges = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("neighbour")
    )
    oriented_edges = materialize(oriented_edges.filter("node != neighbour").distinct())
    while not _is_star_forest(oriented_edges):
        oriented_edges = materialize(_small_star(_large_star(oriented_edges)))
    return oriented_edges.withColumnRenamed("neighbour", "component")


def _with_min_neighbour(edges: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    min_neighbours = neighbourhoods.groupBy("node").agg(
        F.min("neighbour").alias("least")
    )
    return lookup_join(edges, min_neighbours, "node")


def _large_star(oriented_edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum node in its neighbourhood."""
    reversed_edges = oriented_edges.selectExpr("neighbour AS node", "node AS larger")
    joined = _with_min_neighbour(reversed_edges, oriented_edges)
    return joined.selectExpr(
        "larger AS node", "coalesce(least, node) AS neighbour"
    ).distinct()


def _small_star(oriented_edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum among them."""
    joined = _with_min_neighbour(oriented_edges, oriented_edges)
    node_expr = "if(neighbour = least, node, neighbour) AS node"
    return joined.selectExpr(node_expr, "least AS neighbour").distinct()


def _is_star_forest(oriented_edges: DataFrame) -> bool:
    """Check that every node pointing to a smaller node has no other edge."""
    endpoints = oriented_edges.select(
        posexplode(array("neighbour", "node")).alias("points_down", "end")
    )
    violates_star = (F.max("points_down") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(violates_star.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
