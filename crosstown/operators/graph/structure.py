"""Vertex degrees, triangle counts and clustering coefficients."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstown.operators.frames import aggregate
from crosstown.scratch import checkpoint_lookup


class Graph(NamedTuple):
    """An undirected graph: `vertices` have a unique `id`; `edges` are unique pairs with `src <= dst`."""

    vertices: DataFrame
    edges: DataFrame


def degrees(graph: Graph) -> DataFrame:
    """Return `id` and `degree` for every non-isolated vertex. A self-loop counts twice."""
    return aggregate(
        graph.edges.selectExpr("explode(array(src, dst)) AS id"),
        ["id"],
        degree="count(1)",
    )


def triangle_counts(graph: Graph) -> DataFrame:
    """Return the vertices with their `degree` and the number of `triangles` they belong to, 0 if none.

    Every edge is oriented towards its higher-degree endpoint, so even the largest hub has at most
    sqrt(2 * edges) successors. Each triangle is then found exactly once, as a common successor of
    an edge's two endpoints (Suri and Vassilvitskii, 2011).
    """
    degree_lookup = checkpoint_lookup(degrees(graph))
    edges = graph.edges.select("src", "dst").filter("src != dst")
    for endpoint in ("src", "dst"):
        edges = edges.join(
            degree_lookup.join_side.toDF(endpoint, f"{endpoint}_degree"), endpoint
        )
    oriented_edges = edges.selectExpr(
        "if(src_degree <= dst_degree, src, dst) AS low",
        "if(src_degree <= dst_degree, dst, src) AS high",
    )
    successors = checkpoint_lookup(
        aggregate(oriented_edges, ["low"], above="collect_list(high)")
    )
    common = (
        successors.frame.selectExpr("low", "above", "explode(above) AS middle")
        .join(successors.join_side.toDF("middle", "above_middle"), "middle")
        .selectExpr("low", "middle", "array_intersect(above, above_middle) AS tops")
    )
    corners = common.selectExpr(
        "size(tops) AS found",
        "posexplode(concat(array(low, middle), tops)) AS (corner, id)",
    )
    triangles = aggregate(corners, ["id"], triangles="sum(if(corner < 2, found, 1))")
    return (
        graph.vertices.join(degree_lookup.join_side, "id", "left")
        .join(triangles, "id", "left")
        .fillna({"degree": 0, "triangles": 0})
    )


def local_clustering(graph: Graph) -> DataFrame:
    """Return the non-isolated vertices with `coefficient`, the fraction of their neighbour pairs that are adjacent."""
    return _with_clustering_coefficient(graph).filter("degree > 0")


def average_clustering(graph: Graph) -> DataFrame:
    """Average the clustering coefficient over non-isolated vertices (`avg_connected`) and all vertices (`avg_all`)."""
    return aggregate(
        _with_clustering_coefficient(graph),
        [],
        avg_connected="avg(coefficient) FILTER (WHERE degree > 0)",
        avg_all="avg(coefficient)",
    )


def _with_clustering_coefficient(graph: Graph) -> DataFrame:
    coefficient = F.expr("if(degree > 1, triangles / (degree * (degree - 1D) / 2), 0D)")
    return triangle_counts(graph).withColumn("coefficient", coefficient)
