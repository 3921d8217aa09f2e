"""Branch-and-bound search for the nearest edges to each point, with no distance limit.

Edges are indexed in a tree of grid cells with 4x4 children per node. Points descend it with one
equi-join per level, pruning any branch whose bounding box is further away than a known vertex.
"""

import math

from pyspark.sql import DataFrame

from crosstown.functions import planar
from crosstown.operators.frames import aggregate
from crosstown.operators.spatial.segments import (
    ENDPOINT_COLUMNS,
    SEGMENT_STRUCT,
    BoundingBox,
)
from crosstown.scratch import checkpoint_lookup

_POINT_WINDOW = "OVER (PARTITION BY bucket, x, y)"


def nearest_edges(
    points: DataFrame,
    edges: DataFrame,
    bounds: BoundingBox,
    leaf_size: float,
    tolerance: float,
    num_partitions: int,
) -> DataFrame:
    """Pair each distinct point (`x`, `y`) with its nearest edges, including ties within `tolerance`.

    `bounds` must contain all edges. The result has the point, the edge's other columns and `distance`.
    Points are shuffled once into `num_partitions` partitions, and not again if the tree can be broadcast.
    """
    min_x, min_y, max_x, max_y = bounds
    max_leaf_index = math.floor(max(max_x - min_x, max_y - min_y) / leaf_size)
    height = max(1, math.ceil(max_leaf_index.bit_length() / 2))
    passthrough_columns = [
        name for name in edges.columns if name not in ENDPOINT_COLUMNS
    ]
    leaves = checkpoint_lookup(
        edges.selectExpr(
            *passthrough_columns,
            f"{SEGMENT_STRUCT} AS edge",
            f"floor((x1 - {min_x!r}D) / {leaf_size!r}D) AS col",
            f"floor((y1 - {min_y!r}D) / {leaf_size!r}D) AS row",
        )
    )
    tree_nodes = checkpoint_lookup(_build_tree_nodes(leaves.frame, height)).join_side

    frontier = (
        points.distinct()
        .selectExpr("hash(x, y) AS bucket", "x", "y")
        .repartition(num_partitions, "bucket")
    )
    frontier = frontier.selectExpr(
        "*", f"inline(array(struct({height} AS level, 0L AS col, 0L AS row)))"
    )
    for _ in range(height):
        frontier = _prune_children(
            frontier.join(tree_nodes, ["level", "col", "row"]), tolerance
        )
    # Treat an edge as a point at extreme distances, where squaring would lose precision or overflow.
    distance = f"""if(abs(x) + abs(y) < 1e16D, sqrt({planar.squared_distance("edge", "x", "y")}),
        hypot(x - edge.x1, y - edge.y1)) AS distance"""
    return (
        frontier.join(leaves.join_side, ["col", "row"])
        .selectExpr("bucket", "x", "y", *passthrough_columns, distance)
        .selectExpr("*", f"min(distance) {_POINT_WINDOW} AS shortest")
        .filter(f"distance <= shortest + {tolerance!r}D")
        .drop("bucket", "shortest")
    )


def _build_tree_nodes(leaves: DataFrame, height: int) -> DataFrame:
    """Return one row per node (`level`, `col`, `row`) and child, with the child's bounding box and one vertex."""
    edges_by_level = leaves.selectExpr(
        "*", f"explode(sequence(1, {height})) AS level"
    ).selectExpr(
        "edge.*",
        "level",
        *(
            f"shiftright({axis}, 2 * (level - 1)) AS child_{axis}"
            for axis in ("col", "row")
        ),
    )
    children = aggregate(
        edges_by_level,
        ["level", "child_col", "child_row"],
        **{f"min_{c}": f"min(least({c}1, {c}2))" for c in "xy"},
        **{f"max_{c}": f"max(greatest({c}1, {c}2))" for c in "xy"},
        vertex="min(struct(x1, y1))",
    )
    return children.selectExpr(
        "*", "shiftright(child_col, 2) AS col", "shiftright(child_row, 2) AS row"
    )


def _prune_children(children: DataFrame, tolerance: float) -> DataFrame:
    """Keep the children whose bounding boxes are no further from the point than its nearest known vertex."""
    squared_bbox_distance = " + ".join(
        f"power(greatest(min_{c} - {c}, {c} - max_{c}, 0D), 2)" for c in "xy"
    )
    squared_vertex_distance = " + ".join(f"power({c} - vertex.{c}1, 2)" for c in "xy")
    return (
        children.selectExpr(
            "bucket",
            "x",
            "y",
            "level - 1 AS level",
            "child_col AS col",
            "child_row AS row",
            f"sqrt({squared_bbox_distance}) AS at_least",
            f"sqrt({squared_vertex_distance}) AS at_most",
        )
        .selectExpr("*", f"min(at_most) {_POINT_WINDOW} AS bound")
        .filter(f"at_least <= bound * (1 + 1e-12D) + {tolerance!r}D")
        .drop("at_least", "at_most", "bound")
    )
