"""Spatial joins on topological predicates and distance.

Every join takes tables with a unique integer `id` and a `geometry`, and returns `left_id` and
`right_id`. Omitting `right` performs a self-join: no row pairs with itself, and a symmetric
join returns each pair once, smaller id first.
"""

import math

from pyspark.sql import DataFrame

from crosstown.functions import planar
from crosstown.operators.frames import aggregate
from crosstown.operators.graph.components import component_labels
from crosstown.operators.spatial.index import IDS_PER_BUNDLE, ShapeIndex, pair_columns
from crosstown.operators.spatial.relations import find_intersecting_pairs, relate
from crosstown.scratch import store, checkpoint_lookup


def contains_join(left: DataFrame, right: DataFrame | None = None) -> DataFrame:
    """Return pairs whose interiors intersect, with no point of the right shape outside the left one."""
    bbox_covers = "{0}.west <= {1}.west AND {0}.east >= {1}.east AND {0}.south <= {1}.south AND {0}.north >= {1}.north"
    a_covers_b = bbox_covers.format("a", "b")
    b_covers_a = bbox_covers.format("b", "a")
    bbox_filter = (
        f"{a_covers_b} OR {b_covers_a}"
        if right is None
        else f"if(a.source = 0, {a_covers_b}, {b_covers_a})"
    )
    candidates = relate(left, right, bbox_filter).filter("shared_dim >= 0")
    if right is not None:
        return candidates.filter("NOT right_sticks_out").select("left_id", "right_id")
    both_directions = """stack(2, left_id, right_id, right_sticks_out, right_id, left_id, left_sticks_out)
        AS (left_id, right_id, sticks_out)"""
    candidates = candidates.filter("NOT (left_sticks_out AND right_sticks_out)")
    return (
        candidates.selectExpr(both_directions)
        .filter("NOT sticks_out")
        .drop("sticks_out")
    )


def within_join(left: DataFrame, right: DataFrame | None = None) -> DataFrame:
    """Return pairs in which the right shape contains the left one."""
    containment_pairs = (
        contains_join(left) if right is None else contains_join(right, left)
    )
    return containment_pairs.selectExpr("right_id AS left_id", "left_id AS right_id")


def overlaps_join(left: DataFrame, right: DataFrame | None = None) -> DataFrame:
    """Return pairs where both shapes and their intersection have equal dimension and neither covers the other."""
    overlap_condition = "left_dim = shared_dim AND right_dim = shared_dim AND left_sticks_out AND right_sticks_out"
    return (
        relate(left, right, "a.dim = b.dim")
        .filter(overlap_condition)
        .selectExpr(*_ids(right))
    )


def touches_join(left: DataFrame, right: DataFrame | None = None) -> DataFrame:
    """Return pairs that intersect but whose interiors are disjoint."""
    return relate(left, right).filter("shared_dim < 0").selectExpr(*_ids(right))


def crosses_join(left: DataFrame, right: DataFrame | None = None) -> DataFrame:
    """Return pairs where a line runs both inside and outside a polygon, or two lines' interiors meet only at points.

    In a self-join, the line of a line-polygon pair is returned on the left.
    """
    crossing_pairs = relate(left, right, "least(a.dim, b.dim) = 1").filter(
        """left_dim = 1 AND right_dim = 1 AND shared_dim = 0
        OR left_dim + right_dim = 3 AND shared_dim = 1 AND left_sticks_out AND right_sticks_out"""
    )
    return crossing_pairs.selectExpr(
        *_ids(right, "array(left_dim, left_id) < array(right_dim, right_id)")
    )


def distance_join(
    left: DataFrame, right: DataFrame | None = None, *, max_distance: float
) -> DataFrame:
    """Return pairs at most `max_distance` apart, with their `distance` (0 if they intersect)."""
    if not 0 <= max_distance < math.inf:
        raise ValueError(
            f"max_distance must be finite and not negative, not {max_distance}"
        )
    index = ShapeIndex(left, right, reach=max_distance)
    pair_exprs = pair_columns("shape")
    squared_endpoint_distances = ", ".join(
        planar.squared_distance(segment, f"{other}.x{end}", f"{other}.y{end}")
        for segment, other in ("ab", "ba")
        for end in (1, 2)
    )
    squared_distance = f"if({planar.segments_intersect('a', 'b')}, 0D, least({squared_endpoint_distances}))"
    candidates = index.nearby_segments().selectExpr(
        *pair_exprs, f"{squared_distance} AS squared"
    )
    candidates = candidates.unionByName(
        index.enclosed_starts().selectExpr(*pair_exprs, "0D AS squared")
    )
    min_distances = aggregate(
        candidates, ["left_shape", "right_shape"], distance="sqrt(min(squared))"
    )
    matches = min_distances.filter(min_distances.distance <= max_distance)
    return index.to_rows(matches, distance="0D").selectExpr(*_ids(right), "distance")


def disjoint_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the `left_id` of every left shape that intersects no right shape (a spatial anti-join)."""
    index = ShapeIndex(left, right)
    matched_shapes = checkpoint_lookup(
        find_intersecting_pairs(index).selectExpr("left_shape AS shape").distinct()
    ).join_side
    return (
        index.members.filter("source = 0")
        .join(matched_shapes, "shape", "left_anti")
        .selectExpr("id AS left_id")
    )


def disjoint_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return every pair that does not intersect.

    The result is nearly a cross join, but geometry is evaluated only for intersecting pairs. Right ids
    are grouped into bundles, which are exploded for each left shape after removing the ids it intersects.
    """
    index = ShapeIndex(left, right)
    right_ids = index.members.filter("source = 1").selectExpr("id AS right_id")
    num_bundles = max(1, math.ceil(right_ids.count() / IDS_PER_BUNDLE))
    bundle_expr = f"pmod(xxhash64(right_id), {num_bundles}) AS bundle"
    right_bundles = aggregate(
        right_ids.selectExpr("*", bundle_expr), ["bundle"], ids="collect_list(right_id)"
    )
    intersecting_pairs = index.to_rows(
        find_intersecting_pairs(index).distinct()
    ).selectExpr("*", bundle_expr)
    matched_ids = aggregate(
        intersecting_pairs, ["left_id", "bundle"], met="collect_list(right_id)"
    )
    return (
        index.members.filter("source = 0")
        .selectExpr(
            "id AS left_id", f"explode(sequence(0L, {num_bundles - 1})) AS bundle"
        )
        .join(matched_ids, ["left_id", "bundle"], "left")
        .join(checkpoint_lookup(right_bundles).join_side, "bundle")
        .selectExpr(
            "left_id",
            "explode(if(met IS NULL, ids, array_except(ids, met))) AS right_id",
        )
    )


def cluster_shapes(shapes: DataFrame) -> DataFrame:
    """Find connected components of intersecting shapes, returning `id`, `cluster_id` (smallest id) and `size`."""
    index = ShapeIndex(shapes)
    graph_edges = find_intersecting_pairs(index).toDF("src", "dst").distinct()
    labels = component_labels(graph_edges).withColumnRenamed("id", "shape")
    labelled = index.members.join(labels, "shape", "left")
    labelled = store(
        labelled.selectExpr("id", "coalesce(cid, shape) AS cluster_id")
    ).frame
    cluster_sizes = checkpoint_lookup(
        aggregate(labelled, ["cluster_id"], size="count(1)")
    )
    return labelled.join(cluster_sizes.join_side, "cluster_id").select(
        "id", "cluster_id", "size"
    )


def _ids(
    right: DataFrame | None, order_condition: str = "left_id < right_id"
) -> list[str]:
    """Return SQL for the two id columns, swapped in a self-join where `order_condition` does not hold."""
    if right is not None:
        return ["left_id", "right_id"]
    return [
        f"if({order_condition}, left_id, right_id) AS left_id",
        f"if({order_condition}, right_id, left_id) AS right_id",
    ]
