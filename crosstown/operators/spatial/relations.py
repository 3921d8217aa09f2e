"""Compute the topological relation of every pair of intersecting shapes.

A polygon's boundary is its rings. A line's boundary is its endpoints, except where an even number
coincide. All other points are interior (Clementini, Di Felice and van Oosterom, 1993).
"""

from pyspark.sql import DataFrame

from crosstown.functions import planar
from crosstown.operators.frames import aggregate
from crosstown.operators.spatial.contacts import classify_departures, explode_nodes
from crosstown.operators.spatial.index import ShapeIndex, is_left_shape, pair_columns

_SHAPE_FIELDS = ["shape", "dim", "paths"]
_PAIR_COLUMNS = [
    f"{side}_{field}" for field in _SHAPE_FIELDS for side in ("left", "right")
]
_SIDE_PREDICATES = {"left": "is_left", "right": "NOT is_left"}


def relate(
    left: DataFrame, right: DataFrame | None = None, pair_filter: str = "true"
) -> DataFrame:
    """Return one row per intersecting pair of input rows (`id`, `geometry`).

    Without `right`, each unordered pair of different rows of `left` appears once, in either order.
    `pair_filter` prefilters candidate pairs; see `worth_pairing` in `ShapeIndex`.

    * `left_id`, `right_id`, `left_dim`, `right_dim`: the ids and dimensions of the two shapes;
    * `shared_dim`: the dimension of the intersection of their interiors, or -1 if it is empty;
    * `left_sticks_out`, `right_sticks_out`: whether that shape has a point outside the other.
    """
    index = ShapeIndex(left, right, worth_pairing=pair_filter)
    flags = _node_relation_flags(index).unionByName(
        _containment_flags(index), allowMissingColumns=True
    )
    agg_exprs = {
        name: (
            f"coalesce(sum({name}), 0)"
            if name.endswith("starts")
            else f"coalesce(any({name}), false)"
        )
        for name in flags.columns
        if name not in _PAIR_COLUMNS
    }
    relations = aggregate(flags, _PAIR_COLUMNS, **agg_exprs).selectExpr(
        "left_shape",
        "right_shape",
        "left_dim",
        "right_dim",
        """CASE WHEN left_inside OR right_inside THEN least(left_dim, right_dim)
                WHEN left_dim = 2 AND right_dim = 2 AND along THEN 2
                WHEN left_dim = 2 OR right_dim = 2 THEN -1
                WHEN along OR against THEN 1
                WHEN off_both_ends THEN 0 ELSE -1 END AS shared_dim""",
        _extends_outside_sql("left", "right"),
        _extends_outside_sql("right", "left"),
    )
    return index.to_rows(
        relations,
        left_dim="dim",
        right_dim="dim",
        shared_dim="dim",
        left_sticks_out="false",
        right_sticks_out="false",
    )


def find_intersecting_pairs(index: ShapeIndex) -> DataFrame:
    """Return the intersecting pairs (`left_shape`, `right_shape`). The result may contain duplicates."""
    segment_pairs = index.nearby_segments().filter(planar.segments_intersect("a", "b"))
    pair_exprs = pair_columns("shape")
    return segment_pairs.selectExpr(*pair_exprs).unionByName(
        index.enclosed_starts().selectExpr(*pair_exprs)
    )


def _node_relation_flags(index: ShapeIndex) -> DataFrame:
    """Compute relation flags for each pair of shapes at each of their intersection nodes."""
    segment_pairs = index.nearby_segments().filter(planar.segments_intersect("a", "b"))
    both_directions = f"""inline(array(
        named_struct('is_left', {is_left_shape("a", "b")}, 'own', a, 'other', b),
        named_struct('is_left', {is_left_shape("b", "a")}, 'own', b, 'other', a)))"""
    nodes = explode_nodes(segment_pairs).selectExpr(
        *pair_columns(*_SHAPE_FIELDS), "node", both_directions
    )
    nodes = nodes.select("*", "own.path", "own.step", "own.closes")

    flag_exprs = {
        "along": "any(course = 'along')",
        "against": "any(course = 'against')",
    }
    even_endpoint_checks = []
    for (side, side_predicate), other_side in zip(
        _SIDE_PREDICATES.items(), reversed(_SIDE_PREDICATES)
    ):
        enters_interior = f"(course = 'left' AND {other_side}_dim = 2)"
        flag_exprs[f"{side}_inside"] = f"any({side_predicate} AND {enters_interior})"
        flag_exprs[f"{side}_outside"] = (
            f"any({side_predicate} AND course IN ('left', 'right') AND NOT {enters_interior})"
        )
        flag_exprs[f"{side}_starts"] = start_count = (
            f"count_if({side_predicate} AND at_start AND step = 0)"
        )
        even_endpoint_checks.append(
            f"({start_count} + count_if({side_predicate} AND at_end AND closes)) % 2 = 0"
        )
    return aggregate(
        classify_departures(
            nodes, _PAIR_COLUMNS, ["is_left", "path", "step", "closes"]
        ),
        [*_PAIR_COLUMNS, "x", "y"],
        off_both_ends=" AND ".join(even_endpoint_checks),
        **flag_exprs,
    ).drop("x", "y")


def _containment_flags(index: ShapeIndex) -> DataFrame:
    """Compute relation flags for paths that start inside the other shape. Strictly nested shapes have only these."""
    path_starts = index.enclosed_starts().selectExpr(
        *pair_columns(*_SHAPE_FIELDS), f"{is_left_shape('a', 'b')} AS is_left"
    )
    return path_starts.selectExpr(
        *_PAIR_COLUMNS,
        *(
            f"{side_predicate} AS {side}_inside"
            for side, side_predicate in _SIDE_PREDICATES.items()
        ),
        *(
            f"bigint({side_predicate}) AS {side}_starts"
            for side, side_predicate in _SIDE_PREDICATES.items()
        ),
    )


def _extends_outside_sql(side: str, other_side: str) -> str:
    """Return SQL for whether the shape on `side` has a point outside the shape on `other_side`.

    This holds if one of its paths starts or continues outside the other shape. For a polygon, it also
    holds if its interior lies on the outer side of any part of the other shape's boundary.
    """
    return f"""{side}_starts < {side}_paths OR {side}_outside
        OR {side}_dim = 2 AND ({other_side}_dim < 2 OR {other_side}_inside OR against) AS {side}_sticks_out"""
