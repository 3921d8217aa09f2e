"""Find and classify the intersections between the outlines of two shapes.

Between two intersections a path stays on one side of the other shape. It is therefore enough to find
the intersection points (nodes) and determine on which side the path continues from each.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from crosstown.functions import planar
from crosstown.operators.frames import aggregate


def explode_nodes(segment_pairs: DataFrame) -> DataFrame:
    """Explode each pair of intersecting segments `a` and `b` into one row per `node` (x, y, crossing).

    A node is either an endpoint of one segment that lies on the other, or the point where they cross.
    """
    endpoints = {
        "a1": ("a", "b", 1),
        "a2": ("a", "b", 2),
        "b1": ("b", "a", 1),
        "b2": ("b", "a", 2),
    }
    points = {
        name: (f"{own}.x{n}", f"{own}.y{n}") for name, (own, _, n) in endpoints.items()
    }
    orientations = [
        f"{planar.orientation(other, *points[name])} AS turn_{name}"
        for name, (_, other, _) in endpoints.items()
    ]

    def node_sql(x: str, y: str, is_crossing: bool, condition: str) -> str:
        return f"if({condition}, named_struct('x', {x}, 'y', {y}, 'crossing', {is_crossing}), NULL)"

    node_exprs = []
    for name, (own, other, _) in endpoints.items():
        x, y = points[name]
        touches = f"turn_{name} = 0 AND {planar.in_bounding_box(other, x, y)}"
        if own == "b":
            touches += (
                f" AND NOT ({x} = a.x1 AND {y} = a.y1 OR {x} = a.x2 AND {y} = a.y2)"
            )
        node_exprs.append(node_sql(x, y, False, touches))
    x, y = (
        f"a.{c}1 + try_divide(turn_a1 * (a.{c}2 - a.{c}1), turn_a1 - turn_a2)"
        for c in "xy"
    )
    node_exprs.append(
        node_sql(x, y, True, " AND ".join(f"turn_{name} != 0" for name in endpoints))
    )
    return (
        segment_pairs.selectExpr("*", *orientations)
        .selectExpr(
            *segment_pairs.columns, f"explode(array({', '.join(node_exprs)})) AS node"
        )
        .filter("node IS NOT NULL")
    )


def classify_departures(
    nodes: DataFrame, pair_keys: Sequence[str], segment_keys: Sequence[str]
) -> DataFrame:
    """Classify the direction in which segment `own` leaves each `node`, relative to the `other` segments there.

    `pair_keys` identify the two shapes and `segment_keys` identify `own` within them. The result has those
    columns, the node's `x` and `y`, whether it is `at_start` or `at_end` of the segment, and `course`:

    * "along" or "against" if the segment follows the other outline, in the same or opposite direction;
    * "left" or "right" if it departs to that side of the outline, left being a polygon's interior;
    * null if the segment ends here, or only passes a junction while following the other outline.

    The side is determined by the first `other` segment found in a counter-clockwise sweep. The
    result is partitioned by `pair_keys`, so further grouping within a pair needs no shuffle.
    """

    def at_endpoint_sql(segment: str, end: int) -> str:
        return f"(NOT node.crossing AND node.x = {segment}.x{end} AND node.y = {segment}.y{end})"

    def pseudo_angle_sql(sign: str) -> str:
        """Return SQL for the counter-clockwise pseudo-angle (0 to 4) from `own` to `other` or its reverse."""
        pseudo_cosine = f"try_divide({sign}dot, abs(dot) + abs(cross))"
        return f"if({sign}cross >= 0, 1 - {pseudo_cosine}, 3 + {pseudo_cosine})"

    rays = nodes.selectExpr(
        "*",
        "(own.x2 - own.x1) * (other.y2 - other.y1) - (own.y2 - own.y1) * (other.x2 - other.x1) AS cross",
        "(own.x2 - own.x1) * (other.x2 - other.x1) + (own.y2 - own.y1) * (other.y2 - other.y1) AS dot",
    ).selectExpr(
        *pair_keys,
        *segment_keys,
        "node.x",
        "node.y",
        "abs(node.x - own.x1) + abs(node.y - own.y1) AS progress",
        f"{at_endpoint_sql('own', 1)} AS at_start",
        f"{at_endpoint_sql('own', 2)} AS at_end",
        f"if({at_endpoint_sql('other', 2)}, NULL, {pseudo_angle_sql('+')}) AS leaving",
        f"if({at_endpoint_sql('other', 1)}, NULL, {pseudo_angle_sql('-')}) AS arriving",
    )
    first_rays = aggregate(
        rays.repartition(*pair_keys),
        [*pair_keys, *segment_keys, "x", "y"],
        progress="min(progress)",
        at_start="any(at_start)",
        at_end="any(at_end)",
        leaving="min(leaving)",
        arriving="min(arriving)",
        # A collinear overlap of the two outlines begins (+1) or ends (-1) at this node.
        stretches="""sum(CASE WHEN 0 IN (leaving, arriving) THEN 1
                              WHEN 2 IN (leaving, arriving) AND NOT at_start THEN -1 ELSE 0 END)""",
    )
    cumulative_window = f"PARTITION BY {', '.join([*pair_keys, *segment_keys])} ORDER BY progress ROWS UNBOUNDED PRECEDING"
    course = f"""CASE WHEN at_end THEN NULL
                      WHEN leaving = 0 THEN 'along'
                      WHEN arriving = 0 THEN 'against'
                      WHEN sum(stretches) OVER ({cumulative_window}) > 0 THEN NULL
                      WHEN arriving <= leaving THEN 'left' ELSE 'right' END"""
    return first_rays.selectExpr(
        *pair_keys, *segment_keys, "x", "y", "at_start", "at_end", f"{course} AS course"
    )
