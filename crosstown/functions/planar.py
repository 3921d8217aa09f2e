"""SQL expressions for planar geometry.

A geometry is `struct<type, srid, parts>`. `parts` is nested by part, path and vertex `struct<x, y>`,
like the coordinates of a GeoJSON MultiPolygon; shallower types are wrapped in single-element
arrays. A segment is any struct or table alias with the fields x1, y1, x2 and y2.

There is no snapping or tolerance: predicates use the sign of a determinant of coordinate
differences. This is exact on any binary grid with up to 2^26 steps along a segment; otherwise,
only points within double-precision rounding error of a line can be misclassified as lying on it.
"""


def dimension(geometry: str) -> str:
    """Return 0 for points, 1 for lines and 2 for polygons."""
    return f"""CASE WHEN endswith({geometry}.type, 'Point') THEN 0
                    WHEN endswith({geometry}.type, 'LineString') THEN 1 ELSE 2 END"""


def vertices(geometry: str) -> str:
    """Return all vertices in order, including the closing vertex of each ring."""
    return f"flatten(flatten({geometry}.parts))"


def member_count(geometry: str) -> str:
    """Count the points, lines or polygons in a geometry."""
    return f"""CASE {geometry}.type WHEN 'MultiPoint' THEN size({geometry}.parts[0][0])
                    WHEN 'MultiLineString' THEN size({geometry}.parts[0])
                    ELSE size({geometry}.parts) END"""


def bounds(geometry: str) -> dict[str, str]:
    """Return bounding box expressions keyed by `min_x`, `min_y`, `max_x` and `max_y`."""
    points = vertices(geometry)
    return {
        f"{agg}_{axis}": f"array_{agg}({points}.{axis})"
        for agg in ("min", "max")
        for axis in "xy"
    }


def extent(geometry: str) -> str:
    """Return the length of the bounding box's longer side."""
    return "greatest({max_x} - {min_x}, {max_y} - {min_y})".format(**bounds(geometry))


def signed_area(ring: str) -> str:
    """Compute a closed ring's area with the shoelace formula, positive if it is counter-clockwise.

    x is relative to the first vertex to preserve precision for small rings far from the origin.
    """
    return f"""(aggregate(sequence(1, size({ring}) - 1), 0D, (twice, k) -> twice
        + (({ring}[k].x - {ring}[0].x) + ({ring}[k - 1].x - {ring}[0].x))
        * ({ring}[k].y - {ring}[k - 1].y)) / 2)"""


def area(geometry: str) -> str:
    """Compute the area of exterior rings minus holes, regardless of winding order. Points and lines have area 0."""
    ring_areas = f"""flatten(transform({geometry}.parts, part ->
        transform(part, (ring, place) -> if(place = 0, 1, -1) * abs({signed_area("ring")}))))"""
    return f"if({dimension(geometry)} = 2, aggregate({ring_areas}, 0D, (total, one) -> total + one), 0D)"


def orientation(segment: str, x: str, y: str) -> str:
    """Return the cross product: positive if the point is left of the segment's line, negative if right, 0 if on it."""
    s = segment
    return f"(({s}.x2 - {s}.x1) * ({y} - {s}.y1) - ({s}.y2 - {s}.y1) * ({x} - {s}.x1))"


def in_bounding_box(segment: str, x: str, y: str) -> str:
    """Check whether the point lies in the segment's bounding box."""
    s = segment
    return f"""({x} >= least({s}.x1, {s}.x2) AND {x} <= greatest({s}.x1, {s}.x2)
            AND {y} >= least({s}.y1, {s}.y2) AND {y} <= greatest({s}.y1, {s}.y2))"""


def on_segment(segment: str, x: str, y: str) -> str:
    return f"({orientation(segment, x, y)} = 0 AND {in_bounding_box(segment, x, y)})"


def segments_intersect(a: str, b: str) -> str:
    """Check whether two segments share a point. Either may have zero length."""
    conditions = []
    for segment, other in ((a, b), (b, a)):
        conditions += [
            f"least({segment}.{c}1, {segment}.{c}2) <= greatest({other}.{c}1, {other}.{c}2)"
            for c in "xy"
        ]
    for segment, other in ((a, b), (b, a)):
        start_side, end_side = (
            orientation(segment, f"{other}.x{n}", f"{other}.y{n}") for n in (1, 2)
        )
        conditions.append(f"signum({start_side}) * signum({end_side}) <= 0")
    return f"({' AND '.join(conditions)})"


def squared_distance(segment: str, x: str, y: str) -> str:
    """Return the squared distance from a point to a segment, exactly 0 if the point is on it."""
    s = segment
    dx = f"({s}.x2 - {s}.x1)"
    dy = f"({s}.y2 - {s}.y1)"
    (ax, ay), (bx, by) = (
        (f"({x} - {s}.x{end})", f"({y} - {s}.y{end})") for end in (1, 2)
    )
    return f"""CASE WHEN {ax} * {dx} + {ay} * {dy} <= 0 THEN {ax} * {ax} + {ay} * {ay}
                    WHEN {bx} * {dx} + {by} * {dy} >= 0 THEN {bx} * {bx} + {by} * {by}
                    ELSE power({orientation(s, x, y)}, 2) / ({dx} * {dx} + {dy} * {dy}) END"""
