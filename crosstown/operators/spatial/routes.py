"""Find crossings between a large set of straight routes and a comparatively small set of polygons."""

from pyspark.sql import DataFrame

from crosstown.functions import planar
from crosstown.functions.numbers import is_finite, assume_not_null
from crosstown.operators.frames import aggregate, with_columns_evaluated_once
from crosstown.operators.spatial.contacts import classify_departures, explode_nodes
from crosstown.operators.spatial.segments import (
    ENDPOINT_COLUMNS,
    SEGMENT_STRUCT,
    BoundingBox,
    explode_grid_cells,
)
from crosstown.scratch import store, checkpoint_lookup

_PAIR_COLUMNS = ["polygon", "copies", *ENDPOINT_COLUMNS]


def find_crossing_routes(
    routes: DataFrame, edges: DataFrame, bounds: BoundingBox, cell_size: float
) -> DataFrame:
    """Pair each route (x1, y1, x2, y2) with every `polygon` that it runs both inside and outside of.

    `edges` has `polygon` and the endpoints from `explode_segments`, all within `bounds`. Routes are
    deduplicated, with their count in `copies`. Routes with non-finite coordinates are dropped.
    """
    size_literal = f"{cell_size!r}D"
    edge_cells = checkpoint_lookup(
        explode_grid_cells(edges, size_literal).selectExpr(
            "col", "row", "polygon", f"{SEGMENT_STRUCT} AS b"
        )
    ).join_side

    def join_intersecting_edges(df: DataFrame, *extra_join_keys: str) -> DataFrame:
        route_cells = explode_grid_cells(df, size_literal, bounds).alias("a")
        segment_pairs = route_cells.join(
            edge_cells, ["col", "row", *extra_join_keys]
        ).filter(planar.segments_intersect("a", "b"))
        return with_columns_evaluated_once(
            segment_pairs.select(*_PAIR_COLUMNS, "b").alias("route"), a=SEGMENT_STRUCT
        )

    pairs = store(
        _with_proper_crossings(
            join_intersecting_edges(_deduplicate_routes(routes, bounds))
        )
    ).frame
    ambiguous_pairs = join_intersecting_edges(pairs.filter("NOT cuts"), "polygon")
    return (
        pairs.filter("cuts")
        .select(*_PAIR_COLUMNS)
        .unionByName(_find_crossings_from_contacts(ambiguous_pairs))
    )


def _deduplicate_routes(routes: DataFrame, bounds: BoundingBox) -> DataFrame:
    """Deduplicate valid routes, starting each at the endpoint nearer the polygons to preserve precision."""
    start_distance, end_distance = (
        f"abs(x{end} - {bounds[0]!r}D) + abs(y{end} - {bounds[1]!r}D)" for end in (1, 2)
    )
    endpoint_exprs = [
        f"{assume_not_null(f'if({start_distance} <= {end_distance}, {axis}{end}, {axis}{3 - end})')} AS {axis}{end}"
        for end in (1, 2)
        for axis in "xy"
    ]
    valid_routes = routes.filter(
        f"{is_finite(*ENDPOINT_COLUMNS)} AND (x1 != x2 OR y1 != y2)"
    )
    return aggregate(
        valid_routes.selectExpr(*endpoint_exprs), ENDPOINT_COLUMNS, copies="count(1)"
    )


def _with_proper_crossings(segment_pairs: DataFrame) -> DataFrame:
    """Flag a route-polygon pair with `cuts` if all intersections are proper and the first involves only one edge.

    This fast path resolves nearly all pairs with a single aggregation.
    """
    start_orientation, end_orientation = (
        planar.orientation("b", f"a.x{end}", f"a.y{end}") for end in (1, 2)
    )
    vertex_orientations = (
        planar.orientation("a", f"b.x{end}", f"b.y{end}") for end in (1, 2)
    )
    intersections = segment_pairs.selectExpr(
        *_PAIR_COLUMNS,
        f"0 NOT IN ({', '.join([start_orientation, end_orientation, *vertex_orientations])}) AS clean",
        f"{end_orientation} > 0 AS enters",
        f"try_divide({start_orientation}, {start_orientation} - {end_orientation}) AS share",
    )
    entry_exit_differ = "coalesce(abs(min(if(enters, share, NULL)) - min(if(enters, NULL, share))) > 1e-9D, true)"
    return aggregate(
        intersections, _PAIR_COLUMNS, cuts=f"every(clean) AND {entry_exit_differ}"
    )


def _find_crossings_from_contacts(segment_pairs: DataFrame) -> DataFrame:
    """Return pairs whose route runs both inside and outside the polygon, checking both directions at each node."""
    reversed_route = "named_struct('x1', x2, 'y1', y2, 'x2', x1, 'y2', y1)"
    nodes = explode_nodes(segment_pairs).selectExpr(
        *_PAIR_COLUMNS,
        "node",
        "b AS other",
        f"posexplode(array(a, {reversed_route})) AS (way, own)",
    )
    departures = classify_departures(nodes, _PAIR_COLUMNS, ["way"])
    crossing_flags = aggregate(
        departures,
        _PAIR_COLUMNS,
        crosses="any(course = 'left') AND any(course = 'right')",
    )
    return crossing_flags.filter("crosses").select(*_PAIR_COLUMNS)
