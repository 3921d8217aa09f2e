"""Tile polygons on a grid, so a point-in-polygon test only checks the edges in the point's cell.

A point is inside a polygon if its winding number (upward minus downward edges to its right) is positive.
A tile stores the edges that enter its cell, and the winding contribution of all edges further right as
its `backdrop` (Nehab and Hoppe, "Random-access rendering of general vector graphics", 2008).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from crosstown.functions import planar
from crosstown.operators.frames import aggregate
from crosstown.operators.spatial.segments import (
    ENDPOINT_COLUMNS,
    SEGMENT_STRUCT,
    explode_grid_cells,
)


def tile_polygons(
    edges: DataFrame, polygon_keys: Sequence[str], cell_size: str
) -> DataFrame:
    """Convert each polygon's edges into one row per cell that the polygon intersects: `col`, `row` and `tile`.

    `edges` has the endpoints from `explode_segments`, integer `polygon_keys` that identify the polygon,
    and any other polygon attributes. `cell_size` is SQL for a cell's side length. A tile that lies
    entirely inside its polygon has no edges.
    """
    passthrough_columns = [
        name for name in edges.columns if name not in ENDPOINT_COLUMNS
    ]
    cell_top = f"(row + 1D) * {cell_size}"
    winding_delta = (
        f"if(col = first_col, int(y2 >= {cell_top}) - int(y1 >= {cell_top}), 0)"
    )
    boundary_cells = aggregate(
        explode_grid_cells(edges, cell_size).repartition(*polygon_keys, "row"),
        [*passthrough_columns, "row", "col"],
        edges=f"collect_list({SEGMENT_STRUCT})",
        rise=f"sum({winding_delta})",
    )
    right_to_left_window = (
        f"(PARTITION BY {', '.join(polygon_keys)}, row ORDER BY col DESC)"
    )
    return (
        boundary_cells.selectExpr(
            *passthrough_columns,
            "row",
            "edges",
            "col AS border_col",
            f"sum(rise) OVER {right_to_left_window} - rise AS backdrop",
            f"lag(col) OVER {right_to_left_window} AS next_border_col",
        )
        .selectExpr(
            "*",
            "explode(sequence(border_col, if(backdrop > 0, next_border_col - 1, border_col))) AS col",
        )
        .selectExpr(
            *passthrough_columns,
            "col",
            "row",
            "struct(backdrop, if(col = border_col, edges, array()) AS edges) AS tile",
        )
    )


def tile_contains_sql(tile: str, x: str, y: str, cell_size: str) -> str:
    """Return a SQL predicate for whether a point in a tile's cell is inside the polygon, excluding its boundary."""
    cell_top = f"(floor({y} / {cell_size}) + 1D) * {cell_size}"
    cell_right = f"(floor({x} / {cell_size}) + 1D) * {cell_size}"
    orientation = planar.orientation("edge", x, y)
    ray_crossing = f"""CASE WHEN {y} < least(edge.y1, edge.y2) OR {y} > greatest(edge.y1, edge.y2) THEN 0
                        WHEN {planar.on_segment("edge", x, y)} THEN NULL
                        WHEN edge.y2 > {y} AND {orientation} > 0 THEN 1
                        WHEN edge.y1 > {y} AND {orientation} < 0 THEN -1 ELSE 0 END"""

    # The backdrop is computed at the top of the cell. Between there and the point, it needs a correction
    # wherever one of the tile's edges connects to an edge further right.
    def backdrop_correction_sql(end: int) -> str:
        return f"int(edge.y{end} > {y} AND edge.x{end} >= {cell_right} AND edge.y{end} < {cell_top})"

    winding_number = f"""aggregate({tile}.edges, {tile}.backdrop,
        (winding, edge) -> winding + {ray_crossing} + {backdrop_correction_sql(1)} - {backdrop_correction_sql(2)})"""
    return f"coalesce({winding_number} > 0, false)"
