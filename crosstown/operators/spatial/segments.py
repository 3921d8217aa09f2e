"""Explode shapes into directed segments, and segments into grid cells."""

from pyspark.sql import DataFrame

from crosstown.functions import planar
from crosstown.functions.numbers import assume_not_null

ENDPOINT_COLUMNS = ["x1", "y1", "x2", "y2"]
SEGMENT_STRUCT = f"struct({', '.join(ENDPOINT_COLUMNS)})"

BoundingBox = tuple[float, float, float, float]


def explode_segments(shapes: DataFrame) -> DataFrame:
    """Explode `geometry` into one row per segment, keeping the other columns.

    Polygon edges are oriented with the interior on their left, and a point becomes a zero-length segment.
    A path is a ring, a line or a point. In addition to the segment's endpoints, the result has:

    * `dim`, `paths`: the shape's dimension and number of paths;
    * `path`, `step`: the path's index in the shape and the segment's index in the path;
    * `closes`: whether the segment is the last in its path.
    """
    passthrough_columns = [name for name in shapes.columns if name != "geometry"]
    oriented_rings = f"""flatten(transform(geometry.parts, part -> transform(part, (ring, place) ->
        if(({planar.signed_area("ring")} > 0) = (place = 0), ring, reverse(ring)))))"""
    dim = planar.dimension("geometry")
    outline = f"""CASE {dim} WHEN 0 THEN transform(geometry.parts[0][0], point -> array(point))
                             WHEN 1 THEN geometry.parts[0] ELSE {oriented_rings} END"""
    num_segments = "greatest(size(points) - 1, 1)"
    vertex_pairs = f"arrays_zip(slice(points, 1, {num_segments}), slice(points, -{num_segments}, {num_segments}))"
    return (
        shapes.selectExpr(
            *passthrough_columns, f"{dim} AS dim", f"{outline} AS outline"
        )
        .selectExpr(*passthrough_columns, "dim", "size(outline) AS paths", "outline")
        .selectExpr(
            *passthrough_columns,
            "dim",
            "paths",
            "posexplode(outline) AS (path, points)",
        )
        .selectExpr("*", f"{num_segments} AS steps")
        .selectExpr("*", f"posexplode({vertex_pairs}) AS (step, ends)")
        .selectExpr(
            *passthrough_columns,
            "dim",
            "paths",
            "path",
            "step",
            "step + 1 = steps AS closes",
            *(
                f"{assume_not_null(f'ends.`{end - 1}`.{axis}')} AS {axis}{end}"
                for end in (1, 2)
                for axis in "xy"
            ),
        )
    )


def explode_grid_cells(
    segments: DataFrame, cell_size: str, bounds: BoundingBox | None = None
) -> DataFrame:
    """Explode each segment into one row per grid cell (`col`, `row`) that it passes through.

    `cell_size` is SQL for a cell's side length, a power of two. The result may include an extra cell but
    never misses one. `first_col` is the segment's leftmost cell in that row. If `bounds` (min x, min y,
    max x, max y) is given, cells are clipped to that bounding box, regardless of segment length.
    """
    min_x, min_y, max_x, max_y = (
        (f"{bound!r}D" for bound in bounds) if bounds else ["NULL"] * 4
    )
    bottom, top = "least(y1, y2)", "greatest(y1, y2)"
    tolerance = "1e-14D * (abs(x1) + abs(x2))"

    def interpolate_x_sql(y: str, x_if_horizontal: str) -> str:
        return (
            f"if(y1 = y2, {x_if_horizontal}, x1 + ({y} - y1) / (y2 - y1) * (x2 - x1))"
        )

    entry_x = interpolate_x_sql(f"greatest(row * {cell_size}, {bottom})", "x1")
    exit_x = interpolate_x_sql(f"least((row + 1D) * {cell_size}, {top})", "x2")
    left = f"greatest(least(enters, leaves) - {tolerance}, least(x1, x2), {min_x})"
    right = f"least(greatest(enters, leaves) + {tolerance}, greatest(x1, x2), {max_x})"
    return (
        segments.selectExpr(
            "*",
            f"floor(greatest({bottom}, {min_y}) / {cell_size}) AS first_row",
            f"floor(least({top}, {max_y}) / {cell_size}) AS last_row",
        )
        .selectExpr("*", _explode_axis_sql("row"))
        .selectExpr("*", f"{entry_x} AS enters", f"{exit_x} AS leaves")
        .selectExpr(
            "*",
            f"floor({left} / {cell_size}) AS first_col",
            f"floor({right} / {cell_size}) AS last_col",
        )
        .selectExpr(*segments.columns, "row", "first_col", _explode_axis_sql("col"))
    )


def _explode_axis_sql(axis: str) -> str:
    first, last = f"first_{axis}", f"last_{axis}"
    return f"explode(if({first} <= {last}, sequence({first}, {last}), NULL)) AS {axis}"
