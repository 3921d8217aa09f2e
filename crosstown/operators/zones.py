"""Spatial queries on named city zones: point-in-polygon lookup, nearest zone and route crossings."""

import math
from functools import cached_property
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstown.functions import planar
from crosstown.functions.numbers import is_finite
from crosstown.operators.features import extract_properties, with_area
from crosstown.operators.frames import aggregate
from crosstown.operators.ordering import with_sequence
from crosstown.operators.spatial.nearest import nearest_edges
from crosstown.operators.spatial.routes import find_crossing_routes
from crosstown.operators.spatial.segments import ENDPOINT_COLUMNS, explode_segments
from crosstown.operators.spatial.tiles import tile_polygons, tile_contains_sql
from crosstown.scratch import SizedCheckpoint, store, checkpoint_lookup

NO_ZONE = "NA"
DISTANCE_TOLERANCE = 1e-12
CELLS_PER_EDGE = 4
SEARCHES_PER_TASK = 1_000_000


def build_zone_table(
    features: DataFrame,
    code_property: str = "boroughCode",
    name_property: str = "borough",
) -> DataFrame:
    """Build a zone table from the polygon features whose properties include an integer code and a string name.

    Columns: `feature_pos`, `code`, `zone`, `geometry` and `area`.
    """
    polygons = features.filter(f"{planar.dimension('geometry')} = 2")
    parsed = extract_properties(
        polygons,
        {code_property: "int", name_property: "string"},
        required=[code_property, name_property],
    )
    return with_area(
        parsed.filter("error IS NULL").selectExpr(
            "bigint(feature_pos) AS feature_pos",
            f"`{code_property}` AS code",
            f"`{name_property}` AS zone",
            "geometry",
        )
    )


def zone_priority(zones: DataFrame) -> DataFrame:
    """Rank zones by code, area and position, with area ascending in `priority_asc` and descending in `priority_desc`."""
    columns = ["feature_pos", "code", "zone", "area"]
    stacked = zones.selectExpr(
        *columns, "stack(2, 'asc', area, 'desc', -area) AS (direction, size)"
    )
    ranked = with_sequence(stacked, ["direction"], ["code", "size", "feature_pos"])
    priority_exprs = {
        f"priority_{direction}": f"int(max(if(direction = '{direction}', seq, NULL)))"
        for direction in ("asc", "desc")
    }
    return aggregate(ranked, columns, **priority_exprs)


class ZoneMap:
    """A spatial grid index over the output of `build_zone_table`, for high-volume point lookups.

    Overlapping zones are prioritised by lowest code, then smallest area (largest with
    `area_order="desc"`), then earliest position. The grid has about as many cells as the zones
    have edges. Its lookup tables are broadcast if they are small enough, which avoids shuffling
    the points, and are joined by cell otherwise.
    """

    def __init__(self, zones: DataFrame, area_order: Literal["asc", "desc"] = "asc"):
        if area_order not in ("asc", "desc"):
            raise ValueError(f"area_order must be 'asc' or 'desc', not {area_order!r}")
        priority_sql = f"struct(code, {'-' if area_order == 'desc' else ''}area AS size, feature_pos)"
        bounds_exprs = {
            name: f"{name[:3]}({sql})"
            for name, sql in planar.bounds("geometry").items()
        }
        checkpoint = store(
            zones.selectExpr(
                "feature_pos", f"{priority_sql} AS priority", "zone", "geometry"
            ),
            footprint=f"sum(power({planar.extent('geometry')}, 2)) / sum(size({planar.vertices('geometry')}))",
            **bounds_exprs,
        )
        cell_area = (checkpoint.measures["footprint"] or 1.0) / CELLS_PER_EDGE
        self._cell = 2.0 ** round(math.log2(cell_area) / 2)
        self._bounds = tuple(checkpoint.measures[name] or 0.0 for name in bounds_exprs)
        self._zones = checkpoint.frame
        self._edges = explode_segments(checkpoint.frame).select(
            "feature_pos", "priority", "zone", *ENDPOINT_COLUMNS
        )

    def assign(
        self,
        points: DataFrame,
        x: str,
        y: str,
        output_col: str = "zone",
        default: str | None = NO_ZONE,
    ) -> DataFrame:
        """Add `output_col`: the highest-priority zone whose interior contains the point, or `default` if none does.

        Every input row appears exactly once in the output. `points` may be a streaming DataFrame.
        """
        cell_size = f"{self._cell!r}D"
        join_condition = " AND ".join(
            f"cell_{axis} = floor(nanvl({coordinate}, double('Infinity')) / {cell_size})"
            for axis, coordinate in (("col", x), ("row", y))
        )
        contains_sql = tile_contains_sql("rival.tile", x, y, cell_size)
        matched_zone = F.expr(
            f"coalesce(cell_zone, get(filter(cell_rivals, rival -> {contains_sql}), 0).zone)"
        )
        joined = points.join(self._cells.join_side, F.expr(join_condition), "left")
        return joined.withColumn(
            output_col, F.coalesce(matched_zone, F.lit(default))
        ).drop(*self._cells.frame.columns)

    def nearest(self, points: DataFrame, x: str, y: str) -> DataFrame:
        """Return the finite points that no zone contains, each matched to the zone with the nearest boundary.

        Adds `feature_pos`, `zone` and `distance`. Ties within `DISTANCE_TOLERANCE` are broken by zone priority.
        """
        assigned = self.assign(points.filter(is_finite(x, y)), x, y, default=None)
        unmatched = store(assigned.filter("zone IS NULL").drop("zone"))
        num_tasks = max(
            points.sparkSession.sparkContext.defaultParallelism,
            unmatched.rows // SEARCHES_PER_TASK,
        )
        query_points = unmatched.frame.selectExpr(f"{x} AS x", f"{y} AS y")
        candidate_edges = nearest_edges(
            query_points,
            self._edges,
            self._bounds,
            self._cell,
            DISTANCE_TOLERANCE,
            num_tasks,
        )
        nearest_zones = aggregate(
            candidate_edges,
            ["x", "y"],
            best="min(struct(priority, zone))",
            distance="min(distance)",
        )
        nearest_zones = nearest_zones.selectExpr(
            f"x AS {x}",
            f"y AS {y}",
            "best.priority.feature_pos",
            "best.zone",
            "distance",
        )
        return unmatched.frame.join(checkpoint_lookup(nearest_zones).join_side, [x, y])

    def count_crossings(self, routes: DataFrame) -> DataFrame:
        """Count the straight `routes` (x1, y1, x2, y2) that lie partly inside and partly outside each zone geometry."""
        edges = self._edges.selectExpr("feature_pos AS polygon", *ENDPOINT_COLUMNS)
        crossings = find_crossing_routes(routes, edges, self._bounds, 2 * self._cell)
        counts = aggregate(
            crossings, ["polygon"], routes="sum(copies)"
        ).withColumnRenamed("polygon", "feature_pos")
        return (
            self._zones.select("feature_pos", "zone")
            .join(counts, "feature_pos", "left")
            .fillna({"routes": 0})
        )

    @cached_property
    def _cells(self) -> SizedCheckpoint:
        """Lookup table from grid cell to candidate zones, in priority order.

        If the highest-priority zone covers the whole cell, only that zone is stored.
        """
        tiles = tile_polygons(self._edges, ["feature_pos"], f"{self._cell!r}D")
        cells = aggregate(
            tiles,
            ["col", "row"],
            rivals="sort_array(collect_list(struct(priority, zone, tile)))",
        )
        fully_covered_sql = "size(rivals[0].tile.edges) = 0"
        return checkpoint_lookup(
            cells.selectExpr(
                "col AS cell_col",
                "row AS cell_row",
                f"if({fully_covered_sql}, rivals[0].zone, NULL) AS cell_zone",
                f"if({fully_covered_sql}, NULL, rivals) AS cell_rivals",
            )
        )
