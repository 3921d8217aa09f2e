"""Generate candidate pairs for spatial joins using equi-joins on a hierarchical grid.

Each segment is indexed at the finest grid level whose cells are large enough for it, and probes that
level and the coarser ones in use. There is no cell size to tune: small shapes get small cells, and
very large shapes are not replicated across all of them. Identical geometries are deduplicated and
processed once, under their smallest id. Cells that are still skewed are salted to distribute
their pairs across tasks.
"""

from functools import cached_property

from pyspark.sql import DataFrame

from crosstown.functions import planar
from crosstown.functions.numbers import assume_not_null
from crosstown.operators.frames import aggregate, union_all
from crosstown.operators.skew import lookup_join
from crosstown.operators.spatial.segments import ENDPOINT_COLUMNS, explode_segments
from crosstown.operators.spatial.tiles import tile_polygons, tile_contains_sql
from crosstown.scratch import SizedCheckpoint, store, checkpoint_lookup

# Cells at grid level k have side length 4^k. Points are indexed at the finest level.
FINEST_LEVEL = -14

# Approximate number of a cell's build-side (indexed) and probe-side segments handled by one task.
BUILD_ROWS_PER_TASK = 2_000
PROBE_ROWS_PER_TASK = 20_000
SKEW_SAMPLE_FRACTION = 0.02

# Long id lists are split into arrays (bundles) of roughly this size.
IDS_PER_BUNDLE = 256

_CELL_KEYS = ["col", "row", "size"]
_DIGEST_KEYS = ["digest", "check", "source"]
_SHAPE_BBOX_FIELDS = ["west", "south", "east", "north"]
_SHAPE_FIELDS = ["shape", "source", "dim", "paths", *_SHAPE_BBOX_FIELDS]
_SEGMENT_FIELDS = [*_SHAPE_FIELDS, "path", "step", "closes", *ENDPOINT_COLUMNS]
_DIFFERENT_SHAPES = "(a.shape != b.shape OR a.source != b.source)"


class ShapeIndex:
    """Spatial index over the segments of two (`id`, `geometry`) tables, or of one for a self-join.

    Ids are integers, unique within their table. `reach` is the maximum search distance.
    `worth_pairing` is a SQL predicate that prefilters pairs. It must be symmetric in the shapes `a`
    and `b`, and may use their `source` (0 left, 1 right), `dim`, `west`, `south`, `east` and `north`.
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame | None = None,
        reach: float = 0.0,
        worth_pairing: str = "true",
    ):
        self._is_self_join = right is None
        self._margin = f"{reach * (0.5 + 1e-6)!r}D"
        self._worth_pairing = f"{_DIFFERENT_SHAPES} AND ({worth_pairing})"
        tables = [left] if right is None else [left, right]
        self._rows = store(
            union_all(
                _with_geometry_hash(table, source)
                for source, table in enumerate(tables)
            )
        ).frame
        # Detect duplicates from hashes and ids alone, so no geometry is shuffled when duplicates are few.
        geometry_counts = aggregate(
            self._rows, _DIGEST_KEYS, shape="min(id)", dim="min(dim)", copies="count(1)"
        )
        self._copied = checkpoint_lookup(geometry_counts.filter("copies > 1"))
        self._has_copies = self._copied.rows > 0

        bbox_exprs = [
            f"{assume_not_null(sql)} AS {name}"
            for name, sql in zip(_SHAPE_BBOX_FIELDS, planar.bounds("geometry").values())
        ]
        # Aim for about as many tiles as edges, regardless of polygon size.
        target_tile_size = f"2 * greatest(east - west, north - south) / sqrt(size({planar.vertices('geometry')}))"
        distinct_shapes = (
            lookup_join(self._rows, self._copied, _DIGEST_KEYS, "left")
            .filter("shape IS NULL OR shape = id")
            .selectExpr(
                "source", f"{assume_not_null('id')} AS shape", "geometry", *bbox_exprs
            )
            .selectExpr("*", f"{_cell_size_sql(target_tile_size)} AS tile_size")
        )
        padded_extent = f"greatest(abs(x2 - x1), abs(y2 - y1)) + 2 * {self._margin}"
        self._segments = store(
            explode_segments(distinct_shapes).selectExpr(
                "*", f"{_cell_size_sql(padded_extent)} AS own_size"
            ),
            own_sizes="collect_set(own_size)",
            tile_sizes="collect_set(if(dim = 2, tile_size, NULL))",
        )
        self._own_sizes = set(self._segments.measures["own_sizes"])
        self._tile_sizes = set(self._segments.measures["tile_sizes"])

    @property
    def members(self) -> DataFrame:
        """Mapping from each input row (`source`, `id`) to its canonical `shape` id."""
        if not self._has_copies:
            return self._rows.selectExpr("source", "id", "id AS shape")
        joined = self._rows.join(self._copied.join_side, _DIGEST_KEYS, "left")
        return joined.selectExpr("source", "id", "coalesce(shape, id) AS shape")

    def nearby_segments(self) -> DataFrame:
        """Return unique segment pairs (`a`, `b`) from different shapes whose bounding boxes are within `reach`."""
        # Two boxes may share several cells; deduplicate by keeping the cell with their overlap's lower-left corner.
        is_unique_overlap = f"""a.min_x <= b.max_x AND b.min_x <= a.max_x AND a.min_y <= b.max_y AND b.min_y <= a.max_y
            AND floor(greatest(a.min_x, b.min_x) / a.size) = a.col
            AND floor(greatest(a.min_y, b.min_y) / a.size) = a.row
            AND (a.own_size < a.size OR {is_left_shape("a", "b")})"""
        segments = self._segments.frame
        build_side = self._box_cells(
            segments.selectExpr("*", "source AS side", "own_size AS size")
        )
        pairs = self._join_cells(self._visitors(segments, self._own_sizes), build_side)
        return pairs.filter(
            f"{is_unique_overlap} AND {self._worth_pairing}"
        ).selectExpr(_pack_join_sides_sql(_SEGMENT_FIELDS))

    def enclosed_starts(self) -> DataFrame:
        """Return one row per path of a shape `a` that starts in the interior of another polygon `b`."""
        segments = self._segments.frame
        edges = segments.filter("dim = 2").selectExpr(
            *_SHAPE_FIELDS, *ENDPOINT_COLUMNS, "tile_size AS size"
        )
        tiles = tile_polygons(edges, ["shape", "source"], "size").selectExpr(
            "*", "source AS side"
        )
        in_bbox = (
            "a.x1 > b.west AND a.x1 < b.east AND a.y1 > b.south AND a.y1 < b.north"
        )
        in_polygon = tile_contains_sql("b.tile", "a.x1", "a.y1", "a.size")
        path_starts = self._in_grids(segments.filter("step = 0"), self._tile_sizes)
        pairs = self._join_cells(
            path_starts.selectExpr(
                "*", "floor(x1 / size) AS col", "floor(y1 / size) AS row"
            ),
            tiles,
        )
        return pairs.filter(
            f"{in_bbox} AND {self._worth_pairing} AND {in_polygon}"
        ).selectExpr(_pack_join_sides_sql(_SHAPE_FIELDS))

    def to_rows(self, pairs: DataFrame, **duplicate_pair_exprs: str) -> DataFrame:
        """Expand shape pairs (`left_shape`, `right_shape`) into input row pairs (`left_id`, `right_id`).

        In a self-join, duplicates of a shape also pair with each other; `duplicate_pair_exprs` maps
        each additional column to its SQL expression for those pairs.
        """
        if not self._has_copies:
            return pairs.selectExpr(
                "left_shape AS left_id",
                "right_shape AS right_id",
                *duplicate_pair_exprs,
            )
        if self._is_self_join:
            duplicate_pairs = self._copied.frame.selectExpr(
                "shape AS left_shape",
                "shape AS right_shape",
                *(f"{sql} AS {name}" for name, sql in duplicate_pair_exprs.items()),
            )
            pairs = pairs.unionByName(duplicate_pairs)
        for side, source in (("left", 0), ("right", 0 if self._is_self_join else 1)):
            bundles = self._bundles.join_side.filter(f"source = {source}")
            pairs = pairs.join(
                bundles.select("shape", "ids").toDF(f"{side}_shape", f"{side}_ids"),
                f"{side}_shape",
                "left",
            )
        if self._bundles.rows > self._copied.rows:
            pairs = pairs.repartition(
                pairs.sparkSession.sparkContext.defaultParallelism
            )
        for side in ("left", "right"):
            pairs = pairs.selectExpr(
                "*", f"explode(coalesce({side}_ids, array({side}_shape))) AS {side}_id"
            )
        if self._is_self_join:
            pairs = pairs.filter("left_shape != right_shape OR left_id < right_id")
        return pairs.select("left_id", "right_id", *duplicate_pair_exprs)

    @cached_property
    def _bundles(self) -> SizedCheckpoint:
        """The `ids` of each duplicated shape, split into bundles that can be exploded in parallel."""
        duplicates = self._rows.join(self._copied.join_side, _DIGEST_KEYS).selectExpr(
            "source",
            "shape",
            "id",
            f"pmod(xxhash64(id), copies div {IDS_PER_BUNDLE} + 1) AS bundle",
        )
        return checkpoint_lookup(
            aggregate(duplicates, ["source", "shape", "bundle"], ids="collect_list(id)")
        )

    @cached_property
    def _crowded_cells(self) -> SizedCheckpoint:
        """Skewed cells that are too large for one task, with the number of salt buckets per join side.

        A sample is enough to find them: salting only distributes the work and never changes the result.
        """
        sample = self._segments.frame.sample(SKEW_SAMPLE_FRACTION, seed=1)
        bucket_counts = aggregate(
            self._visitors(sample, self._own_sizes | self._tile_sizes),
            _CELL_KEYS,
            a_parts=f"count(1) div {PROBE_ROWS_PER_TASK * SKEW_SAMPLE_FRACTION:.0f} + 1",
            b_parts=f"count_if(size = own_size) div {BUILD_ROWS_PER_TASK * SKEW_SAMPLE_FRACTION:.0f} + 1",
        )
        return checkpoint_lookup(bucket_counts.filter("a_parts * b_parts > 1"))

    def _join_cells(self, a: DataFrame, b: DataFrame) -> DataFrame:
        """Join probe side `a` to build side `b` by cell, salting both sides of skewed cells."""
        join_keys = [*_CELL_KEYS, "side"]
        if self._segments.rows > BUILD_ROWS_PER_TASK and self._crowded_cells.rows:
            a = self._salted(a, "a", "b")
            b = self._salted(b, "b", "a")
            join_keys = [*join_keys, "a_part", "b_part"]
        return a.alias("a").join(b.hint("merge").alias("b"), join_keys)

    def _salted(self, df: DataFrame, side: str, other_side: str) -> DataFrame:
        """Assign each row to one salt bucket of `side` and replicate it for every bucket of `other_side`."""
        hash_columns = ", ".join(
            name for name in ("shape", "x1", "y1") if name in df.columns
        )
        return df.join(self._crowded_cells.join_side, _CELL_KEYS, "left").selectExpr(
            *df.columns,
            f"coalesce(pmod(xxhash64({hash_columns}), {side}_parts), 0) AS {side}_part",
            f"explode(sequence(0L, coalesce({other_side}_parts, 1) - 1)) AS {other_side}_part",
        )

    def _visitors(self, segments: DataFrame, cell_sizes: set[float]) -> DataFrame:
        """Replicate segments to the cells they probe, at their own grid level and the coarser ones."""
        return self._box_cells(
            self._in_grids(segments, cell_sizes).filter("size >= own_size")
        )

    def _box_cells(self, segments: DataFrame) -> DataFrame:
        """Replicate segments for each cell of their bounding box, padded by half of `reach`."""
        with_bbox = segments.selectExpr(
            "*",
            *(f"least({c}1, {c}2) - {self._margin} AS min_{c}" for c in "xy"),
            *(f"greatest({c}1, {c}2) + {self._margin} AS max_{c}" for c in "xy"),
        )
        with_grid_col = with_bbox.selectExpr(
            "*", "explode(sequence(floor(min_x / size), floor(max_x / size))) AS col"
        )
        return with_grid_col.selectExpr(
            "*", "explode(sequence(floor(min_y / size), floor(max_y / size))) AS row"
        )

    def _in_grids(self, segments: DataFrame, cell_sizes: set[float]) -> DataFrame:
        """Replicate segments for each cell `size`, setting the join key `side` to the table they probe."""
        size_literals = ", ".join(f"{size!r}D" for size in sorted(cell_sizes or {1.0}))
        target_side = "source" if self._is_self_join else "1 - source"
        return segments.selectExpr(
            "*", f"{target_side} AS side", f"explode(array({size_literals})) AS size"
        )


def is_left_shape(a: str, b: str) -> str:
    """Return a SQL predicate for whether shape `a` is the left side of its pair with `b`."""
    return f"({a}.source < {b}.source OR {a}.source = {b}.source AND {a}.shape < {b}.shape)"


def pair_columns(*fields: str) -> list[str]:
    """Return SQL expressions selecting `left_<field>` and `right_<field>` from the shapes `a` and `b`."""
    return [
        f"if({is_left_shape('a', 'b')}, {first}.{field}, {second}.{field}) AS {side}_{field}"
        for field in fields
        for side, first, second in (("left", "a", "b"), ("right", "b", "a"))
    ]


def _with_geometry_hash(df: DataFrame, source: int) -> DataFrame:
    """Drop null geometries and add a 128-bit geometry hash, split across `digest` and `check`."""
    hash_input = "geometry, transform(geometry.parts, part -> struct(size(part), transform(part, path -> size(path))))"
    return df.filter("geometry IS NOT NULL").selectExpr(
        f"{source} AS source",
        "bigint(id) AS id",
        "geometry",
        f"{planar.dimension('geometry')} AS dim",
        f"xxhash64({hash_input}) AS digest",
        f"xxhash64('check', {hash_input}) AS check",
    )


def _cell_size_sql(length: str) -> str:
    return assume_not_null(
        f"power(4D, greatest(ceil(log2({length}) / 2), {FINEST_LEVEL}))"
    )


def _pack_join_sides_sql(fields: list[str]) -> str:
    """Return SQL that packs the two sides of a join into the structs `a` and `b`.

    Wrapping them in a generator keeps downstream filters out of the join's inner loop. Inlined
    there, the filters would make the generated method too long for the JVM to compile.
    """
    output_fields = [field for field in fields if field not in _SHAPE_BBOX_FIELDS]
    a, b = (", ".join(f"{alias}.{field}" for field in output_fields) for alias in "ab")
    return f"inline(array(struct(struct({a}) AS a, struct({b}) AS b)))"
