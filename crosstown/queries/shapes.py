"""Queries over the GeoJSON tables `map_features`, `service_areas` and `borough_features`."""

from pyspark.sql import DataFrame, SparkSession

from crosstown.operators import features
from crosstown.operators.frames import union_with_label
from crosstown.operators.spatial import joins
from crosstown.scratch import scratch_path, store
from crosstown.sources import geojson
from crosstown.sources.tables import read_table, repartition_small_scan

KEY_COLUMNS = {
    "map_features": "feature_id",
    "service_areas": "area_id",
    "borough_features": "feature_pos",
}
PROPERTY_TYPES = {
    "code": "int",
    "name": "string",
    "height": "double",
    "active": "boolean",
}
NEARBY_DEGREES = 0.0005
TILES_PER_DEGREE = 16

_TILE_COLUMNS = ["tile_x", "tile_y"]
_TILE_SCHEMA = "tile_x int, tile_y int"


def validate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored feature's validation status, which gives the failure reason for invalid features."""
    tables = {
        name: _rows(spark, data_dir, name).selectExpr(
            f"{key} AS row_id", "feature_json"
        )
        for name, key in KEY_COLUMNS.items()
    }
    return features.validate_features(union_with_label("source", tables)).select(
        "source", "row_id", "status"
    )


def feature_properties(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Extract the map features' properties into typed columns. Only `code` is required."""
    properties = features.extract_properties(
        _read_features(spark, data_dir), PROPERTY_TYPES, ["code"], strict
    )
    return properties.select("feature_id", *PROPERTY_TYPES, "error")


def feature_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the planar area of every map feature."""
    return features.with_area(_read_features(spark, data_dir)).selectExpr(
        "feature_id", "geometry.type AS geometry_type", "area"
    )


def service_area_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the planar area of every service area."""
    return features.with_area(_read_features(spark, data_dir, "service_areas")).select(
        "area_id", "area"
    )


def write_geojson_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the map features as line-delimited GeoJSON and one collection per tile, then read the tiles back."""
    output_dir = output_dir or scratch_path(spark, "features")
    tiled = _checkpoint_with_tiles(_read_features(spark, data_dir).drop("layer"))
    geojson.write_geojson_features(tiled, f"{output_dir}/lines")
    geojson.write_geojson_features(
        tiled, f"{output_dir}/tiles", _TILE_COLUMNS, ["feature_id"]
    )
    members = geojson.read_grouped_members(
        spark, f"{output_dir}/tiles", geojson.FEATURE_COLLECTION, _TILE_SCHEMA
    )
    exported = features.validate_features(
        members.selectExpr("*", "member AS feature"), "member"
    )
    return features.describe_geometries(exported).selectExpr(
        *_TILE_COLUMNS,
        "pos",
        f"{features.ID_TEXT} AS id",
        "size(properties) AS n_properties",
        "geometry_type",
        "n_positions",
        "feature",
    )


def write_geojson_geometries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export only the geometries as line-delimited GeoJSON and one collection per tile, then read the tiles back."""
    output_dir = output_dir or scratch_path(spark, "geometries")
    tiled = _checkpoint_with_tiles(
        _read_features(spark, data_dir).select("feature_id", "geometry")
    )
    geojson.write_geojson_geometries(tiled, f"{output_dir}/lines")
    geojson.write_geojson_geometries(
        tiled, f"{output_dir}/tiles", _TILE_COLUMNS, ["feature_id"]
    )
    members = geojson.read_grouped_members(
        spark, f"{output_dir}/tiles", geojson.GEOMETRY_COLLECTION, _TILE_SCHEMA
    )
    exported = features.parse_geometries(
        features.with_json(members.selectExpr("*", "member AS text"), "text")
    )
    return features.describe_geometries(exported).selectExpr(
        *_TILE_COLUMNS,
        "pos",
        "geometry_type",
        "n_positions",
        "min_x",
        "min_y",
        "max_x",
        "max_y",
        "member AS geometry",
    )


def contains_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each service area to the map features it contains."""
    return joins.contains_join(
        _read_shapes(spark, data_dir, "service_areas"), _read_shapes(spark, data_dir)
    ).toDF("area_id", "feature_id")


def within_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find map features that lie within others, such as buildings in parcels and stops on streets."""
    return joins.within_join(_read_shapes(spark, data_dir)).toDF("inner_id", "outer_id")


def overlaps_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of map features that partially overlap, such as conflicting parcels."""
    return joins.overlaps_join(_read_shapes(spark, data_dir)).toDF("id_a", "id_b")


def touches_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of map features that intersect only at a boundary, such as adjacent parcels."""
    return joins.touches_join(_read_shapes(spark, data_dir)).toDF("id_a", "id_b")


def crosses_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each line to the polygons and other lines it crosses."""
    return joins.crosses_join(_read_shapes(spark, data_dir)).toDF("line_id", "other_id")


def distance_join(
    spark: SparkSession, data_dir: str, max_distance: float = NEARBY_DEGREES
) -> DataFrame:
    """Find all pairs of map features within `max_distance` of each other, with the distance between them."""
    return joins.distance_join(
        _read_shapes(spark, data_dir), max_distance=max_distance
    ).toDF("id_a", "id_b", "distance")


def disjoint_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the map features that do not intersect any service area."""
    disjoint_features = joins.disjoint_join(
        _read_shapes(spark, data_dir), _read_shapes(spark, data_dir, "service_areas")
    )
    layers = read_table(spark, data_dir, "map_features").select("feature_id", "layer")
    return layers.join(disjoint_features.toDF("feature_id"), "feature_id", "left_semi")


def disjoint_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all (service area, borough shape) pairs that do not intersect."""
    areas, boroughs = (
        _read_shapes(spark, data_dir, name)
        for name in ("service_areas", "borough_features")
    )
    return joins.disjoint_pairs(areas, boroughs).toDF("area_id", "feature_pos")


def polygon_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster polygons that touch or overlap, directly or transitively."""
    polygons = _read_shapes(spark, data_dir).filter(
        "geometry.type IN ('Polygon', 'MultiPolygon')"
    )
    return joins.cluster_shapes(polygons).withColumnRenamed("id", "feature_id")


def _rows(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, table))


def _read_features(
    spark: SparkSession, data_dir: str, table: str = "map_features"
) -> DataFrame:
    return features.filter_valid_features(
        features.validate_features(_rows(spark, data_dir, table))
    )


def _read_shapes(
    spark: SparkSession, data_dir: str, table: str = "map_features"
) -> DataFrame:
    return _read_features(spark, data_dir, table).selectExpr(
        f"{KEY_COLUMNS[table]} AS id", "geometry"
    )


def _checkpoint_with_tiles(shapes: DataFrame) -> DataFrame:
    """Add the map tile of each shape's first position, and checkpoint the result so both exports can reuse it."""
    tile_exprs = (
        f"try_cast(floor({TILES_PER_DEGREE} * geometry.parts[0][0][0].{axis}) AS int) AS tile_{axis}"
        for axis in "xy"
    )
    return store(shapes.selectExpr("*", *tile_exprs)).frame
