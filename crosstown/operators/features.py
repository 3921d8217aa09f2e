"""Parse GeoJSON into typed columns and serialize it back, using Spark's built-in JSON functions."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstown.functions import planar
from crosstown.functions.numbers import all_finite
from crosstown.operators.frames import fail_on_error, with_columns_evaluated_once

WGS84 = 4326

# Nesting depth of the coordinates array for each GeoJSON geometry type.
NESTING_DEPTHS = {
    "Point": 1,
    "MultiPoint": 2,
    "LineString": 2,
    "MultiLineString": 3,
    "Polygon": 3,
    "MultiPolygon": 4,
}
MAX_NESTING_DEPTH = max(NESTING_DEPTHS.values())

# Column type -> regex for the JSON value types it accepts, as reported by `schema_of_variant`.
JSON_TYPE_PATTERNS = {
    "int": "BIGINT",
    "bigint": "BIGINT",
    "double": "BIGINT|DECIMAL|DOUBLE",
    "string": "STRING",
    "boolean": "BOOLEAN",
}

ID_TEXT = "nullif(to_json(id), 'null')"

# A VARIANT is limited to 128 MB and can be up to four times the size of its JSON text.
SAFE_VARIANT_BYTES = 32 * 2**20

_FEATURE_SCHEMA = (
    "struct<id: variant, properties: map<string, variant>, geometry: variant>"
)
_COORDINATES_SCHEMA = "array<array<array<array<double>>>>"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def with_json(frame: DataFrame, text_col: str) -> DataFrame:
    """Replace `text_col` with the VARIANT column `json`, which is null unless the text is exactly one JSON value.

    Duplicate keys resolve to the last value. Valid JSON that exceeds the VARIANT size limit fails the job.
    """
    wrapped, sentinel = _wrap_with_sentinel(frame, text_col)
    type_fields = (
        f"from_json({wrapped}, 'array<struct<type: string>>', {_STRICT_JSON_OPTIONS})"
    )
    value = f"""CASE WHEN try_variant_get(json, '$[1].type', 'string') = '{sentinel}' THEN variant_get(json, '$[0]')
        WHEN octet_length({text_col}) > {SAFE_VARIANT_BYTES} AND get({type_fields}, 1).type = '{sentinel}'
        THEN raise_error('A single JSON value is too large for Spark.') END"""
    parsed = frame.withColumn("json", F.expr(f"try_parse_json({wrapped})"))
    return parsed.withColumn("json", F.expr(value)).drop(text_col)


def with_json_list(frame: DataFrame, text_col: str, array_key: str) -> DataFrame:
    """Parse the JSON object in `text_col`, adding its `type` and the array at `array_key` as `members`.

    Each member is a separate VARIANT, so the object can exceed the VARIANT size limit. Both columns
    are null unless the text is exactly one object and `array_key`, if present, holds an array.
    """
    wrapped, sentinel = _wrap_with_sentinel(frame, text_col)
    parsed = f"from_json({wrapped}, 'array<struct<type: string, {array_key}: array<variant>>>', {_STRICT_JSON_OPTIONS})"
    validated = f"transform(array({parsed}), parsed -> if(get(parsed, 1).type = '{sentinel}', parsed[0], NULL))"
    return frame.selectExpr("*", f"inline({validated}) AS (type, members)")


def _wrap_with_sentinel(frame: DataFrame, text_col: str) -> tuple[str, str]:
    """Return SQL that wraps `text_col` in a JSON array ending in a sentinel object, and the sentinel's `type` value.

    Spark's parsers ignore trailing content after the first value. An unguessable sentinel makes it detectable.
    """
    # Set on the session because Spark has no per-call option for duplicate keys.
    frame.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = uuid.uuid4().hex
    return f"""concat('[', {text_col}, ',{{"type":"{sentinel}"}}]')""", sentinel


def parse_geometries(frame: DataFrame) -> DataFrame:
    """Replace the VARIANT column `json` by `geometry`, null where it is not a readable geometry.

    Coordinates must nest as the type prescribes, with no empty list. A position starts with two
    numbers, a line has at least two positions, and a ring at least four and is closed.
    """
    geometry_type = "try_variant_get(json, '$.type', 'string')"
    coordinates = "to_json(variant_get(json, '$.coordinates'))"
    # Strings and booleans are not valid coordinates, but are tolerated after x and y.
    xy_only = r"regexp_replace(_text, r'(\[[^\[\],]++,[^\[\],]++),[^\[\]]*+', '$1')"
    cleaned = f"""if(contains(_text, '"') OR contains(_text, 'e'), {xy_only}, _text)"""
    padding = f"CASE _type {' '.join(f'WHEN {name!r} THEN {MAX_NESTING_DEPTH - depth}' for name, depth in NESTING_DEPTHS.items())} END"
    nested = f"from_json(concat(repeat('[', {padding}), {cleaned}, repeat(']', {padding})), '{_COORDINATES_SCHEMA}')"
    parts = f"""transform({nested}, part -> transform(part, path ->
        transform(path, position -> named_struct('x', get(position, 0), 'y', get(position, 1)))))"""

    is_valid_path = f"""{all_finite("path.x")} AND {all_finite("path.y")} AND
        CASE {planar.dimension("geometry")} WHEN 0 THEN size(path) >= 1 WHEN 1 THEN size(path) >= 2
             ELSE size(path) >= 4 AND get(path, 0) = try_element_at(path, -1) END"""
    is_valid_geometry = f"""size(geometry.parts) > 0
        AND forall(geometry.parts, part -> size(part) > 0 AND forall(part, path -> {is_valid_path}))"""

    passthrough_cols = [
        f"`{name}`" for name in frame.columns if name not in ("json", "geometry")
    ]
    parsed = frame.selectExpr(
        *passthrough_cols, f"{geometry_type} AS _type", f"{coordinates} AS _text"
    ).selectExpr(
        *passthrough_cols,
        f"named_struct('type', _type, 'srid', {WGS84}, 'parts', {parts}) AS geometry",
    )
    return with_columns_evaluated_once(
        parsed, geometry=f"if({is_valid_geometry}, geometry, NULL)"
    )


def parse_features(frame: DataFrame) -> DataFrame:
    """Replace the VARIANT column `json` with the feature's `id`, `properties`, `geometry` and `status`.

    `status` is "ok", or the first of "bad_json", "bad_properties" and "bad_geometry" that applies.
    """
    features = frame.withColumn(
        "_feature", F.expr(f"try_cast(json AS {_FEATURE_SCHEMA})")
    )
    return (
        parse_geometries(features.withColumn("json", F.col("_feature.geometry")))
        .selectExpr(
            "*",
            "_feature.id",
            "_feature.properties",
            """CASE WHEN _feature IS NULL THEN 'bad_json'
                    WHEN _feature.properties IS NULL THEN 'bad_properties'
                    WHEN geometry IS NULL THEN 'bad_geometry' ELSE 'ok' END AS status""",
        )
        .drop("_feature")
    )


def validate_features(frame: DataFrame, text_col: str = "feature_json") -> DataFrame:
    """Parse a column that holds one GeoJSON Feature per row, keeping every row with its `status`."""
    return parse_features(with_json(frame, text_col))


def filter_valid_features(features: DataFrame, strict: bool = False) -> DataFrame:
    """Keep the parsed features with status "ok". In strict mode, any other status fails the job."""
    if strict:
        return fail_on_error(
            features, "Unreadable feature", "nullif(status, 'ok')"
        ).drop("status")
    return features.filter("status = 'ok'").drop("status")


def extract_properties(
    features: DataFrame,
    property_types: dict[str, str],
    required: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Extract properties into columns of the given types. Values with a mismatched JSON type become null.

    `error` is "missing" or "invalid" for the first `required` property that is null. In strict
    mode, any such error fails the job.
    """
    properties = F.col("properties")
    columns = {}
    for name, data_type in property_types.items():
        value = F.try_element_at(properties, F.lit(name))
        type_matches = F.schema_of_variant(value).rlike(
            f"^(?:{JSON_TYPE_PATTERNS[data_type]})"
        )
        columns[name] = F.when(type_matches, value.try_cast(data_type))
    errors = [
        F.when(~F.map_contains_key(properties, name), "missing").when(
            columns[name].isNull(), "invalid"
        )
        for name in required
    ]
    extracted = features.withColumns(
        {**columns, "error": F.coalesce(*errors, F.expr("string(NULL)"))}
    )
    return (
        fail_on_error(extracted, f"Required property ({', '.join(required)})")
        if strict
        else extracted
    )


def with_area(features: DataFrame) -> DataFrame:
    """Add the planar `area` of `geometry`, in square coordinate units."""
    return features.withColumn("area", F.expr(planar.area("geometry")))


def describe_geometries(frame: DataFrame) -> DataFrame:
    """Add `geometry_type`, `n_members`, `n_positions` and the bounding box of `geometry`."""
    return frame.selectExpr(
        "*",
        "geometry.type AS geometry_type",
        f"{planar.member_count('geometry')} AS n_members",
        f"size({planar.vertices('geometry')}) AS n_positions",
        *(f"{sql} AS {name}" for name, sql in planar.bounds("geometry").items()),
    )


def geometry_json(geometry: str = "geometry") -> str:
    """Build SQL that serializes a geometry as single-line GeoJSON."""
    positions = f"""transform({geometry}.parts, part -> transform(part, path ->
        transform(path, point -> array(point.x, point.y))))"""
    when_clauses = " ".join(
        f"WHEN '{geometry_type}' THEN to_json({positions}{'[0]' * (MAX_NESTING_DEPTH - depth)})"
        for geometry_type, depth in NESTING_DEPTHS.items()
    )
    return f"""concat('{{"type":"', {geometry}.type, '","coordinates":',
        CASE {geometry}.type {when_clauses} END, '}}')"""


def feature_json() -> str:
    """Build SQL that serializes the `id`, `properties` and `geometry` columns as a single-line GeoJSON Feature."""
    return f"""concat('{{"type":"Feature",', coalesce(concat('"id":', to_json(id), ','), ''),
        '"properties":', to_json(properties), ',"geometry":', {geometry_json()}, '}}')"""
