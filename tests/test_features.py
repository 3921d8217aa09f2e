"""Tests for GeoJSON parsing and file I/O. The malformed documents are synthetic."""

import json
import random
from pathlib import Path

import pytest

from crosstown.operators import features
from crosstown.sources import geojson
from tests.helpers import (
    assert_rows,
    box,
    feature,
    make_feature_table,
    make_geometry,
    rows,
)

POINT = make_geometry("Point", [1.5, 2.0])
ALL_GEOMETRY_TYPES = [
    POINT,
    make_geometry("MultiPoint", [[0.1, 1e-7], [-73.987654321012345, 1e22]]),
    make_geometry("LineString", [[0, 0], [1, 1]]),
    make_geometry("MultiLineString", [[[0, 0], [1, 1]], [[2, 2], [3, 3]]]),
    make_geometry("Polygon", [box(0, 0, 4, 4), box(1, 1, 2, 2)]),
    make_geometry(
        "MultiPolygon", [[box(0, 0, 4, 4)[::-1], box(1, 1, 2, 2)], [box(5, 5, 7, 6)]]
    ),
]
BAD_GEOMETRIES = [
    None,
    "Point",
    {"coordinates": [1, 2]},
    {"type": "Point"},
    make_geometry("point", [1, 2]),
    make_geometry(["Point"], [1, 2]),
    {"type": "GeometryCollection", "geometries": [POINT]},
    *(
        make_geometry("Point", value)
        for value in (
            [],
            [1],
            ["1", 2],
            [1, "2"],
            [1, None],
            [1, "NaN"],
            [True, 2],
            [[1, 2]],
            "[1,2]",
            1,
            [1, {}],
        )
    ),
    *(
        make_geometry("MultiPoint", value)
        for value in ([], [1, 2], [[1, 2], []], [[1, 2], None])
    ),
    make_geometry("LineString", [[1, 2]]),
    make_geometry("MultiLineString", [[[0, 0], [1, 1]], []]),
    *(
        make_geometry("Polygon", value)
        for value in (
            [],
            [[]],
            [box(0, 0, 1, 1)[:-1]],
            [[[0, 0], [1, 1], [0, 0]]],
            box(0, 0, 1, 1),
        )
    ),
    *(
        make_geometry("MultiPolygon", value)
        for value in ([], [[]], [[box(0, 0, 1, 1)], None])
    ),
]


def write(directory, **documents):
    for name, document in documents.items():
        (directory / f"{name}.geojson").write_text(
            document if isinstance(document, str) else json.dumps(document, indent=1)
        )
    return str(directory)


def test_validation_status(spark):
    valid_json = json.dumps(feature(POINT))
    valid_geometries = [
        *ALL_GEOMETRY_TYPES,
        make_geometry("Point", [1, 2, 3]),
        make_geometry("Point", [1, 2, None]),
        make_geometry("Point", [1, 2, "high"]),
    ]
    cases = {
        "ok": [
            f"\n {valid_json} \n",
            json.dumps({"properties": {}, "geometry": POINT}),
            *(json.dumps(feature(geometry)) for geometry in valid_geometries),
        ],
        "bad_json": [
            None,
            "",
            "null",
            "[]",
            "7",
            valid_json[:-1],
            valid_json + "}",
            valid_json + "]",
            f"{valid_json},{valid_json}",
            *(
                valid_json + fake_sentinel
                for fake_sentinel in (
                    ',"end of the document"',
                    ',"mark":""',
                    ',"mark":""}',
                )
            ),
            valid_json.replace('"', "'"),
        ],
        "bad_properties": [
            "{}",
            *(
                json.dumps({"properties": value, "geometry": POINT})
                for value in (None, [], "{}")
            ),
        ],
        "bad_geometry": [
            '{"properties":{}}',
            *(json.dumps(feature(geometry)) for geometry in BAD_GEOMETRIES),
        ],
    }
    expected = [(text, status) for status, texts in cases.items() for text in texts]
    df = spark.createDataFrame(
        [(text, text) for text, _ in expected], "text string, feature_json string"
    )
    assert_rows(features.validate_features(df).select("text", "status"), expected)


def test_large_truncated_document_is_treated_as_malformed(spark, tmp_path):
    large_json = json.dumps(
        {
            "type": "FeatureCollection",
            "features": [feature(POINT, note="x" * 2**20)] * 40,
        }
    )
    input_dir = write(tmp_path, cut_off=large_json[:-2], sound=feature(POINT))
    assert geojson.read_geojson_features(spark, input_dir).count() == 1
    with pytest.raises(Exception, match="Not a file of features"):
        geojson.read_geojson_features(spark, input_dir, strict=True).count()
    status_df = features.validate_features(
        spark.read.text(input_dir, wholetext=True), "value"
    ).select("status")
    assert_rows(status_df, [("bad_json",), ("ok",)])


def test_reads_collection_exceeding_variant_size_limit(spark, tmp_path):
    members = [feature(POINT, note="x" * 2**20) | {"id": n} for n in range(200)]
    input_dir = write(
        tmp_path, large={"features": members, "type": "FeatureCollection"}
    )
    features_df = geojson.read_geojson_features(spark, input_dir).selectExpr(
        "pos", "int(id)"
    )
    assert_rows(features_df, [(n, n) for n in range(200)])
    with pytest.raises(Exception, match="too large"):
        features.validate_features(
            spark.read.text(input_dir, wholetext=True), "value"
        ).select("status").collect()


def test_reads_duplicate_keys_when_session_disallows_them(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    duplicate_key_json = json.dumps(feature(POINT, a=1, b=2)).replace('"b"', '"a"')
    collection_json = f'{{"type":"FeatureCollection","features":[{duplicate_key_json},{json.dumps(feature(POINT))}]}}'
    features_df = geojson.read_geojson_features(
        session,
        write(
            tmp_path,
            listed=collection_json,
            single=duplicate_key_json,
            trailing=collection_json + "}",
        ),
    )
    assert_rows(
        features_df.selectExpr("pos", "to_json(properties)"),
        [(0, '{"a":2}'), (0, '{"a":2}'), (1, "{}")],
    )


def test_properties_are_not_coerced(spark):
    cases = [
        (
            {"code": -7, "name": ' é"', "height": 3, "active": False},
            (-7, ' é"', 3.0, False, None),
        ),
        (
            {"code": "17", "name": 44, "height": "3", "active": 1},
            (None, None, None, None, "invalid"),
        ),
        (
            {"code": 17.0, "name": "", "height": 1e-30, "active": "true"},
            (None, "", 1e-30, None, "invalid"),
        ),
        (
            {"code": 2**31, "name": ["a"], "height": True},
            (None, None, None, None, "invalid"),
        ),
        ({"code": None, "height": 2.5}, (None, None, 2.5, None, "invalid")),
        ({"Code": 1, "tags": {"code": 1}}, (None, None, None, None, "missing")),
    ]
    types = {"code": "int", "name": "string", "height": "double", "active": "boolean"}
    features_df = make_feature_table(
        spark, [feature(POINT, **properties) for properties, _ in cases]
    )
    assert_rows(
        features.extract_properties(features_df, types, ["code"]).select(
            *types, "error"
        ),
        [row for _, row in cases],
    )
    with pytest.raises(Exception, match=r"Required property \(code\)"):
        features.extract_properties(features_df, types, ["code"], strict=True).count()


def test_geometry_counts_and_areas(spark):
    stats_df = features.with_area(
        features.describe_geometries(
            make_feature_table(spark, map(feature, ALL_GEOMETRY_TYPES))
        )
    )
    expected = [
        (1, 1, 0.0),
        (2, 2, 0.0),
        (1, 2, 0.0),
        (2, 4, 0.0),
        (1, 10, 15.0),
        (2, 15, 17.0),
    ]
    assert (
        rows(stats_df.orderBy("feature_pos").select("n_members", "n_positions", "area"))
        == expected
    )


def test_read_preserves_positions_and_skips_invalid_records(spark, tmp_path):
    input_dir = write(
        tmp_path,
        features={
            "type": "FeatureCollection",
            "features": [
                feature(POINT) | {"id": "a"},
                None,
                feature(POINT) | {"id": None},
            ],
        },
        single=feature(POINT) | {"id": 7, "features": "none"},
        geometries={
            "type": "GeometryCollection",
            "geometries": [None, ALL_GEOMETRY_TYPES[2]],
        },
        bare=POINT,
        listed=[feature(POINT)],
        cut_off='{"type":"FeatureCollection","features":[',
        empty="",
    )
    assert_rows(
        geojson.read_geojson_features(spark, input_dir).selectExpr(
            "pos", features.ID_TEXT
        ),
        [(0, '"a"'), (2, None), (0, "7")],
    )
    geometries_df = geojson.read_geojson_geometries(spark, input_dir).select(
        "pos", "geometry.type", "geometry.srid"
    )
    assert_rows(geometries_df, [(1, "LineString", 4326), (0, "Point", 4326)])

    assert (
        geojson.read_geojson_features(
            spark, f"{input_dir}/single.geojson", strict=True
        ).count()
        == 1
    )
    for read, name, message in [
        (geojson.read_geojson_features, "features", "Unreadable feature"),
        (geojson.read_geojson_features, "cut_off", "Not a file of features"),
        (geojson.read_geojson_geometries, "geometries", "Unreadable geometry"),
    ]:
        with pytest.raises(Exception, match=message):
            read(spark, f"{input_dir}/{name}.geojson", strict=True).count()


def test_json_lines_round_trip(spark, tmp_path):
    originals = [
        feature(geometry, note="a\nb", none=None, tags={"deep": [1, 2.5]})
        | {"id": f"f{n}"}
        for n, geometry in enumerate(ALL_GEOMETRY_TYPES)
    ]
    originals += [feature(POINT), feature(POINT) | {"id": None}]
    geojson.write_geojson_features(
        make_feature_table(spark, originals),
        f"{tmp_path}/once",
        order_by=["feature_pos"],
    )
    geojson.write_geojson_features(
        geojson.read_geojson_features(spark, f"{tmp_path}/once", lines=True),
        f"{tmp_path}/twice",
    )
    first_output, second_output = (
        read_part_files(tmp_path / name).splitlines() for name in ("once", "twice")
    )
    assert list(map(json.loads, first_output)) == originals
    assert sorted(second_output) == sorted(first_output)


@pytest.mark.parametrize("large", [False, True])
def test_writes_one_collection_file_per_partition(
    spark, request, monkeypatch, tmp_path, large
):
    if large:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(geojson, "STRETCH_BYTES", 1000)
    rng = random.Random(1)
    points = [make_geometry("Point", [rng.random(), rng.random()]) for _ in range(2000)]
    features_df = make_feature_table(spark, map(feature, points)).selectExpr(
        "*", "int(least(feature_pos div 10, 3)) AS tile"
    )
    output_dir = tmp_path / "tiles"
    geojson.write_geojson_geometries(
        features_df, str(output_dir), ["tile"], ["feature_pos"]
    )
    groups = [points[:10], points[10:20], points[20:30], points[30:]]
    for tile, group in enumerate(groups):
        (part_file,) = output_dir.glob(f"tile={tile}/part-*")
        assert json.loads(part_file.read_text()) == {
            "type": "GeometryCollection",
            "geometries": group,
        }

    expected = [
        (tile, *member)
        for tile, group in enumerate(groups)
        for member in enumerate(group)
    ]
    by_line_df = geojson.read_grouped_members(
        spark, str(output_dir), geojson.GEOMETRY_COLLECTION, "tile int"
    )
    by_file_df = geojson.read_geojson_geometries(
        spark, str(output_dir), strict=True
    ).selectExpr(
        "int(regexp_extract(file, 'tile=(.)'))", "pos", features.geometry_json()
    )
    for members_df in (by_line_df, by_file_df):
        assert_rows(
            [(tile, pos, json.loads(text)) for tile, pos, text in rows(members_df)],
            expected,
        )


def test_rejects_partition_with_incomplete_collection(spark, tmp_path):
    (tmp_path / "tile=0").mkdir()
    write(
        tmp_path / "tile=0",
        cut_off=f"{geojson.GEOMETRY_COLLECTION.opening}\n{json.dumps(POINT)},\n",
    )
    with pytest.raises(Exception, match="Not one whole GeometryCollection"):
        geojson.read_grouped_members(
            spark, str(tmp_path), geojson.GEOMETRY_COLLECTION, "tile int"
        ).count()


def test_empty_partitioned_output_round_trip(spark, tmp_path):
    geojson.write_geojson_features(
        make_feature_table(spark, [], key="tile"), f"{tmp_path}/tiles", ["tile"]
    )
    assert_rows(
        geojson.read_grouped_members(
            spark, f"{tmp_path}/tiles", geojson.FEATURE_COLLECTION, "tile long"
        ),
        [],
    )


def read_part_files(directory: Path):
    return "".join(
        part_file.read_text() for part_file in sorted(directory.glob("part-*"))
    )
