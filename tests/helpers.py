"""Assertion helpers and builders for small test inputs. All data built here is synthetic."""

import json
import math
from xml.sax.saxutils import escape

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from crosstown.operators.features import filter_valid_features, validate_features
from crosstown.operators.trips import RAW_COLUMNS

RAW_SCHEMA = "trip_id long, " + ", ".join(f"{name} string" for name in RAW_COLUMNS)


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def rows(df):
    return [tuple(row) for row in df.collect()]


def assert_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows match in any order, comparing floats within a relative `tolerance`."""
    actual = sorted(
        rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        matches = len(actual_row) == len(expected_row) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert (
            matches
        ), f"found {actual_row}, expected {expected_row} ({len(actual)} rows, expected {len(expected)})"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df, duck, sql):
    result = duck.sql(sql)
    assert df.columns == result.columns
    assert_rows(df, result.fetchall())


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def make_citation(*topics, pmid="1", title="A title"):
    headings = "".join(
        f'<DescriptorName MajorTopicYN="Y">{escape(topic)}</DescriptorName>'
        for topic in topics
    )
    content = f"<PMID>{pmid}</PMID><ArticleTitle>{title}</ArticleTitle>{headings}"
    return f'<MedlineCitation Owner="T">{content}</MedlineCitation>'


def box(x1, y1, x2, y2):
    return [[x1, y1], [x2, y1], [x2, y2], [x1, y2], [x1, y1]]


def make_geometry(geometry_type, coordinates):
    return {"type": geometry_type, "coordinates": coordinates}


def feature(shape, **properties):
    return {"type": "Feature", "properties": properties, "geometry": shape}


def make_feature_table(spark, features, key="feature_pos"):
    """Return a DataFrame of the valid features, keyed by their index in `features`."""
    raw_df = spark.createDataFrame(
        list(enumerate(map(json.dumps, features))), f"{key} long, feature_json string"
    )
    return filter_valid_features(validate_features(raw_df))


def make_shape_table(spark, geometries):
    return make_feature_table(
        spark, [feature(shape) for shape in geometries]
    ).selectExpr("feature_pos AS id", "geometry")


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _is_close(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance * 1e-4) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
