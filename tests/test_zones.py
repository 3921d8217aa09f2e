"""Test zone lookups on a small synthetic city with holes, multipolygons, overlaps and shared boundaries."""

import math
import random

import numpy as np
import pytest

from crosstown.operators import sessions
from crosstown.operators.zones import ZoneMap, zone_priority, build_zone_table
from tests.brute_force import geometry as brute
from tests.helpers import (
    assert_rows,
    box,
    feature,
    make_feature_table,
    make_geometry,
    physical_plan,
)

# In order of priority.
CITY_ZONES = [
    (1, "North", make_geometry("Polygon", [box(-8, 0, 0, 8), box(-6, 2, -4, 4)])),
    (2, "Market", make_geometry("Polygon", [box(4, 0, 6, 2)[::-1]])),
    (2, "East", make_geometry("Polygon", [box(-2, -2, 8, 6)])),
    (
        3,
        "South",
        make_geometry(
            "Polygon", [[[-8, -8], [0, -8], [-3, -6], [-1, -3], [-8, 0], [-8, -8]]]
        ),
    ),
    (
        4,
        "Isles",
        make_geometry(
            "MultiPolygon",
            [[box(2, -8, 4, -6)], [[[4, -6], [7, -7], [5, -3], [4, -6]]]],
        ),
    ),
]
INVALID_ZONE_FEATURES = [
    feature(make_geometry("Polygon", [box(-9, -9, 9, 9)]), borough="No code"),
    feature(
        make_geometry("Polygon", [box(-9, -9, 9, 9)]),
        boroughCode="0",
        borough="Text code",
    ),
    feature(make_geometry("Polygon", [box(-9, -9, 9, 9)]), boroughCode=0, borough=7),
    feature(
        make_geometry("LineString", box(-9, -9, 9, 9)), boroughCode=0, borough="A line"
    ),
    feature(None, boroughCode=0, borough="No shape"),
]
SHAPES = [brute.Shape(shape) for *_, shape in CITY_ZONES]
GRID_POINTS = [(x / 4, y / 4) for x in range(-36, 37) for y in range(-36, 37)]
NON_FINITE_POINTS = [
    (math.nan, 1.0),
    (1.0, math.nan),
    (math.inf, 1.0),
    (1.0, -math.inf),
    (None, 1.0),
]


def make_city_zone_table(spark):
    valid_features = [
        feature(shape, boroughCode=code, borough=name)
        for code, name, shape in CITY_ZONES
    ]
    return build_zone_table(
        make_feature_table(spark, valid_features + INVALID_ZONE_FEATURES)
    )


def points(spark, coordinates):
    return spark.createDataFrame(coordinates, "x double, y double")


def lookup_zone(point):
    return next(
        (
            name
            for (_, name, _), shape in zip(CITY_ZONES, SHAPES)
            if shape.locate(point) == "in"
        ),
        "NA",
    )


def test_zone_priority(spark):
    priority_df = zone_priority(make_city_zone_table(spark)).select(
        "zone", "area", "priority_asc", "priority_desc"
    )
    assert_rows(
        priority_df,
        [
            ("North", 60.0, 1, 1),
            ("Market", 4.0, 2, 3),
            ("East", 80.0, 3, 2),
            ("South", 41.5, 4, 4),
            ("Isles", 9.0, 5, 5),
        ],
    )


@pytest.mark.parametrize("large", [False, True])
def test_assigns_points_to_zones(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    finite_points = GRID_POINTS + [(1.0, 1.0), (1e300, -1e300)]
    assigned_df = ZoneMap(make_city_zone_table(spark)).assign(
        points(spark, finite_points + NON_FINITE_POINTS), "x", "y"
    )
    assert ("BroadcastHashJoin" in physical_plan(assigned_df)) != large
    assert_rows(
        assigned_df,
        [(*point, lookup_zone(point)) for point in finite_points]
        + [(*point, "NA") for point in NON_FINITE_POINTS],
    )


def test_descending_area_order_prioritizes_larger_zone(spark):
    assert_rows(
        ZoneMap(make_city_zone_table(spark), "desc").assign(
            points(spark, [(5.0, 1.0)]), "x", "y"
        ),
        [(5.0, 1.0, "East")],
    )


def test_finds_nearest_zone_for_unmatched_points(spark):
    unmatched_points = [
        point for point in GRID_POINTS if lookup_zone(point) == "NA"
    ] + [(500.0, -70.0)] * 2
    distances = np.array(
        [brute.outline_distance(unmatched_points, shape) for shape in SHAPES]
    )
    nearest_indices = (
        (distances <= distances.min(axis=0) + 1e-12).argmax(axis=0).tolist()
    )
    expected = [
        (*point, index, CITY_ZONES[index][1], distance)
        for point, index, distance in zip(
            unmatched_points, nearest_indices, distances.min(axis=0).tolist()
        )
    ]
    nearest_df = ZoneMap(make_city_zone_table(spark)).nearest(
        points(
            spark,
            [*GRID_POINTS, *unmatched_points[-2:], (1e200, 1.0), *NON_FINITE_POINTS],
        ),
        "x",
        "y",
    )
    assert_rows(nearest_df, [*expected, (1e200, 1.0, 0, "North", 1e200)])


def test_count_crossings(spark):
    rng = random.Random(1)
    routes = [[float(rng.randint(-9, 9)) for _ in range(4)] for _ in range(1500)]
    routes += [[-1e9, 3.0, 1e9, 3.0]] * 3 + [
        [-8.0, -9.0, -8.0, 9.0],
        [1.0, 1.0, 1.0, 1.0],
    ]
    edge_cases = [[math.nan, 0.0, 1.0, 1.0], [1e200, 5e199, -9.0, -1.5]]
    routes_df = spark.createDataFrame(
        routes + edge_cases, "x1 double, y1 double, x2 double, y2 double"
    )
    routes.append([-9.0, -1.5, 1e200, 5e199])
    expected_counts = [
        brute.count_crossing_routes(np.array(routes).reshape(-1, 2, 2), shape)
        for shape in SHAPES
    ]
    assert_rows(
        ZoneMap(make_city_zone_table(spark)).count_crossings(routes_df),
        [(pos, CITY_ZONES[pos][1], count) for pos, count in enumerate(expected_counts)],
    )


def test_lookups_with_no_valid_zones(spark):
    zone_map = ZoneMap(
        build_zone_table(make_feature_table(spark, INVALID_ZONE_FEATURES))
    )
    assert_rows(
        zone_map.assign(points(spark, [(1.0, 1.0)]), "x", "y"), [(1.0, 1.0, "NA")]
    )
    assert_rows(zone_map.nearest(points(spark, [(1.0, 1.0)]), "x", "y"), [])


def test_flows_and_hourly_waits_match_hand_computed_values(spark):
    features = [
        feature(
            make_geometry("Polygon", [box(x, 0, x + 2, 2)]),
            boroughCode=x,
            borough="WE"[x // 2],
        )
        for x in (0, 2)
    ]
    zone_map = ZoneMap(build_zone_table(make_feature_table(spark, features)))
    # (pickup minute, drop-off minute, pickup x, drop-off x); x=1 is west, x=3 is east and x=2 is on the boundary.
    trip_rows = [
        (0, 10, 1, 3),
        (11, 15, 3, 3),
        (20, 50, 1, 3),
        (80, 90, 3, 1),
        (85, 95, 1, 2),
        (97, 99, 2, 1),
    ]
    trips_df = spark.createDataFrame(
        trip_rows, "start int, end int, pickup_x int, dropoff_x int"
    ).selectExpr(
        *(
            "'cab' AS license",
            "start * 60000L AS pickup_ms",
            "end * 60000L AS dropoff_ms",
        ),
        *("double(pickup_x)", "double(dropoff_x)", "1D AS pickup_y", "1D AS dropoff_y"),
    )
    single_trip_flows = [
        ("E", "E", 1, 240.0),
        ("E", "W", 1, 600.0),
        ("W", "NA", 1, 600.0),
        ("NA", "W", 1, 120.0),
    ]
    assert_rows(
        sessions.zone_flows(trips_df, zone_map),
        [("W", "E", 2, 1200.0), *single_trip_flows],
    )
    # The waits are 1, 5 and 30 minutes in the east, negative in the west (trips overlap), and 2 minutes on the boundary.
    waits_df = sessions.trip_waits(
        sessions.sessionize(sessions.with_dropoff_zone(trips_df, zone_map))
    )
    assert_rows(
        sessions.zone_hourly_waits(waits_df),
        [("E", 0, 3, 720.0, 300.0), ("NA", 1, 1, 120.0, 120.0)],
    )
