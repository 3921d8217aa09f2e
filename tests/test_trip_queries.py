"""Test the trip queries on the test tables against DuckDB and brute-force references."""

import math
from collections import defaultdict
from datetime import UTC, datetime

import numpy as np
import pytest

from crosstown.queries import trips, trips_sql
from tests.brute_force import geometry
from tests.brute_force.models import LogisticModel
from tests.helpers import assert_matches_sql, assert_rows, rows, table

SQL_EQUIVALENTS = {
    trips.trip_times: trips_sql.TRIP_TIMES,
    trips.trip_coordinates: trips_sql.TRIP_COORDINATES,
    trips.parse_trips: trips_sql.PARSE_TRIPS,
    trips.quarantine_trips: trips_sql.QUARANTINE_TRIPS,
    trips.parse_outcome_counts: trips_sql.PARSE_OUTCOME_COUNTS,
    trips.trip_outcome_counts: trips_sql.TRIP_OUTCOME_COUNTS,
    trips.trip_hours: trips_sql.TRIP_HOURS,
    trips.duration_histogram: trips_sql.DURATION_HISTOGRAM,
    trips.filter_duration: trips_sql.FILTER_DURATION,
    trips.filter_zero_coords: trips_sql.FILTER_ZERO_COORDS,
    trips.clean_trips: trips_sql.CLEAN_TRIPS,
    trips.sql_hours_filter: trips_sql.SQL_HOURS_FILTER,
    trips.sessionize: trips_sql.SESSIONIZE,
    trips.next_trip_histogram: trips_sql.NEXT_TRIP_HISTOGRAM,
    trips.driver_shifts: trips_sql.DRIVER_SHIFTS,
    trips.driver_utilization: trips_sql.DRIVER_UTILIZATION,
    trips.zone_priority: trips_sql.ZONE_PRIORITY,
    trips.assign_zone: trips_sql.ASSIGN_ZONE,
    trips.zone_counts: trips_sql.ZONE_COUNTS,
    trips.zone_flow_matrix: trips_sql.ZONE_FLOW_MATRIX,
    trips.trip_waits: trips_sql.TRIP_WAITS,
    trips.next_trip_durations: trips_sql.NEXT_TRIP_DURATIONS,
    trips.zone_wait_stats: trips_sql.ZONE_WAIT_STATS,
    trips.zone_next_trip_stats: trips_sql.ZONE_NEXT_TRIP_STATS,
    trips.zone_hourly_waits: trips_sql.ZONE_HOURLY_WAITS,
}


@pytest.fixture(scope="module")
def clean(duck):
    sessions_sql = f"{trips_sql.TRIP_AND_ZONE_CTES} SELECT * FROM sessions {trips_sql.DROPOFF_ZONE_JOIN}"
    return duck.sql(sessions_sql).to_arrow_table().to_pylist()


@pytest.fixture(scope="module")
def zones(duck, data_dir):
    """Return (position, name, shape) for each zone, in priority order."""
    shapes = geometry.valid_shapes(table(data_dir, "borough_features"), "feature_pos")
    ranked_zones = (
        duck.sql(trips_sql.ZONE_PRIORITY)
        .order("priority_asc")
        .select("feature_pos, zone")
        .fetchall()
    )
    return [(position, name, shapes[position]) for position, name in ranked_zones]


def dropoff_time(trip):
    return datetime.fromtimestamp(trip["dropoff_ms"] / 1000, UTC)


@pytest.mark.parametrize("query", SQL_EQUIVALENTS)
def test_matches_sql(spark, data_dir, duck, query):
    assert_matches_sql(query(spark, data_dir), duck, SQL_EQUIVALENTS[query])


def test_wait_quantiles_are_within_rank_error(spark, data_dir, clean):
    waits = defaultdict(list)
    for trip in clean:
        if (trip["seconds"] or 0) > 0:
            waits[trip["zone"]].append(trip["seconds"])
    result = rows(trips.approx_wait_quantiles(spark, data_dir))
    assert sorted(row[:3] for row in result) == sorted(
        (z, p, len(waits[z])) for z in waits for p in (50, 90, 99)
    )
    for zone, percentile, n, seconds in result:
        assert seconds in waits[zone]
        assert (
            sum(wait <= seconds for wait in waits[zone])
            >= (percentile / 100 - 0.005) * n
        )
        assert (
            sum(wait < seconds for wait in waits[zone])
            <= (percentile / 100 + 0.005) * n
        )


def test_approx_distinct_drivers_are_within_tolerance(spark, data_dir, clean):
    licenses_by_zone_day = defaultdict(list)
    for trip in clean:
        licenses_by_zone_day[trip["zone"], dropoff_time(trip).date()].append(
            trip["license"]
        )
    result = rows(trips.approx_zone_drivers(spark, data_dir))
    assert sorted(row[:3] for row in result) == sorted(
        (*key, len(licenses)) for key, licenses in licenses_by_zone_day.items()
    )
    for zone, day, _, estimate in result:
        assert estimate == pytest.approx(
            len(set(licenses_by_zone_day[zone, day]) - {None}), rel=0.05, abs=2
        )


def test_long_wait_probabilities_match_reference_model(spark, data_dir, clean):
    examples = [
        (t["zone"], dropoff_time(t).hour, t["seconds"] > 600)
        for t in clean
        if (t["seconds"] or 0) > 0
    ]
    categories = list({value for zone, hour, _ in examples for value in (zone, hour)})
    groups = defaultdict(list)
    for zone, hour, is_long in examples:
        groups[zone, hour].append(is_long)

    def one_hot_encode(records):
        return [[value in row[:2] for value in categories] for row in records]

    reference_model = LogisticModel(
        one_hot_encode(examples), [is_long for *_, is_long in examples]
    )
    result = rows(trips.long_wait_classifier(spark, data_dir))
    assert_rows(
        [row[:4] for row in result],
        [(*key, len(group), sum(group)) for key, group in groups.items()],
    )
    assert [row[4] for row in result] == pytest.approx(
        reference_model.predict(one_hot_encode(result))[:, 1], abs=0.002
    )


def test_nearest_zone(spark, data_dir, clean, zones):
    unmatched_trips = [
        t
        for t in clean
        if t["zone"] == "NA" and math.isfinite(t["dropoff_x"] + t["dropoff_y"])
    ]
    points = [(trip["dropoff_x"], trip["dropoff_y"]) for trip in unmatched_trips]
    distances = np.array(
        [geometry.outline_distance(points, shape) for *_, shape in zones]
    )
    min_distances = distances.min(axis=0)
    nearest_indices = (distances <= min_distances + 1e-12).argmax(axis=0)
    expected = [
        (trip["trip_id"], *zones[index][:2], distance)
        for trip, index, distance in zip(
            unmatched_trips, nearest_indices, min_distances.tolist()
        )
    ]
    assert_rows(trips.nearest_zone(spark, data_dir), expected)


def test_route_crossings(spark, data_dir, clean, zones):
    routes = np.array(
        [
            [[t["pickup_x"], t["pickup_y"]], [t["dropoff_x"], t["dropoff_y"]]]
            for t in clean
        ]
    )
    routes = routes[
        np.isfinite(routes).all(axis=(1, 2))
        & (routes[:, 0] != routes[:, 1]).any(axis=1)
    ]
    expected = [
        (position, name, geometry.count_crossing_routes(routes, shape))
        for position, name, shape in zones
    ]
    assert_rows(trips.trip_route_crossings(spark, data_dir), expected)
