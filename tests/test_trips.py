"""Test trip parsing, cleaning and sessionization on small datasets. Licenses and malformed fields are synthetic."""

import math
import re
from itertools import product

import pytest

from crosstown.operators import sessions, trips
from tests.helpers import RAW_SCHEMA, assert_rows, physical_plan

NOON = "2023-03-12 12:00:00"
MINUTE_MS = 60_000


def test_parses_timestamps(spark):
    cases = {
        "1970-01-01 00:00:01": 1000,
        "1969-12-31 23:59:59": -1000,
        "2023-03-12 02:30:00": 1678588200000,
        "2024-02-29 00:00:00": 1709164800000,
        None: 0,
        "": 0,
    }
    invalid_timestamps = [
        "2023-02-29 00:00:00",
        "2023-3-12 12:00:00",
        "2023-03-12T12:00:00",
        "2023-03-12 24:00:00",
        "2023-03-12 12:00",
    ]
    cases |= dict.fromkeys(
        [
            *invalid_timestamps,
            f" {NOON}",
            f"{NOON}\n",
            f"{NOON} UTC",
            f"{NOON}.5",
            " ",
            "now",
            "0000-01-01 00:00:00",
        ]
    )
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert_rows(trips.with_epoch_ms(df, {"text": "ms"}), cases.items())


def test_parses_timestamps_with_custom_format(spark):
    cases = {"02/01/1970 00:01": 86_460_000, "junk": None, None: 0}
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert_rows(
        trips.with_epoch_ms(df, {"text": "ms"}, "dd/MM/yyyy HH:mm"), cases.items()
    )


def test_parses_coordinates(spark):
    cases = {
        " -40.5 ": -40.5,
        "+.5": 0.5,
        "5.": 5.0,
        "-405E-1": -40.5,
        "NaN": math.nan,
        "-Infinity": -math.inf,
        None: 0.0,
        "": 0.0,
    }
    cases |= dict.fromkeys(
        [
            "40,5",
            "1.2.3",
            "1d",
            "0x1p3",
            "inf",
            "nan",
            "-NaN",
            "\t1",
            "1\n",
            " ",
            ".",
            "1e",
            "١",
        ]
    )
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert_rows(trips.with_coordinates(df, {"text": "degrees"}), cases.items())


def test_coordinate_parsing_matches_decimal_regex_on_short_strings(spark):
    texts = [
        "".join(chars)
        for length in range(1, 6)
        for chars in product("0-+.eXpd \t", repeat=length)
    ]
    decimal_pattern = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *")
    parsed_df = trips.with_coordinates(
        spark.createDataFrame(texts, "string"), {"value": "degrees"}
    )
    assert_rows(
        parsed_df.filter("degrees IS NOT NULL"),
        [(text, 0.0) for text in texts if decimal_pattern.fullmatch(text)],
    )


def test_every_row_has_one_outcome(spark):
    raw_rows = [
        (1, "", NOON, NOON, "1", "1", "NaN", "1"),
        (2, "a", None, None, "1", "1", "1", "1"),
        (3, "a", NOON, "soon", "n/a", "1", "1", "1"),
        (4, "a", NOON, None, "0", "1", "1", "1"),
        (5, "a", NOON, NOON, "1", "1", "1", "-0.0"),
    ]
    parsed_df = trips.parse_trips(spark.createDataFrame(raw_rows, RAW_SCHEMA))
    valid_df, quarantined_df = trips.quarantine_trips(parsed_df)
    assert_rows(
        valid_df.select("trip_id", "license"), [(1, None), (2, "a"), (4, "a"), (5, "a")]
    )
    assert_rows(quarantined_df, [(*raw_rows[2], "dropoff_datetime")])
    assert_rows(trips.outcome_counts(parsed_df), zip(trips.OUTCOMES, [1, 1, 1, 2]))
    assert_rows(
        trips.outcome_counts(parsed_df.limit(0)), zip(trips.OUTCOMES, [0, 0, 0, 0])
    )
    with pytest.raises(Exception, match="Unparsable trip field: dropoff_datetime"):
        trips.filter_duration(trips.quarantine_trips(parsed_df, "fail").good).count()


def test_cleaning_parses_each_field_once(spark):
    assert (
        physical_plan(trips.clean_trips(spark.createDataFrame([], RAW_SCHEMA))).count(
            "RLIKE"
        )
        == 6
    )


def test_hours_truncate_toward_zero(spark):
    durations_ms = [-3_600_000, -3_599_999, 14_399_999, 14_400_000]
    df = spark.createDataFrame(
        [(0, duration) for duration in durations_ms], "pickup_ms long, dropoff_ms long"
    )
    expected = [(0, -3_599_999), (0, 14_399_999)]
    assert_rows(trips.with_hours(df).select("hours"), [(-1,), (0,), (3,), (4,)])
    assert_rows(trips.filter_duration(df), expected)
    assert_rows(
        trips.sql_hours_filter(df, "hours(pickup_ms, dropoff_ms) BETWEEN 0 AND 3"),
        expected,
    )


def test_session_metrics_with_overlapping_trips(spark):
    trip_rows = [(65, 75, "South"), (0, 20, "North"), (30, 70, "East"), (90, 89, "NA")]
    df = spark.createDataFrame(
        [
            (None, start * MINUTE_MS, end * MINUTE_MS, zone)
            for start, end, zone in trip_rows
        ]
        + [("lone", 0, 0, "East")],
        "license string, pickup_ms long, dropoff_ms long, zone string",
    )
    sessions_df = sessions.sessionize(df)
    waits_df = sessions.trip_waits(sessions_df)
    assert_rows(
        waits_df.select("seq", "zone", "seconds"),
        [(1, "North", 600), (2, "East", -300), (3, "South", 900)],
    )
    assert_rows(
        sessions.zone_wait_stats(waits_df),
        [("North", 1, 600.0, None), ("South", 1, 900.0, None)],
    )
    durations_df = sessions.next_trip_durations(sessions_df).select(
        "zone", "duration_ms"
    )
    assert_rows(
        durations_df,
        [("North", 40 * MINUTE_MS), ("East", 10 * MINUTE_MS), ("South", -MINUTE_MS)],
    )
    assert_rows(sessions.next_trip_histogram(df), [(-1, 1), (0, 2)])
    assert_rows(
        sessions.driver_utilization(sessions_df),
        [(None, 4, 4200, 1500, 1, 42 / 57), ("lone", 1, 0, 0, 0, None)],
    )


def test_sessionize_with_custom_column_names(spark):
    trips_df = spark.createDataFrame(
        [("a", 9000, 11000), ("a", 0, 4000)], "courier string, start long, finish long"
    )
    sessions_df = sessions.sessionize(trips_df, "courier", "start", "finish")
    assert_rows(
        sessions_df, [("a", 1, 0, 4000, 5, 2000), ("a", 2, 9000, 11000, None, None)]
    )
