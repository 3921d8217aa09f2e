"""Queries over the `taxi_trips` table and the zones defined in `borough_features`."""

from pyspark.sql import DataFrame, SparkSession

from crosstown.operators import sessions, trips, zones
from crosstown.operators.features import filter_valid_features, validate_features
from crosstown.plans.learning import predict_long_waits
from crosstown.sources.tables import read_table

PLAUSIBLE_DURATION = "hours(pickup_ms, dropoff_ms) BETWEEN 0 AND 3"

_TRIP_OUTPUT_COLUMNS = ["trip_id", *trips.TRIP_COLUMNS]


def load_zone_map(spark: SparkSession, data_dir: str) -> zones.ZoneMap:
    """Load the city's zones into a `ZoneMap` for spatial lookups."""
    return zones.ZoneMap(_zones(spark, data_dir))


def zone_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone ranking used to break ties when a point falls in overlapping zones."""
    return zones.zone_priority(_zones(spark, data_dir))


def trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse pickup and drop-off times to epoch milliseconds: 0 if missing, null if malformed."""
    return trips.with_epoch_ms(
        _read_raw_trips(spark, data_dir), trips.TIME_FIELDS
    ).select("trip_id", *trips.TIME_FIELDS.values())


def trip_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's four coordinates to numbers: 0 if missing, null if malformed."""
    typed_df = trips.with_coordinates(
        _read_raw_trips(spark, data_dir), trips.COORDINATE_FIELDS
    )
    return typed_df.select("trip_id", *trips.COORDINATE_FIELDS.values())


def parse_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed trips for the rows whose timestamps and coordinates all parse."""
    return trips.quarantine_trips(_read_parsed_trips(spark, data_dir)).good.select(
        *_TRIP_OUTPUT_COLUMNS
    )


def quarantine_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that fail to parse, with the first failing column as `error`."""
    return trips.quarantine_trips(_read_parsed_trips(spark, data_dir)).bad.select(
        "trip_id", "error", *trips.RAW_COLUMNS
    )


def parse_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by parse success or failure."""
    return trips.parse_outcome_counts(_read_parsed_trips(spark, data_dir))


def trip_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows by outcome: failed to parse, dropped by a specific cleaning rule, or clean."""
    return trips.outcome_counts(_read_parsed_trips(spark, data_dir))


def trip_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed trips with their duration in whole hours."""
    return trips.with_hours(parse_trips(spark, data_dir))


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by duration in whole hours before cleaning, to expose invalid durations."""
    return trips.duration_histogram(parse_trips(spark, data_dir))


def filter_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed trips with a plausible duration."""
    return trips.filter_duration(parse_trips(spark, data_dir))


def filter_zero_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed trips whose coordinates are all non-zero."""
    return trips.filter_zero_coords(parse_trips(spark, data_dir))


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with a plausible duration and no zero coordinates."""
    return trips.with_hours(
        trips.clean_trips(_read_raw_trips(spark, data_dir)).select(
            *_TRIP_OUTPUT_COLUMNS
        )
    )


def sql_hours_filter(
    spark: SparkSession, data_dir: str, predicate: str = PLAUSIBLE_DURATION
) -> DataFrame:
    """Filter parsed trips by a SQL predicate, which may call `hours`."""
    filtered_df = trips.sql_hours_filter(parse_trips(spark, data_dir), predicate)
    return trips.with_hours(filtered_df.select("trip_id", "pickup_ms", "dropoff_ms"))


def assign_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a pickup zone and a drop-off zone to each parsed trip."""
    zoned_df = sessions.with_both_zones(
        parse_trips(spark, data_dir), load_zone_map(spark, data_dir)
    )
    return zoned_df.select("trip_id", "pickup_zone", "dropoff_zone")


def zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count drop-offs per zone, before and after removing trips with zero coordinates."""
    return sessions.zone_counts(
        sessions.with_dropoff_zone(
            filter_duration(spark, data_dir), load_zone_map(spark, data_dir)
        )
    )


def zone_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean duration of clean trips for each origin-destination zone pair."""
    return sessions.zone_flows(
        clean_trips(spark, data_dir), load_zone_map(spark, data_dir)
    )


def approx_zone_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct drivers per drop-off zone and day."""
    return sessions.approx_zone_drivers(_read_zoned_trips(spark, data_dir))


def nearest_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest zone for unmatched drop-offs, such as points in water or on a boundary."""
    dropoffs_df = clean_trips(spark, data_dir).select(
        "trip_id", "dropoff_x", "dropoff_y"
    )
    nearest_df = load_zone_map(spark, data_dir).nearest(
        dropoffs_df, "dropoff_x", "dropoff_y"
    )
    return nearest_df.select("trip_id", "feature_pos", "zone", "distance")


def trip_route_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the straight-line trip routes that enter, leave or pass through each zone geometry."""
    routes_df = (
        clean_trips(spark, data_dir)
        .select(*trips.COORDINATE_FIELDS.values())
        .toDF("x1", "y1", "x2", "y2")
    )
    return load_zone_map(spark, data_dir).count_crossings(routes_df)


def sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each licence's clean trips in pickup order."""
    sessions_df = sessions.sessionize(clean_trips(spark, data_dir))
    return sessions_df.select("license", "seq", "trip_id", "pickup_ms", "dropoff_ms")


def driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each licence's shifts, split at gaps over four hours so off-duty time is not counted as waiting."""
    trip_times_df = clean_trips(spark, data_dir).select(
        "license", "trip_id", "pickup_ms", "dropoff_ms"
    )
    return sessions.shift_summaries(sessions.with_shifts(trip_times_df))


def driver_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute occupied time, waiting time and the number of overlapping trips per licence."""
    return sessions.driver_utilization(
        sessions.sessionize(clean_trips(spark, data_dir))
    )


def trip_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's drop-off zone and the seconds until the licence's next pickup."""
    return _compute_waits(spark, data_dir).select(
        "license", "seq", "trip_id", "zone", "seconds"
    )


def zone_wait_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics on the wait for the next fare, per drop-off zone."""
    return sessions.zone_wait_stats(_compute_waits(spark, data_dir))


def zone_hourly_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate wait times by drop-off zone and hour of day."""
    return sessions.zone_hourly_waits(_compute_waits(spark, data_dir))


def approx_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail wait times per zone, since long breaks skew the mean."""
    return sessions.approx_wait_quantiles(_compute_waits(spark, data_dir))


def long_wait_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a wait over ten minutes from the drop-off zone and hour."""
    return predict_long_waits(_compute_waits(spark, data_dir))


def next_trip_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's drop-off zone and the duration of the licence's next trip."""
    durations_df = sessions.next_trip_durations(
        sessions.sessionize(_read_zoned_trips(spark, data_dir))
    )
    return durations_df.select("license", "seq", "trip_id", "zone", "duration_ms")


def zone_next_trip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute next-trip duration statistics per drop-off zone."""
    return sessions.zone_next_trip_stats(next_trip_durations(spark, data_dir))


def next_trip_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of next-trip durations in whole hours."""
    return sessions.next_trip_histogram(clean_trips(spark, data_dir))


def _read_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_trips")


def _read_parsed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.parse_trips(_read_raw_trips(spark, data_dir))


def _zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.build_zone_table(
        filter_valid_features(
            validate_features(read_table(spark, data_dir, "borough_features"))
        )
    )


def _read_zoned_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.with_dropoff_zone(
        clean_trips(spark, data_dir), load_zone_map(spark, data_dir)
    )


def _compute_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.trip_waits(sessions.sessionize(_read_zoned_trips(spark, data_dir)))
