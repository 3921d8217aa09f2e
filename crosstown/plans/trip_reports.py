"""Report wait times and next-trip durations per drop-off zone, from trip CSV files and a GeoJSON zone file."""

from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from crosstown.operators import sessions, trips
from crosstown.operators.zones import ZoneMap, build_zone_table
from crosstown.scratch import store
from crosstown.sources.geojson import read_geojson_features
from crosstown.sources.trips_csv import read_trips_csv


def read_zone_map(
    spark: SparkSession, zone_file: str, area_order: Literal["asc", "desc"] = "asc"
) -> ZoneMap:
    """Read zones from a single GeoJSON FeatureCollection file. Any other kind of file raises an error."""
    features = read_geojson_features(spark, zone_file, skip_other_files=False)
    return ZoneMap(
        build_zone_table(features.withColumnRenamed("pos", "feature_pos")), area_order
    )


def trip_wait_report(
    spark: SparkSession,
    trip_folder: str,
    zone_file: str,
    strict: bool = False,
    multi_line: bool = False,
) -> dict[str, DataFrame]:
    """Report drivers' wait times for the next fare per drop-off zone, as `wait_stats`.

    Where zones with the same code overlap, the larger takes precedence. Unparsable rows are returned in `quarantine`
    with their error; in strict mode they fail the job.
    """
    prepared = _prepare_trips(
        read_trips_csv(spark, trip_folder, multi_line),
        read_zone_map(spark, zone_file, "desc"),
        strict,
    )
    return {
        "wait_stats": sessions.zone_wait_stats(sessions.trip_waits(prepared.sessions)),
        "duration_histogram": trips.duration_histogram(prepared.good),
        **prepared.accounts,
    }


def trip_next_duration_report(
    spark: SparkSession,
    trip_folder: str,
    zone_file: str,
    strict: bool = False,
    multi_line: bool = False,
) -> dict[str, DataFrame]:
    """Report the duration of the next trip per drop-off zone, as `next_trip_stats`.

    Where zones with the same code overlap, the smaller takes precedence. Unparsable rows are handled
    as in `trip_wait_report`.
    """
    prepared = _prepare_trips(
        read_trips_csv(spark, trip_folder, multi_line),
        read_zone_map(spark, zone_file, "asc"),
        strict,
    )
    return {
        "next_trip_stats": sessions.zone_next_trip_stats(
            sessions.next_trip_durations(prepared.sessions)
        ).orderBy("avg_s"),
        "next_trip_histogram": sessions.next_trip_histogram(prepared.clean),
        **prepared.accounts,
    }


class _PreparedTrips(NamedTuple):
    good: DataFrame
    clean: DataFrame
    sessions: DataFrame
    accounts: dict[str, DataFrame]


def _prepare_trips(raw: DataFrame, zones: ZoneMap, strict: bool) -> _PreparedTrips:
    """Parse trips and assign drop-off zones once, then filter and sessionize. Only invalid rows keep their raw text."""
    id_cols = [name for name in ("trip_id",) if name in raw.columns]
    parsed = store(
        sessions.with_dropoff_zone(trips.parse_trips(raw), zones).selectExpr(
            *(f"try_cast({name} AS bigint) AS {name}" for name in id_cols),
            *trips.TRIP_COLUMNS,
            "zone",
            "error",
            f"if(error IS NULL, NULL, struct({', '.join(f'`{name}`' for name in raw.columns)})) AS raw",
        )
    ).frame
    valid_trips, invalid_trips = trips.quarantine_trips(
        parsed, "fail" if strict else "drop"
    )
    duration_filtered = trips.filter_duration(valid_trips)
    clean_trips = trips.filter_zero_coords(duration_filtered)
    audit_tables = {
        "quarantine": invalid_trips.select("error", "raw.*"),
        "parse_counts": trips.parse_outcome_counts(parsed),
        "zone_counts": sessions.zone_counts(duration_filtered).orderBy("cnt_after"),
    }
    return _PreparedTrips(
        valid_trips,
        clean_trips,
        sessions.sessionize(clean_trips, is_stored=True),
        audit_tables,
    )
