"""Parse and validate raw taxi trip records. No operation in this module shuffles trip rows."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstown.functions import parsing
from crosstown.operators.frames import (
    ValidationResult,
    aggregate,
    fail_on_error,
    with_columns_evaluated_once,
)

# Raw column -> typed column. The order determines which field is reported when several fail to parse.
TIME_FIELDS = {"pickup_datetime": "pickup_ms", "dropoff_datetime": "dropoff_ms"}
COORDINATE_FIELDS = {
    "pickup_longitude": "pickup_x",
    "pickup_latitude": "pickup_y",
    "dropoff_longitude": "dropoff_x",
    "dropoff_latitude": "dropoff_y",
}
RAW_COLUMNS = ["hack_license", *TIME_FIELDS, *COORDINATE_FIELDS]
TRIP_COLUMNS = ["license", *TIME_FIELDS.values(), *COORDINATE_FIELDS.values()]

MIN_HOURS, MAX_HOURS = 0, 3
OUTCOMES = ["parse_failed", "bad_duration", "zero_coordinate", "clean"]

DURATION_HOURS_SQL = parsing.hours_between("pickup_ms", "dropoff_ms")
NO_ZERO_COORDINATE = " AND ".join(f"{name} != 0" for name in COORDINATE_FIELDS.values())


def with_epoch_ms(
    df: DataFrame, columns: dict[str, str], time_format: str | None = None
) -> DataFrame:
    """Parse string columns to UTC epoch milliseconds. `columns` maps input names to output names."""
    parse_exprs = {
        typed_col: parsing.epoch_ms(raw_col, time_format)
        for raw_col, typed_col in columns.items()
    }
    return with_columns_evaluated_once(df, **parse_exprs)


def with_coordinates(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Parse string columns to doubles. `columns` maps input names to output names."""
    parse_exprs = {
        typed_col: parsing.parse_coordinate(raw_col)
        for raw_col, typed_col in columns.items()
    }
    return with_columns_evaluated_once(df, **parse_exprs)


def parse_trips(raw_df: DataFrame) -> DataFrame:
    """Add the typed trip columns and `error`, the name of the first field that fails to parse, if any.

    Null or empty fields are not errors: times and coordinates default to 0, and the licence to null.
    """
    typed_df = with_coordinates(with_epoch_ms(raw_df, TIME_FIELDS), COORDINATE_FIELDS)
    fields = TIME_FIELDS | COORDINATE_FIELDS
    error_cases = " ".join(
        f"WHEN {typed_col} IS NULL THEN '{raw_col}'"
        for raw_col, typed_col in fields.items()
    )
    return typed_df.selectExpr(
        "*", "nullif(hack_license, '') AS license", f"CASE {error_cases} END AS error"
    )


def quarantine_trips(
    parsed: DataFrame, on_error: Literal["drop", "fail"] = "drop"
) -> ValidationResult:
    """Split parsed rows into typed trips and raw rejected rows. With "fail", a parse error fails the job."""
    if on_error not in ("drop", "fail"):
        raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")
    strict = on_error == "fail"
    valid_df = (
        fail_on_error(parsed, "Unparsable trip field")
        if strict
        else parsed.filter("error IS NULL")
    )
    return ValidationResult(
        valid_df.drop("error", *RAW_COLUMNS),
        parsed.filter("error IS NOT NULL").drop(*TRIP_COLUMNS),
    )


def with_hours(trips: DataFrame) -> DataFrame:
    """Add `hours`, the trip duration in whole hours, truncated toward zero."""
    return trips.withColumn("hours", F.expr(DURATION_HOURS_SQL))


def filter_duration(
    trips: DataFrame, min_hours: int = MIN_HOURS, max_hours: int = MAX_HOURS
) -> DataFrame:
    """Keep trips lasting `min_hours` to `max_hours` whole hours, inclusive.

    Durations are truncated toward zero, so the defaults keep trips strictly between -1 and 4 hours.
    """
    return trips.filter(F.expr(DURATION_HOURS_SQL).between(min_hours, max_hours))


def filter_zero_coords(trips: DataFrame) -> DataFrame:
    """Drop trips with a coordinate of 0, which meters report when the position is missing."""
    return trips.filter(NO_ZERO_COORDINATE)


def clean_trips(raw_df: DataFrame) -> DataFrame:
    """Parse raw trips and drop those with a parse error, an out-of-range duration or a zero coordinate."""
    return filter_zero_coords(
        filter_duration(quarantine_trips(parse_trips(raw_df)).good)
    )


def with_outcome(parsed: DataFrame) -> DataFrame:
    """Add `outcome`: the first validation rule that the row fails, or "clean"."""
    return parsed.selectExpr(
        "*",
        f"""CASE WHEN error IS NOT NULL THEN 'parse_failed'
                 WHEN {DURATION_HOURS_SQL} NOT BETWEEN {MIN_HOURS} AND {MAX_HOURS} THEN 'bad_duration'
                 WHEN NOT ({NO_ZERO_COORDINATE}) THEN 'zero_coordinate'
                 ELSE 'clean' END AS outcome""",
    )


def outcome_counts(parsed: DataFrame) -> DataFrame:
    """Count rows per outcome, including outcomes with a count of 0."""
    count_exprs = {name: f"count_if(outcome = '{name}')" for name in OUTCOMES}
    return aggregate(with_outcome(parsed), [], **count_exprs).unpivot(
        [], OUTCOMES, "outcome", "cnt"
    )


def parse_outcome_counts(parsed: DataFrame) -> DataFrame:
    """Count rows by whether they parsed successfully (`ok`)."""
    return aggregate(parsed.selectExpr("error IS NULL AS ok"), ["ok"], cnt="count(1)")


def duration_histogram(trips: DataFrame) -> DataFrame:
    """Count trips by duration in whole hours."""
    return aggregate(with_hours(trips), ["hours"], cnt="count(1)").orderBy("hours")


def register_hours(spark: SparkSession) -> None:
    """Register the SQL function `hours(start_ms, end_ms)`. Catalyst inlines it, so there is no call overhead."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION hours(start_ms BIGINT, end_ms BIGINT) "
        f"RETURNS BIGINT RETURN {parsing.hours_between('start_ms', 'end_ms')}"
    )


def sql_hours_filter(trips: DataFrame, predicate: str) -> DataFrame:
    """Filter trips by a SQL predicate, which may call `hours`."""
    register_hours(trips.sparkSession)
    return trips.filter(predicate)
