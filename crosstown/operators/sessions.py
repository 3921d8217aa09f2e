"""Taxi trip sessionization, with driver activity and wait-time metrics by zone."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from crosstown.functions import parsing
from crosstown.operators.frames import aggregate
from crosstown.operators.ordering import medians, with_preceding_max, with_sequence
from crosstown.operators.trips import NO_ZERO_COORDINATE
from crosstown.operators.zones import ZoneMap

QUANTILE_ACCURACY = 2000
LICENSE_SKETCH_BITS = 14


def with_dropoff_zone(trips: DataFrame, zones: ZoneMap) -> DataFrame:
    """Add the `zone` of the drop-off point."""
    return zones.assign(trips, "dropoff_x", "dropoff_y")


def with_both_zones(trips: DataFrame, zones: ZoneMap) -> DataFrame:
    """Add `pickup_zone` and `dropoff_zone`."""
    for endpoint in ("pickup", "dropoff"):
        trips = zones.assign(
            trips, f"{endpoint}_x", f"{endpoint}_y", f"{endpoint}_zone"
        )
    return trips


def zone_counts(zoned_trips: DataFrame) -> DataFrame:
    """Count drop-offs per zone, before (`cnt_before`) and after (`cnt_after`) filtering out zero coordinates."""
    return aggregate(
        zoned_trips,
        ["zone"],
        cnt_before="count(1)",
        cnt_after=f"count_if({NO_ZERO_COORDINATE})",
    )


def zone_flows(trips: DataFrame, zones: ZoneMap) -> DataFrame:
    """Return the number of `trips` and their mean duration in seconds (`avg_s`) per origin-destination zone pair."""
    return aggregate(
        with_both_zones(trips, zones),
        ["pickup_zone", "dropoff_zone"],
        trips="count(1)",
        avg_s="avg((dropoff_ms - pickup_ms) / 1000)",
    )


def session_sort_columns(
    trips: DataFrame, pickup: str = "pickup_ms", dropoff: str = "dropoff_ms"
) -> list[str]:
    """Return the sort columns for a licence's trips. Without a trip id, as in meter CSVs, the zone breaks ties."""
    return [
        pickup,
        dropoff,
        *(name for name in ("trip_id", "zone") if name in trips.columns),
    ]


def sessionize(
    trips: DataFrame,
    driver: str = "license",
    pickup: str = "pickup_ms",
    dropoff: str = "dropoff_ms",
    *,
    is_stored: bool = False,
) -> DataFrame:
    """Sequence each driver's trips by pickup time. There is no inactivity timeout; null drivers form one session.

    Keeps the driver, both timestamps (epoch milliseconds) and, where present, `trip_id` and `zone`. Adds a 1-based
    `seq`, plus the `seconds` until the next pickup and the next trip's `duration_ms`, both null for the last trip.
    Set `is_stored` to skip checkpointing the input when the trips are cheap to re-read.
    """
    order = session_sort_columns(trips, pickup, dropoff)
    ordered = with_sequence(
        trips.select(driver, *order),
        [driver],
        order,
        following=order[:2],
        is_stored=is_stored,
    )
    return ordered.selectExpr(
        driver,
        "seq",
        *order,
        f"(next_{pickup} - {dropoff}) div 1000 AS seconds",
        f"next_{dropoff} - next_{pickup} AS duration_ms",
    )


def with_shifts(
    trips: DataFrame,
    max_gap_ms: int = 4 * parsing.HOUR_MS,
    driver: str = "license",
    pickup: str = "pickup_ms",
    dropoff: str = "dropoff_ms",
) -> DataFrame:
    """Add each trip's `shift` (1-based per driver) and `idle_s`, the idle seconds before it within that shift.

    A new shift starts when a pickup is more than `max_gap_ms` after all of the driver's earlier drop-offs.
    """
    order = session_sort_columns(trips, pickup, dropoff)
    gap_sql = f"({pickup} - earlier_max)"
    flagged = with_preceding_max(trips, [driver], order, dropoff).selectExpr(
        "*", f"int(coalesce({gap_sql} > {max_gap_ms:d}, true)) AS starts_shift"
    )
    # `earlier_max` is non-decreasing, so sorting by it keeps duplicate trips in the order they were flagged.
    numbered = with_sequence(
        flagged, [driver], [*order, "earlier_max"], weight="starts_shift"
    )
    idle_sql = f"if(starts_shift = 1, 0, greatest({gap_sql}, 0) div 1000) AS idle_s"
    return numbered.selectExpr(*trips.columns, "seq AS shift", idle_sql)


def shift_summaries(
    shifts: DataFrame,
    driver: str = "license",
    pickup: str = "pickup_ms",
    dropoff: str = "dropoff_ms",
) -> DataFrame:
    """Aggregate `with_shifts` output into `start_ms`, `end_ms`, `trips` and `idle_s` per driver and `shift`."""
    time_aggs = {"start_ms": f"min({pickup})", "end_ms": f"max({dropoff})"}
    return aggregate(
        shifts, [driver, "shift"], **time_aggs, trips="count(1)", idle_s="sum(idle_s)"
    )


def trip_waits(sessions: DataFrame) -> DataFrame:
    """Return the trips that have a next trip, with the wait in `seconds`. Overlapping trips give negative waits."""
    return sessions.filter("seconds IS NOT NULL").drop("duration_ms")


def next_trip_durations(sessions: DataFrame) -> DataFrame:
    """Return the trips that have a next trip, with the next trip's `duration_ms`."""
    return sessions.filter("duration_ms IS NOT NULL").drop("seconds")


def hourly_waits(waits: DataFrame) -> DataFrame:
    """Return the positive waits with the `zone` and UTC `hour` of the drop-off."""
    return waits.filter("seconds > 0").selectExpr(
        "zone", f"{parsing.hour_of_day('dropoff_ms')} AS hour", "seconds"
    )


def zone_wait_stats(waits: DataFrame) -> DataFrame:
    """Return the count, mean and sample standard deviation of positive waits per zone."""
    return _duration_stats_by_zone(waits.filter("seconds > 0"))


def zone_next_trip_stats(durations: DataFrame) -> DataFrame:
    """Return the count, mean and sample standard deviation of next-trip durations (whole seconds) per zone."""
    return _duration_stats_by_zone(
        durations.selectExpr("zone", "floor(duration_ms / 1000) AS seconds")
    )


def zone_hourly_waits(waits: DataFrame) -> DataFrame:
    """Return the count, mean and exact median of positive waits per zone and hour of day."""
    hourly_stats = medians(hourly_waits(waits), ["zone", "hour"], "seconds")
    return hourly_stats.withColumnsRenamed({"mean": "avg_s", "median": "median_s"})


def approx_wait_quantiles(
    waits: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of positive waits per zone and `percent`, with rank error at most 1/QUANTILE_ACCURACY."""
    fractions_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    quantiles_sql = (
        f"percentile_approx(seconds, array({fractions_sql}), {QUANTILE_ACCURACY})"
    )
    stack_args = ", ".join(
        f"{percentile}, quantiles[{index}]"
        for index, percentile in enumerate(percentiles)
    )
    return (
        aggregate(
            waits.filter("seconds > 0"), ["zone"], n="count(1)", quantiles=quantiles_sql
        )
        .selectExpr(
            "zone",
            "n",
            f"stack({len(percentiles)}, {stack_args}) AS (percent, seconds)",
        )
        .select("zone", "percent", "n", "seconds")
    )


def approx_zone_drivers(zoned_trips: DataFrame) -> DataFrame:
    """Count `trips` and estimate distinct licences (about 1% error) per zone and UTC drop-off `day`."""
    return aggregate(
        zoned_trips.selectExpr(
            "zone", f"{parsing.utc_day('dropoff_ms')} AS day", "license"
        ),
        ["zone", "day"],
        trips="count(1)",
        drivers=f"hll_sketch_estimate(hll_sketch_agg(license, {LICENSE_SKETCH_BITS}))",
    )


def next_trip_histogram(trips: DataFrame) -> DataFrame:
    """Return a histogram of next-trip durations, rounded down to whole hours.

    Every trip except a licence's first follows another, so counts suffice and the trips need no sorting.
    """
    hours = f"floor((dropoff_ms - pickup_ms) / {parsing.HOUR_MS}) AS hours"
    counts = aggregate(
        trips.selectExpr("license", "pickup_ms", hours),
        ["license", "hours"],
        n="count(1)",
        earliest="min(pickup_ms)",
    )
    has_first_trip_sql = (
        "row_number() OVER (PARTITION BY license ORDER BY earliest, hours) = 1"
    )
    next_trip_counts = counts.selectExpr("hours", f"n - int({has_first_trip_sql}) AS n")
    return aggregate(next_trip_counts.filter("n > 0"), ["hours"], cnt="sum(n)").orderBy(
        "hours"
    )


def driver_utilization(sessions: DataFrame) -> DataFrame:
    """Return each licence's occupied and waiting seconds and its overlapping trip count, a sign of licence sharing."""
    totals = aggregate(
        sessions,
        ["license"],
        trips="count(1)",
        occupied_s="sum(greatest((dropoff_ms - pickup_ms) div 1000, 0))",
        waiting_s="sum(greatest(seconds, 0))",
        overlapping="count_if(seconds < 0)",
    )
    return totals.selectExpr(
        "*", "try_divide(occupied_s, occupied_s + waiting_s) AS utilization"
    )


def _duration_stats_by_zone(df: DataFrame) -> DataFrame:
    return aggregate(
        df,
        ["zone"],
        n="count(1)",
        avg_s="avg(seconds)",
        stddev_s="stddev_samp(seconds)",
    )
