"""Streaming jobs over raw trip rows. They accept arbitrarily late data, so none uses a watermark."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstown.functions import parsing
from crosstown.operators import trips
from crosstown.operators.frames import aggregate, union_all
from crosstown.operators.ordering import with_sequence
from crosstown.operators.sessions import session_sort_columns, with_dropoff_zone
from crosstown.operators.zones import ZoneMap
from crosstown.scratch import Checkpoint, store, checkpoint_lookup
from crosstown.sources.ledger import AppendOnlyTable, AggregatedTable, KeyedTable
from crosstown.streaming.job import StreamJob

# Each license's work days are stored as bitmaps, with this many days per row.
DAYS_PER_SPAN = 60


class TripIngest(StreamJob):
    """Deduplicates on `trip_id`, writing typed trips with their zone to `clean` and raw rejects to `quarantine`.

    Every ID seen so far is kept in streaming state, so use the RocksDB state store, as `build_session` does.
    """

    def __init__(self, spark: SparkSession, path: str, zones: ZoneMap):
        super().__init__(path)
        self._zones = zones
        self.clean = AppendOnlyTable(spark, f"{path}/clean")
        self.quarantine = AppendOnlyTable(spark, f"{path}/quarantine")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.mapInArrow(
            _deduplicate_within_batches, stream.schema
        ).dropDuplicates(["trip_id"])

    def apply(self, delivery: str, rows: DataFrame) -> None:
        classified_df = store(trips.with_outcome(trips.parse_trips(rows))).frame
        clean_df = classified_df.filter("outcome = 'clean'").drop(
            "outcome", "error", *trips.RAW_COLUMNS
        )
        self.clean.add(delivery, with_dropoff_zone(clean_df, self._zones))
        self.quarantine.add(
            delivery,
            classified_df.filter("outcome != 'clean'").drop(*trips.TRIP_COLUMNS),
        )

    def outcomes(self) -> DataFrame:
        """Return `trip_id`, `outcome` and `zone` for all clean and quarantined trips."""
        clean_df = self.clean.read().selectExpr("trip_id", "'clean' AS outcome", "zone")
        return clean_df.unionByName(
            self.quarantine.read().select("trip_id", "outcome"),
            allowMissingColumns=True,
        )


class ZoneHourlyCounts(StreamJob):
    """Maintains `counts` of clean drop-offs per `zone` and UTC hour. Late trips are counted by event time."""

    _KEYS = ["zone", "hour_start_ms"]

    def __init__(self, spark: SparkSession, path: str, zones: ZoneMap):
        super().__init__(path)
        self._zones = zones
        self.counts = AggregatedTable(
            spark,
            f"{path}/counts",
            lambda rows: aggregate(rows, self._KEYS, cnt="sum(cnt)"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        zoned_df = with_dropoff_zone(trips.clean_trips(stream), self._zones)
        return zoned_df.selectExpr(
            "zone", f"{parsing.hour_start('dropoff_ms')} AS hour_start_ms"
        )

    def apply(self, delivery: str, rows: DataFrame) -> None:
        self.counts.add(delivery, aggregate(rows, self._KEYS, cnt="count(1)"))


class ZoneWaitStats(StreamJob):
    """Maintains per-zone statistics of positive wait times, handling late trips at any position in a session.

    A new trip affects only its adjacent waits. Each batch is therefore merged with the existing trips that
    could be its neighbours, and the exact sums are updated by the delta between the waits with and without it.
    The candidates are the license's trips on the same day, plus the first and last trips of its nearest
    work days. A bitmap calendar identifies those days, so only their files are read.
    """

    _SUMS = {name: f"sum({name})" for name in ("n", "total", "squares")}

    def __init__(self, spark: SparkSession, path: str, zones: ZoneMap):
        super().__init__(path)
        self._zones = zones
        self._trips = KeyedTable(spark, f"{path}/trips", "day")
        self._day_ends = KeyedTable(spark, f"{path}/day_ends", "day")
        self._calendar = AggregatedTable(
            spark, f"{path}/calendar", _merge_calendar_bitmaps
        )
        self._sums = AggregatedTable(
            spark, f"{path}/sums", lambda rows: aggregate(rows, ["zone"], **self._SUMS)
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        zoned_df = with_dropoff_zone(trips.clean_trips(stream), self._zones)
        trip_expr = f"struct({', '.join(session_sort_columns(zoned_df))}) AS trip"
        return zoned_df.selectExpr(
            "license", f"floor(pickup_ms / {parsing.DAY_MS}) AS day", trip_expr
        )

    def apply(self, delivery: str, rows: DataFrame) -> None:
        batch = store(rows, days="collect_set(day)")
        # Update the sums first: the delta must be computed before the batch is added to the existing trips.
        if not self._sums.has(delivery):
            self._sums.add(delivery, self._change(batch))
        if batch.rows:
            day_ends_df = aggregate(
                batch.frame,
                ["license", "day"],
                trips="array_distinct(array(min(trip), max(trip)))",
            )
            bit_index = f"int(pmod(day, {DAYS_PER_SPAN}))"
            bitmaps_df = batch.frame.selectExpr(
                "license",
                f"day - {bit_index} AS first_day",
                f"shiftleft(1L, {bit_index}) AS worked",
            )
            self._trips.add(delivery, batch.frame)
            self._day_ends.add(
                delivery,
                day_ends_df.selectExpr("license", "day", "explode(trips) AS trip"),
            )
            self._calendar.add(delivery, _merge_calendar_bitmaps(bitmaps_df))

    def stats(self) -> DataFrame:
        """Return `n`, `avg_s` and `stddev_s` per `zone`, matching `sessions.zone_wait_stats`."""
        # Centre on the integer part of the mean in exact arithmetic before casting to double.
        centred_df = (
            self._sums.read()
            .filter("n > 0")
            .selectExpr("*", "total div n AS centre", "total % n AS rest")
        )
        sum_squared_deviations = (
            "double(squares - centre * (total + rest)) - power(rest, 2) / n"
        )
        return centred_df.selectExpr(
            "zone",
            "n",
            "double(total) / n AS avg_s",
            f"sqrt(try_divide({sum_squared_deviations}, n - 1)) AS stddev_s",
        )

    def _change(self, batch: Checkpoint) -> DataFrame:
        timelines_df = batch.frame.selectExpr("license", "trip.*", "1 AS sign")
        if neighbour_dfs := self._neighbours(batch):
            existing_df = union_all(neighbour_dfs).selectExpr(
                "license", "trip.*", "explode(array(1, -1)) AS sign"
            )
            timelines_df = timelines_df.unionByName(existing_df)
        ordered_df = with_sequence(
            timelines_df,
            ["sign", "license"],
            session_sort_columns(timelines_df),
            following=["pickup_ms"],
        )
        waits_df = ordered_df.selectExpr(
            "zone",
            "sign",
            "CAST((next_pickup_ms - dropoff_ms) div 1000 AS decimal(38)) AS seconds",
        )
        return aggregate(
            waits_df.filter("seconds > 0"),
            ["zone"],
            n="sum(sign)",
            total="sum(sign * seconds)",
            squares="sum(sign * seconds * seconds)",
        )

    def _neighbours(self, batch: Checkpoint) -> list[DataFrame]:
        if self._calendar.is_empty():
            return []
        affected_days_df = batch.frame.select("license", "day").distinct()
        candidate_days_df = _with_adjacent_work_days(
            affected_days_df, self._calendar.read()
        ).selectExpr(
            "license AS wanted_license",
            "stack(3, day, true, before, false, after, false) AS (wanted_day, is_touched)",
        )
        day_lookup = checkpoint_lookup(
            aggregate(
                candidate_days_df,
                ["wanted_license", "wanted_day"],
                is_touched="any(is_touched)",
            ),
            other_days="collect_set(if(is_touched, NULL, wanted_day))",
        )
        read_specs = [
            (self._trips, batch.measures["days"], True),
            (self._day_ends, day_lookup.measures["other_days"], False),
        ]
        join_condition = F.expr("license <=> wanted_license AND day = wanted_day")
        return [
            existing_df.join(
                day_lookup.join_side.filter(F.col("is_touched") == is_touched),
                join_condition,
                "left_semi",
            )
            for table, days, is_touched in read_specs
            if (existing_df := table.read_keys(days)) is not None
        ]


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch on `trip_id` so that a hot key does not skew the shuffle."""
    for batch in batches:
        yield batch.take(np.unique(batch["trip_id"], return_index=True)[1])


def _merge_calendar_bitmaps(rows: DataFrame) -> DataFrame:
    return aggregate(rows, ["license", "first_day"], worked="bit_or(worked)")


def _with_adjacent_work_days(days_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Add the previous (`before`) and next (`after`) work day for each license and day, or null if there is none."""
    spans_df = days_df.join(
        calendar_df.withColumnRenamed("license", "owner"),
        F.expr("license <=> owner"),
        "left",
    )

    def mask_before(day: str) -> str:
        return f"(shiftleft(1L, int(least(greatest({day} - first_day, 0), {DAYS_PER_SPAN}))) - 1)"

    earlier_bits = f"nullif(worked & {mask_before('day')}, 0)"
    later_bits = f"nullif(worked & ~{mask_before('day + 1')}, 0)"
    return aggregate(
        spans_df,
        ["license", "day"],
        before=f"max(first_day + length(bin({earlier_bits})) - 1)",
        after=f"min(first_day + length(bin({later_bits} & -{later_bits})) - 1)",
    )
