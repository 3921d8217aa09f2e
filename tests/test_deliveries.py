"""Tests for stores and streaming jobs with late, duplicate and interrupted batches. All data is synthetic."""

import gzip
import random
import re
from contextlib import contextmanager
from datetime import datetime, timedelta

import pytest

from crosstown.operators import classifiers, sessions, trips
from crosstown.operators.zones import ZoneMap, build_zone_table
from crosstown.plans.citation_stores import ArticleStore, TopicCountStore
from crosstown.sources import filesystem, xml
from crosstown.sources.ledger import CommitLog
from crosstown.sources.models import save_model
from crosstown.streaming import citations
from crosstown.streaming.citations import CooccurrenceCounts, citation_file_stream
from crosstown.streaming.job import file_stream_reader
from crosstown.streaming.texts import TextScoring
from crosstown.streaming.trips import TripIngest, ZoneHourlyCounts, ZoneWaitStats
from tests.brute_force.network import Network
from tests.helpers import (
    RAW_SCHEMA,
    assert_rows,
    box,
    make_citation,
    feature,
    make_feature_table,
    make_geometry,
    rows,
)

MALFORMED_XML = '<MedlineCitation Owner="T"><Open></MedlineCitation>'


@contextmanager
def stop_before_writing(table):
    """Inject a failure before the first write to the given table and assert that the block raises."""
    original_record = CommitLog.record

    def failing_record(commit_log, name, write):
        if f"/{table}/" in commit_log.path:
            raise InterruptedError("stopped halfway")
        original_record(commit_log, name, write)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped halfway"
    ):
        patch.setattr(CommitLog, "record", failing_record)
        yield


@pytest.fixture(scope="module")
def zones(spark):
    west, east = (make_geometry("Polygon", [box(x, 0, x + 2, 2)]) for x in (0, 2))
    return ZoneMap(
        build_zone_table(
            make_feature_table(
                spark,
                [
                    feature(west, boroughCode=1, borough="W"),
                    feature(east, boroughCode=2, borough="E"),
                ],
            )
        )
    )


def make_trip_batches():
    """Return three batches of out-of-order trips, with invalid rows and duplicates within and across batches."""
    rng = random.Random(1)

    def make_trip(trip_id):
        pickup = datetime(2023, 3, 1) + timedelta(minutes=30 * rng.randrange(900))
        dropoff = pickup + timedelta(minutes=rng.choice([5, 20, 90, 600]))
        licence = rng.choice([None, "fleet", "fleet", f"cab {rng.randrange(12)}"])
        dropoff_x = rng.choice("11335") if trip_id % 20 else "junk"
        dropoff_y = rng.choice("1111111110")
        return (
            trip_id,
            licence,
            str(pickup),
            str(dropoff),
            "1",
            "1",
            dropoff_x,
            dropoff_y,
        )

    trip_rows = [make_trip(trip_id) for trip_id in range(400)]
    return [
        trip_rows[:200] + trip_rows[:20],
        trip_rows[200:390] + trip_rows[10:40],
        trip_rows[390:],
    ]


def ingest_trip_batches(spark, job, input_dir, failing_table):
    """Write each batch and run the job, failing and restarting on the second batch. Return all raw rows."""
    reader = file_stream_reader(spark).schema(RAW_SCHEMA)
    for batch_index, batch in enumerate(make_trip_batches()):
        spark.createDataFrame(batch, RAW_SCHEMA).coalesce(2).write.mode(
            "append"
        ).parquet(input_dir)
        if batch_index == 1:
            with stop_before_writing(failing_table):
                job.start(reader.parquet(input_dir)).awaitTermination()
        job.start(reader.parquet(input_dir)).awaitTermination()
    return spark.read.parquet(input_dir)


def test_trip_ingest(spark, tmp_path, zones):
    job = TripIngest(spark, f"{tmp_path}/store", zones)
    raw_df = ingest_trip_batches(
        spark, job, f"{tmp_path}/inbox", "quarantine"
    ).distinct()
    validated_df = sessions.with_dropoff_zone(
        trips.with_outcome(trips.parse_trips(raw_df)), zones
    )
    assert_rows(
        job.outcomes(),
        rows(
            validated_df.selectExpr(
                "trip_id", "outcome", "if(outcome = 'clean', zone, NULL)"
            )
        ),
    )
    assert_rows(
        job.quarantine.read().select(raw_df.columns),
        rows(validated_df.filter("outcome != 'clean'").select(raw_df.columns)),
    )


def test_zone_hourly_counts(spark, tmp_path, zones):
    job = ZoneHourlyCounts(spark, f"{tmp_path}/store", zones)
    trips_df = sessions.with_dropoff_zone(
        trips.clean_trips(
            ingest_trip_batches(spark, job, f"{tmp_path}/inbox", "counts")
        ),
        zones,
    )
    zone_hours_df = trips_df.selectExpr(
        "zone", "dropoff_ms div 3600000 * 3600000 AS hour"
    )
    assert_rows(job.counts.read(), rows(zone_hours_df.groupBy("zone", "hour").count()))


def test_zone_wait_stats(spark, tmp_path, zones):
    job = ZoneWaitStats(spark, f"{tmp_path}/store", zones)
    trips_df = sessions.with_dropoff_zone(
        trips.clean_trips(
            ingest_trip_batches(spark, job, f"{tmp_path}/inbox", "day_ends")
        ),
        zones,
    )
    assert_rows(
        job.stats(),
        rows(
            sessions.zone_wait_stats(sessions.trip_waits(sessions.sessionize(trips_df)))
        ),
    )


def test_late_trip_reads_only_adjacent_day_partitions(
    spark, tmp_path, zones, monkeypatch
):
    job = ZoneWaitStats(spark, f"{tmp_path}/store", zones)
    epoch = datetime(1970, 1, 1)

    def ingest_days(*days):
        pickup_times = [epoch + timedelta(days=day) for day in days]
        raw_rows = [
            (
                0,
                "cab",
                str(pickup),
                str(pickup + timedelta(hours=1)),
                "1",
                "1",
                "1",
                "1",
            )
            for pickup in pickup_times
        ]
        job.apply(
            f"from-{days[0]}", job.prepare(spark.createDataFrame(raw_rows, RAW_SCHEMA))
        )

    for days in ([-70, -61, 1], [2, 3, 700], [59, 400], [401, 402]):
        ingest_days(*days)
    accessed_paths = []
    original_read = CommitLog.read
    original_glob = filesystem.glob
    monkeypatch.setattr(
        CommitLog,
        "read",
        lambda commit_log, folders: accessed_paths.extend(folders)
        or original_read(commit_log, folders),
    )
    monkeypatch.setattr(
        filesystem,
        "glob",
        lambda session, pattern: accessed_paths.append(pattern)
        or original_glob(session, pattern),
    )
    ingest_days(200)
    assert set(re.findall(r"day=(-?\d+)", " ".join(accessed_paths))) == {
        "59",
        "200",
        "400",
    }
    assert set(
        re.findall(r"/(?:trips|day_ends)/\S*@from-(-?\d+)", " ".join(accessed_paths))
    ) == {"59", "200"}
    assert_rows(job.stats().drop("stddev_s"), [("W", 10, 77 * 86400 - 3600.0)])


def test_cooccurrence_counts(spark, tmp_path):
    job = CooccurrenceCounts(spark, f"{tmp_path}/store")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "1.xml").write_text(make_citation("a", "b") + MALFORMED_XML)
    with stop_before_writing("counts"):
        job.start(citation_file_stream(spark, str(input_dir))).awaitTermination()
    truncated_xml = make_citation("x", "y").removesuffix("</MedlineCitation>")
    (input_dir / "2 [100%].xml.gz").write_bytes(
        gzip.compress((make_citation("b", "a", "a") + truncated_xml).encode())
    )
    (input_dir / "3.xml").write_text("")
    job.start(
        citation_file_stream(spark, str(input_dir), files_per_batch=1)
    ).awaitTermination()
    assert_rows(job.counts.read(), [("a", "a", 1), ("a", "b", 2)])
    assert_rows(job.malformed.read().select("record"), [(MALFORMED_XML,)])


def test_small_files_avoid_driver_collect_and_listing_jobs(
    spark, tmp_path, monkeypatch
):
    def count_spark_jobs(num_files):
        job = CooccurrenceCounts(spark, f"{tmp_path}/store-{num_files}")
        input_dir = tmp_path / f"inbox-{num_files}"
        input_dir.mkdir()
        for file_index in range(num_files):
            (input_dir / f"{file_index}.xml").write_text(make_citation("a", "b"))
        query = job.start(citation_file_stream(spark, str(input_dir)))
        assert query.id in [active.id for active in spark.streams.active]
        query.awaitTermination()
        assert_rows(job.counts.read(), [("a", "b", num_files)])
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(query.runId))

    accessed_paths = []
    original_conf = spark.conf.getAll
    monkeypatch.setattr(
        citations,
        "read_xml_records",
        lambda *args: accessed_paths.extend(args[1]) or xml.read_xml_records(*args),
    )
    assert count_spark_jobs(100) == count_spark_jobs(10)
    assert not accessed_paths
    assert spark.conf.getAll == original_conf


def test_backlog_of_small_and_large_files_is_processed_in_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(citations, "FILES_PER_BATCH", 3)
    monkeypatch.setattr(xml, "WHOLE_FILE_BYTES", 1000)
    job = CooccurrenceCounts(spark, f"{tmp_path}/store")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for copies in (1, 2, 10, 20):
        (input_dir / f"{copies} [100%].xml").write_text(
            make_citation("a", "b") * copies + MALFORMED_XML
        )
    query = job.start(citation_file_stream(spark, str(input_dir)))
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 1
    assert_rows(job.counts.read(), [("a", "b", 33)])
    malformed_rows = [
        row
        for row in rows(xml.read_xml_records(spark, str(input_dir), "MedlineCitation"))
        if row[1] == MALFORMED_XML
    ]
    assert_rows(job.malformed.read().select("file", "record"), malformed_rows)


def test_text_scoring(spark, tmp_path):
    texts_df = spark.createDataFrame(
        [(1, "good day", 1.0), (2, "bad day", 0.0), (3, None, 0.0), (4, "GOOD", None)],
        "id long, text string, label double",
    )
    model = classifiers.fit_text_classifier(classifiers.filter_training_rows(texts_df))
    save_model(spark, model, f"{tmp_path}/model")
    for batch_filter in ("id <= 1", "id > 1", "false"):
        texts_df.filter(batch_filter).write.mode("append").parquet(f"{tmp_path}/inbox")
        job = TextScoring(spark, f"{tmp_path}/store", f"{tmp_path}/model")
        job.start(
            file_stream_reader(spark)
            .schema(texts_df.schema)
            .parquet(f"{tmp_path}/inbox")
        ).awaitTermination()
    assert_rows(
        job.scores(),
        rows(
            classifiers.score(model, texts_df.filter("text IS NOT NULL")).drop("text")
        ),
    )


def test_topic_counts_ingest_each_file_exactly_once(spark, tmp_path):
    def make_files_df(*file_specs):
        return spark.createDataFrame(
            [
                (file_id, make_citation(*topics) + MALFORMED_XML)
                for file_id, topics in file_specs
            ],
            "file_id long, file_text string",
        )

    store = TopicCountStore(spark, f"{tmp_path}/counts")
    base_df = spark.createDataFrame(
        [(make_citation(*topics),) for topics in ("ab", "", "cd")], "record string"
    )
    store.add_records("base", base_df)
    with stop_before_writing("counts"):
        store.merge_files(make_files_df((1, "abb")))
    store.merge_files(make_files_df((1, "abb"), (1, "abb"), (2, "e")))
    store.merge_files(make_files_df((2, "e"), (3, "abb")))
    store.merge_files(make_files_df((3, "abb")))
    store.add_records("base", base_df)
    reference = Network(["ab", "", "cd", "abb", "e", "abb"])
    assert_rows(
        store.network(threshold=-1).significant_pairs(),
        [(*pair, n, reference.scores[pair]) for pair, n in reference.pairs.items()],
    )


@pytest.mark.parametrize("order", ["abca", "cba"])
def test_upsert_keeps_latest_article_version(spark, tmp_path, order):
    batches = {
        "a": [
            (1, make_citation("old")),
            (1, make_citation("other", pmid="2")),
            (1, MALFORMED_XML),
        ],
        "b": [(2, make_citation("new", "x")), (2, make_citation("keyless", pmid=""))],
        "c": [(2, make_citation("new", "y")), (0, make_citation("late", pmid="2"))],
    }
    store = ArticleStore(spark, str(tmp_path))
    for batch_name in order:
        store.upsert(
            batch_name,
            spark.createDataFrame(
                batches[batch_name], "delivered_at long, record string"
            ),
        )
    assert_rows(
        store.current().drop("record"), [("1", 2, ["new", "y"]), ("2", 1, ["other"])]
    )
    assert_rows(
        store.rejected().select("record"),
        [(MALFORMED_XML,), (make_citation("keyless", pmid=""),)],
    )
