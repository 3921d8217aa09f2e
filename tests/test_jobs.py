"""End-to-end tests that run jobs through the CLI on small files. All data is synthetic."""

import json

import pytest

from crosstown.cli import main
from crosstown.operators.trips import RAW_COLUMNS
from crosstown.plans.trip_reports import read_zone_map
from crosstown.streaming.citations import CooccurrenceCounts
from crosstown.streaming.trips import ZoneWaitStats
from tests.brute_force.network import Network, is_landmark
from tests.helpers import assert_rows, box, make_citation, feature, make_geometry

TRIPS = [
    "cab,2023-03-01 10:00:00,2023-03-01 10:20:00,5,5,1,1",
    "cab,2023-03-01 10:25:00,2023-03-01 10:28:00,0,0,5,5",
    "cab,2023-03-01 10:30:00,2023-03-01 11:40:00,5,5,9,9",
    "cab,2023-03-01 11:45:00,2023-03-01 11:50:00,5,5,5,5",
    "cab,2023-03-01 12:00:00,2023-03-01 17:00:00,5,5,5,5",
    "cab,2023-03-01 18:00:00,2023-03-01 18:05:00,5,north,5,5",
]


@pytest.fixture
def run(spark, tmp_path_factory):
    """Provide a function that runs a CLI command and returns a reader for its output tables."""

    def run_command(*args):
        output_dir = tmp_path_factory.mktemp("output")
        main([*map(str, args), "--output", str(output_dir)])
        return lambda table_name: spark.read.parquet(f"{output_dir}/{table_name}")

    return run_command


@pytest.fixture
def city(tmp_path):
    """Create a trips directory and a zone file with a small zone nested in a large one of the same borough code."""
    (tmp_path / "trips").mkdir()
    (tmp_path / "trips/march [1].csv").write_text(
        "\n".join([",".join(RAW_COLUMNS), *TRIPS])
    )
    sizes = {"Large": 8, "Small": 2}
    zones = [
        feature(
            make_geometry("Polygon", [box(0, 0, n, n)]), boroughCode=1, borough=name
        )
        for name, n in sizes.items()
    ]
    (tmp_path / "zones.geojson").write_text(
        json.dumps({"type": "FeatureCollection", "features": zones})
    )
    return tmp_path / "trips", tmp_path / "zones.geojson"


def test_trip_waits(run, city):
    read_table = run("trip-waits", *city)
    assert_rows(
        read_table("wait_stats"), [("Large", 1, 600.0, None), ("NA", 1, 300.0, None)]
    )
    assert_rows(read_table("duration_histogram"), [(0, 3), (1, 1), (5, 1)])
    assert_rows(read_table("zone_counts"), [("Large", 3, 2), ("NA", 1, 1)])
    assert_rows(
        read_table("quarantine").drop("file"),
        [("pickup_latitude", *TRIPS[-1].split(","))],
    )
    with pytest.raises(Exception, match="Unparsable trip field: pickup_latitude"):
        run("trip-waits", *city, "--strict")


def test_job_fails_on_invalid_zone_file(run, city):
    trips_path, _ = city
    with pytest.raises(Exception, match="Not a file of features"):
        run("trip-waits", trips_path, trips_path)


def test_streaming_trip_wait_stats(spark, city, tmp_path):
    trips_path, zones_path = map(str, city)
    spark.read.csv(trips_path, header=True).write.parquet(f"{tmp_path}/inbox")
    for _ in range(2):
        main(
            [
                "follow-trips",
                "wait-stats",
                f"{tmp_path}/inbox",
                zones_path,
                f"{tmp_path}/store",
            ]
        )
    stats_df = ZoneWaitStats(
        spark, f"{tmp_path}/store", read_zone_map(spark, zones_path)
    ).stats()
    assert_rows(stats_df, [("Small", 1, 600.0, None), ("NA", 1, 300.0, None)])


def test_next_trips(run, city):
    read_table = run("next-trips", *city)
    assert_rows(
        read_table("next_trip_stats"),
        [("Small", 1, 4200.0, None), ("NA", 1, 300.0, None)],
    )
    assert_rows(read_table("next_trip_histogram"), [(0, 1), (1, 1)])
    assert_rows(read_table("parse_counts"), [(True, 5), (False, 1)])


def test_topic_network(spark, run, tmp_path):
    landmark = next(filter(is_landmark, map(str, range(1000))))
    topic_lists = (
        [[landmark, "a", "b"]] * 30
        + [["c", "d", "d"]] * 30
        + [["a", "c"], ["lone"], []]
    )
    malformed_xml = '<MedlineCitation Owner="T"><Open></MedlineCitation>'
    input_dir = tmp_path / "citations"
    input_dir.mkdir()
    (input_dir / "all.xml").write_text(
        malformed_xml + "".join(make_citation(*topics) for topics in topic_lists)
    )
    reference = Network(topic_lists)

    read_table = run("topic-network", input_dir)
    assert_rows(read_table("metrics"), reference.metrics(malformed=1))
    assert_rows(read_table("malformed").select("record"), [(malformed_xml,)])
    assert_rows(read_table("topic_counts"), reference.counts.items())
    with pytest.raises(Exception, match="Malformed citation"):
        run("topic-network", input_dir, "--strict")

    main(["follow-citations", str(input_dir), f"{tmp_path}/store"])
    counts_df = CooccurrenceCounts(spark, f"{tmp_path}/store").counts.read()
    assert_rows(counts_df, [(*pair, count) for pair, count in reference.pairs.items()])


def test_topic_network_with_empty_input(run, tmp_path):
    assert_rows(
        run("topic-network", tmp_path)("metrics"), Network([]).metrics(malformed=0)
    )


def test_topic_fields_detects_communities(run, tmp_path):
    (tmp_path / "citations.xml").write_text(
        (make_citation("a", "b", "c") + make_citation("x", "y", "z")) * 40
    )
    communities_df = (
        run("topic-fields", tmp_path)("communities")
        .groupBy("community")
        .agg({"topic": "collect_list"})
    )
    assert sorted(sorted(topics) for _, topics in communities_df.collect()) == [
        ["a", "b", "c"],
        ["x", "y", "z"],
    ]


def test_citation_merge_and_upsert_are_idempotent(spark, run, tmp_path):
    text = make_citation("a", "b", pmid="1") + make_citation("c", pmid="2")
    files_df = spark.createDataFrame(
        [(1, 5, text)], "file_id long, delivered_at long, file_text string"
    )
    files_df.write.parquet(f"{tmp_path}/files")
    for _ in range(2):
        read_merge_output = run(
            "merge-citations",
            tmp_path / "files",
            tmp_path / "counts",
            "--threshold",
            -1,
        )
        read_upsert_output = run(
            "upsert-citations", tmp_path / "files", tmp_path / "articles", "monday"
        )
    assert_rows(read_merge_output("significant_pairs"), [("a", "b", 1, 0.0)])
    assert_rows(
        read_upsert_output("articles").select("pmid", "topics"),
        [("1", ["a", "b"]), ("2", ["c"])],
    )


def test_statistics(spark, run, tmp_path):
    samples = [([1.0, 4.0], 0.0), ([2.0, 2.0], 1.0), ([3.0], 1.0)]
    spark.createDataFrame(
        samples, "features array<double>, label double"
    ).write.parquet(f"{tmp_path}/t")
    correlations_df = run("correlations", tmp_path / "t", "--dim", 2)(
        "correlations"
    ).filter("i < j")
    assert_rows(correlations_df, [("pearson", 0, 1, -1.0), ("spearman", 0, 1, -1.0)])
    assert_rows(
        run("independence", tmp_path / "t", "--dim", 2)("tests").drop("p_value"),
        [(0, 2.0, 1), (1, 2.0, 1)],
    )


def test_retraining_overwrites_saved_model(spark, run, tmp_path):
    for name, good_label in (("first", 1.0), ("second", 0.0)):
        texts = [
            ("good", good_label, "train"),
            ("bad", 1 - good_label, "train"),
            ("GOOD", None, "test"),
            (None, None, "test"),
        ]
        spark.createDataFrame(
            texts, "text string, label double, split string"
        ).write.parquet(f"{tmp_path}/{name}")
        test_scores_df = run("train-texts", tmp_path / name, tmp_path / "model")(
            "scores"
        )
        assert_rows(
            test_scores_df.select("text", "prediction"), [("GOOD", int(good_label))]
        )
    scores_df = run("score-texts", tmp_path / "first", tmp_path / "model")("scores")
    assert_rows(
        scores_df.select("text", "prediction"),
        [("good", 0), ("bad", 1), ("GOOD", 0), (None, None)],
    )


def test_tuning_saves_best_model(spark, run, tmp_path):
    texts = [
        (n, f"{'good' if n % 2 else 'bad'} w{n}", float(n % 2), "train")
        for n in range(60)
    ]
    spark.createDataFrame(
        texts, "text_id long, text string, label double, split string"
    ).write.parquet(f"{tmp_path}/t")
    candidates = ["--candidate", 1, 0.01, "--candidate", 500, 0.01]
    trials_df = run("tune-texts", tmp_path / "t", tmp_path / "model", *candidates)(
        "trials"
    )
    assert_rows(trials_df.select("num_features", "best"), [(1, False), (500, True)] * 3)
    scores_df = run("score-texts", tmp_path / "t", tmp_path / "model")("scores")
    assert_rows(
        scores_df.select("text", "prediction"),
        [(text, int(label)) for _, text, label, _ in texts],
    )


def test_refit_vectors(spark, run, tmp_path):
    vectors = [([float(n)], float(n > 2), "train") for n in range(6)] + [
        ([9.0], None, "test"),
        (None, 1.0, "test"),
    ]
    spark.createDataFrame(
        vectors, "features array<double>, label double, split string"
    ).write.parquet(f"{tmp_path}/t")
    overrides = [
        "--override",
        '{"maxIter": 20}',
        "--override",
        '{"maxIter": 30, "probabilityCol": "p"}',
    ]
    read_table = run("refit-vectors", tmp_path / "t", "--dim", 1, *overrides)
    assert_rows(
        read_table("parameters").filter("base != refit"),
        [("maxIter", "10", "30"), ("probabilityCol", "probability", "p")],
    )
    assert_rows(read_table("scores").selectExpr("p > 0.9", "prediction"), [(True, 1)])
