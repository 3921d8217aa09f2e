"""Command-line interface for the end-to-end jobs: `python -m crosstown --help`."""

import argparse
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from crosstown.operators.network import SIGNIFICANCE_THRESHOLD
from crosstown.operators.tuning import DEFAULT_CANDIDATES, Candidate
from crosstown.plans import learning, trip_reports
from crosstown.plans.citation_stores import ArticleStore, TopicCountStore
from crosstown.plans.topic_network import topic_communities, topic_network_report
from crosstown.session import build_session
from crosstown.streaming.citations import CooccurrenceCounts, citation_file_stream
from crosstown.streaming.job import file_stream_reader
from crosstown.streaming.texts import TextScoring
from crosstown.streaming.trips import TripIngest, ZoneHourlyCounts, ZoneWaitStats

Tables = dict[str, DataFrame]

TRIP_STREAMS = {
    "ingest": TripIngest,
    "hourly-counts": ZoneHourlyCounts,
    "wait-stats": ZoneWaitStats,
}

ARGUMENTS = {
    "citations": {"help": "folder of XML citation files"},
    "trips": {"help": "folder of trip files"},
    "zones": {"help": "GeoJSON FeatureCollection of the zones"},
    "table": {"help": "Parquet table"},
    "model": {"help": "model folder"},
    "files": {
        "help": "Parquet table of citation files: file_id, delivered_at and file_text"
    },
    "delivery": {
        "help": "name of this delivery; a name that is already in the store is skipped"
    },
    "store": {"help": "folder for the stored tables and their progress"},
    "kind": {"choices": TRIP_STREAMS},
    "--dim": {
        "type": int,
        "required": True,
        "help": "number of components of a usable vector",
    },
    "--override": {
        "type": json.loads,
        "action": "append",
        "default": [],
        "help": "parameters as JSON; may be repeated",
    },
    "--candidate": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("BUCKETS", "PENALTY"),
        "help": "settings to try in place of the standard six; may be repeated",
    },
    "--threshold": {
        "type": float,
        "default": SIGNIFICANCE_THRESHOLD,
        "help": "score that a significant link exceeds",
    },
    "--strict": {"action": "store_true", "help": "stop at the first unreadable record"},
    "--every": {
        "help": "keep running, such as '1 minute'; by default, take what has arrived and stop"
    },
    "--output": {
        "help": "new folder for the result tables, as Parquet; by default their first rows are shown"
    },
}


def topic_network(
    spark: SparkSession, citations: str, threshold: float, strict: bool
) -> Tables:
    """Report on the topic co-occurrence network."""
    return topic_network_report(spark, citations, strict, threshold)


def topic_fields(
    spark: SparkSession, citations: str, threshold: float, strict: bool
) -> Tables:
    """Detect communities in the network of significant topic pairs."""
    return topic_communities(spark, citations, strict, threshold)


def trip_waits(spark: SparkSession, trips: str, zones: str, strict: bool) -> Tables:
    """Report the wait time until the next fare by drop-off zone, from CSV files."""
    return trip_reports.trip_wait_report(spark, trips, zones, strict)


def next_trips(spark: SparkSession, trips: str, zones: str, strict: bool) -> Tables:
    """Report the duration of the next trip by drop-off zone, from CSV files."""
    return trip_reports.trip_next_duration_report(spark, trips, zones, strict)


def train_texts(spark: SparkSession, table: str, model: str) -> Tables:
    """Train and save the text classifier, and score the held-out texts."""
    return {"scores": learning.train_text_classifier(spark, table, model)}


def tune_texts(
    spark: SparkSession, table: str, model: str, candidate: list[list[str]]
) -> Tables:
    """Tune the text classifier's bucket count and penalty by cross-validation, and save the best model."""
    candidates = [
        Candidate(int(buckets), float(penalty)) for buckets, penalty in candidate
    ] or DEFAULT_CANDIDATES
    return {
        "trials": learning.tune_text_classifier(
            spark.read.parquet(table), candidates, model
        )[1]
    }


def score_texts(spark: SparkSession, table: str, model: str) -> Tables:
    """Score texts with a saved classifier."""
    return {"scores": learning.score_saved_model(model, spark.read.parquet(table))}


def refit_vectors(
    spark: SparkSession, table: str, dim: int, override: list[dict]
) -> Tables:
    """Fit logistic regression on vectors, refit it with overrides, and score the held-out rows."""
    refit = learning.refit_vector_classifier(spark, table, dim, *override)
    param_rows = [
        (name, str(refit.base_parameters.get(name)), str(value))
        for name, value in refit.refit_parameters.items()
    ]
    return {
        "parameters": spark.createDataFrame(
            param_rows, "name string, base string, refit string"
        ),
        "scores": refit.scores,
    }


def correlations(spark: SparkSession, table: str, dim: int) -> Tables:
    """Compute the Pearson and Spearman correlation matrices of a vector column."""
    return {"correlations": learning.correlation_matrices(spark, table, dim)}


def independence(spark: SparkSession, table: str, dim: int) -> Tables:
    """Test each categorical feature for independence from the label."""
    return {"tests": learning.run_independence_tests(spark, table, dim)}


def merge_citations(
    spark: SparkSession, files: str, store: str, threshold: float
) -> Tables:
    """Merge a delivery of citation files into the stored counts, and recompute the significant pairs."""
    count_store = TopicCountStore(spark, store)
    count_store.merge_files(spark.read.parquet(files))
    return {"significant_pairs": count_store.network(threshold).significant_pairs()}


def upsert_citations(
    spark: SparkSession, files: str, store: str, delivery: str
) -> Tables:
    """Upsert a delivery of citation files into the store of current article versions."""
    article_store = ArticleStore(spark, store)
    article_store.upsert_files(delivery, spark.read.parquet(files))
    return {"articles": article_store.current(), "rejected": article_store.rejected()}


def follow_citations(
    spark: SparkSession, citations: str, store: str, every: str | None
) -> None:
    """Incrementally update topic co-occurrence counts from a stream of citation files."""
    CooccurrenceCounts(spark, store).start(
        citation_file_stream(spark, citations), every
    ).awaitTermination()


def follow_trips(
    spark: SparkSession,
    kind: str,
    trips: str,
    zones: str,
    store: str,
    every: str | None,
) -> None:
    """Incrementally update trip tables from a stream of raw trip Parquet files."""
    job = TRIP_STREAMS[kind](spark, store, trip_reports.read_zone_map(spark, zones))
    job.start(_read_parquet_stream(spark, trips), every).awaitTermination()


def follow_texts(
    spark: SparkSession, table: str, model: str, store: str, every: str | None
) -> None:
    """Score texts from a stream of Parquet files with a saved classifier."""
    TextScoring(spark, store, model).start(
        _read_parquet_stream(spark, table), every
    ).awaitTermination()


COMMANDS: dict[Callable[..., Tables | None], str] = {
    topic_network: "citations --threshold --strict --output",
    topic_fields: "citations --threshold --strict --output",
    trip_waits: "trips zones --strict --output",
    next_trips: "trips zones --strict --output",
    train_texts: "table model --output",
    tune_texts: "table model --candidate --output",
    score_texts: "table model --output",
    refit_vectors: "table --dim --override --output",
    correlations: "table --dim --output",
    independence: "table --dim --output",
    merge_citations: "files store --threshold --output",
    upsert_citations: "files store delivery --output",
    follow_citations: "citations store --every",
    follow_trips: "kind trips zones store --every",
    follow_texts: "table model store --every",
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    output = options.pop("output", None)
    tables = command(SparkSession.getActiveSession() or build_session(), **options)
    for name, table in (tables or {}).items():
        if output:
            table.write.parquet(f"{output}/{name}")
        else:
            print(name)
            table.show(50, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="crosstown")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, arguments in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for name in arguments.split():
            subparser.add_argument(name, **ARGUMENTS[name])
    return parser


def _read_parquet_stream(spark: SparkSession, path: str) -> DataFrame:
    return (
        file_stream_reader(spark).schema(spark.read.parquet(path).schema).parquet(path)
    )
