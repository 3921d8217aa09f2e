"""Build a topic network from a folder of XML citations and report its size, connectivity and path lengths."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstown.functions.citations import CitationLayout
from crosstown.operators import topics
from crosstown.operators.frames import union_all
from crosstown.operators.graph.components import component_sizes
from crosstown.operators.graph.paths import LandmarkPaths, sample_landmarks
from crosstown.operators.graph.structure import average_clustering, degrees
from crosstown.operators.network import SIGNIFICANCE_THRESHOLD, TopicNetwork
from crosstown.sources.xml import read_xml_records


def topic_network_report(
    spark: SparkSession,
    folder: str,
    strict: bool = False,
    threshold: float = SIGNIFICANCE_THRESHOLD,
    layout: CitationLayout = CitationLayout(),
) -> dict[str, DataFrame]:
    """Analyse the topic network of the citations in a folder, parsing each record once.

    Returns `metrics` (one `value` per `metric`) and the underlying tables. Malformed records are quarantined
    in `malformed`; in strict mode they fail the job.
    """
    baskets, malformed = topics.checkpoint_major_topics(
        read_xml_records(spark, folder, layout.record), layout, strict
    )
    network = TopicNetwork(
        topics.compute_basket_counts(baskets, is_stored=True), threshold
    )
    paths = LandmarkPaths(network.significant, sample_landmarks(network.vertices))
    return {
        "metrics": _build_report_metrics(network, paths, malformed),
        "malformed": malformed,
        "topic_counts": network.vertices.select("topic", "cnt").orderBy(
            F.desc("cnt"), "topic"
        ),
        "topic_count_distribution": topics.topic_count_distribution(network.vertices),
        "top_pairs": topics.top_pairs(network.named_edges()),
        "components": network.components,
        "component_sizes": network.component_sizes().orderBy(
            F.desc("size"), "graph", "cid"
        ),
        "top_degree_topics": network.top_degree_topics(),
        "path_length_histogram": paths.length_histogram().orderBy("dist"),
    }


def topic_communities(
    spark: SparkSession,
    folder: str,
    strict: bool = False,
    threshold: float = SIGNIFICANCE_THRESHOLD,
    layout: CitationLayout = CitationLayout(),
) -> dict[str, DataFrame]:
    """Detect topic `communities` in a folder of citations, and quarantine the `malformed` records."""
    baskets, malformed = topics.checkpoint_major_topics(
        read_xml_records(spark, folder, layout.record), layout, strict
    )
    network = TopicNetwork(
        topics.compute_basket_counts(baskets, is_stored=True), threshold
    )
    return {"communities": network.communities(), "malformed": malformed}


def _build_report_metrics(
    network: TopicNetwork, paths: LandmarkPaths, malformed: DataFrame
) -> DataFrame:
    metric_dfs = [
        _aggregate_metrics(
            malformed, records=f"{network.records}", malformed_records="count(1)"
        ),
        _aggregate_metrics(
            network.vertices,
            topics="count(1)",
            max_topic_count="max(cnt)",
            landmarks=f"{paths.landmark_count}",
        ),
        _aggregate_metrics(
            network.full.edges, max_pair_count="max(cnt)", chi_sq_mean="avg(chi_sq)"
        ),
        _aggregate_metrics(
            average_clustering(network.significant),
            avg_connected="avg_connected",
            avg_all="avg_all",
        ),
        _aggregate_metrics(
            paths.length_stats(), path_mean="mean", path_stddev="stddev"
        ),
        paths.length_histogram().selectExpr(
            "concat('paths_', dist) AS metric", "double(cnt) AS value"
        ),
    ]
    for name, graph in {
        "full": network.full,
        "significant": network.significant,
    }.items():
        sizes = component_sizes(network.components.filter(f"graph = '{name}'"))
        metric_dfs += [
            _aggregate_metrics(graph.edges, f"{name}_", edges="count(1)"),
            _aggregate_metrics(
                sizes, f"{name}_", components="count(1)", largest_component="max(size)"
            ),
            _aggregate_metrics(
                degrees(graph),
                f"{name}_degree_",
                mean="avg(degree)",
                stddev="stddev_pop(degree)",
                max="max(degree)",
            ),
        ]
    return union_all(metric_dfs)


def _aggregate_metrics(df: DataFrame, prefix: str = "", **metrics: str) -> DataFrame:
    """Return one (`metric`, `value`) row per SQL expression. Each expression must reduce `df` to a single number."""
    stack_args = ", ".join(
        f"'{prefix}{name}', double({expr})" for name, expr in metrics.items()
    )
    return df.selectExpr(f"stack({len(metrics)}, {stack_args}) AS (metric, value)")
