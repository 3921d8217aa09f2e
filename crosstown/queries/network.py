"""Queries over the topic co-occurrence network of the `citations` table."""

from pyspark.sql import DataFrame, SparkSession

from crosstown.operators import topics
from crosstown.operators.frames import aggregate, summarize
from crosstown.operators.graph import components, paths, structure
from crosstown.operators.graph.pagerank import pagerank
from crosstown.operators.network import SIGNIFICANCE_THRESHOLD, TopicNetwork
from crosstown.queries.topics import read_baskets, cooccurrence_counts, topic_counts

SWEEP_THRESHOLDS = (3.84, SIGNIFICANCE_THRESHOLD, 100.0, 500.0)


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every topic with its stable 64-bit id."""
    return topics.with_hash_id(topic_counts(spark, data_dir).select("topic"), "topic")


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weighted edge list, keyed by topic ids."""
    return topics.graph_edges(cooccurrence_counts(spark, data_dir))


def edge_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every edge with the frequencies of its two topics."""
    return chi_square_edges(spark, data_dir).drop("chi_sq")


def chi_square_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every edge with the chi-square statistic for the independence of its two topics."""
    return _build_network(spark, data_dir).scored_pairs.drop("topic_a", "topic_b")


def chi_square_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of the edges' chi-square scores, to help choose a threshold."""
    return summarize(chi_square_edges(spark, data_dir), "chi_sq")


def significant_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statistically significant edges. Use `TopicNetwork.significant` to get the vertices too."""
    return _build_network(spark, data_dir).significant_pairs()


def network_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records, distinct pairs and significant edges."""
    return _build_network(spark, data_dir).totals()


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree of each vertex id in the full graph."""
    return structure.degrees(_build_network(spark, data_dir).full)


def topic_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree of each topic, before and after dropping insignificant edges."""
    return _build_network(spark, data_dir).topic_degrees()


def degree_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of the degrees in the full and significant graphs."""
    return _build_network(spark, data_dir).degree_stats()


def top_degree_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-degree topics in each graph."""
    return _build_network(spark, data_dir).top_degree_topics()


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles containing each topic in the significant graph."""
    return structure.triangle_counts(
        _build_network(spark, data_dir).significant
    ).select("topic", "triangles")


def local_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's local clustering coefficient in the significant graph."""
    return structure.local_clustering(_build_network(spark, data_dir).significant).drop(
        "id", "cnt"
    )


def average_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean clustering coefficient of the significant graph, excluding and including isolated topics."""
    return structure.average_clustering(_build_network(spark, data_dir).significant)


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's component id in the full graph (`cid`) and the significant graph (`significant_cid`)."""
    return aggregate(
        _build_network(spark, data_dir).components,
        ["topic", "id"],
        cid="min(cid) FILTER (WHERE graph = 'full')",
        significant_cid="min(cid) FILTER (WHERE graph = 'significant')",
    )


def topic_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's connected component in the full graph only."""
    return components.connected_components(_build_network(spark, data_dir).full).select(
        "id", "topic", "cid"
    )


def component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the component sizes and component count of the full and significant graphs."""
    return _build_network(spark, data_dir).component_sizes()


def component_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the connected components of the full graph, including isolated topics."""
    return components.component_count(topic_components(spark, data_dir))


def component_members(
    spark: SparkSession, data_dir: str, cid: int | None = None
) -> DataFrame:
    """Return the topics in component `cid`, which defaults to the second-largest component."""
    vertex_components = components.connected_components(
        _build_network(spark, data_dir).full
    )
    if cid is None:
        return components.nth_largest_component(vertex_components, 2).select(
            "topic", "cid", "cnt"
        )
    return components.component_members(vertex_components, cid).select(
        "topic", "cid", "cnt"
    )


def significance_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure network fragmentation at increasing significance thresholds."""
    return _build_network(spark, data_dir).threshold_sweep(SWEEP_THRESHOLDS)


def sample_landmarks(
    spark: SparkSession,
    data_dir: str,
    fraction: float = paths.LANDMARK_FRACTION,
    seed: int = paths.LANDMARK_SEED,
) -> DataFrame:
    """Return a deterministic sample of topics to use as source vertices for shortest paths."""
    return paths.sample_landmarks(graph_vertices(spark, data_dir), fraction, seed)


def landmark_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hop count from each landmark to every reachable topic in the significant graph."""
    return _build_landmark_paths(spark, data_dir).distances()


def distinct_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled shortest paths, deduplicated regardless of direction."""
    return _build_landmark_paths(spark, data_dir).distinct_paths()


def path_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of the sampled path lengths, to check for the small-world property."""
    return _build_landmark_paths(spark, data_dir).length_stats()


def path_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sampled shortest paths by length."""
    return _build_landmark_paths(spark, data_dir).length_histogram()


def approx_path_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of topic pairs within one to eight hops in the significant graph, across all topics."""
    return paths.approx_reach(_build_network(spark, data_dir).significant)


def top_related_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five related topics per topic, based on significant positive associations."""
    return _build_network(spark, data_dir).related_topics()


def topic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's frequency and its vertex metrics in the significant graph."""
    network = _build_network(spark, data_dir)
    return network.profile(paths.sample_landmarks(network.vertices))


def topic_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's PageRank centrality in the significant graph."""
    return pagerank(_build_network(spark, data_dir).significant).select(
        "topic", "strength", "score"
    )


def topic_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of densely connected topics in the significant graph."""
    return _build_network(spark, data_dir).communities()


def _build_network(spark: SparkSession, data_dir: str) -> TopicNetwork:
    return TopicNetwork(topics.compute_basket_counts(read_baskets(spark, data_dir)))


def _build_landmark_paths(spark: SparkSession, data_dir: str) -> paths.LandmarkPaths:
    graph = _build_network(spark, data_dir).significant
    return paths.LandmarkPaths(graph, paths.sample_landmarks(graph.vertices))
