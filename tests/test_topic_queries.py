"""Check topic and network queries on the test tables against brute-force reference implementations."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from crosstown.queries import network, topics
from tests.brute_force.communities import louvain, modularity
from tests.brute_force.network import (
    Graph,
    Network,
    is_landmark,
    read_record,
    summary_stats,
    topic_id,
    extract_major_topics,
)
from tests.helpers import assert_rows, rows, table


@pytest.fixture(scope="module")
def baskets(data_dir):
    roots = {
        row["record_id"]: read_record(row["record_xml"])
        for row in table(data_dir, "citations")
    }
    return {
        record_id: extract_major_topics(root)
        for record_id, root in roots.items()
        if root
    }


@pytest.fixture(scope="module")
def net(baskets):
    return Network(list(baskets.values()))


def rank_top_k(items, k, key):
    return [(rank, *item) for rank, item in enumerate(sorted(items, key=key)[:k], 1)]


def get_component_ids(graph):
    min_id_by_component = {
        members: min(map(topic_id, members))
        for members in set(graph.component.values())
    }
    return {
        topic: min_id_by_component[members]
        for topic, members in graph.component.items()
    }


def score_edges(net):
    for pair, count in net.pairs.items():
        src, dst = sorted(pair, key=topic_id)
        yield topic_id(src), topic_id(dst), count, net.counts[src], net.counts[
            dst
        ], net.scores[pair]


def test_major_topics(spark, data_dir, baskets):
    expected = [
        (record_id, *indexed_topic)
        for record_id, basket in baskets.items()
        for indexed_topic in list(enumerate(basket, 1)) or [(0, None)]
    ]
    assert_rows(topics.major_topics(spark, data_dir), expected)


def test_topic_occurrences_and_ids(spark, data_dir, baskets):
    expected = [
        (record_id, topic) for record_id, basket in baskets.items() for topic in basket
    ]
    assert_rows(topics.explode_topics(spark, data_dir), expected)
    assert_rows(
        topics.topic_occurrence_ids(spark, data_dir),
        [(*row, topic_id(row[1])) for row in expected],
    )


def test_topic_pairs(spark, data_dir, baskets):
    expected = [
        (record_id, *pair)
        for record_id, basket in baskets.items()
        for pair in set(combinations(sorted(basket), 2))
    ]
    assert_rows(topics.topic_pairs(spark, data_dir), expected)


def test_topic_counts(spark, data_dir, net):
    assert_rows(topics.topic_counts(spark, data_dir), net.counts.items())
    assert_rows(
        topics.search_topics(spark, data_dir),
        [row for row in net.counts.items() if "orvex" in row[0]],
    )
    frequencies = rank_top_k(
        Counter(net.counts.values()).items(), 10, lambda row: (-row[1], row[0])
    )
    assert_rows(topics.topic_count_distribution(spark, data_dir), frequencies)


def test_pair_counts(spark, data_dir, net):
    expected = [(*pair, count) for pair, count in net.pairs.items()]
    assert_rows(topics.cooccurrence_counts(spark, data_dir), expected)
    assert_rows(
        topics.top_pairs(spark, data_dir),
        rank_top_k(expected, 10, lambda row: (-row[2], row)),
    )


def test_sql_topic_views(spark, data_dir, net):
    expected = [
        (topic, neighbour, count, net.counts[topic])
        for pair, count in net.pairs.items()
        for topic, neighbour in (pair, pair[::-1])
        if topic != neighbour and count >= 2 and 2 * count >= net.counts[topic]
    ]
    assert_rows(topics.sql_topic_views(spark, data_dir), expected)


def test_approx_topic_degrees(spark, data_dir, net):
    actual = rows(topics.approx_topic_degrees(spark, data_dir))
    assert_rows([row[:2] for row in actual], net.counts.items())
    for topic, _, approx_degree in actual:
        exact_degree = len(net.full.neighbours[topic])
        assert approx_degree == pytest.approx(exact_degree, rel=0.05, abs=2)
        assert (approx_degree == 0) == (exact_degree == 0)


def test_approx_frequent_pairs(spark, data_dir, net):
    total = net.pairs.total()
    estimates = {
        (a, b): estimate
        for a, b, estimate in rows(topics.approx_frequent_pairs(spark, data_dir))
    }
    assert {
        pair for pair, count in net.pairs.items() if count >= 0.0002 * total
    } <= estimates.keys()
    for pair, estimate in estimates.items():
        assert net.pairs[pair] >= 0.0001 * total >= abs(estimate - net.pairs[pair])


def test_vertices_and_landmarks(spark, data_dir, net):
    vertices = [(topic, topic_id(topic)) for topic in net.counts]
    assert_rows(network.graph_vertices(spark, data_dir), vertices)
    assert_rows(
        network.sample_landmarks(spark, data_dir),
        [row for row in vertices if is_landmark(row[0])],
    )
    assert_rows(
        network.sample_landmarks(spark, data_dir, 0.3, 7),
        [row for row in vertices if is_landmark(row[0], 0.3, 7)],
    )


@pytest.mark.parametrize(
    ("query", "width"),
    [
        (network.graph_edges, 3),
        (network.edge_triplets, 5),
        (network.chi_square_edges, 6),
    ],
)
def test_edges(spark, data_dir, net, query, width):
    assert_rows(query(spark, data_dir), [edge[:width] for edge in score_edges(net)])


def test_significance(spark, data_dir, net):
    assert_rows(
        network.chi_square_stats(spark, data_dir),
        [summary_stats(s for s in net.scores.values() if s is not None)],
    )
    assert_rows(network.significant_subgraph(spark, data_dir), net.significant_pairs())
    assert_rows(
        network.network_totals(spark, data_dir),
        [(net.records, len(net.pairs), len(net.significant.edges))],
    )


def test_degrees(spark, data_dir, net):
    degrees = {name: graph.degree.items() for name, graph in net.graphs.items()}
    assert_rows(
        network.vertex_degrees(spark, data_dir),
        [(topic_id(topic), n) for topic, n in degrees["full"]],
    )
    assert_rows(
        network.topic_degrees(spark, data_dir),
        [(name, *row) for name in degrees for row in degrees[name]],
    )
    assert_rows(
        network.degree_stats(spark, data_dir),
        [(name, *summary_stats(n for _, n in degrees[name])) for name in degrees],
    )
    top_topics = [
        (name, *row)
        for name in degrees
        for row in rank_top_k(degrees[name], 10, lambda row: (-row[1], row[0]))
    ]
    assert_rows(network.top_degree_topics(spark, data_dir), top_topics)


def test_triangles_and_clustering(spark, data_dir, net):
    graph = net.significant
    assert_rows(
        network.triangle_counts(spark, data_dir),
        [(topic, graph.triangles(topic)) for topic in net.counts],
    )
    expected = [
        (topic, degree, graph.triangles(topic), graph.coefficient(topic))
        for topic, degree in graph.degree.items()
    ]
    assert_rows(network.local_clustering(spark, data_dir), expected)
    assert_rows(
        network.average_clustering(spark, data_dir), [graph.average_clustering()]
    )


def test_connected_components(spark, data_dir, net):
    full_ids = get_component_ids(net.full)
    significant_ids = get_component_ids(net.significant)
    assert_rows(
        network.connected_components(spark, data_dir),
        [(t, topic_id(t), full_ids[t], significant_ids[t]) for t in full_ids],
    )
    assert_rows(
        network.topic_components(spark, data_dir),
        [(topic_id(t), t, full_ids[t]) for t in full_ids],
    )
    assert_rows(
        network.component_count(spark, data_dir), [(len(set(full_ids.values())),)]
    )


def test_component_sizes(spark, data_dir, net):
    sizes = {
        name: Counter(get_component_ids(graph).values())
        for name, graph in net.graphs.items()
    }
    expected = [
        (name, cid, size, len(sizes[name]))
        for name in sizes
        for cid, size in sizes[name].items()
    ]
    assert_rows(network.component_sizes(spark, data_dir), expected)


def test_component_members(spark, data_dir, net):
    component_ids = get_component_ids(net.full)
    sizes = Counter(component_ids.values())
    largest, second_largest = sorted(sizes, key=lambda cid: (-sizes[cid], cid))[:2]
    for requested_cid, cid in ((None, second_largest), (largest, largest)):
        expected = [
            (topic, cid, net.counts[topic])
            for topic in component_ids
            if component_ids[topic] == cid
        ]
        assert_rows(network.component_members(spark, data_dir, requested_cid), expected)


def test_threshold_sweep(spark, data_dir, net):
    graphs = {
        threshold: net.above(threshold) for threshold in (3.84, 19.5, 100.0, 500.0)
    }
    expected = [
        (
            level,
            threshold,
            len(graph.edges),
            len(graph.component_sizes()),
            max(graph.component_sizes()),
        )
        for level, (threshold, graph) in enumerate(graphs.items(), 1)
    ]
    assert_rows(network.significance_threshold_sweep(spark, data_dir), expected)


def test_landmark_distances(spark, data_dir, net):
    expected = [
        (topic_id(landmark), topic_id(topic), hops)
        for landmark in net.landmarks
        for topic, hops in net.significant.distances(landmark).items()
    ]
    assert_rows(network.landmark_distances(spark, data_dir), expected)


def test_shortest_paths(spark, data_dir, net):
    paths = net.significant.paths(net.landmarks)
    assert_rows(
        network.distinct_paths(spark, data_dir),
        [
            (*sorted(map(topic_id, endpoints)), hops)
            for endpoints, hops in paths.items()
        ],
    )
    assert_rows(
        network.path_length_stats(spark, data_dir),
        [summary_stats(hops for hops in paths.values() if hops)],
    )
    assert_rows(
        network.path_length_histogram(spark, data_dir), Counter(paths.values()).items()
    )


def test_approx_path_reach(spark, data_dir, net):
    length_counts = Counter(
        hops
        for topic in net.counts
        for hops in net.significant.distances(topic).values()
    )
    hops, estimates = zip(*sorted(rows(network.approx_path_reach(spark, data_dir))))
    assert hops == tuple(range(1, 9))
    assert list(estimates) == sorted(estimates)
    assert estimates == pytest.approx(
        [sum(length_counts[n] for n in range(limit + 1)) for limit in hops], rel=0.1
    )


def test_top_related_topics(spark, data_dir, net):
    neighbours = defaultdict(list)
    for a, b, count, score in net.significant_pairs():
        if a != b and count * net.records > net.counts[a] * net.counts[b]:
            neighbours[a].append((b, count, score))
            neighbours[b].append((a, count, score))
    expected = [
        (topic, *row)
        for topic in neighbours
        for row in rank_top_k(
            neighbours[topic],
            5,
            lambda neighbour: (-neighbour[1], net.counts[neighbour[0]], neighbour[0]),
        )
    ]
    assert_rows(network.top_related_topics(spark, data_dir), expected)


def test_topic_profile(spark, data_dir, net):
    graph = net.significant
    hops = graph.distances(*net.landmarks)
    expected = [
        (
            t,
            count,
            net.full.degree[t],
            graph.degree[t],
            graph.triangles(t),
            len(graph.component[t]),
            hops.get(t),
        )
        for t, count in net.counts.items()
    ]
    assert_rows(network.topic_profile(spark, data_dir), expected)


def test_pagerank(spark, data_dir, net):
    topic_index = {topic: index for index, topic in enumerate(net.counts)}
    edges = [
        (topic_index[a], topic_index[b], net.pairs[a, b])
        for a, b in net.significant.edges
        if a != b
    ]
    source, target, weight = (
        np.array(edges + [(b, a, count) for a, b, count in edges], int).reshape(-1, 3).T
    )
    weighted_degree = np.bincount(source, weight, len(topic_index))
    score = np.full(len(topic_index), 1 / len(topic_index))
    for _ in range(200):
        contributions = np.bincount(
            target, score[source] * weight / weighted_degree[source], len(topic_index)
        )
        score = (0.15 + 0.85 * score[weighted_degree == 0].sum()) / len(
            topic_index
        ) + 0.85 * contributions
    assert_rows(
        network.topic_pagerank(spark, data_dir),
        zip(topic_index, map(int, weighted_degree), score.tolist()),
        1e-3,
    )


def test_communities_are_connected_with_modularity_close_to_louvain(
    spark, data_dir, net
):
    actual = rows(network.topic_communities(spark, data_dir))
    community = {row[0]: row[2] for row in actual}
    edges = [(a, b) for a, b in net.significant.edges if a != b]
    components = Graph(
        net.counts, [(a, b) for a, b in edges if community[a] == community[b]]
    ).component
    labels = {
        members: min(members, key=lambda topic: (-net.counts[topic], topic))
        for members in set(components.values())
    }
    score = modularity(edges, community) if edges else None
    assert_rows(
        actual,
        [
            (t, count, labels[components[t]], len(components[t]), score)
            for t, count in net.counts.items()
        ],
    )
    assert not edges or score >= 0.95 * modularity(edges, louvain(edges))
