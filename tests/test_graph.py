"""Tests for graph algorithms on random, path and star graphs, checked against a pure Python reference."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crosstown.operators.graph import components, paths, structure
from tests.brute_force import network as brute
from tests.helpers import assert_rows, rows


def build_spark_and_reference_graphs(spark, vertices, edges):
    edges = sorted({tuple(sorted(edge)) for edge in edges})
    graph_dfs = spark.createDataFrame(
        [(v,) for v in vertices], "id long"
    ), spark.createDataFrame(edges, "src long, dst long")
    return structure.Graph(*graph_dfs), brute.Graph(vertices, edges)


@pytest.fixture(params=["small", "large"])
def graphs(spark, request):
    """Build matching graphs with sparse edges, a dense cluster, a hub, self-loops, isolated vertices and extreme IDs."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
    rng = random.Random(1)
    ids = [rng.randrange(-(2**63), 2**63) for _ in range(400)] + [-(2**63), 2**63 - 1]
    edges = [rng.sample(ids, 2) for _ in range(150)] + [
        rng.choices(ids[:15], k=2) for _ in range(90)
    ]
    return build_spark_and_reference_graphs(
        spark, ids, edges + [(ids[-1], neighbour) for neighbour in ids[:150]]
    )


def test_connected_components(graphs):
    graph, reference = graphs
    assert_rows(
        components.connected_components(graph),
        [(v, min(members)) for v, members in reference.component.items()],
    )


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), min_size=1))
def test_union_find_uses_min_component_id_as_root(edges):
    ids, roots = components._union_find(*np.array(edges).T)
    reference = brute.Graph({vertex for edge in edges for vertex in edge}, edges)
    assert dict(zip(ids, roots)) == {
        vertex: min(members) for vertex, members in reference.component.items()
    }


@pytest.mark.parametrize("shuffled", [False, True])
def test_long_path_across_partitions_is_one_component(
    spark, as_if_large, monkeypatch, shuffled
):
    monkeypatch.setattr(components, "EDGES_PER_MERGE", 2000)
    ids = random.Random(1).sample(range(3000), 3000) if shuffled else list(range(3000))
    graph, _ = build_spark_and_reference_graphs(spark, ids, zip(ids, ids[1:]))
    assert_rows(
        components.component_sizes(components.connected_components(graph)), [(0, 3000)]
    )


def test_nth_largest_component(spark):
    components_df = components.connected_components(
        build_spark_and_reference_graphs(
            spark, range(8), [(0, 7), (1, 2), (2, 3), (4, 5)]
        )[0]
    )
    assert_rows(
        components.nth_largest_component(components_df, 2).select("id"), [(0,), (7,)]
    )
    assert_rows(components.nth_largest_component(components_df, 5), [])


def test_triangles_and_clustering(graphs):
    graph, reference = graphs
    assert_rows(
        structure.triangle_counts(graph),
        [
            (v, reference.degree[v], reference.triangles(v))
            for v in reference.neighbours
        ],
    )
    assert_rows(structure.average_clustering(graph), [reference.average_clustering()])


def test_shortest_paths_with_landmarks_spanning_multiple_bitmask_words(spark, graphs):
    graph, reference = graphs
    landmarks = list(reference.neighbours)[::3]
    landmarks_df = spark.createDataFrame([(v,) for v in landmarks], "id long")
    actual = paths.LandmarkPaths(graph, landmarks_df)
    expected = reference.paths(landmarks)
    assert_rows(
        actual.distances(),
        [
            (v, *vertex_distance)
            for v in landmarks
            for vertex_distance in reference.distances(v).items()
        ],
    )
    assert_rows(
        actual.distinct_paths(),
        [(*endpoints, hops) for endpoints, hops in expected.items()],
    )
    assert_rows(actual.length_histogram(), Counter(expected.values()).items())
    assert_rows(
        actual.length_stats(),
        [brute.summary_stats(hops for hops in expected.values() if hops)],
    )
    assert_rows(
        paths.nearest_landmark(graph, landmarks_df),
        reference.distances(*landmarks).items(),
    )


def test_paths_have_no_depth_limit(spark):
    graph, _ = build_spark_and_reference_graphs(
        spark, range(33), zip(range(32), range(1, 33))
    )
    assert_rows(
        paths.nearest_landmark(graph, graph.vertices.filter("id = 0")),
        [(v, v) for v in range(33)],
    )


def test_bfs_from_few_landmarks_has_balanced_partitions(spark):
    graph, _ = build_spark_and_reference_graphs(
        spark, range(2000), [(v, v // 20) for v in range(2000)]
    )
    distances_df = paths.nearest_landmark(graph, graph.vertices.filter("id = 0"))
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in rows(distances_df.selectExpr("spark_partition_id()"))
    )
    assert partition_sizes.total() == 2000
    assert (
        max(partition_sizes.values())
        < 1.5 * 2000 / spark.sparkContext.defaultParallelism
    )


def test_bfs_from_many_landmarks_partitioned_by_bitmask_word(spark, monkeypatch):
    monkeypatch.setattr(paths, "WORDS_PER_CORE", 0)
    graph, reference = build_spark_and_reference_graphs(
        spark, range(200), [(v, v // 5) for v in range(200)]
    )
    expected = Counter(reference.paths(range(200)).values())
    assert_rows(
        paths.LandmarkPaths(graph, graph.vertices).length_histogram(), expected.items()
    )


def test_empty_graph(spark):
    graph, _ = build_spark_and_reference_graphs(spark, [], [])
    assert_rows(
        components.component_count(components.connected_components(graph)), [(0,)]
    )
    assert_rows(structure.average_clustering(graph), [(None, None)])
    assert_rows(
        paths.LandmarkPaths(graph, graph.vertices).length_stats(),
        [(0, None, None, None, None)],
    )
    assert sorted(rows(paths.approx_reach(graph, 2))) == [(1, 0), (2, 0)]
