"""Tests for community detection on graphs with known optimal communities."""

from itertools import combinations

import pytest

from crosstown.operators.graph.communities import louvain_communities, modularity
from crosstown.operators.graph.structure import Graph
from crosstown.scratch import checkpoint_lookup
from tests.helpers import rows


def split(spark, num_vertices, edges):
    graph = Graph(
        spark.range(num_vertices),
        spark.createDataFrame(edges, "src long, dst long").coalesce(2),
    )
    membership = checkpoint_lookup(louvain_communities(graph))
    return dict(rows(membership.frame)), modularity(graph.edges, membership)


def test_separates_bridged_cliques_and_isolated_vertices(spark):
    edges = [
        *combinations(range(4), 2),
        *combinations(range(4, 8), 2),
        (3, 4),
        (0, 0),
        (8, 8),
    ]
    communities, score = split(spark, 10, edges)
    assert communities == dict(enumerate([0, 0, 0, 0, 4, 4, 4, 4, 8, 9]))
    assert score == pytest.approx(12 / 13 - 1 / 2)


def test_star_forms_one_community_without_broadcast_joins(spark, as_if_large):
    communities, score = split(spark, 6, [(0, 1), (0, 2), (0, 3), (4, 5)])
    assert communities == dict(enumerate([0, 0, 0, 0, 4, 4]))
    assert score == pytest.approx(1 - 9 / 16 - 1 / 16)


@pytest.mark.parametrize("vertices", [0, 2])
def test_modularity_is_none_without_edges(spark, vertices):
    assert split(spark, vertices, []) == (
        {vertex: vertex for vertex in range(vertices)},
        None,
    )
