"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from crosstown.queries import network, shapes, topics, trips
from tests.helpers import physical_plan

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
HUGE_METHOD_LIMIT = 8000


def test_assign_zone_avoids_shuffles_and_python_udfs(spark, data_dir):
    plan = physical_plan(trips.assign_zone(spark, data_dir))
    assert not re.search(r"\bExchange|Python|NestedLoop", plan)
    assert "medallion" not in plan


def test_next_trip_histogram_partially_aggregates_before_shuffle(spark, data_dir):
    plan = physical_plan(trips.next_trip_histogram(spark, data_dir))
    assert plan.rindex("partial_count") > plan.rindex("Exchange")


def test_top_k_queries_apply_limit_before_shuffle(spark, data_dir):
    assert "TakeOrderedAndProject" in physical_plan(topics.top_pairs(spark, data_dir))
    assert re.search(
        "WindowGroupLimit.*Partial",
        physical_plan(network.top_related_topics(spark, data_dir)),
    )


@pytest.mark.parametrize("query", [shapes.within_join, shapes.distance_join])
def test_spatial_join_codegen_stays_within_jit_limit(spark, data_dir, capsys, query):
    result_df = query(spark, data_dir)
    result_df.collect()
    result_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < HUGE_METHOD_LIMIT
    )
    assert not re.search("Python|NestedLoop|Cartesian", physical_plan(result_df))
