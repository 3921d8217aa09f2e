import pytest

from crosstown.queries import network, shapes, trips
from tests.failures import assert_recovers_from_shuffle_loss


@pytest.mark.parametrize(
    "query", [network.connected_components, shapes.contains_join, trips.trip_waits]
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, data_dir, query):
    assert_recovers_from_shuffle_loss(spark, query, data_dir)
