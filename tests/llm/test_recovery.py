import pytest

from crosstown.llm import queries
from tests.failures import assert_recovers_from_shuffle_loss

QUERIES = [
    queries.toxicity_scores,
    queries.mixed_shards,
    queries.exact_duplicates,
    queries.contaminated_documents,
    queries.near_duplicates,
    queries.stored_tokens,
]


@pytest.mark.parametrize("query", QUERIES)
def test_query_recovers_from_lost_shuffle_output(spark, data_dir, query):
    assert_recovers_from_shuffle_loss(spark, query, data_dir)
