import random

import duckdb
import pytest

from crosstown.llm import queries, queries_sql
from crosstown.llm.decontamination import drop_contaminated, find_contamination
from tests.helpers import assert_matches_sql, assert_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_conflicting_columns,
)

# Produces 20 shingles, of which 16 must match to reach the contamination threshold.
BENCHMARK_WORDS = random_words("item", 24)


def make_benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def test_detects_contamination_in_long_texts_and_at_threshold(spark):
    filler = random_words("filler", 100_000)
    texts = [
        " ".join(filler + BENCHMARK_WORDS),
        " ".join(BENCHMARK_WORDS[:20]),
        " ".join(BENCHMARK_WORDS[:19]),
        " | ".join(BENCHMARK_WORDS).upper() + "$$$",
        " ".join(BENCHMARK_WORDS[:12] * 9),
        "They ask: to be, or not?",
        "to be or",
        " ".join(filler),
    ]
    benchmark_df = make_benchmark(
        spark,
        [
            (7, " ".join(BENCHMARK_WORDS)),
            (7, " ".join(BENCHMARK_WORDS)),
            (None, "Be or not"),
            (8, None),
            (9, "?!"),
        ],
    )
    matches_df = find_contamination(documents(spark, texts), benchmark_df)
    assert_rows(
        matches_df,
        [
            (0, 7, 20, 20, 1.0),
            (1, 7, 20, 16, 0.8),
            (3, 7, 20, 20, 1.0),
            (5, None, 1, 1, 1.0),
        ],
    )


def test_partial_items_with_shared_prefix_match_sql(spark, as_if_large):
    rng = random.Random(0)
    items = [
        random_words("instruction", 8)
        + random_words(n, rng.choice([1, 6, 20, 70, 150]))
        for n in range(30)
    ]
    texts = [
        " ".join(word for word in rng.choice(items) if rng.random() > 0.04)
        for _ in range(300)
    ]
    docs_df = documents(
        spark, [*texts, *EDGE_CASE_TEXTS, *[(None, " ".join(items[0]))] * 100]
    )
    benchmark_df = make_benchmark(spark, [" ".join(item) for item in items])
    duck = duckdb.connect()
    duck.register("documents", docs_df.toArrow())
    duck.register("benchmark", benchmark_df.toArrow())
    assert_matches_sql(
        find_contamination(docs_df, benchmark_df),
        duck,
        queries_sql.CONTAMINATED_DOCUMENTS,
    )


def test_drop_contaminated_preserves_clean_rows(spark):
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "one"), (3, "one")]
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [
                *clean_rows,
                (3, " ".join(BENCHMARK_WORDS)),
                (None, " ".join(BENCHMARK_WORDS)),
            ],
        )
    )
    result_df = drop_contaminated(
        docs_df,
        with_conflicting_columns(make_benchmark(spark, [" ".join(BENCHMARK_WORDS)])),
    )
    assert_rows(result_df, [(*row, *CONFLICTING_COLUMNS) for row in clean_rows])


@pytest.mark.parametrize(("texts", "items"), [([], ["an item"]), (["a text"], [])])
def test_empty_tables(spark, texts, items):
    assert (
        find_contamination(
            documents(spark, texts), make_benchmark(spark, items)
        ).count()
        == 0
    )


def test_contaminated_documents_query_matches_sql(spark, data_dir, duck):
    assert_matches_sql(
        queries.contaminated_documents(spark, data_dir),
        duck,
        queries_sql.CONTAMINATED_DOCUMENTS,
    )
