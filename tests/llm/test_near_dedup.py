import random

import numpy as np
import pyarrow as pa
import pytest

from crosstown.llm import near_dedup, queries
from crosstown.llm.minmax_hash import Similarity
from crosstown.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from tests.helpers import assert_rows, table
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    near_duplicate_rows,
    random_words,
    with_conflicting_columns,
)


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["", "x", "y z"])
    return " ".join(words)


@pytest.fixture
def confirmed(monkeypatch):
    """Record the number of candidate pairs passed to each `_confirm` call."""
    pair_counts = []
    original_confirm = near_dedup._confirm

    def confirm_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirm(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_confirm", confirm_spy)
    return pair_counts


def test_minmax_hash_is_unbiased_with_lower_variance_than_minhash():
    words = random_words("sets", 4)
    texts = pa.array([" ".join(words[:3]), " ".join(words[1:])])
    _, (signature_a, signature_b) = Similarity(
        shingle_words=1, threshold=1, permutations_per_band=20_000
    ).signatures(texts)
    matches = signature_a == signature_b
    assert matches.mean(axis=0) == pytest.approx([0.5, 0.5], abs=0.015)
    assert np.var(matches.mean(axis=1)) < 0.8 * np.var(
        matches[:, 0].reshape(-1, 2).mean(axis=1)
    )


def test_groups_edge_cases_transitive_matches_and_pairs_at_threshold(spark):
    chain_words = random_words("chain", 200)
    long_words = random_words("long", 60_000)
    boundary_words = random_words("edge", 22)
    other_words = random_words("other", 102)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(" ".join(chain_words[start : start + 60]) for start in range(140, -1, -4)),
        *(
            " ".join(boundary_words),
            " ".join(boundary_words[:19]),
            " ".join(other_words),
            " ".join(other_words[:86]),
        ),
        *(
            " ".join(long_words),
            " ".join(long_words[:55_000] + other_words),
            " ".join(long_words[:30_000]),
        ),
        *("ONE", "one two", "One\n\ttwo ", "É", "é"),
    ]
    docs = [*enumerate(texts), (None, "one"), (None, "no id"), (None, None), (3, "one")]
    groups_df = near_duplicate_groups(
        with_conflicting_columns(documents(spark, docs)), Similarity(3, 0.85)
    )
    assert_rows(groups_df, near_duplicate_rows(docs, 3, 85))


def test_prefix_filter_misses_no_matches_in_large_buckets(
    spark, as_if_large, monkeypatch
):
    # Disable leaders so that the prefix filter has to find every match in the larger buckets.
    monkeypatch.setattr(near_dedup, "LEADERS_PER_NODE", 0)
    rng = random.Random(1)
    base_words = random_words("origin", 150)
    variants = [base_words, base_words[:125] + random_words("variant", 25)]
    docs = list(
        enumerate(
            apply_random_edits(rng.choice(variants), rng.randint(1, 5), rng)
            for _ in range(300)
        )
    )
    expected = near_duplicate_rows(docs, 5, 80)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 200
    assert_rows(near_duplicate_groups(documents(spark, docs)), expected)


def test_large_groups_need_few_comparisons_per_document(spark, confirmed):
    base_words = random_words("origin", 200)
    template = random_words("template", 100)
    near_duplicates = [
        " ".join([*base_words[: n % 200], f"edit{n}", *base_words[n % 200 :]])
        for n in range(2000)
    ]
    below_threshold_texts = [
        " ".join(template + random_words(n, 18)) for n in range(2000)
    ]
    groups = near_duplicate_groups(
        documents(
            spark, near_duplicates + [near_duplicates[0]] * 2000 + below_threshold_texts
        )
    ).collect()
    assert all(
        row.component_id == (0 if row.doc_id < 4000 else row.doc_id) for row in groups
    )
    assert sum(confirmed) < 3 * 4000


def test_plan_size_estimates_stay_bounded_across_searches(spark):
    words = random_words("origin", 100)
    groups_df = near_duplicate_groups(
        documents(spark, [" ".join([*words, f"edit{n}"]) for n in range(5)])
    )
    assert (
        int(
            groups_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        ).bit_length()
        < 1000
    )
    assert_rows(groups_df.select("doc_id", "component_id"), [(n, 0) for n in range(5)])


def test_deduplication_keeps_one_full_row_per_group(spark):
    words = random_words("text", 100)
    full_text = " ".join(words)
    truncated_text = " ".join(words[:95])
    expected = [
        (1, truncated_text),
        (4, None),
        (4, None),
        (5, ""),
        (None, "no id"),
        (1, "same id"),
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [
                *expected,
                (2, full_text),
                (1, truncated_text),
                (None, full_text),
                (None, "no id"),
            ],
        )
    )
    assert_rows(
        drop_near_duplicates(docs_df),
        [(*row, *CONFLICTING_COLUMNS) for row in expected],
    )


def test_near_duplicates_query_matches_reference(spark, data_dir):
    docs = [(row["doc_id"], row["text"]) for row in table(data_dir, "documents")]
    assert_rows(
        queries.near_duplicates(spark, data_dir), near_duplicate_rows(docs, 3, 85)
    )
