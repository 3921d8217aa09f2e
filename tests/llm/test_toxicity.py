import random
import zlib

import pytest

from crosstown.llm import queries
from crosstown.llm.toxicity import Training, drop_toxic, fit_toxicity, score_toxicity
from tests.helpers import rows, table
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_conflicting_columns,
)

# Synthetic words that stand in for real insults.
INSULTS = ["grobblesnark", "fuddlewump", "snivelblight"]
VOCABULARY = random_words("clean", 300)
LABELS_SCHEMA = "doc_id long, toxic int"


def text(seed, insults=(), length=80):
    rng = random.Random(seed)
    words = rng.choices(VOCABULARY, k=length) + list(insults)
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        text(n, [INSULTS[n % 3]] * (1 + n % 8 // 4) if n % 4 == 0 else [])
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (0, 1),
        (None, 1),
        (1, None),
        (2, 7),
        (400, 0),
        (999, 1),
    ]
    return fit_toxicity(
        with_conflicting_columns(documents(spark, [*texts, None])),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )


def test_detects_unseen_misspellings_via_subwords(spark, model):
    misspellings = [["gr0bblesnark"] * 2, ["FUDDLEWUMPS!"] * 2, ["snivellblight"] * 3]
    docs = documents(
        spark,
        [text("x", words) for words in misspellings] + [text(seed) for seed in "abc"],
    )
    assert dict(
        rows(score_toxicity(docs, model).select("doc_id", "predicted"))
    ) == dict(enumerate([1, 1, 1, 0, 0, 0]))


def test_long_text_is_scored_without_truncation(spark, model):
    long_text = text("long", length=400_000)
    docs = documents(spark, [long_text, f"{long_text} {' '.join(INSULTS * 3000)}"])
    assert dict(rows(score_toxicity(docs, model).select("doc_id", "predicted"))) == {
        0: 0,
        1: 1,
    }


def test_edge_case_rows_are_scored_and_preserved(spark, model):
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "one"), (3, "one")]
    docs = with_conflicting_columns(
        documents(spark, [*clean_rows, (3, text("y", INSULTS))])
    ).selectExpr("*", "-1 AS score")
    assert all(0 <= row.score <= 1 for row in score_toxicity(docs, model).collect())
    assert sorted(rows(drop_toxic(docs, model)), key=repr) == sorted(
        ((*row, *CONFLICTING_COLUMNS, -1) for row in clean_rows), key=repr
    )
    assert score_toxicity(documents(spark, []), model).count() == 0


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 0), (1, 0)], 0.25)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs = documents(spark, ["some text", None])
    scored_df = score_toxicity(
        docs, fit_toxicity(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx([score, score])


def test_training_respects_size_limits(spark):
    docs = documents(spark, [text(n, INSULTS if n % 2 else []) for n in range(200)])
    labels_df = spark.createDataFrame([(n, n % 2) for n in range(200)], LABELS_SCHEMA)
    assert (
        len(
            fit_toxicity(
                docs, labels_df, Training(max_examples=40, max_subwords=7, steps=5)
            ).subwords
        )
        == 7
    )


def test_classifies_held_out_documents(spark, data_dir):
    scored_by_id = {
        row.doc_id: row for row in queries.toxicity_scores(spark, data_dir).collect()
    }
    assert len(scored_by_id) == len(table(data_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scored_by_id.items()
    )
    assert all(row.predicted == (row.score >= 0.7) for row in scored_by_id.values())
    labels = [
        label
        for label in table(data_dir, "labels")
        if scored_by_id[label["doc_id"]].held_out
    ]
    toxic_preds, clean_preds = (
        [
            scored_by_id[row["doc_id"]].predicted
            for row in labels
            if row["toxic"] == target
        ]
        for target in (1, 0)
    )
    assert sum(clean_preds) <= 0.03 * len(clean_preds)
    if len(toxic_preds) >= 10:
        assert sum(toxic_preds) >= 0.7 * len(toxic_preds)
