"""Test text classifier cross-validation against exactly solved reference models."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from crosstown.operators.evaluation import log_loss_and_auc
from crosstown.operators.tuning import Candidate, cross_validate
from crosstown.plans.learning import tune_text_classifier
from crosstown.sources.tables import read_table
from tests.brute_force import models
from tests.helpers import assert_rows, table

BUCKETS = 200


def test_tuning_matches_reference_metrics_and_saves_best_model(
    spark, data_dir, tmp_path
):
    candidates = [Candidate(8, 1.0), Candidate(BUCKETS, 0.01)]
    renamed_df = read_table(spark, data_dir, "labeled_texts").withColumnsRenamed(
        {"text": "body", "label": "kind"}
    )
    model_path, trials_df = tune_text_classifier(
        renamed_df, candidates, str(tmp_path), text="body", label="kind"
    )
    trials = {(row.candidate, row.fold): row for row in trials_df.collect()}
    assert {key: row.best for key, row in trials.items()} == {
        (c, fold): c == 2 for c in (1, 2) for fold in range(3)
    }

    texts = table(data_dir, "labeled_texts")
    texts = [
        row
        for row in texts
        if row["split"] == "train"
        and row["text"] is not None
        and row["label"] in (0, 1)
    ]
    bucket_counts = [
        Counter(
            models.murmur3(token.encode()) % BUCKETS
            for token in models.tokenize(row["text"])
        )
        for row in texts
    ]
    features = np.array(
        [[counts[bucket] for bucket in range(BUCKETS)] for counts in bucket_counts]
    )
    labels = np.array([row["label"] for row in texts], int)
    folds = np.array(
        [hashlib.md5(row["text"].encode()).digest()[0] % 3 for row in texts]
    )
    for fold in range(3):
        holdout_mask = folds == fold
        probabilities = models.LogisticModel(
            features[~holdout_mask], labels[~holdout_mask]
        ).predict(features[holdout_mask])
        assert trials[2, fold].n == holdout_mask.sum()
        assert trials[2, fold].log_loss == pytest.approx(
            -np.log(np.choose(labels[holdout_mask], probabilities.T)).mean(), rel=2e-3
        )
        assert trials[2, fold].auc == pytest.approx(
            models.area_under_curve(labels[holdout_mask], probabilities[:, 1]), abs=2e-3
        )

    tokenizer, hashing_tf, classifier = PipelineModel.load(model_path).stages
    assert (tokenizer.getInputCol(), hashing_tf.getNumFeatures()) == ("body", BUCKETS)
    reference_model = models.LogisticModel(features, labels)
    actual_objective = reference_model.objective(
        classifier.intercept, classifier.coefficients.toArray()
    )
    assert actual_objective == pytest.approx(reference_model.minimum(), rel=1e-4)


def test_cross_validate_raises_when_fold_is_missing_a_class(spark):
    texts_df = spark.range(30).selectExpr("string(id) AS text", "int(id = 0) AS label")
    with pytest.raises(
        ValueError, match="Fold . needs all 2 labels, but has no example of 1"
    ):
        cross_validate(texts_df, [Candidate(8, 1.0)])


def test_auc_counts_ties_as_half_and_log_loss_clips_probabilities(spark):
    scores = [
        ("tied", 0.5, 1),
        ("tied", 0.5, 0),
        ("tied", 0.9, None),
        ("wrong", 0.0, 1),
    ]
    metrics_df = log_loss_and_auc(
        spark.createDataFrame(scores, "model string, probability double, label int"),
        ["model"],
    )
    assert_rows(
        metrics_df,
        [("tied", 2, float(np.log(2)), 0.5), ("wrong", 1, float(-np.log(1e-15)), None)],
    )
