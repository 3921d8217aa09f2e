"""Check statistics and classifier queries on the test tables using NumPy references and held-out metrics."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from crosstown.queries import learning
from tests.brute_force import models, network
from tests.helpers import assert_rows, rows, table


@pytest.fixture(scope="module")
def texts(data_dir):
    return table(data_dir, "labeled_texts")


@pytest.fixture(scope="module")
def vectors(data_dir):
    dense_rows = [
        row | {"features": models.to_dense(row["features"], 12)}
        for row in table(data_dir, "feature_vectors")
    ]
    return [row for row in dense_rows if row["features"]]


@pytest.fixture(scope="module")
def coded(data_dir):
    return [
        row
        for row in table(data_dir, "coded_vectors")
        if models.is_finite_list(row["features"], 8)
    ]


@pytest.fixture(scope="module")
def exact(vectors):
    return fit_reference_model(vectors, (0, 1))


@pytest.fixture(scope="module")
def word_counts(texts):
    """Return the training labels and each token's count per training text."""
    train_rows = [
        row
        for row in texts
        if row["split"] == "train"
        and row["text"] is not None
        and row["label"] in (0, 1)
    ]
    counts = defaultdict(lambda: np.zeros(len(train_rows)))
    for index, row in enumerate(train_rows):
        for token in models.tokenize(row["text"]):
            counts[token][index] += 1
    return np.array([row["label"] for row in train_rows]), dict(counts)


def fit_reference_model(samples, classes):
    train_rows = [
        row for row in samples if row["split"] == "train" and row["label"] in classes
    ]
    return models.LogisticModel(
        [row["features"] for row in train_rows], [row["label"] for row in train_rows]
    )


def hash_term_frequencies(text):
    return Counter(
        models.murmur3(token.encode()) % 1000 for token in models.tokenize(text)
    )


def assert_separates_classes(scores, min_auc):
    labelled = [row for row in scores if row.label in (0, 1)]
    assert (
        models.area_under_curve(
            [row.label for row in labelled], [row.probability for row in labelled]
        )
        >= min_auc
    )
    assert all(row.prediction == (row.probability > 0.5) for row in scores)


def test_tokenize(spark, data_dir, texts):
    non_null_rows = [row for row in texts if row["text"] is not None]
    expected = [
        (row["text_id"], *token)
        for row in non_null_rows
        for token in enumerate(models.tokenize(row["text"]))
    ]
    assert_rows(learning.tokenize(spark, data_dir), expected)


def test_hashing_tf(spark, data_dir, texts):
    expected = [
        (row["text_id"], *term)
        for row in texts
        if row["text"] is not None
        for term in hash_term_frequencies(row["text"]).items()
    ]
    assert_rows(learning.hashing_tf(spark, data_dir), expected)


def test_text_classifier_scores_match_before_and_after_saving(spark, data_dir, texts):
    weights = dict(rows(learning.text_classifier_weights(spark, data_dir)))

    def score_row(row):
        if row["text"] is None:
            return row["label"], None, None
        margin = weights[-1] + sum(
            weights[bucket] * count
            for bucket, count in hash_term_frequencies(row["text"]).items()
        )
        return row["label"], float(np.exp(-np.logaddexp(0, -margin))), int(margin > 0)

    test_scores = learning.text_classifier_train(spark, data_dir).collect()
    assert_separates_classes(test_scores, 0.85)
    assert_rows(
        test_scores,
        [
            (r["text_id"], *score_row(r))
            for r in texts
            if r["split"] == "test" and r["text"] is not None
        ],
    )
    assert_rows(
        learning.score_saved_model(spark, data_dir),
        [(r["text_id"], r["split"], *score_row(r)) for r in texts],
    )


def test_refit_saved_stages(spark, data_dir):
    quality_by_doc = {
        row["doc_id"]: row["quality"] for row in table(data_dir, "labels")
    }
    doc_ids = [
        row["doc_id"] for row in table(data_dir, "documents") if row["text"] is not None
    ]
    scores = learning.refit_saved_stages(spark, data_dir).collect()
    assert_rows(
        [row[:2] for row in scores],
        [(doc_id, quality_by_doc.get(doc_id)) for doc_id in doc_ids],
    )
    assert_separates_classes(scores, 0.9)
    labels, probabilities = np.array(
        [(row.label, row.probability) for row in scores if row.label in (0, 1)]
    ).T
    model_loss, baseline_loss = (
        -np.log(np.where(labels == 1, p, 1 - p)).mean()
        for p in (probabilities, labels.mean())
    )
    assert model_loss < baseline_loss


def test_citation_topic_classifier(spark, data_dir):
    counts = network.Network(
        network.read_baskets(row["record_xml"] for row in table(data_dir, "citations"))
    ).counts
    target_topic = min(counts, key=lambda topic: (-counts[topic], topic))
    expected = [
        (
            row["file_id"],
            network.text_of(title),
            int(target_topic in network.extract_major_topics(root)),
        )
        for row in table(data_dir, "citation_files")
        for root in filter(
            None, map(network.read_record, network.split_records(row["file_text"]))
        )
        for title in root.getElementsByTagName("ArticleTitle")[:1]
    ]
    scores = learning.citation_topic_classifier(spark, data_dir).collect()
    assert_rows([row[:3] for row in scores], expected)
    assert_separates_classes(scores, 0.75)


@pytest.mark.parametrize("query", [learning.fit_logistic, learning.fit_with_overrides])
def test_coefficients_nearly_minimise_the_objective(spark, data_dir, exact, query):
    feature_indices, weights = zip(*sorted(rows(query(spark, data_dir))))
    coefficients = np.array(weights[1:])
    assert feature_indices == tuple(range(-1, 12))
    assert not coefficients[exact.deviation == 0].any()
    assert exact.objective(weights[0], coefficients) == pytest.approx(
        exact.minimum(), rel=0.001
    )


@pytest.mark.parametrize(
    ("query", "threshold"),
    [(learning.vector_classifier_refit, 0.55), (learning.score_vectors, 0.5)],
)
def test_held_out_scores_match_reference_model(
    spark, data_dir, vectors, exact, query, threshold
):
    test_rows = sorted(
        (row for row in vectors if row["split"] == "test"),
        key=lambda row: row["vector_id"],
    )
    scores = sorted(rows(query(spark, data_dir)))
    assert [row[:2] for row in scores] == [
        (row["vector_id"], row["label"]) for row in test_rows
    ]
    assert [row[2] for row in scores] == pytest.approx(
        exact.predict([row["features"] for row in test_rows])[:, 1], abs=0.01
    )
    assert all(
        prediction == (probability > threshold)
        for *_, probability, prediction in scores
    )


def test_multiclass_logistic(spark, data_dir, coded):
    test_rows = sorted(
        (row for row in coded if row["split"] == "test"),
        key=lambda row: row["sample_id"],
    )
    scores = sorted(
        rows(learning.multiclass_logistic(spark, data_dir)), key=lambda row: row[0]
    )
    probabilities = np.array([row[2:5] for row in scores])
    assert [row[:2] for row in scores] == [
        (row["sample_id"], row["label"]) for row in test_rows
    ]
    assert probabilities == pytest.approx(
        fit_reference_model(coded, (0, 1, 2)).predict(
            [row["features"] for row in test_rows]
        ),
        abs=0.03,
    )
    assert [row[5] for row in scores] == probabilities.argmax(axis=1).tolist()


def test_correlation_matrices(spark, data_dir, vectors):
    values = np.array([row["features"] for row in vectors])
    pearson = list(models.correlations(values))
    spearman = list(
        models.correlations(np.apply_along_axis(models.mean_ranks, 0, values))
    )
    assert_rows(learning.pearson_matrix(spark, data_dir), pearson)
    assert_rows(learning.spearman_matrix(spark, data_dir), spearman)
    combined = [("pearson", *row) for row in pearson] + [
        ("spearman", *row) for row in spearman
    ]
    assert_rows(learning.correlation_matrices(spark, data_dir), combined)


def test_chi_square_test(spark, data_dir, coded):
    samples = [row for row in coded if models.is_finite_list([row["label"]], 1)]
    labels = [row["label"] for row in samples]
    results = [
        models.chi_square_independence(values, labels)
        for values in zip(*(row["features"] for row in samples))
    ]
    expected = [
        (feature, statistic, dof, p if p >= 1e-6 else 0.0)
        for feature, (statistic, dof, p) in enumerate(results)
    ]
    assert_rows(learning.chi_square_test(spark, data_dir), expected, 1e-8)


def test_classifier_evaluation(spark, data_dir, vectors, exact):
    test_rows = [
        row for row in vectors if row["split"] == "test" and row["label"] in (0, 1)
    ]
    probabilities = exact.predict([row["features"] for row in test_rows])[:, 1]
    labels = np.array([row["label"] for row in test_rows])
    report = learning.classifier_evaluation(spark, data_dir).collect()
    assert sorted(row.percent for row in report) == list(range(1, 100))
    for row in report:
        for predicted_positives, total, mask in (
            (row.tp, row.positives, labels == 1),
            (row.fp, row.negatives, labels == 0),
        ):
            assert total == mask.sum()
            assert (
                sum(100 * probabilities[mask] > row.percent + 1)
                <= predicted_positives
                <= sum(100 * probabilities[mask] > row.percent - 1)
            )
        assert row.recall == row.tp / row.positives
        assert row.auc == pytest.approx(
            models.area_under_curve(labels, probabilities), abs=0.005
        )


def test_sparse_word_classifier_nearly_minimises_the_objective(
    spark, data_dir, word_counts
):
    labels, counts = word_counts
    actual = learning.sparse_word_classifier(spark, data_dir).collect()
    assert {row.token: row.texts for row in actual} == {
        token: np.count_nonzero(term_freqs) for token, term_freqs in counts.items()
    }
    features = np.array([counts[row.token] for row in actual])
    weights = np.array([row.coefficient for row in actual])
    margins = weights @ features + actual[0].intercept
    stddevs = features.std(axis=1, ddof=1)
    objective = np.mean(np.logaddexp(0, margins) - labels * margins) + 0.005 * np.sum(
        (weights * stddevs) ** 2
    )
    residuals = (1 / (1 + np.exp(-margins)) - labels) / len(labels)
    gradient = (features @ residuals + 0.01 * weights * stddevs**2)[
        stddevs > 0
    ] / stddevs[stddevs > 0]
    # L2 regularization makes the objective strongly convex, so the gradient norm bounds the optimality gap.
    assert (np.sum(gradient**2) + residuals.sum() ** 2) / (2 * 0.01) < 0.001 * objective


def test_word_label_association(spark, data_dir, word_counts):
    (labels, counts), expected = word_counts, []
    for token, term_freqs in counts.items():
        statistic, dof, p_value = models.chi_square_independence(term_freqs, labels)
        corr = float(np.corrcoef(term_freqs, labels)[0, 1]) if dof else None
        expected.append(
            (
                token,
                int(np.count_nonzero(term_freqs)),
                statistic,
                dof,
                float(p_value * (p_value >= 1e-6)),
                corr,
            )
        )
    assert_rows(learning.word_label_association(spark, data_dir), expected, 1e-5)
