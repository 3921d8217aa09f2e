"""Unit tests for vector, statistics and classifier operators on small DataFrames."""

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import DenseVector, SparseVector, Vectors

from crosstown.operators import classifiers, statistics
from crosstown.operators.vectors import filter_valid_vectors
from crosstown.sources.models import save_model
from tests.brute_force import models
from tests.helpers import assert_rows, rows


def vectors(spark, values):
    return spark.createDataFrame(
        [(list(map(float, vector)),) for vector in values], "features array<double>"
    )


def make_samples_df(spark, samples):
    return spark.createDataFrame(samples, "label double, features array<double>")


def test_filter_valid_vectors(spark):
    valid = [(3, None, [1.0, 0.0, 2.0]), (3, [2, 0], [2.0, 1.0]), (3, [], [])]
    invalid = [
        None,
        (4, [0], [1.0]),
        (None, [], []),
        (3, None, None),
        (3, None, [1.0]),
        (3, [0, 1], [1.0]),
    ]
    invalid += [
        (3, indices, [1.0, 1.0]) for indices in ([0, 0], [0, 3], [-1, 0], [0, None])
    ]
    invalid += [(3, [0], [value]) for value in (None, math.nan, math.inf)]
    df = spark.createDataFrame(
        [(v,) for v in valid + invalid],
        "features struct<dim: int, indices: array<int>, entries: array<double>>",
    )
    assert_rows(filter_valid_vectors(df, 3), [([1.0, 0.0, 2.0],)] * 2 + [([0.0] * 3,)])

    ml_vectors = spark.createDataFrame(
        [(Vectors.sparse(3, {1: 5.0}),), (Vectors.dense(1.0),), (None,)], ["features"]
    )
    assert_rows(filter_valid_vectors(ml_vectors, 3), [([0.0, 5.0, 0.0],)])


def test_correlation_of_tiny_huge_tied_and_constant_features(spark, as_if_large):
    noise = np.random.default_rng(1).normal(size=(500, 3))
    values = np.column_stack(
        [
            noise[:, 0] * 1e-9,
            noise.sum(axis=1) + 1e9,
            noise[:, 1].round(),
            np.full(500, 0.1),
        ]
    )
    assert_rows(
        statistics.pearson_matrix(vectors(spark, values), 4),
        models.correlations(values),
        1e-6,
    )
    ranks = np.apply_along_axis(models.mean_ranks, 0, values)
    assert_rows(
        statistics.spearman_matrix(vectors(spark, values), 4),
        models.correlations(ranks),
    )


@pytest.mark.parametrize("values", [[], [[1, 2]]])
def test_correlation_with_fewer_than_two_vectors(spark, values):
    for correlation_fn in (statistics.pearson_matrix, statistics.spearman_matrix):
        assert_rows(
            correlation_fn(vectors(spark, values), 2),
            [(0, 0, 1.0), (0, 1, None), (1, 0, None), (1, 1, 1.0)],
        )


def test_chi_square_test(spark):
    samples = [
        (0, 0.5, 10),
        (0, 1.5, 20),
        (1, 1.5, 30),
        (0, 3.5, 30),
        (0, 3.5, 40),
        (1, 3.5, 40),
    ]
    df = make_samples_df(
        spark,
        [
            (float(label), [a, float(b), -0.0 if label else 0.0])
            for label, a, b in samples
        ],
    )
    assert_rows(
        statistics.chi_square_test(df),
        [(0, 0.75, 2, 0.687289), (1, 1.5, 3, 0.682270), (2, 0.0, 0, 1.0)],
        1e-6,
    )


def test_tokenize_and_hashing_tf(spark):
    texts = [" Red  fox ", "", "   ", "a\tb\nc\vd\fe\r\nf", "ÉCOLE ΟΔΟΣ İ", "x x X"]
    tokenized_df = classifiers.tokenize(
        spark.createDataFrame([(text,) for text in [*texts, None]], "text string")
    )
    assert_rows(tokenized_df, [(text, models.tokenize(text)) for text in texts])
    assert dict(rows(tokenized_df))[" Red  fox "] == ["", "red", "", "fox"]
    repeated_token_df = tokenized_df.filter("text = 'x x X'").drop("text")
    assert_rows(
        classifiers.hashing_tf(repeated_token_df), [(models.murmur3(b"x") % 1000, 3)]
    )
    assert_rows(
        classifiers.hashing_tf(repeated_token_df, 7, binary=True),
        [(models.murmur3(b"x") % 7, 1)],
    )


def test_overrides_apply_in_order_without_mutating_estimator(spark):
    train_df = make_samples_df(
        spark,
        [(1.0, [0.0, 1.0]), (0.0, [2.0, 1.5]), (0.0, [3.0, 0.5]), (1.0, [0.5, 2.0])],
    )
    estimator = classifiers.build_logistic_regression()
    model = classifiers.fit_with_overrides(
        estimator,
        train_df,
        {"maxIter": 20, "probabilityCol": "p"},
        {"maxIter": 30, "threshold": 0.999},
    )
    assert (
        classifiers.get_model_params(model).items()
        >= {"maxIter": 30, "regParam": 0.01, "threshold": 0.999}.items()
    )
    assert (estimator.getMaxIter(), estimator.getThreshold()) == (10, 0.5)
    assert [
        (row.p > 0.5, row.prediction)
        for row in classifiers.score(model, train_df).collect()
    ] == [(label, 0) for label in (True, False, False, True)]


def test_binary_training_requires_both_labels(spark):
    with pytest.raises(ValueError, match="all 2 labels, but has no example of 0"):
        classifiers.fit_logistic(make_samples_df(spark, [(1.0, [0.0]), (1.0, [2.0])]))


@pytest.mark.parametrize("missing", [0, 1, 2])
def test_multiclass_training_requires_all_labels(spark, missing):
    train_df = make_samples_df(
        spark,
        [(float(label), [float(label)]) for label in range(3) if label != missing],
    )
    with pytest.raises(
        ValueError, match=f"all 3 labels, but has no example of {missing}"
    ):
        classifiers.fit_logistic(train_df, classes=3)


@pytest.mark.parametrize(("hits", "missing"), [(5, 0), (0, 1)])
def test_fit_group_rates_requires_both_labels(spark, hits, missing):
    groups_df = spark.range(2).selectExpr(
        "string(id) AS name", "5 AS n", f"{hits} AS hits"
    )
    with pytest.raises(ValueError, match=f"no example of {missing}"):
        classifiers.fit_group_rates(groups_df, ["name"], "n", "hits")


def test_high_dimensional_vectors_stay_sparse_for_training(spark):
    values = [
        (1, (10**9, [999_999_999, 3], [0.1, 1e-300])),
        (0, (10**9, [], [])),
        (0, (2, None, [1.0, 2.0])),
    ]
    df = spark.createDataFrame(
        values, "y int, x struct<dim: int, indices: array<int>, entries: array<double>>"
    )
    valid_df = filter_valid_vectors(df, column="x", dense=False)
    examples_df = classifiers.materialize_examples(
        classifiers.build_logistic_regression(features="x", label="y"), valid_df
    )
    actual = [row.x for row in examples_df.collect()]
    assert list(map(type, actual)) == [SparseVector, SparseVector, DenseVector]
    assert actual[0] == Vectors.sparse(10**9, {3: 1e-300, 999_999_999: 0.1})


def test_text_classifier_with_custom_column_names_loads_in_mllib(spark, tmp_path):
    texts_df = spark.createDataFrame(
        [("good day", 1), ("bad day", 0), (None, 1)], "body string, liked int"
    )
    model = classifiers.fit_text_classifier(
        classifiers.filter_training_rows(texts_df, label="liked"),
        text="body",
        label="liked",
    )
    loaded_model = PipelineModel.load(save_model(spark, model, str(tmp_path)))
    assert_rows(
        classifiers.score_texts(loaded_model, texts_df).select("liked", "prediction"),
        [(1, 1), (0, 0), (1, None)],
    )
    assert (
        classifiers.hashing_tf(
            classifiers.tokenize(texts_df, "body", "terms"), words="terms"
        ).count()
        == 4
    )


def test_vector_statistics_with_custom_column_names(spark):
    df = make_samples_df(spark, [(0.0, [1.0, 9.0]), (1.0, [2.0, 4.0])]).toDF("y", "x")
    for correlation_fn in (statistics.pearson_matrix, statistics.spearman_matrix):
        assert_rows(correlation_fn(df, 2, "x").filter("i < j"), [(0, 1, -1.0)])
    assert_rows(
        statistics.chi_square_test(df, "y", "x").select("statistic"), [(2.0,), (2.0,)]
    )


def test_fit_on_aggregated_counts_matches_fit_on_individual_examples(spark):
    groups = [("a", 30, 25), ("b", 4, 0), ("c", 9, 3)]
    one_hot = {name: [name == other for other, *_ in groups] for name, *_ in groups}
    examples = [
        (one_hot[name], k < positives)
        for name, n, positives in groups
        for k in range(n)
    ]
    df = spark.createDataFrame(groups, "name string, n long, hits long")
    actual = [
        row[-1]
        for row in sorted(rows(classifiers.fit_group_rates(df, ["name"], "n", "hits")))
    ]
    assert actual == pytest.approx(
        models.LogisticModel(*zip(*examples)).predict(list(one_hot.values()))[:, 1],
        abs=1e-4,
    )
