"""Statistics and classification queries over the labelled text and vector tables."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from crosstown.functions.citations import CitationLayout
from crosstown.operators import classifiers, statistics
from crosstown.operators.topics import major_topics
from crosstown.operators.tuning import DEFAULT_CANDIDATES
from crosstown.operators.vectors import filter_valid_vectors
from crosstown.plans import learning
from crosstown.queries.topics import read_baskets
from crosstown.scratch import scratch_path, checkpoint_lookup
from crosstown.sources.models import save_model
from crosstown.sources.tables import read_table, repartition_small_scan, table_path
from crosstown.sources.xml import explode_xml_records

# Vector dimensions of the `feature_vectors` and `coded_vectors` tables.
FEATURE_DIM = 12
CODED_DIM = 8

# Later overrides take precedence, so the refit runs up to 30 iterations.
REFIT_OVERRIDES = (
    {"maxIter": 20},
    {"maxIter": 30, "regParam": 0.01, "threshold": 0.55},
    {"probabilityCol": "my_probability"},
)

_SCORE_COLUMNS = ["label", "probability", "prediction"]


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each text into lower-case tokens, with a 0-based `pos`."""
    return classifiers.tokenize(_read_texts(spark, data_dir)).selectExpr(
        "text_id", "posexplode(words) AS (pos, token)"
    )


def hashing_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's term frequencies per hash bucket, without building a vocabulary."""
    return classifiers.hashing_tf(
        classifiers.tokenize(_read_texts(spark, data_dir))
    ).select("text_id", "bucket", "tf")


def text_classifier_train(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train and save the text classifier, and score the held-out texts."""
    model_path = model_path or scratch_path(spark, "model")
    scores = learning.train_text_classifier(
        spark, table_path(data_dir, "labeled_texts"), model_path
    )
    return scores.select("text_id", *_SCORE_COLUMNS)


def text_classifier_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 3-fold cross-validation on six bucket count and regularisation settings. The best is refitted and saved."""
    return learning.tune_text_classifier(
        _read_texts(spark, data_dir), DEFAULT_CANDIDATES, scratch_path(spark, "model")
    )[1]


def text_classifier_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the text classifier and return the coefficient for each hash bucket."""
    model = classifiers.fit_text_classifier(
        classifiers.filter_training_rows(_read_texts(spark, data_dir))
    )
    return classifiers.coefficients(spark, model.stages[-1])


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the text classifier, then reload it and score every text."""
    model_path = scratch_path(spark, "model")
    text_classifier_train(spark, data_dir, model_path)
    return learning.score_saved_model(model_path, _read_texts(spark, data_dir)).select(
        "text_id", "split", *_SCORE_COLUMNS
    )


def refit_saved_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the unfitted text pipeline, fit it on the quality labels of `documents`, and score them."""
    stages_path = scratch_path(spark, "stages")
    save_model(spark, classifiers.build_text_classifier(), stages_path)
    documents = (
        repartition_small_scan(read_table(spark, data_dir, "documents"))
        .select("doc_id", "text")
        .filter("text IS NOT NULL")
    )
    labels = checkpoint_lookup(
        read_table(spark, data_dir, "labels").selectExpr("doc_id", "quality AS label")
    ).join_side
    model = learning.refit_saved_stages(stages_path, documents.join(labels, "doc_id"))
    return (
        classifiers.score(model, documents)
        .join(labels, "doc_id", "left")
        .select("doc_id", *_SCORE_COLUMNS)
    )


def citation_topic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a title classifier to detect the most frequent topic, and score the records in the update files."""
    files = repartition_small_scan(read_table(spark, data_dir, "citation_files"))
    new_citations = major_topics(
        explode_xml_records(files, "file_text", CitationLayout.record)
    ).good
    return learning.predict_most_common_topic(
        read_baskets(spark, data_dir), new_citations
    ).select("file_id", "title", *_SCORE_COLUMNS)


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regularised logistic regression on the labelled vectors and return its coefficients."""
    model = classifiers.fit_logistic(
        classifiers.filter_training_rows(_read_vectors(spark, data_dir, dense=False))
    )
    return classifiers.coefficients(spark, model)


def fit_with_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic regression with the merged `REFIT_OVERRIDES` and return its coefficients."""
    training = classifiers.filter_training_rows(
        _read_vectors(spark, data_dir, dense=False)
    )
    return classifiers.coefficients(
        spark,
        classifiers.fit_with_overrides(
            classifiers.build_logistic_regression(), training, *REFIT_OVERRIDES
        ),
    )


def score_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the default model and score the held-out vectors."""
    vectors = _read_vectors(spark, data_dir, dense=False)
    model = classifiers.fit_logistic(classifiers.filter_training_rows(vectors))
    return classifiers.score(model, vectors.filter("split = 'test'")).select(
        "vector_id", *_SCORE_COLUMNS
    )


def vector_classifier_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, refit with the merged `REFIT_OVERRIDES`, and score the held-out vectors."""
    result = learning.refit_vector_classifier(
        spark, table_path(data_dir, "feature_vectors"), FEATURE_DIM, *REFIT_OVERRIDES
    )
    return result.scores.select("vector_id", "label", "my_probability", "prediction")


def classifier_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the refitted vector classifier, then reload and evaluate it on the held-out vectors at every threshold."""
    training = classifiers.filter_training_rows(
        _read_vectors(spark, data_dir, dense=False)
    )
    model = classifiers.fit_with_overrides(
        classifiers.build_logistic_regression(), training, *REFIT_OVERRIDES
    )
    model_path = save_model(spark, PipelineModel([model]), scratch_path(spark, "model"))
    return learning.evaluate_classifier(
        model_path,
        read_table(spark, data_dir, "feature_vectors").filter("split = 'test'"),
    )


def sparse_word_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a bag-of-words logistic regression and return each word's coefficient."""
    words = learning.build_word_vectors(_read_texts(spark, data_dir))
    return learning.train_word_classifier(words, scratch_path(spark, "model"))[1]


def word_label_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between each word's count and the label."""
    return learning.compute_word_associations(
        learning.build_word_vectors(_read_texts(spark, data_dir))
    )


def multiclass_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a three-class logistic regression on `coded_vectors`, and score the held-out rows."""
    samples = filter_valid_vectors(
        repartition_small_scan(read_table(spark, data_dir, "coded_vectors")), CODED_DIM
    )
    model = classifiers.fit_logistic(
        classifiers.filter_training_rows(samples, classes=3), classes=3
    )
    return classifiers.score(model, samples.filter("split = 'test'")).selectExpr(
        "sample_id",
        "label",
        *(f"probability[{k}] AS p{k}" for k in range(3)),
        "prediction",
    )


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of every pair of features."""
    return statistics.pearson_matrix(_read_vectors(spark, data_dir), FEATURE_DIM)


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman rank correlation of every pair of features."""
    return statistics.spearman_matrix(_read_vectors(spark, data_dir), FEATURE_DIM)


def correlation_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson and Spearman correlation matrices over the dense and sparse vectors."""
    return learning.correlation_matrices(
        spark, table_path(data_dir, "feature_vectors"), FEATURE_DIM
    )


def chi_square_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each categorical feature of `coded_vectors` is independent of the label."""
    return learning.run_independence_tests(
        spark, table_path(data_dir, "coded_vectors"), CODED_DIM
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "labeled_texts"))


def _read_vectors(spark: SparkSession, data_dir: str, dense: bool = True) -> DataFrame:
    return filter_valid_vectors(
        repartition_small_scan(read_table(spark, data_dir, "feature_vectors")),
        FEATURE_DIM,
        dense=dense,
    )
