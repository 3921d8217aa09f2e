"""Training, scoring and statistics jobs on Parquet tables."""

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, Tokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstown.functions.numbers import is_finite
from crosstown.operators import classifiers, statistics, topics, tuning
from crosstown.operators.evaluation import threshold_report
from crosstown.operators.frames import aggregate, union_with_label
from crosstown.operators.sessions import hourly_waits
from crosstown.operators.vectors import filter_valid_vectors
from crosstown.scratch import store
from crosstown.sources.models import load_model, load_stages, save_model
from crosstown.sources.tables import repartition_small_scan

LONG_WAIT_SECONDS = 600
MIN_P_VALUE = 1e-6


class RefitResult(NamedTuple):
    base_parameters: dict[str, Any]
    refit_parameters: dict[str, Any]
    scores: DataFrame


class WordVectors(NamedTuple):
    """A fitted count vectorizer pipeline, its vocabulary (`feature` index, `token`) and labelled sparse `features`."""

    counter: PipelineModel
    vocabulary: DataFrame
    vectors: DataFrame


def train_text_classifier(
    spark: SparkSession,
    texts_path: str,
    model_path: str,
    text: str = "text",
    label: str = "label",
) -> DataFrame:
    """Train a text classifier on the rows whose `split` is "train", and score the "test" rows.

    The fitted pipeline (tokenizer, hashing and classifier) is saved to `model_path`, replacing any existing model.
    """
    texts = repartition_small_scan(spark.read.parquet(texts_path))
    model = classifiers.fit_text_classifier(
        classifiers.filter_training_rows(texts, label=label), text=text, label=label
    )
    save_model(spark, model, model_path)
    return classifiers.score_texts(
        model, texts.filter("split = 'test'").filter(F.col(text).isNotNull())
    )


def tune_text_classifier(
    texts: DataFrame,
    candidates: Sequence[tuning.Candidate],
    model_path: str,
    text: str = "text",
    label: str = "label",
) -> tuple[str, DataFrame]:
    """Cross-validate the candidates, then refit the best one on the full training set and save it.

    Returns an MLlib-loadable model path and the trial results with a `best` flag. Fails if a fold is missing a class.
    """
    training = classifiers.filter_training_rows(texts, label=label)
    trials = store(tuning.cross_validate(training, candidates, text, label)).frame
    best = tuning.select_best_candidate(trials)
    model = classifiers.fit_text_classifier(
        training, candidates[best - 1].stages(text, label)
    )
    return save_model(texts.sparkSession, model, model_path), trials.withColumn(
        "best", F.col("candidate") == best
    )


def score_saved_model(model_path: str, texts: DataFrame) -> DataFrame:
    """Score texts with a saved model, without retraining."""
    return classifiers.score_texts(load_model(texts.sparkSession, model_path), texts)


def refit_saved_stages(stages_path: str, texts: DataFrame) -> PipelineModel:
    """Load an unfitted pipeline and fit it on new labelled texts, using its saved parameters."""
    pipeline = load_stages(texts.sparkSession, stages_path)
    training = classifiers.filter_training_rows(
        texts, label=pipeline.getStages()[-1].getLabelCol()
    )
    return classifiers.fit_text_classifier(training, pipeline)


def refit_vector_classifier(
    spark: SparkSession, vectors_path: str, dim: int, *overrides: Mapping[str, Any]
) -> RefitResult:
    """Fit the default model, refit it with merged overrides, and score the "test" rows with the refitted model."""
    vectors = filter_valid_vectors(
        repartition_small_scan(spark.read.parquet(vectors_path)), dim, dense=False
    )
    estimator = classifiers.build_logistic_regression()
    examples = classifiers.materialize_examples(
        estimator, classifiers.filter_training_rows(vectors)
    )
    base_model = estimator.fit(examples)
    refit_model = classifiers.with_overrides(estimator, *overrides).fit(examples)
    scores = classifiers.score(refit_model, vectors.filter("split = 'test'"))
    return RefitResult(
        classifiers.get_model_params(base_model),
        classifiers.get_model_params(refit_model),
        scores,
    )


def correlation_matrices(spark: SparkSession, vectors_path: str, dim: int) -> DataFrame:
    """Compute the "pearson" and "spearman" matrices (`method`, `i`, `j`, `corr`) over dense and sparse vectors."""
    vectors = filter_valid_vectors(
        repartition_small_scan(spark.read.parquet(vectors_path)), dim
    )
    methods = {
        "pearson": statistics.pearson_matrix,
        "spearman": statistics.spearman_matrix,
    }
    return union_with_label(
        "method", {name: corr_fn(vectors, dim) for name, corr_fn in methods.items()}
    )


def run_independence_tests(
    spark: SparkSession, samples_path: str, dim: int
) -> DataFrame:
    """Run a chi-square test of each categorical feature against the label. P-values below `MIN_P_VALUE` become 0."""
    samples = filter_valid_vectors(spark.read.parquet(samples_path), dim).filter(
        is_finite("label")
    )
    return _zero_small_p_values(statistics.chi_square_test(samples))


def evaluate_classifier(
    model_path: str,
    vectors: DataFrame,
    features: str = "features",
    label: str = "label",
) -> DataFrame:
    """Compute a saved vector classifier's precision and recall at every threshold, on the valid labelled rows."""
    model = load_model(vectors.sparkSession, model_path)
    classifier = model.stages[-1]
    valid_vectors = filter_valid_vectors(
        vectors.select(features, label), classifier.numFeatures, features, dense=False
    )
    scored = classifiers.score(
        model, valid_vectors.toDF(classifier.getFeaturesCol(), "label")
    )
    return threshold_report(scored, classifier.getProbabilityCol())


def build_word_vectors(
    texts: DataFrame, text: str = "text", label: str = "label"
) -> WordVectors:
    """Convert the training texts to sparse term-count vectors, without pruning rare tokens from the vocabulary."""
    training = (
        classifiers.filter_training_rows(texts, label=label)
        .filter(F.col(text).isNotNull())
        .select(text, label)
    )
    vectorizer = CountVectorizer(
        inputCol="words", outputCol="features", vocabSize=2**31 - 1
    )
    model = Pipeline(
        stages=[Tokenizer(inputCol=text, outputCol="words"), vectorizer]
    ).fit(training)
    tokens = list(enumerate(model.stages[-1].vocabulary))
    vectors = model.transform(training).select("features", F.col(label).alias("label"))
    return WordVectors(
        model,
        texts.sparkSession.createDataFrame(tokens, "feature int, token string"),
        vectors,
    )


def train_word_classifier(words: WordVectors, model_path: str) -> tuple[str, DataFrame]:
    """Fit and save a logistic regression on token counts. Returns an MLlib-loadable path and the per-token weights."""
    spark = words.vectors.sparkSession
    model = classifiers.fit_logistic(
        words.vectors, classifiers.CONVERGENCE_MAX_ITERATIONS
    )
    weights = spark.createDataFrame(
        enumerate(model.coefficients.toArray().tolist()),
        "feature int, coefficient double",
    )
    active_features = words.vectors.select(
        F.explode(F.unwrap_udt("features")["indices"]).alias("feature")
    )
    token_stats = words.vocabulary.join(
        aggregate(active_features, ["feature"], texts="count(1)"), "feature"
    ).join(weights, "feature")
    saved_path = save_model(
        spark, PipelineModel([*words.counter.stages, model]), model_path
    )
    return saved_path, token_stats.select(
        "token", "texts", "coefficient", F.lit(model.intercept).alias("intercept")
    )


def compute_word_associations(words: WordVectors) -> DataFrame:
    """Test each token's count for association with the label, to find discriminative tokens."""
    results = _zero_small_p_values(statistics.label_association(words.vectors)).join(
        words.vocabulary, "feature"
    )
    return results.selectExpr(
        "token", "nonzero AS texts", "statistic", "dof", "p_value", "corr"
    )


def predict_most_common_topic(
    training_citations: DataFrame, new_citations: DataFrame
) -> DataFrame:
    """Train a title classifier to detect the most frequent topic in `training_citations`, and score `new_citations`."""
    training_citations = store(training_citations.select("title", "topics")).frame
    top_topic = (
        topics.topic_counts(training_citations).orderBy(F.desc("cnt"), "topic").first()
    )
    if top_topic is None:
        raise ValueError("The known citations have no topic to learn.")

    def build_examples(citations: DataFrame) -> DataFrame:
        label = F.array_contains("topics", top_topic.topic).cast("int")
        return citations.filter("title IS NOT NULL").withColumns(
            {"text": F.col("title"), "label": label}
        )

    return classifiers.score(
        classifiers.fit_text_classifier(build_examples(training_citations)),
        build_examples(new_citations),
    )


def predict_long_waits(
    waits: DataFrame, long_wait_seconds: int = LONG_WAIT_SECONDS
) -> DataFrame:
    """Fit the long-wait `probability` per drop-off `zone` and `hour`, from `n_long` long out of `n` positive waits."""
    group_cols = ["zone", "hour"]
    wait_counts = aggregate(
        hourly_waits(waits),
        group_cols,
        n="count(1)",
        n_long=f"count_if(seconds > {long_wait_seconds:d})",
    )
    return classifiers.fit_group_rates(wait_counts, group_cols, "n", "n_long")


def _zero_small_p_values(results: DataFrame) -> DataFrame:
    return results.withColumn(
        "p_value", F.expr(f"if(p_value < {MIN_P_VALUE!r}D, 0D, p_value)")
    )
