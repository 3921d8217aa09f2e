"""MLlib logistic regression for text and feature vectors."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.ml import Model, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import (
    HashingTF,
    OneHotEncoder,
    StringIndexer,
    Tokenizer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstown.operators.frames import unique_column_name, quote_identifier
from crosstown.operators.vectors import as_ml_vectors
from crosstown.scratch import store

# Default hyperparameters: term hash buckets, optimiser iterations and L2 regularisation strength.
HASH_BUCKETS = 1000
MAX_ITERATIONS = 10
L2_STRENGTH = 0.01
# High enough for the optimiser to reach its convergence tolerance before the iteration limit.
CONVERGENCE_MAX_ITERATIONS = 300

_INPUT_PARAMETERS = ("featuresCol", "labelCol", "weightCol")


def tokenize(texts: DataFrame, text: str = "text", words: str = "words") -> DataFrame:
    """Drop rows with null text and add lowercase tokens, split on each ASCII whitespace character."""
    return Tokenizer(inputCol=text, outputCol=words).transform(
        texts.filter(F.col(text).isNotNull())
    )


def hashing_tf(
    tokenized: DataFrame,
    n_buckets: int = HASH_BUCKETS,
    binary: bool = False,
    words: str = "words",
) -> DataFrame:
    """Replace the token column with one row per non-empty hash `bucket` and its term frequency `tf`."""
    tf_col = unique_column_name("counts", tokenized)
    hashed = HashingTF(
        inputCol=words, outputCol=tf_col, numFeatures=n_buckets, binary=binary
    ).transform(tokenized)
    explode_sql = f"inline(arrays_zip({tf_col}.indices, CAST({tf_col}.values AS array<bigint>))) AS (bucket, tf)"
    return (
        hashed.withColumn(tf_col, F.unwrap_udt(tf_col))
        .selectExpr("*", explode_sql)
        .drop(words, tf_col)
    )


def build_logistic_regression(
    max_iter: int = MAX_ITERATIONS,
    reg_param: float = L2_STRENGTH,
    features: str = "features",
    label: str = "label",
) -> LogisticRegression:
    """Build an estimator with an intercept and an L2 penalty on standardised features."""
    return LogisticRegression(
        maxIter=max_iter, regParam=reg_param, featuresCol=features, labelCol=label
    )


def build_text_classifier(
    n_buckets: int = HASH_BUCKETS, text: str = "text", label: str = "label"
) -> Pipeline:
    """Build an unfitted pipeline of Tokenizer, HashingTF and LogisticRegression."""
    hasher = HashingTF(inputCol="words", outputCol="features", numFeatures=n_buckets)
    return Pipeline(
        stages=[
            Tokenizer(inputCol=text, outputCol="words"),
            hasher,
            build_logistic_regression(label=label),
        ]
    )


def filter_training_rows(
    frame: DataFrame, classes: int = 2, label: str = "label"
) -> DataFrame:
    """Keep rows with a label in `range(classes)`, restricted to "train" if there is a `split` column."""
    labelled = frame.filter(F.col(label).isin(*range(classes)))
    return labelled.filter("split = 'train'") if "split" in frame.columns else labelled


def fit_text_classifier(
    texts: DataFrame,
    pipeline: Pipeline | None = None,
    text: str = "text",
    label: str = "label",
) -> PipelineModel:
    """Fit a text classification pipeline on the rows with non-null text.

    Defaults to `build_text_classifier`. A custom `pipeline` uses the columns configured on its own stages.
    """
    *featurizers, classifier = (
        pipeline or build_text_classifier(text=text, label=label)
    ).getStages()
    text = featurizers[0].getInputCol()
    examples = texts.filter(F.col(text).isNotNull()).select(
        text, classifier.getLabelCol()
    )
    featurizer = Pipeline(stages=featurizers).fit(examples)
    return PipelineModel(
        [
            *featurizer.stages,
            fit_with_overrides(classifier, featurizer.transform(examples)),
        ]
    )


def fit_logistic(
    vectors: DataFrame,
    max_iter: int = MAX_ITERATIONS,
    reg_param: float = L2_STRENGTH,
    features: str = "features",
    label: str = "label",
    classes: int = 2,
) -> LogisticRegressionModel:
    """Fit logistic regression on dense or sparse vectors of any dimension (multinomial if `classes` > 2)."""
    estimator = build_logistic_regression(
        max_iter, reg_param, features, label
    ).setFamily("multinomial" if classes > 2 else "binomial")
    return estimator.fit(materialize_examples(estimator, vectors, classes))


def materialize_examples(
    estimator: LogisticRegression, vectors: DataFrame, classes: int = 2
) -> DataFrame:
    """Materialize the estimator's input columns for reuse across passes. Raise ValueError if a class is missing."""
    input_cols = [
        estimator.getOrDefault(name)
        for name in _INPUT_PARAMETERS
        if estimator.isDefined(name)
    ]
    class_count_exprs = {
        str(k): f"count_if({quote_identifier(estimator.getLabelCol())} = {k})"
        for k in range(classes)
    }
    examples = store(
        as_ml_vectors(vectors, estimator.getFeaturesCol()).select(*input_cols),
        **class_count_exprs,
    )
    require_all_classes([examples.measures[k] for k in class_count_exprs])
    return examples.frame


def require_all_classes(
    class_weights: Sequence[float | None], context: str = "Training"
) -> None:
    """Raise ValueError if any class has a weight of zero or None. `class_weights` is indexed by label."""
    if missing := [
        str(label) for label, weight in enumerate(class_weights) if not weight
    ]:
        raise ValueError(
            f"{context} needs all {len(class_weights)} labels, but has no example of {' or '.join(missing)}."
        )


def with_overrides(
    estimator: LogisticRegression, *overrides: Mapping[str, Any]
) -> LogisticRegression:
    """Copy the estimator with parameters overridden by name. Later overrides take precedence."""
    return estimator.copy(
        {
            estimator.getParam(name): value
            for params in overrides
            for name, value in params.items()
        }
    )


def fit_with_overrides(
    estimator: LogisticRegression, vectors: DataFrame, *overrides: Mapping[str, Any]
) -> LogisticRegressionModel:
    """Fit a copy of the estimator with parameters overridden by name. Later overrides take precedence."""
    configured = with_overrides(estimator, *overrides)
    return configured.fit(materialize_examples(configured, vectors))


def score(model: Model, frame: DataFrame) -> DataFrame:
    """Add the model's probability column and its integer prediction.

    Binary models return the probability of label 1. Multiclass models return an array of class probabilities.
    """
    classifier = model.stages[-1] if isinstance(model, PipelineModel) else model
    probability_col = classifier.getProbabilityCol()
    prediction_col = classifier.getPredictionCol()
    probabilities = vector_to_array(probability_col)
    return model.transform(as_ml_vectors(frame, classifier.getFeaturesCol())).select(
        *frame.columns,
        (probabilities[1] if classifier.numClasses == 2 else probabilities).alias(
            probability_col
        ),
        F.col(prediction_col).cast("int"),
    )


def score_texts(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """Apply `score` to a batch or streaming DataFrame in one pass. Rows with null text get null outputs."""
    text_col = model.stages[0].getInputCol()
    filled = texts.withColumns(
        {
            "has_text": F.col(text_col).isNotNull(),
            text_col: F.coalesce(text_col, F.lit("")),
        }
    )
    scored = score(model, filled)
    masked_cols = [text_col, *scored.columns[len(filled.columns) :]]
    return scored.withColumns(
        {name: F.expr(f"if(has_text, `{name}`, NULL)") for name in masked_cols}
    ).drop("has_text")


def coefficients(spark: SparkSession, model: LogisticRegressionModel) -> DataFrame:
    """Return a binary model's `coefficient` per `feature`, on the original scale. Feature -1 is the intercept."""
    weights = F.lit([model.intercept, *model.coefficients.toArray().tolist()])
    return (
        spark.range(1)
        .select(F.posexplode(weights))
        .selectExpr("pos - 1 AS feature", "col AS coefficient")
    )


def get_model_params(model: Model) -> dict[str, Any]:
    """Return the parameters the model was fitted with, keyed by name."""
    return {param.name: value for param, value in model.extractParamMap().items()}


def fit_group_rates(
    groups: DataFrame, category_cols: Sequence[str], total_col: str, positive_col: str
) -> DataFrame:
    """Add `probability` from a logistic regression on the one-hot encoded `category_cols`.

    Each row aggregates `total_col` examples, of which `positive_col` are labelled 1. Fitting these weighted
    rows minimises the same objective as fitting the individual examples, without rescanning them.
    """
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in category_cols]
        for suffix in ("index", "indicators")
    )
    unpivot_sql = f"stack(2, 1D, double({positive_col}), 0D, double({total_col} - {positive_col})) AS (label, weight)"
    sum_exprs = {
        "zeros": "sum(weight * (1 - label))",
        "ones": "sum(weight * label)",
        "squares": "sum(weight * weight)",
    }
    weighted = store(groups.selectExpr("*", unpivot_sql), **sum_exprs)
    n_negative, n_positive, sum_squares = (
        weighted.measures[name] for name in sum_exprs
    )
    require_all_classes([n_negative, n_positive])
    n = n_negative + n_positive
    # MLlib's weighted variance divides by n - sum_squares / n, but frequency weights require n - 1.
    # This scales every feature's penalty by the same factor, so adjust reg_param to compensate.
    reg_param = L2_STRENGTH * (n - sum_squares / n) / (n - 1)
    stages = [
        StringIndexer(
            inputCols=list(category_cols), outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols, dropLast=False),
        VectorAssembler(inputCols=one_hot_cols, outputCol="features"),
        build_logistic_regression(reg_param=reg_param).setWeightCol("weight"),
    ]
    model = Pipeline(stages=stages).fit(weighted.frame)
    return score(
        model, weighted.frame.filter("label = 1").select(*groups.columns)
    ).drop("prediction")
