"""Hyperparameter tuning for the text classifier using k-fold cross-validation."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import product
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstown.operators import classifiers
from crosstown.operators.evaluation import log_loss_and_auc
from crosstown.operators.frames import quote_identifier, union_all
from crosstown.scratch import store

FOLDS = 3
# Each fit is a sequence of short jobs, which leaves executors idle unless fits run concurrently.
PARALLEL_FITS = 6


class Candidate(NamedTuple):
    """Text classifier hyperparameters: the number of hash buckets and the L2 regularisation strength."""

    num_features: int
    reg_param: float

    def stages(self, text_col: str = "text", label_col: str = "label") -> Pipeline:
        """Build an unfitted pipeline with these hyperparameters, configured to train to convergence."""
        pipeline = classifiers.build_text_classifier(
            self.num_features, text_col, label_col
        )
        pipeline.getStages()[-1].setRegParam(self.reg_param).setMaxIter(
            classifiers.CONVERGENCE_MAX_ITERATIONS
        )
        return pipeline


DEFAULT_CANDIDATES = tuple(
    Candidate(*params) for params in product((1000, 32768), (0.01, 0.1, 1.0))
)


def cross_validate(
    texts: DataFrame,
    candidates: Sequence[Candidate],
    text_col: str = "text",
    label_col: str = "label",
    num_folds: int = FOLDS,
) -> DataFrame:
    """Return held-out `n`, `log_loss` and `auc` for each `candidate` (one-based) and `fold` (zero-based).

    Only rows with non-null text and a label of 0 or 1 are used. Folds are assigned by the text's MD5 hash,
    so duplicates cannot leak between training and validation sets. Feature hashing runs once per distinct
    `num_features` and is reused across fits.
    """
    if not candidates or num_folds < 2:
        raise ValueError("Cross-validation needs a candidate and at least two folds.")
    examples = _with_folds(texts, text_col, label_col, num_folds)
    vectors_by_dim = {}
    for num_features in {candidate.num_features for candidate in candidates}:
        tokenizer, hashing_tf, _ = classifiers.build_text_classifier(
            num_features
        ).getStages()
        vectors_by_dim[num_features] = store(
            hashing_tf.transform(tokenizer.transform(examples)).drop("text", "words")
        ).frame

    def fit_and_score_fold(candidate_id: int, fold: int) -> DataFrame:
        candidate = candidates[candidate_id - 1]
        vectors = vectors_by_dim[candidate.num_features]
        model = (
            candidate.stages()
            .getStages()[-1]
            .fit(vectors.filter(F.col("fold") != fold))
        )
        return classifiers.score(
            model, vectors.filter(F.col("fold") == fold)
        ).selectExpr(
            f"{candidate_id} AS candidate",
            "fold",
            f"{candidate.num_features:d} AS num_features",
            f"{float(candidate.reg_param)!r}D AS reg_param",
            "label",
            "probability",
        )

    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        trials = product(range(1, len(candidates) + 1), range(num_folds))
        futures = [
            pool.submit(
                inheritable_thread_target(texts.sparkSession)(fit_and_score_fold),
                *trial,
            )
            for trial in trials
        ]
    return log_loss_and_auc(
        union_all(future.result() for future in futures),
        ["candidate", "fold", "num_features", "reg_param"],
    )


def select_best_candidate(trials: DataFrame) -> int:
    """Return the one-based id of the candidate with the lowest total log loss, breaking ties by lowest id."""
    return (
        trials.groupBy("candidate")
        .agg(F.sum("log_loss").alias("loss"))
        .orderBy("loss", "candidate")
        .first()[0]
    )


def _with_folds(
    texts: DataFrame, text_col: str, label_col: str, num_folds: int
) -> DataFrame:
    """Return `text`, `label` and `fold` for the valid rows. Every fold must contain both classes."""
    renamed = texts.selectExpr(
        f"{quote_identifier(text_col)} AS text",
        f"{quote_identifier(label_col)} AS label",
    )
    examples = renamed.filter("text IS NOT NULL AND label IN (0, 1)").selectExpr(
        "*", f"int(conv(left(md5(text), 2), 16, 10)) % {num_folds:d} AS fold"
    )
    class_counts = {
        (fold, label): count
        for fold, label, count in examples.groupBy("fold", "label").count().collect()
    }
    for fold in range(num_folds):
        classifiers.require_all_classes(
            [class_counts.get((fold, label)) for label in (0, 1)], f"Fold {fold}"
        )
    return examples
