"""Versioned storage for MLlib models.

Loading returns the latest saved version. Each version is written alongside the previous ones and
becomes current only once committed, so a scoring job never sees a partially written model, and a
failed save leaves the last committed version in place.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import SparkSession

from crosstown.sources.ledger import CommitLog


def save_model(spark: SparkSession, model: Pipeline | PipelineModel, path: str) -> str:
    """Save a fitted or unfitted pipeline and its parameters as the latest version under `path`.

    Returns the path of this version, which can be passed directly to MLlib's `load`.
    """
    return CommitLog(spark, path).record("model", model.save)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest fitted model saved to `path` by `save_model` or directly by MLlib."""
    return PipelineModel.load(_resolve_model_path(spark, path))


def load_stages(spark: SparkSession, path: str) -> Pipeline:
    """Load the latest unfitted pipeline saved to `path` by `save_model` or directly by MLlib."""
    return Pipeline.load(_resolve_model_path(spark, path))


def _resolve_model_path(spark: SparkSession, path: str) -> str:
    return CommitLog(spark, path).newest() or path
