"""Save and load fitted models as Parquet, so that a model is trained once and scores later crawls consistently.

A model directory contains a `parameters` table with one row per model field: an array in NumPy format, plain
values as JSON, or the names of tables stored alongside it. Nothing is pickled. The `parameters` table is
written last, so a partially saved model fails to load.
"""

import io
import json
from dataclasses import fields

import numpy as np
from pyspark.sql import SparkSession

from crosstown.llm.licenses import LicenseModel
from crosstown.llm.lstm import BiLstm
from crosstown.llm.toxicity import ToxicityModel
from crosstown.llm.url_filter import UrlModel
from crosstown.scratch import checkpoint_lookup
from crosstown.sources import filesystem

Model = ToxicityModel | UrlModel | BiLstm | LicenseModel

_PARAMETERS_SCHEMA = "kind string, name string, form string, content binary"


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write a model to a new directory on any file system that Spark can access."""
    if filesystem.exists(spark, path):
        raise FileExistsError(f"{path} exists already; a model needs a new folder.")
    rows = [
        (
            type(model).__name__,
            field.name,
            *_serialize_field(getattr(model, field.name), f"{path}/{field.name}"),
        )
        for field in fields(model)
    ]
    spark.createDataFrame(rows, _PARAMETERS_SCHEMA).coalesce(1).write.parquet(
        f"{path}/parameters"
    )


def load_model[M: Model](spark: SparkSession, model_cls: type[M], path: str) -> M:
    """Load a model of the given class. URL models store their trees as SQL, so only load from trusted paths."""
    rows = spark.read.schema(_PARAMETERS_SCHEMA).parquet(f"{path}/parameters").collect()
    if {(row.kind, row.name) for row in rows} != {
        (model_cls.__name__, field.name) for field in fields(model_cls)
    }:
        raise ValueError(f"{path} holds no complete {model_cls.__name__}.")
    return model_cls(
        **{
            row.name: _unpack(spark, row.form, row.content, f"{path}/{row.name}")
            for row in rows
        }
    )


def _serialize_field(value: object, tables_dir: str) -> tuple[str, bytes]:
    """Serialize a field as (format, content). Named tables grow with the training data, so they go to `tables_dir`."""
    if isinstance(value, np.ndarray):
        buffer = io.BytesIO()
        np.save(buffer, value, allow_pickle=False)
        return "array", buffer.getvalue()
    if isinstance(value, dict):
        for i, table in enumerate(value.values()):
            table.frame.write.parquet(f"{tables_dir}/{i}")
        return "tables", json.dumps(list(value)).encode()
    return "json", json.dumps(value).encode()


def _unpack(
    spark: SparkSession, field_format: str, content: bytes, tables_dir: str
) -> object:
    if field_format == "array":
        return np.load(io.BytesIO(content), allow_pickle=False)
    value = json.loads(content)
    if field_format == "tables":
        return {
            name: checkpoint_lookup(spark.read.parquet(f"{tables_dir}/{i}"))
            for i, name in enumerate(value)
        }
    return value
