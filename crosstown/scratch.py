"""Materialize intermediate results in the cluster's shared checkpoint directory.

Results that are reused or that feed an iterative job are checkpointed. This truncates their lineage,
protects them from executor loss, and collects size metrics that later joins use to decide whether
a broadcast is safe.
"""

import json
import tempfile
import uuid
from dataclasses import dataclass
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from crosstown.sources import filesystem

BROADCAST_LIMIT_BYTES = 48 * 2**20
PASSES_PER_TABLE = 8

_RUN_FOLDER = f"crosstown-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Checkpoint:
    """A checkpointed DataFrame and the metrics collected while writing it."""

    frame: DataFrame
    measures: dict[str, Any]

    @property
    def rows(self) -> int:
        return self.measures["rows"]


class SizedCheckpoint(Checkpoint):
    """A checkpointed DataFrame with an estimate of its in-memory size."""

    @property
    def is_small(self) -> bool:
        return self.measures["bytes"] <= BROADCAST_LIMIT_BYTES

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame with a broadcast hint if it is small, or a sort-merge join hint otherwise."""
        return self.frame.hint("broadcast" if self.is_small else "merge")


def store(frame: DataFrame, **measures: str) -> Checkpoint:
    """Checkpoint a DataFrame, computing its row count and the given SQL aggregates in the same pass."""
    _get_checkpoint_dir(frame.sparkSession)
    measures = {"rows": "count(1)"} | measures
    # Observe by name: once a session has used an `Observation` object, Spark 4.1 can no longer
    # send that session's fitted MLlib models to executors.
    observation_name = f"stored-{uuid.uuid4().hex}"
    observed_df = frame.observe(
        observation_name,
        *(F.expr(f"{sql} AS `{key}`") for key, sql in measures.items()),
    )
    checkpointed_df = observed_df.checkpoint()
    return Checkpoint(
        checkpointed_df,
        json.loads(
            observed_df._jdf.queryExecution()
            .observedMetrics()
            .apply(observation_name)
            .json()
        ),
    )


def checkpoint_lookup(frame: DataFrame, **measures: str) -> SizedCheckpoint:
    """Checkpoint a lookup table like `store`, also estimating its size for later joins.

    Checkpointing also enables Spark's skew join optimization, which cannot split a hot key while
    one side of the join is the direct output of an aggregation.
    """
    checkpoint = store(
        frame, bytes=f"coalesce(sum({row_size_sql(frame)}), 0)", **measures
    )
    return SizedCheckpoint(checkpoint.frame, checkpoint.measures)


def checkpoint_state(
    frame: DataFrame, iteration: int = 0, **measures: str
) -> SizedCheckpoint:
    """Checkpoint the state of an iterative self-join at the given `iteration`, like `checkpoint_lookup`.

    A checkpoint inherits its plan's size estimate, which a self-join squares on every iteration, until
    planning time is dominated by multiplying numbers with millions of digits. To reset the estimate to
    the actual size, the state is written as Parquet instead every `PASSES_PER_TABLE` iterations.
    """
    if iteration % PASSES_PER_TABLE:
        return checkpoint_lookup(frame, **measures)
    spark = frame.sparkSession
    path = scratch_path(spark, "state")
    frame.write.parquet(path)
    reloaded_df = spark.read.schema(frame.schema).parquet(path)
    return SizedCheckpoint(
        reloaded_df,
        measure(
            reloaded_df, bytes=f"coalesce(sum({row_size_sql(frame)}), 0)", **measures
        ).measures,
    )


def measure(frame: DataFrame, **measures: str) -> Checkpoint:
    """Compute the same metrics as `store` for an already materialized DataFrame, without rewriting it."""
    agg_exprs = (
        f"{sql} AS `{key}`" for key, sql in ({"rows": "count(1)"} | measures).items()
    )
    return Checkpoint(frame, frame.selectExpr(*agg_exprs).first().asDict())


def prepare_iterative_join(lookup: SizedCheckpoint, *join_keys: str) -> DataFrame:
    """Prepare a lookup table for repeated joins: broadcast it if small, otherwise bucket it to shuffle only once."""
    if lookup.is_small:
        return lookup.join_side
    spark = lookup.frame.sparkSession
    table_name = f"bucketed_{uuid.uuid4().hex}"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = (
        lookup.frame.repartition(num_buckets, *join_keys)
        .write.bucketBy(num_buckets, *join_keys)
        .sortBy(*join_keys)
    )
    writer.saveAsTable(
        table_name, format="parquet", path=scratch_path(spark, "buckets")
    )
    bucketed_df = spark.table(table_name)
    # This drops only the catalog entry. The data files remain, and the plan has already resolved them.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df.hint("merge")


def row_size_sql(frame: DataFrame) -> str:
    """Build a SQL expression that estimates a row's in-memory size in bytes."""
    return " + ".join(
        [
            "16L",
            *(
                _value_size_sql(f"`{field.name}`", field.dataType)
                for field in frame.schema
            ),
        ]
    )


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique temporary path accessible to all executors. It is deleted when the application exits."""
    run_dir = f"{_get_checkpoint_dir(spark).rstrip('/')}/{_RUN_FOLDER}"
    fs, hadoop_path = filesystem.locate(spark, run_dir)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    return f"{run_dir}/{label}-{uuid.uuid4().hex}"


def _value_size_sql(value: str, kind: DataType, depth: int = 0) -> str:
    """Build a SQL expression that estimates a value's size in bytes within a row."""
    if isinstance(kind, StringType | BinaryType):
        return f"16 + coalesce(octet_length({value}), 0)"
    if isinstance(kind, VariantType):
        return _value_size_sql(f"to_json({value})", StringType())
    if isinstance(kind, MapType):
        accessor_types = {"map_keys": kind.keyType, "map_values": kind.valueType}
        return " + ".join(
            _value_size_sql(f"{accessor}({value})", ArrayType(dtype), depth)
            for accessor, dtype in accessor_types.items()
        )
    if isinstance(kind, StructType):
        field_sizes = (
            _value_size_sql(f"{value}.`{field.name}`", field.dataType, depth)
            for field in kind
        )
        return " + ".join(["16", *field_sizes])
    if isinstance(kind, ArrayType):
        element_size = _value_size_sql(f"item{depth}", kind.elementType, depth + 1)
        return f"16 + coalesce(aggregate({value}, 0L, (total, item{depth}) -> total + {element_size}), 0)"
    return "8"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Resolve and set the checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="crosstown-")
    if not current_dir or urlparse(checkpoint_dir).path.rstrip("/") not in current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir
