"""DataFrame utilities shared by the operators."""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class ValidationResult(NamedTuple):
    """The valid and rejected rows of an input. Rejected rows have the failure reason in `error`."""

    good: DataFrame
    bad: DataFrame


def quote_identifier(name: str) -> str:
    """Quote a column name for use in SQL, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(name: str, *frames: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `frames`."""
    existing_names = {column.lower() for frame in frames for column in frame.columns}
    while name in existing_names:
        name += "_"
    return name


def get_shuffle_partitions(frame: DataFrame) -> int:
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_columns_evaluated_once(frame: DataFrame, **column_exprs: str) -> DataFrame:
    """Add columns from SQL expressions, evaluating each once per row.

    Catalyst pushes filters through a projection by inlining its expressions, so a parsed column would
    be reparsed for every predicate on it. Wrapping the expressions in a generator blocks that pushdown.
    """
    fields = ", ".join(f"'{name}', {sql}" for name, sql in column_exprs.items())
    passthrough_cols = [
        quote_identifier(name) for name in frame.columns if name not in column_exprs
    ]
    return frame.selectExpr(*passthrough_cols, f"inline(array(named_struct({fields})))")


def fail_on_error(
    frame: DataFrame, message_prefix: str, error_sql: str = "error"
) -> DataFrame:
    """Pass all rows through, failing the job if `error_sql` is non-null for any row."""
    error = F.expr(error_sql)
    # Nondeterministic, so Catalyst cannot push a later filter below this check and silently drop an invalid row.
    always_true = F.spark_partition_id() >= 0
    return frame.filter(
        F.when(error.isNull(), always_true).otherwise(
            F.raise_error(F.concat(F.lit(f"{message_prefix}: "), error))
        )
    )


def aggregate(frame: DataFrame, keys: Sequence[str], **agg_exprs: str) -> DataFrame:
    """Group by `keys` and compute one column for each SQL aggregate."""
    return frame.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS `{name}`") for name, sql in agg_exprs.items())
    )


def summarize(frame: DataFrame, column: str) -> DataFrame:
    """Return one row with `n`, `mean`, population `stddev`, `min` and `max` of the column's non-null values."""
    return aggregate(
        frame,
        [],
        n=f"count({column})",
        mean=f"avg({column})",
        stddev=f"stddev_pop({column})",
        min=f"min({column})",
        max=f"max({column})",
    )


def top_ranked(frame: DataFrame, k: int, *order_by: Column | str) -> DataFrame:
    """Return the top `k` rows with a one-based `rank`. The limit runs first, so the window sees only those rows."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return frame.orderBy(*order_by).limit(k).select(rank.alias("rank"), "*")


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def union_with_label(label_col: str, frames: dict[str, DataFrame]) -> DataFrame:
    """Union DataFrames by column name, prepending a `label_col` column that holds each one's key in `frames`."""
    return union_all(
        frame.select(F.lit(name).alias(label_col), "*")
        for name, frame in frames.items()
    )
