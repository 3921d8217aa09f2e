"""Joins that stay parallel under key skew.

Rows are first counted per key, which is cheap because of map-side partial aggregation. Each hot key
then gets salts in proportion to its row count, and only its matching rows on the other side are replicated.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstown.operators.frames import (
    aggregate,
    unique_column_name,
    get_shuffle_partitions,
)
from crosstown.scratch import SizedCheckpoint, checkpoint_lookup

MIN_ROWS_PER_SALT = 32
SALTS_PER_PARTITION = 4


def count_groups(
    rows: DataFrame, keys: Sequence[str], having: str = "true", **aggregates: str
) -> SizedCheckpoint:
    """Checkpoint the `count` and the given SQL aggregates for every group that satisfies `having`."""
    groups = aggregate(rows, keys, **({"count": "count(1)"} | aggregates)).filter(
        having
    )
    return checkpoint_lookup(
        groups, total="coalesce(sum(count), 0)", most="coalesce(max(count), 0)"
    )


def salted_join(
    rows: DataFrame,
    partners: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: SizedCheckpoint | None = None,
) -> DataFrame:
    """Run an inner or left join on `keys`, salting the hot keys in `rows` to distribute them across tasks.

    `counts` is an optional precomputed result of `count_groups` for `rows`. Join keys should not be null.
    """
    keys = list(keys)
    counts = counts or count_groups(rows, keys, f"count > {MIN_ROWS_PER_SALT}")
    max_hot_keys = SALTS_PER_PARTITION * get_shuffle_partitions(rows)
    salt_size = max(MIN_ROWS_PER_SALT, counts.measures["total"] // max_hot_keys)
    if counts.measures["most"] <= salt_size:
        return rows.join(partners, keys, how)

    salt = unique_column_name("salt", rows, partners)
    # Fewer than `max_hot_keys` keys can exceed `salt_size` rows, so this table is always small enough to broadcast.
    hot = F.broadcast(
        counts.frame.filter(f"count > {salt_size}").selectExpr(
            *keys, f"ceil(count / {salt_size}) AS {salt}"
        )
    )
    num_salts = F.coalesce(salt, F.lit(1))
    # Salt by partition id, which, unlike a random number, stays the same when a task is retried.
    salted = rows.join(hot, keys, "left").withColumn(
        salt, F.spark_partition_id() % num_salts
    )
    replicated = partners.join(hot, keys, "left").withColumn(
        salt, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, salt], how).drop(salt)


def join_groups(
    rows: DataFrame, groups: SizedCheckpoint, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to their `count_groups` result, like an unordered window that splits large groups across tasks."""
    return salted_join(rows, groups.frame, keys, how, groups)


def lookup_join(
    rows: DataFrame, lookup: SizedCheckpoint, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast the lookup to avoid shuffling `rows` if its measured size is small; otherwise use a salted join."""
    if lookup.is_small:
        return rows.join(lookup.join_side, list(keys), how)
    return salted_join(rows, lookup.frame, keys, how)
