"""Shards that preserve the corpus's source distribution, using proportional stratified interleaving.

The rows of each source are ranked by a seeded hash. Each rank is normalized by the row count of its
source, so sorting all rows by that fraction interleaves the sources proportionally. Any contiguous range
of this order has each source's share to within a few rows, and the shards are equal-sized ranges of it.

Both sort keys are uniformly distributed from 0 to 1. They are therefore range-partitioned into blocks
without sampling, and even a source that dominates the corpus is ranked with full parallelism.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosstown.operators.frames import (
    aggregate,
    quote_identifier,
    get_shuffle_partitions,
)
from crosstown.operators.skew import count_groups, join_groups
from crosstown.scratch import store, checkpoint_lookup

BLOCKS_PER_PARTITION = 4
# Rows with the same id hash to the same value. Groups larger than this are salted so they do not all go to one task.
MAX_TIED_ROWS = 1000


def assign_shards(
    docs: DataFrame, shards: int, seed: int = 0, source: str = "source"
) -> DataFrame:
    """Add each row's zero-based `shard` and its `slot`, a consecutive zero-based index within the shard.

    Shard row counts differ by at most one. Null is treated as its own source. The result depends only on
    the seed, ids and sources, not on input order or partitioning; only rows with the same id and source
    may swap positions. The rows are shuffled twice, so pass only the columns that are needed.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    rows = docs.select(
        F.struct("*").alias("row"),
        F.struct(F.col(quote_identifier(source)).alias("name")).alias("source"),
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
    )
    ranked = _with_rank(
        _break_ties(rows), ["source"], _hash_to_unit_interval("draw"), ["draw"]
    )
    # Give each source its own offset; otherwise all small sources would cluster in the middle shards.
    fraction = (
        f"(rank + {_hash_to_unit_interval(f'xxhash64({seed:d}, source)')}) / total"
    )
    interleaved = _with_rank(
        ranked.selectExpr("row", "source", f"{fraction} AS fraction"),
        [],
        "fraction",
        ["fraction", "source"],
    )

    shard = f"(rank * {shards:d} div total)"
    passthrough_cols = [
        f"row.{quote_identifier(name)}"
        for name in docs.columns
        if name.lower() not in ("shard", "slot")
    ]
    first_rank = f"({shard} * total + {shards - 1:d}) div {shards:d}"
    return interleaved.selectExpr(
        *passthrough_cols, f"int({shard}) AS shard", f"rank - {first_rank} AS slot"
    )


def write_shards(
    docs: DataFrame, path: str, shards: int, seed: int = 0, source: str = "source"
) -> None:
    """Write the rows to a new directory as Parquet, partitioned by shard, with each file sorted by slot."""
    sharded = assign_shards(docs, shards, seed, source)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _hash_to_unit_interval(hash_expr: str) -> str:
    """Return a SQL expression that maps a 64-bit hash to [0, 1), preserving order."""
    return f"(shiftright({hash_expr}, 12) / {2**52}D + 0.5D)"


def _break_ties(rows: DataFrame) -> DataFrame:
    hot_keys = count_groups(rows, ["draw"], f"count > {MAX_TIED_ROWS}")
    if not hot_keys.rows:
        return rows
    salted_hash = F.expr(
        "if(count IS NULL, draw, xxhash64(draw, monotonically_increasing_id()))"
    )
    return store(
        join_groups(rows, hot_keys, ["draw"], "left")
        .withColumn("draw", salted_hash)
        .drop("count")
    ).frame


def _with_rank(
    rows: DataFrame, keys: Sequence[str], place: str, order: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based `rank` and the `total` row count for its key.

    `place` is a SQL expression that must increase monotonically from 0 to 1 with `order`.
    """
    block_keys = [*keys, "block"]
    rows = rows.withColumn(
        "block",
        F.expr(
            f"floor({place} * {BLOCKS_PER_PARTITION * get_shuffle_partitions(rows)})"
        ),
    )
    key_window = Window.partitionBy(*keys)
    block_offsets = aggregate(rows, block_keys, size="count(1)").select(
        *block_keys,
        (F.sum("size").over(key_window.orderBy("block")) - F.col("size")).alias(
            "earlier"
        ),
        F.sum("size").over(key_window).alias("total"),
    )
    numbered = rows.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*block_keys).orderBy(*order))
    )
    return numbered.join(
        checkpoint_lookup(block_offsets).join_side, block_keys
    ).withColumn("rank", F.expr("earlier + rank - 1"))
