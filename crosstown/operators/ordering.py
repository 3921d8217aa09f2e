"""Ordered window functions that stay parallel under key skew.

A standard window sorts each key in a single task. Here, a hot key is range-partitioned into
consecutive blocks, the window is evaluated per block, and one summary row per block propagates
running totals and lead values across block boundaries. Other keys use a standard window.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosstown.operators.frames import aggregate
from crosstown.scratch import measure, row_size_sql, store, checkpoint_lookup

# The target block size is a quarter of the data per core, clamped to a range that one task sorts efficiently.
BLOCKS_PER_CORE = 4
MIN_BLOCK_BYTES = 2 * 2**20
MAX_BLOCK_BYTES = 256 * 2**20


def split_into_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], is_stored: bool = False
) -> tuple[DataFrame, DataFrame | None]:
    """Add a `block` id that increases with `order_by` within a key, limiting the size of each (key, block).

    Returns all rows and the rows of the hot keys that were split (None if there are none). Other keys
    have block 0. The input is read several times, so it is checkpointed first unless `is_stored` is set.
    """
    stored = (measure if is_stored else store)(
        df, bytes=f"coalesce(sum({row_size_sql(df)}), 0)"
    )
    target_bytes = stored.measures["bytes"] // (
        BLOCKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )
    block_bytes = min(max(target_bytes, MIN_BLOCK_BYTES), MAX_BLOCK_BYTES)
    unsplit_df = stored.frame.withColumn("block", F.lit(0))
    if stored.measures["bytes"] <= block_bytes:
        return unsplit_df, None

    sizes = aggregate(stored.frame, keys, size=f"sum({row_size_sql(df)})").filter(
        f"size > {block_bytes}"
    )
    hot_keys = checkpoint_lookup(
        sizes.select(F.struct(*keys).alias("hot_key"), "size"), total="sum(size)"
    )
    if not hot_keys.rows:
        return unsplit_df, None

    is_hot_key = F.struct(*keys) == F.col("hot_key")
    num_blocks = math.ceil(hot_keys.measures["total"] / block_bytes)
    split_df = store(
        # The row id is a tiebreaker that lets the range partitioner split a run of identical rows.
        stored.frame.withColumn("row_id", F.monotonically_increasing_id())
        .join(hot_keys.join_side, is_hot_key, "left_semi")
        .repartitionByRange(num_blocks, *keys, *order_by, "row_id")
        .select(*df.columns, F.spark_partition_id().alias("block"))
    ).frame
    return (
        unsplit_df.join(hot_keys.join_side, is_hot_key, "left_anti").unionByName(
            split_df
        ),
        split_df,
    )


def with_sequence(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    following: Sequence[str] = (),
    weight: str | None = None,
    is_stored: bool = False,
) -> DataFrame:
    """Add `seq`, the 1-based row number within each key, sorted ascending by `order_by`. Null keys form one group.

    With a `weight` column, `seq` is the running total of the weights instead. For each column in
    `following`, `next_<name>` holds its value in the key's next row, or null for the last row.
    """
    rows, split_df = split_into_blocks(df, keys, order_by, is_stored)
    window = Window.partitionBy(*keys, "block").orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seq = (
        F.sum(weight).over(running_window)
        if weight
        else F.row_number().over(window).cast("long")
    )
    lead_cols = {f"next_{name}": F.lead(name).over(window) for name in following}
    if split_df is None:
        return rows.withColumns({"seq": seq, **lead_cols}).drop("block")

    is_last_in_block = F.lead("block").over(window).isNull()
    boundaries = _block_boundaries(split_df, keys, order_by, following, weight or "1")
    return (
        rows.withColumns({"seq": seq, "ends_block": is_last_in_block, **lead_cols})
        .join(boundaries, F.struct(*keys, "block") == F.col("block_key"), "left")
        .selectExpr(
            *df.columns,
            "seq + coalesce(earlier, 0) AS seq",
            *(
                f"if(ends_block, successor.{name}, next_{name}) AS next_{name}"
                for name in following
            ),
        )
    )


def with_preceding_max(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], column: str
) -> DataFrame:
    """Add `earlier_max`, the maximum of `column` over the key's preceding rows, or null for its first row."""
    rows, split_df = split_into_blocks(df, keys, order_by)
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn(
        "earlier_max",
        F.max(column).over(preceding.partitionBy(*keys, "block").orderBy(*order_by)),
    )
    if split_df is not None:
        prev_max = aggregate(split_df, [*keys, "block"], top=f"max({column})").select(
            F.struct(*keys, "block").alias("block_key"),
            F.max("top")
            .over(preceding.partitionBy(*keys).orderBy("block"))
            .alias("carried"),
        )
        rows = rows.join(
            checkpoint_lookup(prev_max).join_side,
            F.struct(*keys, "block") == F.col("block_key"),
            "left",
        )
        rows = rows.withColumn("earlier_max", F.greatest("earlier_max", "carried"))
    return rows.select(*df.columns, "earlier_max")


def medians(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return `n`, `mean` and the exact `median` of a column's non-null values for each key.

    Rows are pre-aggregated by value, so only distinct values are sorted.
    """
    values = df.selectExpr(*keys, f"double({column}) AS value").filter(
        "value IS NOT NULL"
    )
    counts = store(values.groupBy(*keys, "value").count()).frame
    totals = aggregate(counts, keys, n="sum(count)").select(
        F.struct(*keys).alias("group"), "n"
    )
    ranked = with_sequence(counts, keys, ["value"], weight="count")

    def value_at_rank(rank: str) -> str:
        return f"min(value) FILTER (WHERE seq >= {rank})"

    return aggregate(
        ranked.join(
            checkpoint_lookup(totals).join_side, F.struct(*keys) == F.col("group")
        ),
        keys,
        n="max(n)",
        mean="sum(value * count) / sum(count)",
        median=f"({value_at_rank('(n + 1) div 2')} + {value_at_rank('n div 2 + 1')}) / 2",
    )


def _block_boundaries(
    split_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    following: Sequence[str],
    weight: str,
) -> DataFrame:
    """For each block, return the total weight of the key's `earlier` blocks and the next block's first row."""
    fields_sql = ", ".join(dict.fromkeys([*order_by, *following]))
    block_stats = aggregate(
        split_df,
        [*keys, "block"],
        total=f"sum({weight})",
        head=f"min(struct({fields_sql}))",
    )
    window = Window.partitionBy(*keys).orderBy("block")
    boundaries = block_stats.select(
        F.struct(*keys, "block").alias("block_key"),
        (F.sum("total").over(window) - F.col("total")).alias("earlier"),
        F.lead("head").over(window).alias("successor"),
    )
    return checkpoint_lookup(boundaries).join_side
