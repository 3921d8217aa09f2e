"""Approximate topic network statistics, computed with fixed-size sketches to avoid shuffling pairs."""

import math

from pyspark.sql import DataFrame

from crosstown.operators.frames import aggregate
from crosstown.operators.topics import topic_pairs, split_topic_ranges

PARTNER_SKETCH_BITS = 13

# The error of a frequent-items sketch that tracks m items is bounded by this factor times total / m.
SKETCH_ERROR_FACTOR = 3.5
SKETCH_MERGE_GROUPS = 256


def approx_topic_degrees(baskets: DataFrame) -> DataFrame:
    """Return each topic's exact count `cnt` and estimated degree `partners` (HyperLogLog, about 1% error)."""
    hashed = split_topic_ranges(baskets.select("topics")).selectExpr(
        "slice(topics, run_start + 1, run_length) AS run",
        "array_distinct(transform(topics, t -> xxhash64(t))) AS company",
    )
    cooccurrences = hashed.selectExpr("explode(run) AS topic", "company").selectExpr(
        "topic", "posexplode(company) AS (place, partner)"
    )
    # Subtract 1 because each topic's sketch includes the topic itself.
    degree_sql = (
        f"hll_sketch_estimate(hll_sketch_agg(partner, {PARTNER_SKETCH_BITS})) - 1"
    )
    return aggregate(
        cooccurrences, ["topic"], cnt="count_if(place = 0)", partners=degree_sql
    )


def approx_frequent_pairs(
    baskets: DataFrame, support: float = 0.0002, error: float = 0.0001
) -> DataFrame:
    """Return pairs making up at least a fraction `support` of all pair occurrences, with a count `estimate`.

    There are no false negatives, no pair below `support - error` is reported, and estimates are
    accurate to `error` times the total (Anderson et al., "A high-performance algorithm for identifying
    frequent items in data streams", 2017). Each task builds one sketch; these are merged in two stages.
    """
    if not 0 < error < support <= 1:
        raise ValueError("Expected 0 < error < support <= 1")
    max_items_tracked = math.ceil(SKETCH_ERROR_FACTOR / (error / 2))
    top_k = math.ceil(1 / (support - error))
    items = topic_pairs(baskets.select("topics")).selectExpr(
        f"spark_partition_id() % {SKETCH_MERGE_GROUPS} AS merge_group",
        "concat(length(topic_a), ':', topic_a, topic_b) AS item",
    )
    partial_sketches = aggregate(
        items,
        ["merge_group"],
        n="count(1)",
        sketch=f"approx_top_k_accumulate(item, {max_items_tracked})",
    )
    # Group by a constant to handle empty input, since Spark cannot combine zero sketches.
    merged_sketch = aggregate(
        partial_sketches.selectExpr("*", "0 AS everything"),
        ["everything"],
        total="sum(n)",
        sketch=f"approx_top_k_combine(sketch, {max_items_tracked})",
    )
    return (
        merged_sketch.selectExpr(
            "total", f"inline(approx_top_k_estimate(sketch, {top_k}))"
        )
        .filter(f"count >= total * {support - error / 2!r}D")
        .selectExpr("split(item, ':', 2) AS parts", "count AS estimate")
        .selectExpr(
            "left(parts[1], int(parts[0])) AS topic_a",
            "substr(parts[1], int(parts[0]) + 1) AS topic_b",
            "estimate",
        )
    )
