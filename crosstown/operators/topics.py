"""Extract topics from citations and count their occurrences and co-occurrences.

A basket is a row with `topics`, the list of one record's major topics. The list may be empty or
contain duplicates. Topics are compared by exact match.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstown.functions.citations import CitationLayout, parse_citation
from crosstown.functions.hashing import hash_id
from crosstown.operators.frames import (
    ValidationResult,
    aggregate,
    fail_on_error,
    top_ranked,
)
from crosstown.scratch import measure, store

CONTENT_COLUMNS = ["topics", "pmid", "title"]

# A basket with more topics than this generates too many pairs for a single task.
WIDE_BASKET = 500
TOPICS_PER_RUN = 50


def parse_citations(
    records: DataFrame,
    xml_col: str = "record",
    layout: CitationLayout = CitationLayout(),
) -> DataFrame:
    """Add `topics` (in document order), `pmid` and `title`, or `error` if the XML is not well-formed."""
    parsed = records.withColumn("citation", parse_citation(xml_col, layout))
    return parsed.select(*records.columns, "citation.*")


def quarantine_citations(parsed: DataFrame, strict: bool = False) -> ValidationResult:
    """Split parsed records into baskets and malformed records. In strict mode, malformed records fail the job."""
    valid_df = (
        fail_on_error(parsed, "Malformed citation")
        if strict
        else parsed.filter("error IS NULL")
    )
    return ValidationResult(
        valid_df.drop("error"),
        parsed.filter("error IS NOT NULL").drop(*CONTENT_COLUMNS),
    )


def major_topics(
    records: DataFrame,
    xml_col: str = "record",
    layout: CitationLayout = CitationLayout(),
    strict: bool = False,
) -> ValidationResult:
    """Extract one basket per well-formed record and quarantine the malformed records."""
    return quarantine_citations(parse_citations(records, xml_col, layout), strict)


def checkpoint_major_topics(
    records: DataFrame, layout: CitationLayout = CitationLayout(), strict: bool = False
) -> ValidationResult:
    """Compute `major_topics` with a checkpoint, so jobs that use both outputs parse only once.

    The raw `record` text is retained only for malformed records.
    """
    parsed = parse_citations(records, layout=layout).drop("pmid", "title")
    pruned = parsed.withColumn("record", F.expr("if(error IS NULL, NULL, record)"))
    # The pruned data is small, so rebalance it from the many input splits into fewer partitions.
    return quarantine_citations(store(pruned.hint("rebalance")).frame, strict)


def explode_topics(baskets: DataFrame) -> DataFrame:
    """Explode `topics` into one row per occurrence of a `topic`."""
    return baskets.withColumn("topic", F.explode("topics")).drop("topics")


def split_topic_ranges(baskets: DataFrame, spread_wide: bool = True) -> DataFrame:
    """Split each basket's topics into index ranges given by `run_start` (zero-based) and `run_length`.

    A basket of up to `WIDE_BASKET` topics is a single range and is not shuffled. Ranges of wider baskets
    are repartitioned round-robin to reduce skew. This scans the baskets twice, so disable `spread_wide`
    if no wide baskets are expected.
    """
    full_ranges = baskets.selectExpr(
        "*", "0 AS run_start", "size(topics) AS run_length"
    )
    if not spread_wide:
        return full_ranges
    starts_sql = (
        f"explode(sequence(0, size(topics) - 1, {TOPICS_PER_RUN})) AS run_start"
    )
    split_ranges = baskets.filter(f"size(topics) > {WIDE_BASKET}").selectExpr(
        "*", starts_sql, f"{TOPICS_PER_RUN} AS run_length"
    )
    num_partitions = baskets.sparkSession.sparkContext.defaultParallelism
    return full_ranges.filter(f"size(topics) <= {WIDE_BASKET}").unionByName(
        split_ranges.repartition(num_partitions)
    )


def topic_pairs(baskets: DataFrame, spread_wide: bool = True) -> DataFrame:
    """Explode `topics` into one row per distinct pair in each basket, with `topic_a <= topic_b`.

    A topic pairs with itself if it is duplicated in the basket. Pairs are generated one topic at a time,
    so memory use is linear rather than quadratic in basket size. For `spread_wide`, see `split_topic_ranges`.
    """
    passthrough_cols = [name for name in baskets.columns if name != "topics"]
    ranges = split_topic_ranges(baskets, spread_wide).withColumn(
        "topics", F.sort_array("topics")
    )
    subsequent_topics_sql = (
        "array_distinct(slice(topics, run_start + step + 2, size(topics)))"
    )
    return (
        ranges.selectExpr(
            "*",
            "posexplode(slice(topics, run_start + 1, run_length)) AS (step, topic_a)",
        )
        .filter("NOT topic_a <=> get(topics, run_start + step - 1)")
        .selectExpr(
            *passthrough_cols, "topic_a", f"explode({subsequent_topics_sql}) AS topic_b"
        )
    )


def topic_counts(baskets: DataFrame) -> DataFrame:
    """Count occurrences per topic as `cnt`. A topic listed twice in a record counts twice."""
    return aggregate(explode_topics(baskets), ["topic"], cnt="count(1)")


def cooccurrence_counts(baskets: DataFrame, spread_wide: bool = True) -> DataFrame:
    """Count records per topic pair as `cnt`, with map-side aggregation before the shuffle."""
    pairs = topic_pairs(baskets.select("topics"), spread_wide)
    return aggregate(pairs, ["topic_a", "topic_b"], cnt="count(1)")


class BasketCounts(NamedTuple):
    """The number of `records`, with their `topic_counts` and `cooccurrence_counts`."""

    records: int
    topics: DataFrame
    pairs: DataFrame


def compute_basket_counts(baskets: DataFrame, is_stored: bool = False) -> BasketCounts:
    """Count records, topics and pairs. Parsing is expensive, so baskets are checkpointed first unless `is_stored`."""
    checkpoint = (measure if is_stored else store)(
        baskets.select("topics"), wide=f"count_if(size(topics) > {WIDE_BASKET})"
    )
    pairs = cooccurrence_counts(
        checkpoint.frame, spread_wide=checkpoint.measures["wide"] > 0
    )
    return BasketCounts(checkpoint.rows, topic_counts(checkpoint.frame), pairs)


def topic_count_distribution(counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` most common frequencies `cnt`, with the number of topics at each as `dist`."""
    return top_ranked(
        aggregate(counts, ["cnt"], dist="count(1)"), k, F.desc("dist"), "cnt"
    )


def top_pairs(pairs: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` most frequent pairs, breaking ties by topic name."""
    return top_ranked(pairs, k, F.desc("cnt"), "topic_a", "topic_b")


def search_topics(counts: DataFrame, pattern: str) -> DataFrame:
    """Return the topics that match a case-sensitive LIKE pattern."""
    return counts.filter(F.col("topic").like(pattern))


def with_hash_id(df: DataFrame, column: str) -> DataFrame:
    """Add `id`, a deterministic 64-bit hash of the column's text that needs no coordination between tasks."""
    return df.withColumn("id", F.expr(hash_id(column)))


def graph_edges(pairs: DataFrame) -> DataFrame:
    """Convert pair counts to edges between topic ids, with weight `cnt` and `src <= dst` regardless of name order."""
    id_pairs = pairs.selectExpr(
        f"{hash_id('topic_a')} AS id_a", f"{hash_id('topic_b')} AS id_b", "cnt"
    )
    return id_pairs.selectExpr(
        "least(id_a, id_b) AS src", "greatest(id_a, id_b) AS dst", "cnt"
    )


def sql_topic_views(baskets: DataFrame, query: str) -> DataFrame:
    """Register four temporary views of the baskets and run a SQL query against them.

    * `topics`: one row per occurrence of a `topic`;
    * `topic_dist`: `topic`, `cnt`;
    * `topic_pairs`: one row per record and pair `topic_a`, `topic_b`;
    * `cooccurs`: `topic_a`, `topic_b`, `cnt`.
    """
    view_builders = {
        "topics": explode_topics,
        "topic_dist": topic_counts,
        "topic_pairs": topic_pairs,
        "cooccurs": cooccurrence_counts,
    }
    for name, build_view in view_builders.items():
        build_view(baskets).createOrReplaceTempView(name)
    return baskets.sparkSession.sql(query)
