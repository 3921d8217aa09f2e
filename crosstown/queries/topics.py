"""Queries over the topics in the `citations` table. Malformed records are excluded."""

from pyspark.sql import DataFrame, SparkSession

from crosstown.operators import topic_sketches, topics
from crosstown.scratch import store
from crosstown.sources.tables import read_table, repartition_small_scan

FREQUENT_PARTNERS_SQL = """
    SELECT topic, partner, pair_cnt, topic_dist.cnt AS topic_cnt
    FROM (
        SELECT stack(2, topic_a, topic_b, topic_b, topic_a) AS (topic, partner), cnt AS pair_cnt
        FROM cooccurs
        WHERE topic_a != topic_b AND cnt >= 2
    )
    JOIN topic_dist USING (topic)
    WHERE 2 * pair_cnt >= topic_dist.cnt
"""


def read_baskets(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Read the `record_id`, `topics` and `title` of every well-formed citation."""
    citations = repartition_small_scan(read_table(spark, data_dir, "citations"))
    return topics.major_topics(citations, "record_xml", strict=strict).good.select(
        "record_id", "topics", "title"
    )


def major_topics(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return each record's major topics in document order (1-based `pos`), or one row with `pos` 0 if it has none."""
    exploded = read_baskets(spark, data_dir, strict).selectExpr(
        "record_id", "posexplode_outer(topics) AS (place, topic)"
    )
    return exploded.selectExpr("record_id", "coalesce(place + 1, 0) AS pos", "topic")


def explode_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per occurrence of a topic in a record."""
    return topics.explode_topics(read_baskets(spark, data_dir).drop("title"))


def topic_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per topic pair in each record."""
    return topics.topic_pairs(_checkpoint_baskets(spark, data_dir))


def topic_occurrence_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic occurrence with the topic's hash id, computed without a lookup or a shuffle."""
    return topics.with_hash_id(explode_topics(spark, data_dir), "topic")


def topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each topic."""
    return topics.topic_counts(read_baskets(spark, data_dir))


def topic_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common topic frequencies, which show the long tail of rare topics."""
    return topics.topic_count_distribution(topic_counts(spark, data_dir))


def search_topics(
    spark: SparkSession, data_dir: str, pattern: str = "%orvex%"
) -> DataFrame:
    """Return the topics that match a LIKE pattern, with their counts."""
    return topics.search_topics(topic_counts(spark, data_dir), pattern)


def cooccurrence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in which each pair of topics co-occurs."""
    return topics.compute_basket_counts(read_baskets(spark, data_dir)).pairs


def top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently co-occurring topic pairs."""
    return topics.top_pairs(cooccurrence_counts(spark, data_dir))


def sql_topic_views(
    spark: SparkSession, data_dir: str, query: str = FREQUENT_PARTNERS_SQL
) -> DataFrame:
    """Run SQL against the topic views. By default, find topics that co-occur with another at least half the time."""
    return topics.sql_topic_views(_checkpoint_baskets(spark, data_dir), query)


def approx_topic_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct topics that co-occur with each topic."""
    return topic_sketches.approx_topic_degrees(_checkpoint_baskets(spark, data_dir))


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs that account for at least 0.02% of all pair occurrences, with an error bound of 0.01%."""
    return topic_sketches.approx_frequent_pairs(_checkpoint_baskets(spark, data_dir))


def _checkpoint_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return store(read_baskets(spark, data_dir).drop("title")).frame
