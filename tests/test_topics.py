"""Unit tests for topic extraction, counting and scoring. The malformed XML is synthetic test data."""

import random

import pytest

from crosstown.functions.citations import CitationLayout
from crosstown.functions.significance import corrected_chi_square
from crosstown.operators import topic_sketches, topics
from crosstown.operators.graph.structure import average_clustering
from crosstown.operators.network import TopicNetwork
from tests.brute_force.network import Network
from tests.helpers import assert_rows, make_citation, physical_plan, rows

DIRTY_RECORD = """<MedlineCitation Owner="T" xmlns:m="urn:test">
  <Other><PMID>deep</PMID></Other><PMID>7</PMID><PMID>8</PMID>
  <ArticleTitle> On <i>E. fictus</i> </ArticleTitle>
  <DescriptorName UI='1' MajorTopicYN = 'Y'> Salt &amp; Caf&#233; </DescriptorName>
  <!-- <DescriptorName MajorTopicYN="Y">Comment</DescriptorName> -->
  <A><B><DescriptorName MajorTopicYN="Y">H<sub>2</sub>O<![CDATA[ <wet>]]></DescriptorName></B></A>
  <DescriptorName MajorTopicYN="Y"/>
  <DescriptorName MajorTopicYN="y">Lower</DescriptorName>
  <DescriptorName MajorTopicYN="N">Minor</DescriptorName>
  <DescriptorName>Unflagged</DescriptorName>
  <Keyword MajorTopicYN="Y">Keyword</Keyword>
</MedlineCitation>"""
MALFORMED_XML_RECORDS = [
    None,
    "",
    "<a>",
    "<a></b>",
    "<a>&nbsp;</a>",
    "<a/><a/>",
    "text",
]


def records(spark, texts):
    return spark.createDataFrame([(text,) for text in texts], "record string")


def make_baskets_df(spark, baskets):
    return spark.createDataFrame(
        [(list(basket),) for basket in baskets], "topics array<string>"
    )


def test_major_topics(spark):
    valid_df, malformed_df = topics.major_topics(
        records(spark, [DIRTY_RECORD, "<a/>", *MALFORMED_XML_RECORDS])
    )
    assert_rows(
        valid_df.drop("record"),
        [([" Salt & Café ", "H2O <wet>", ""], "7", " On E. fictus "), ([], None, None)],
    )
    assert_rows(
        malformed_df.select("record"), [(text,) for text in MALFORMED_XML_RECORDS]
    )


def test_each_record_is_parsed_once(spark):
    counts_df = topics.topic_counts(
        topics.major_topics(records(spark, [make_citation("a")])).good
    )
    assert physical_plan(counts_df).count("ArrowEvalPython") == 1


def test_strict_mode_raises_on_malformed_record(spark):
    assert (
        topics.major_topics(
            records(spark, [make_citation("a")]), strict=True
        ).good.count()
        == 1
    )
    with pytest.raises(Exception, match="Malformed citation"):
        topics.topic_counts(
            topics.major_topics(
                records(spark, [make_citation("a"), "<a>"]), strict=True
            ).good
        ).count()


def test_major_topics_with_custom_layout(spark):
    actual_df = topics.major_topics(
        records(spark, [DIRTY_RECORD]), layout=CitationLayout(topic="Keyword")
    ).good
    assert actual_df.first().topics == ["Keyword"]


def test_duplicate_topic_produces_one_self_pair(spark):
    assert_rows(
        topics.topic_pairs(make_baskets_df(spark, ["baaa", "c", ""])),
        [("a", "a"), ("a", "b")],
    )


def test_pairs_are_ordered_by_code_point(spark):
    assert_rows(
        topics.topic_pairs(make_baskets_df(spark, ["\U0001f600～"])),
        [("～", "\U0001f600")],
    )


def test_wide_basket_pair_counts_are_exact(spark, monkeypatch):
    monkeypatch.setattr(topics, "WIDE_BASKET", 5)
    monkeypatch.setattr(topics, "TOPICS_PER_RUN", 2)
    baskets = ["abcdefghijklmnopaab", "abcde", "abcdef", "ba"]
    expected = [(*pair, count) for pair, count in Network(baskets).pairs.items()]
    assert_rows(
        topics.compute_basket_counts(make_baskets_df(spark, baskets)).pairs, expected
    )


def test_wide_basket_pairs_are_balanced_across_partitions(spark):
    baskets_df = spark.range(80, numPartitions=1).selectExpr(
        "transform(sequence(1, 520), n -> string(n + id % 2)) AS topics"
    )
    partition_counts_df = (
        topics.topic_pairs(baskets_df)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    counts = [count for _, count in rows(partition_counts_df)]
    assert sum(counts) == 80 * 520 * 519 // 2
    assert max(counts) < 2 * sum(counts) / spark.sparkContext.defaultParallelism


def test_hash_ids(spark):
    expected = [
        ("alpha", -4656950087610329300),
        ("é", -5572115130754409114),
        ("", 338333539836370388),
    ]
    assert_rows(topics.with_hash_id(records(spark, dict(expected)), "record"), expected)


@pytest.mark.parametrize(
    ("counts", "score"),
    [
        ((10, 20, 30, 100), 3.645833),
        ((6, 20, 30, 100), 0.074405),
        ((1, 50, 50, 100), 88.36),
        ((5000, 20000, 20000, 240000), 7931.504311),
        ((30, 100, 30, 100), None),
    ],
)
def test_corrected_chi_square(spark, counts, score):
    assert spark.sql(f"SELECT {corrected_chi_square(*map(str, counts))}").first()[
        0
    ] == pytest.approx(score, abs=1e-6)


def test_small_network_metrics(spark):
    network = TopicNetwork(
        topics.compute_basket_counts(
            make_baskets_df(spark, ["abc", "ab", "cd", "e", "", "fg"])
        ),
        threshold=2,
    )
    assert_rows(network.totals(), [(6, 5, 1)])
    assert network.significant.vertices.count() == 7
    assert_rows(
        network.component_sizes()
        .filter("graph = 'full'")
        .select("size", "n_components"),
        [(4, 3), (2, 3), (1, 3)],
    )
    assert_rows(average_clustering(network.full), [(7 / 18, 1 / 3)])


def test_network_without_topics(spark):
    network = TopicNetwork(
        topics.compute_basket_counts(make_baskets_df(spark, ["", ""]))
    )
    assert_rows(
        network.degree_stats(),
        [(graph, 0, None, None, None, None) for graph in ("full", "significant")],
    )
    assert_rows(network.threshold_sweep([1, 2]), [(1, 1.0, 0, 0, 0), (2, 2.0, 0, 0, 0)])
    assert_rows(
        topic_sketches.approx_frequent_pairs(make_baskets_df(spark, ["", "a"])), []
    )


def test_all_topic_views_are_queryable(spark):
    query = "SELECT " + ", ".join(
        f"(SELECT count(*) FROM {view})"
        for view in ("topics", "topic_dist", "topic_pairs", "cooccurs")
    )
    assert_rows(
        topics.sql_topic_views(make_baskets_df(spark, ["abc", "ab", "d", "e"]), query),
        [(7, 5, 4, 3)],
    )


def test_sketch_error_bounds_hold_when_capacity_is_exceeded(spark):
    rng = random.Random(1)
    vocabulary = ["", "1:", *(f"t{n}" for n in range(20000))]
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    sampled_topics = rng.choices(vocabulary, weights, k=160000)
    baskets = [
        sampled_topics[start : start + 8] for start in range(0, len(sampled_topics), 8)
    ]
    reference = Network(baskets)
    df = make_baskets_df(spark, baskets)
    total = reference.pairs.total()

    estimates = {
        (a, b): n for a, b, n in rows(topic_sketches.approx_frequent_pairs(df))
    }
    assert {
        pair for pair, count in reference.pairs.items() if count >= 0.0002 * total
    } <= estimates.keys()
    assert all(
        reference.pairs[pair] >= 0.0001 * total >= abs(n - reference.pairs[pair])
        for pair, n in estimates.items()
    )
    for topic, count, approx_degree in rows(topic_sketches.approx_topic_degrees(df)):
        assert count == reference.counts[topic]
        assert approx_degree == pytest.approx(
            len(reference.full.neighbours[topic]), rel=0.05, abs=2
        )
