import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from crosstown.llm import queries, sharding
from crosstown.llm.sharding import assign_shards, write_shards
from tests.helpers import physical_plan, rows, table
from tests.llm.corpus import CONFLICTING_COLUMNS, with_conflicting_columns


def assert_balanced_and_contiguous(assignments, num_shards):
    slots_by_shard = defaultdict(list)
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1


def assert_sources_stratified(assignments, num_shards, slack):
    counts = Counter((row.shard, row.source) for row in assignments)
    for source, total in Counter(row.source for row in assignments).items():
        assert all(
            abs(counts[shard, source] - total / num_shards) <= slack
            for shard in range(num_shards)
        )


@pytest.fixture(scope="module")
def docs(spark):
    source_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 = 0 THEN NULL ELSE string(id % 5) END AS source"
    return spark.range(3001).selectExpr("id AS doc_id", source_expr)


def test_shards_and_shard_prefixes_are_stratified_by_source(docs):
    assignments = assign_shards(docs, 7).collect()
    assert sorted(row.doc_id for row in assignments) == list(range(3001))
    assert_balanced_and_contiguous(assignments, 7)
    assert_sources_stratified(assignments, 7, slack=2)
    assert_sources_stratified(
        [row for row in assignments if row.slot < 40], 7, slack=2.5
    )


def test_assignment_depends_on_seed_not_partitioning(docs, as_if_large):
    assignments = set(rows(assign_shards(docs, 4, seed=1)))
    assert assignments == set(rows(assign_shards(docs.repartition(5), 4, seed=1)))
    assert len(assignments & set(rows(assign_shards(docs, 4, seed=2)))) < 30


def test_single_row_sources_do_not_skew_shards(spark):
    docs_df = spark.range(2000).selectExpr(
        "id AS doc_id", "if(id < 1000, 'hot', string(id)) AS source"
    )
    hot_source_counts = Counter(
        row.shard
        for row in assign_shards(docs_df, 4).filter("source = 'hot'").collect()
    )
    assert all(210 < hot_source_counts[shard] < 290 for shard in range(4))


def test_skewed_id_is_distributed_across_partitions(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(sharding, "MAX_TIED_ROWS", 10)
    docs_df = spark.range(900).selectExpr(
        "if(id < 600, NULL, id div 2) AS doc_id", "'only' AS source", "-1 AS Slot"
    )
    assignments = assign_shards(with_conflicting_columns(docs_df), 16)
    assert assignments.columns == [
        "doc_id",
        "source",
        *CONFLICTING_COLUMNS,
        "shard",
        "slot",
    ]
    assignments = assignments.withColumn("task", F.spark_partition_id()).collect()
    assert_balanced_and_contiguous(assignments, 16)
    assert len(assignments) == 900
    assert max(Counter(row.task for row in assignments).values()) < 300


@pytest.mark.parametrize("size", [0, 3])
def test_fewer_rows_than_shards(docs, size):
    assignments = assign_shards(docs.filter(f"doc_id < {size}"), 16).collect()
    assert len(assignments) == size
    assert_balanced_and_contiguous(assignments, 16)


def test_write_shards_partitions_output_by_shard(spark, docs, tmp_path):
    write_shards(docs, str(tmp_path / "shards"), 3)
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 3
    assert_balanced_and_contiguous(
        spark.read.parquet(str(tmp_path / "shards")).collect(), 3
    )


def test_mixed_shards_query_preserves_documents_in_stratified_shards(spark, data_dir):
    result_df = queries.mixed_shards(spark, data_dir)
    assignments = result_df.collect()
    texts = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in table(data_dir, "documents")
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in assignments} == {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert_balanced_and_contiguous(assignments, 16)
    assert_sources_stratified(assignments, 16, slack=2)
    assert not re.search("Python|Arrow|SinglePartition", physical_plan(result_df))
