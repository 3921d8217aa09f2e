import pyarrow.parquet as pq

from crosstown.llm import queries, queries_sql
from crosstown.llm.exact_dedup import DigestIndex
from tests.helpers import assert_matches_sql, assert_rows, physical_plan
from tests.llm.corpus import CONFLICTING_COLUMNS, documents, with_conflicting_columns

LONG_TEXT = "word " * 500_000
EDGE_CASE_ROWS = [
    *[(5, "a b"), (3, "a \t\r\n\x0b\x0cb"), (3, "a \t\r\n\x0b\x0cb"), (None, "a\nb")],
    *[(6, " a b"), (7, "A b"), (8, "a\xa0b"), (9, None), (10, ""), (11, " ")],
    *[
        (None, "no id"),
        (None, "no id"),
        (12, LONG_TEXT + "x"),
        (13, LONG_TEXT + "y"),
        (3, "same id"),
    ],
]


def test_flags_duplicates_in_edge_case_rows(spark, tmp_path):
    result_df = (
        DigestIndex(spark, str(tmp_path), 4)
        .add(with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)))
        .drop("digest")
    )
    unique_rows = [(doc_id, doc_id, 1, True) for doc_id in (3, 6, 7, 8, 11, 12, 13)]
    whitespace_duplicates = [
        (5, 3, 4, False),
        (3, 3, 4, True),
        (3, 3, 4, False),
        (None, 3, 4, False),
    ]
    null_or_empty_duplicates = [
        (9, 9, 2, True),
        (10, 9, 2, False),
        (None, None, 2, True),
        (None, None, 2, False),
    ]
    assert_rows(
        result_df, unique_rows + whitespace_duplicates + null_or_empty_duplicates
    )


def test_deduplication_keeps_one_full_row_per_text(spark, tmp_path, as_if_large):
    docs_df = with_conflicting_columns(
        documents(
            spark,
            EDGE_CASE_ROWS
            + [(20, "flood")] * 300
            + [(n, "flood") for n in range(21, 300)],
        )
    )
    expected = [EDGE_CASE_ROWS[n] for n in (1, 4, 5, 6, 7, 9, 10, 12, 13, 14)] + [
        (20, "flood")
    ]
    assert_rows(
        DigestIndex(spark, str(tmp_path), 4).drop_copies(docs_df),
        [(*row, *CONFLICTING_COLUMNS) for row in expected],
    )


def test_index_persists_after_table_drop_and_add_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "it's an index")
    DigestIndex(spark, path, 4).add(documents(spark, [(5, "old"), (6, "older")]))
    for table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {table.name}")

    index = DigestIndex(spark, path, 7)
    batch_df = documents(spark, [(1, "old"), (2, "new"), (3, "new")])
    for _ in range(2):
        assert_rows(
            index.add(batch_df).drop("digest"),
            [(1, 5, 1, False), (2, 2, 2, True), (3, 2, 2, False)],
        )
    assert_rows(index.entries().select("keep_id"), [(2,), (5,), (6,)])
    assert index.add(documents(spark, [])).count() == 0

    plan = physical_plan(
        index.unseen(spark.range(9).selectExpr("binary(string(id)) AS digest"))
    )
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_compaction_is_idempotent_and_writes_one_sorted_file_per_bucket(
    spark, tmp_path
):
    index = DigestIndex(spark, str(tmp_path / "old"), 2)
    for start in (0, 30):
        index.add(
            spark.range(start, start + 40, numPartitions=1).selectExpr(
                "id AS doc_id", "string(id) AS text"
            )
        )
    for _ in range(2):
        compacted_index = index.compacted(str(tmp_path / "new"), 3)

    assert_rows(compacted_index.entries().select("keep_id"), [(n,) for n in range(70)])
    assert_rows(compacted_index.entries(), index.entries().collect())
    digests_per_file = [
        pq.read_table(file)["digest"].to_pylist()
        for file in (tmp_path / "new").glob("*.parquet")
    ]
    assert len(digests_per_file) == 3 and all(
        digests == sorted(digests) for digests in digests_per_file
    )


def test_exact_duplicates_query_matches_sql(spark, data_dir, duck):
    assert_matches_sql(
        queries.exact_duplicates(spark, data_dir), duck, queries_sql.EXACT_DUPLICATES
    )
