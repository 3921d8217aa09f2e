"""Persistent tables that ingest citation batches incrementally, without reprocessing earlier batches."""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from crosstown.functions.citations import CitationLayout
from crosstown.operators import topics
from crosstown.operators.frames import aggregate
from crosstown.operators.network import SIGNIFICANCE_THRESHOLD, TopicNetwork
from crosstown.scratch import store
from crosstown.sources.ledger import AppendOnlyTable, AggregatedTable
from crosstown.sources.xml import explode_xml_records


class TopicCountStore:
    """Running counts of records, topics and pairs.

    A batch's counts and file ids are committed in a single write, so a merge is atomic and can be
    safely retried after a failure.
    """

    _KEYS = ["kind", "topic_a", "topic_b", "file_id"]

    def __init__(
        self, spark: SparkSession, path: str, layout: CitationLayout = CitationLayout()
    ):
        self._layout = layout
        self._counts = AggregatedTable(
            spark, path, lambda df: aggregate(df, self._KEYS, cnt="sum(cnt)")
        )

    def add_records(
        self, batch_id: str, records: DataFrame, xml_col: str = "record"
    ) -> None:
        """Add the counts for a batch of records, unless `batch_id` has already been ingested."""
        if not self._counts.has(batch_id):
            self._add(batch_id, records, xml_col)

    def merge_files(self, files: DataFrame) -> None:
        """Add the counts for the records in files (`file_id`, `file_text`) that have not been merged yet."""
        new_files = files.selectExpr(
            "bigint(file_id) AS file_id", "file_text"
        ).dropDuplicates(["file_id"])
        if not self._counts.is_empty():
            new_files = new_files.join(self._read("file"), "file_id", "left_anti")
        records = explode_xml_records(new_files, "file_text", self._layout.record)
        file_markers = new_files.selectExpr("'file' AS kind", "file_id", "1L AS cnt")
        self._add(f"files-{uuid.uuid4().hex}", records, "record", file_markers)

    def network(self, threshold: float = SIGNIFICANCE_THRESHOLD) -> TopicNetwork:
        """Build the topic network from the accumulated counts, recomputing the score of every pair."""
        counts = self._read("topic").selectExpr("topic_a AS topic", "cnt")
        pairs = self._read("pair").select("topic_a", "topic_b", "cnt")
        return TopicNetwork(
            topics.BasketCounts(self._read("records").first().cnt, counts, pairs),
            threshold,
        )

    def _read(self, kind: str) -> DataFrame:
        return self._counts.read().filter(f"kind = '{kind}'")

    def _add(
        self, batch_id: str, records: DataFrame, xml_col: str, *file_markers: DataFrame
    ) -> None:
        batch_counts = topics.compute_basket_counts(
            topics.major_topics(records, xml_col, self._layout).good
        )
        dfs = [
            batch_counts.pairs.selectExpr("'pair' AS kind", "*"),
            batch_counts.topics.selectExpr(
                "'topic' AS kind", "topic AS topic_a", "cnt"
            ),
            records.sparkSession.sql(
                f"SELECT 'records' AS kind, bigint(NULL) AS file_id, {batch_counts.records}L AS cnt"
            ),
            *file_markers,
        ]
        self._counts.add(
            batch_id,
            reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs),
        )


class ArticleStore:
    """The current version of each article, keyed by `pmid`.

    The version with the latest `delivered_at` is kept, with ties broken by the lexicographically
    greatest record text, so upserts are idempotent and independent of batch order.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: CitationLayout = CitationLayout()
    ):
        self._layout = layout
        self._articles = AggregatedTable(spark, f"{path}/articles", _latest_versions)
        self._rejected = AppendOnlyTable(spark, f"{path}/rejected")

    def upsert(self, batch_id: str, versions: DataFrame) -> None:
        """Upsert article versions (`delivered_at`, `record`), unless `batch_id` has already been ingested."""
        if self._articles.has(batch_id):
            return
        parsed = topics.parse_citations(
            versions.select("delivered_at", "record"), layout=self._layout
        )
        missing_key_error_sql = "if(coalesce(pmid, '') = '', 'no article number', NULL)"
        validated = store(
            parsed.selectExpr(
                "pmid",
                "delivered_at",
                "record",
                "topics",
                f"coalesce(error, {missing_key_error_sql}) AS error",
            )
        ).frame
        self._rejected.add(
            batch_id,
            validated.filter("error IS NOT NULL").select(
                "delivered_at", "record", "error"
            ),
        )
        self._articles.add(
            batch_id, _latest_versions(validated.filter("error IS NULL"))
        )

    def upsert_files(self, batch_id: str, files: DataFrame) -> None:
        """Extract the records from update files (`delivered_at`, `file_text`) and upsert them."""
        self.upsert(
            batch_id, explode_xml_records(files, "file_text", self._layout.record)
        )

    def current(self) -> DataFrame:
        """Return one basket per article, from its latest version: `pmid`, `delivered_at`, `record` and `topics`."""
        return self._articles.read()

    def rejected(self) -> DataFrame:
        """Return the records that are malformed or missing a `pmid`, with their `error`."""
        return self._rejected.read()


def _latest_versions(versions: DataFrame) -> DataFrame:
    latest = aggregate(
        versions, ["pmid"], latest="max(struct(delivered_at, record, topics))"
    )
    return latest.select("pmid", "latest.*")
