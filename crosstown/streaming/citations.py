"""Incremental topic co-occurrence counts over a directory of incoming citation files."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from crosstown.functions.citations import CitationLayout
from crosstown.operators import topics
from crosstown.operators.frames import aggregate
from crosstown.scratch import measure
from crosstown.sources import filesystem
from crosstown.sources.ledger import AppendOnlyTable, AggregatedTable
from crosstown.sources.xml import (
    explode_xml_records,
    requires_record_reader,
    read_xml_records,
)
from crosstown.streaming.job import StreamJob, file_stream_reader

# Planning cost grows with the file count, so split a backlog across several micro-batches.
FILES_PER_BATCH = 50_000

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_PARALLEL_DISCOVERY_THRESHOLD_KEY = (
    "spark.sql.sources.parallelPartitionDiscovery.threshold"
)
_FAST_LISTING_SCHEMES = {"file", "hdfs", "viewfs"}


def citation_file_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the path of each new `file` in a directory. Files are read only when their micro-batch runs.

    `content` is a struct of `uri` and `text` for small uncompressed files, and null for all others.
    """
    files_per_batch = files_per_batch or FILES_PER_BATCH
    reader = file_stream_reader(
        _listing_session(spark, folder, files_per_batch), files_per_batch
    )
    files_df = reader.format("binaryFile").schema(_FILE_SCHEMA).load(folder)
    content_expr = (
        "struct(_metadata.file_path AS uri, string(content) AS text) AS content"
    )
    whole_files_df = files_df.filter(~requires_record_reader()).selectExpr(
        "path AS file", content_expr
    )
    path_only_df = files_df.filter(requires_record_reader()).selectExpr("path AS file")
    return _rebind_to_session(
        spark, whole_files_df.unionByName(path_only_df, allowMissingColumns=True)
    )


class CooccurrenceCounts(StreamJob):
    """Maintains `counts` per topic pair and quarantines `malformed` records."""

    def __init__(
        self, spark: SparkSession, path: str, layout: CitationLayout = CitationLayout()
    ):
        super().__init__(path)
        self._layout = layout
        self.counts = AggregatedTable(
            spark,
            f"{path}/counts",
            lambda rows: aggregate(rows, ["topic_a", "topic_b"], cnt="sum(cnt)"),
        )
        self.malformed = AppendOnlyTable(spark, f"{path}/malformed")

    def prepare(self, stream: DataFrame) -> DataFrame:
        content_expr = (
            "content"
            if "content" in stream.columns
            else "CAST(NULL AS struct<uri string, text string>)"
        )
        return stream.selectExpr("file", f"{content_expr} AS content")

    def apply(self, delivery: str, rows: DataFrame) -> None:
        has_glob_chars = f"file RLIKE r'{filesystem.GLOB_CHARACTER_PATTERN}'"
        batch_stats = measure(
            rows,
            named="count_if(content IS NULL)",
            patterns=f"count_if({has_glob_chars})",
        )
        if batch_stats.measures["patterns"]:
            # Spark duplicates every file in a batch for each path that looks like a glob pattern.
            rows = rows.dropDuplicates(["file"])
        whole_files_df = rows.filter("content IS NOT NULL").selectExpr(
            "content.uri AS file", "content.text"
        )
        records_df = explode_xml_records(whole_files_df, "text", self._layout.record)
        if batch_stats.measures["named"]:
            # Only large or compressed files are opened by path and read record by record.
            paths = [
                filesystem.literal(row.file)
                for row in rows.filter("content IS NULL").select("file").collect()
            ]
            records_df = records_df.unionByName(
                read_xml_records(rows.sparkSession, paths, self._layout.record)
            )
        baskets, malformed = topics.checkpoint_major_topics(records_df, self._layout)
        self.malformed.add(delivery, malformed)
        self.counts.add(
            delivery, topics.compute_basket_counts(baskets, is_stored=True).pairs
        )


def _listing_session(spark: SparkSession, folder: str, files: int) -> SparkSession:
    """Return a session that lists up to `files` paths on the driver, unless `spark` already sets that threshold.

    By default Spark runs a listing job that returns bulky metadata per file, which only pays off on object stores.
    """
    scheme = filesystem.locate(spark, folder)[0].getUri().getScheme()
    if (
        scheme not in _FAST_LISTING_SCHEMES
        or spark.conf.get(_PARALLEL_DISCOVERY_THRESHOLD_KEY, None) is not None
    ):
        return spark
    return SparkSession(
        spark.sparkContext,
        spark._jsparkSession.cloneSession(),
        {_PARALLEL_DISCOVERY_THRESHOLD_KEY: str(files)},
    )


def _rebind_to_session(spark: SparkSession, stream: DataFrame) -> DataFrame:
    """Rebind the stream to `spark` so that its query uses that session's configuration and listeners."""
    view_name = f"stream_{uuid.uuid4().hex}"
    stream.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
