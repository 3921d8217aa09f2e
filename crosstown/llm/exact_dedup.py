"""Exact deduplication against a persistent index of digests.

The index is a Parquet table bucketed and sorted by digest. Each incoming batch is reduced to one row
per digest and sort-merge anti-joined with the index, and the new digests are appended. Only the batch's
digests are shuffled; neither the texts nor the index are, regardless of the index size.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstown.llm.documents import ROW_KEY, filter_kept_rows
from crosstown.operators.skew import count_groups, salted_join
from crosstown.scratch import store
from crosstown.sources import filesystem

# Matches any whitespace run except a single space, which is already normalized.
_IRREGULAR_WHITESPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
NORMALISED_DIGEST = f"unhex(sha2(regexp_replace(coalesce(text, ''), r'{_IRREGULAR_WHITESPACE}', ' '), 256))"


class DigestIndex:
    """Persistent index mapping the SHA-256 `digest` of each text seen so far to its canonical row's `keep_id`.

    Texts are compared after collapsing each run of ASCII whitespace to one space; null is treated as an
    empty string. The index is stored in the directory `path` and can be reopened by any later session.
    `buckets` applies only when the index is created. It caps the parallelism of all later joins, so allow
    one bucket per few million expected texts. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 1024):
        self._spark = spark
        fs, hadoop_path = filesystem.locate(spark, path)
        path = fs.makeQualified(hadoop_path).toString()
        if marker_files := filesystem.glob(
            spark, f"{filesystem.literal(path)}/_buckets-*"
        ):
            buckets = int(marker_files[0].rpartition("-")[2])
        else:
            filesystem.touch(spark, f"{path}/_buckets-{buckets:d}")
        self._buckets = buckets
        self._table = f"digest_index_{hashlib.sha256(f'{buckets}:{path}'.encode()).hexdigest()[:16]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest binary, keep_id bigint) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets:d} BUCKETS LOCATION {{path}}",
            path=path,
        )

    def entries(self) -> DataFrame:
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose `digest` is not in the index."""
        return digests.join(self.entries().hint("merge"), "digest", "left_anti")

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a batch and return `doc_id`, `keep_id`, `group_size`, `kept` and `digest` for each row.

        Already indexed texts retain their `keep_id`. New texts use their smallest `doc_id`, or null if all
        their IDs are null. Only one row with that ID is marked `kept`, even if the row is duplicated.
        `group_size` counts rows in this batch only. Adding a batch is idempotent, so it can be retried
        after a failure.
        """
        return self._verdicts(docs).drop("row_key")

    def drop_copies(self, docs: DataFrame) -> DataFrame:
        """Index and deduplicate a batch, returning the full rows that `add` would mark as `kept`."""
        return filter_kept_rows(docs, self._verdicts(docs))

    def compacted(self, path: str, buckets: int | None = None) -> "DigestIndex":
        """Write a compacted copy of the index to `path`, with one sorted file per bucket, and return it.

        `buckets` defaults to the current bucket count. Use this to merge small files (each batch adds one
        per bucket) or to rebucket an index that has grown too large. The source directory is not modified.
        Only missing digests are written, so a failed compaction can be retried.
        """
        target = DigestIndex(self._spark, path, buckets or self._buckets)
        target.unseen(self.entries()).repartition(
            target._buckets, "digest"
        ).write.insertInto(target._table)
        return target

    def _verdicts(self, docs: DataFrame) -> DataFrame:
        digests = docs.selectExpr(
            f"{ROW_KEY} AS row_key", f"{NORMALISED_DIGEST} AS digest"
        )
        rows = store(
            digests.withColumn("row_id", F.monotonically_increasing_id())
        ).frame
        first_row_expr = "min(struct(row_key.doc_id IS NULL, row_key.doc_id, row_id))"
        groups = count_groups(
            rows,
            ["digest"],
            first_id=f"bigint({first_row_expr}.doc_id)",
            first_row=f"{first_row_expr}.row_id",
        )

        self.unseen(groups.frame).select("digest", "first_id").write.insertInto(
            self._table
        )

        groups_with_keep_id = store(
            groups.frame.join(self.entries().hint("merge"), "digest")
        ).frame
        return salted_join(
            rows, groups_with_keep_id, ["digest"], counts=groups
        ).selectExpr(
            "row_key.doc_id",
            "keep_id",
            "count AS group_size",
            "row_id = first_row AND first_id <=> keep_id AS kept",
            "digest",
            "row_key",
        )
