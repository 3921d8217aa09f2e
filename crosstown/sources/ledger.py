"""Append-only storage with atomic, idempotent writes of named batches (deliveries).

Each write attempt gets its own subdirectory, which is committed once it contains Spark's `_SUCCESS`
marker. Partial writes are never visible, and nothing is overwritten or deleted. A directory supports
one writer at a time and any number of concurrent readers.
"""

import uuid
from collections.abc import Callable, Iterable, Sequence
from posixpath import basename
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from crosstown.sources import filesystem

DELIVERIES_PER_SNAPSHOT = 16

_SUCCESS_MARKER = "_SUCCESS"
_ENTRY_COLUMN = "entry"


class CommitLog:
    """A log of entries stored as `entry=<position>-<random>@<name>` subdirectories, in write order."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._pattern = f"{filesystem.literal(path)}/{_ENTRY_COLUMN}=*"

    def __len__(self) -> int:
        """Return the number of write attempts, including uncommitted ones."""
        return len(filesystem.glob(self.spark, self._pattern))

    def __contains__(self, name: str) -> bool:
        return self.find(name) is not None

    def find(self, name: str) -> str | None:
        """Return the committed entry directory for `name`, or None if there is none."""
        markers = filesystem.glob(
            self.spark, f"{self._pattern}@{quote(name, safe='')}/{_SUCCESS_MARKER}"
        )
        return markers[0].removesuffix(f"/{_SUCCESS_MARKER}") if markers else None

    def record(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Write a new entry directory with `write_fn`, commit it, and return its path."""
        entry_dir = f"{self.path}/{_ENTRY_COLUMN}={len(self):010d}-{uuid.uuid4().hex}@{quote(name, safe='')}"
        write_fn(entry_dir)
        filesystem.touch(self.spark, f"{entry_dir}/{_SUCCESS_MARKER}")
        return entry_dir

    def folders(self, start: int = 0) -> list[str]:
        """List the committed entry directories, skipping the first `start` write attempts."""
        attempts = filesystem.glob(self.spark, self._pattern)
        return list(
            filter(
                self._is_complete, (attempts[i] for i in range(start, len(attempts)))
            )
        )

    def newest(self) -> str | None:
        """Return the latest committed entry directory, or None if there is none."""
        return next(
            filter(
                self._is_complete, reversed(filesystem.glob(self.spark, self._pattern))
            ),
            None,
        )

    def read(self, paths: Sequence[str]) -> DataFrame:
        """Read Parquet data from the given subdirectories."""
        if not paths:
            raise FileNotFoundError(f"Nothing has been stored in {self.path} yet.")
        reader = self.spark.read.option("basePath", self.path)
        return reader.parquet(*map(filesystem.literal, paths)).drop(_ENTRY_COLUMN)

    def _is_complete(self, entry_dir: str) -> bool:
        return filesystem.exists(self.spark, f"{entry_dir}/{_SUCCESS_MARKER}")


class AppendOnlyTable:
    """A Parquet table that appends each named batch exactly once, partitioned by the given columns."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self._partition_by = list(partition_by)
        self._deliveries = CommitLog(spark, f"{path}/deliveries")

    def has(self, delivery: str) -> bool:
        return delivery in self._deliveries

    def is_empty(self) -> bool:
        return self._deliveries.newest() is None

    def add(self, delivery: str, rows: DataFrame) -> None:
        """Append the rows, unless a batch named `delivery` is already committed."""
        if not self.has(delivery):
            self._deliveries.record(
                delivery, rows.write.partitionBy(self._partition_by).parquet
            )

    def read(self) -> DataFrame:
        return self._deliveries.read(self._deliveries.folders())


class KeyedTable(AppendOnlyTable):
    """A table partitioned and indexed by an integer `key`, so lookups skip unrelated batches.

    The index has one directory per key, with an empty marker file named after each batch containing it.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        super().__init__(spark, path, [key])
        self._spark = spark
        self._key = key
        self._index = f"{path}/keys"

    def add(self, delivery: str, rows: DataFrame) -> None:
        super().add(delivery, rows.hint("rebalance", self._key))
        entry_dir = self._deliveries.find(delivery)
        for partition in filesystem.glob(
            self._spark, f"{filesystem.literal(entry_dir)}/{self._key}=*"
        ):
            filesystem.touch(
                self._spark,
                f"{self._index}/{basename(partition)}/{basename(entry_dir)}",
            )

    def read_keys(self, keys: Iterable[int]) -> DataFrame | None:
        """Return the rows for the given keys, or None if no rows match."""
        partition_dirs = [
            f"{self._deliveries.path}/{basename(marker)}/{partition}"
            for partition in (f"{self._key}={key:d}" for key in keys)
            for marker in filesystem.glob(
                self._spark,
                f"{filesystem.literal(self._index)}/{partition}/{_ENTRY_COLUMN}=*",
            )
        ]
        return self._deliveries.read(partition_dirs) if partition_dirs else None


class AggregatedTable(AppendOnlyTable):
    """A merge-on-read table that aggregates its batches, for example into sums or latest versions.

    `fold` must preserve the schema and may be applied to its own output. Appends write only the new
    rows. The aggregate is periodically saved as a snapshot, named after the log position it covers,
    so reads only need to merge a few batches.
    """

    def __init__(
        self, spark: SparkSession, path: str, fold: Callable[[DataFrame], DataFrame]
    ):
        super().__init__(spark, path)
        self._fold = fold
        self._snapshots = CommitLog(spark, f"{path}/snapshots")

    def add(self, delivery: str, rows: DataFrame) -> None:
        super().add(delivery, rows)
        position = len(self._deliveries)
        if (
            position - _snapshot_position(self._snapshots.newest())
            >= DELIVERIES_PER_SNAPSHOT
        ):
            self._snapshots.record(str(position), self.read().write.parquet)

    def read(self) -> DataFrame:
        snapshot_dir = self._snapshots.newest()
        if snapshot_dir is None:
            return self._fold(super().read())
        rows = self._snapshots.read([snapshot_dir])
        new_entry_dirs = self._deliveries.folders(_snapshot_position(snapshot_dir))
        return (
            self._fold(rows.unionByName(self._deliveries.read(new_entry_dirs)))
            if new_entry_dirs
            else rows
        )


def _snapshot_position(snapshot_dir: str | None) -> int:
    return int(snapshot_dir.rpartition("@")[2]) if snapshot_dir else 0
