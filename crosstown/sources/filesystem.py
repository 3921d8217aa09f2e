"""Hadoop FileSystem helpers that work with any storage Spark can access."""

import re
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

GLOB_CHARACTER_PATTERN = r"[\\*?\[\]{}]"


class _LazyPaths(Sequence[str]):
    """Paths fetched lazily from the JVM, since transferring a large listing over Py4J is slow."""

    def __init__(self, statuses: Sequence[JavaObject]):
        self._statuses = statuses

    def __len__(self) -> int:
        return len(self._statuses)

    def __getitem__(self, index: int) -> str:
        return self._statuses[index].getPath().toString()


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(GLOB_CHARACTER_PATTERN, r"\\\g<0>", path)


def glob(spark: SparkSession, pattern: str) -> Sequence[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = locate(spark, pattern)
    return _LazyPaths(fs.globStatus(hadoop_path) or [])


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = locate(spark, path)
    fs.createNewFile(hadoop_path)
