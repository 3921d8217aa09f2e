"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a file stream reader that, unlike Spark's default, never skips files because of their age."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def start_stream(
    writer: DataStreamWriter, path: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start the query, or resume it from the checkpoint under `path`.

    With a `trigger_interval`, such as "1 minute", the query keeps running. Otherwise it processes
    the available data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{path}/progress")
        .trigger(**trigger)
        .start()
    )


class StreamJob(ABC):
    """Base class for streaming jobs that write to tables under one directory.

    Each micro-batch is written under a `delivery` key derived from its batch ID. Spark replays an
    interrupted batch with the same ID and rows, which gives exactly-once results.
    """

    def __init__(self, path: str):
        self._path = path

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query; see `start_stream`."""
        writer = self.prepare(stream).writeStream.foreachBatch(
            lambda df, batch_id: self.apply(f"batch-{batch_id}", df)
        )
        return start_stream(writer, self._path, trigger_interval)

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""

    @abstractmethod
    def apply(self, delivery: str, rows: DataFrame) -> None:
        """Write one prepared micro-batch. Must be idempotent."""
