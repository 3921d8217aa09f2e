"""Utilities for processing Arrow batches of text on executors, in slices of bounded size."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crosstown.operators.frames import quote_identifier

# Bytes of text a task processes at a time. A longer text gets its own slice.
SLICE_BYTES = 2**20
BATCH_BYTES = 4 * 2**20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


class WordBatch(NamedTuple):
    """Dictionary-encoded words. Text `i` is `codes[offsets[i]:offsets[i + 1]]`, as indices into `distinct`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def text_numbers(self) -> np.ndarray:
        """The index of the source text for each entry in `codes`."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


class WorkerSingleton[T]:
    """An object built lazily from a broadcast string, once per Python worker, and cached across tasks."""

    def __init__(self, spark: SparkSession, build: Callable[[str], T], source: str):
        self._build = build
        self._slot = spark.sparkContext.broadcast({"source": source})

    def get(self) -> T:
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = self._build(cache["source"])
        return cache["built"]


def map_batches(
    df: DataFrame, func: Callable[[Iterator], Iterator], schema: StructType | str
) -> DataFrame:
    """Run `mapInArrow` with a limited batch size, then release unused worker memory."""
    _limit_batch_size(df.sparkSession)
    return df.mapInArrow(lambda batches: _release_memory_after(func(batches)), schema)


def arrow_udf_column(
    df: DataFrame, func: Callable[[pa.Array], pa.Array], kind: str, values: Column
) -> Column:
    """Like `map_batches`, but compute a single column with an Arrow UDF so the other columns stay in the JVM."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _release_memory_after(map(func, batches))

    _limit_batch_size(df.sparkSession)
    return F.arrow_udf(run, kind)(values)


def map_column(
    df: DataFrame, column: str, func: Callable[[pa.Array], list[pa.Array]], schema: str
) -> DataFrame:
    """Replace a string or array column with the columns in `schema`, computed by applying `func` to each slice."""
    added_schema = StructType.fromDDL(schema)
    passthrough_cols = [
        name for name in df.columns if name.lower() not in (column, *added_schema.names)
    ]
    # `mapInArrow` does not support arbitrary column names, so alias the columns by position.
    aliased_df = df.selectExpr(
        *(
            f"{quote_identifier(name)} AS _{i}"
            for i, name in enumerate([*passthrough_cols, column])
        )
    )
    output_schema = StructType([*aliased_df.schema[:-1], *added_schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch.columns[-1]):
                *passthrough_arrays, values = batch[row_slice].columns
                yield pa.record_batch(
                    [*passthrough_arrays, *func(values)], output_schema.names
                )

    return map_batches(aliased_df, run, output_schema).toDF(
        *passthrough_cols, *added_schema.names
    )


def iter_slices(values: pa.Array, share: float = 1.0) -> Iterator[slice]:
    """Return consecutive slices over a string or list array, each covering about `share * SLICE_BYTES` bytes."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    sizes = (
        lengths.fill_null(0).to_numpy().astype(np.int64) * (4 if is_list else 1) + 64
    )
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // int(share * SLICE_BYTES), prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(values)])
    )


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts on ASCII whitespace. A null text has no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    return WordBatch(
        encoded.dictionary,
        encoded.indices.to_numpy()[is_word],
        lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()],
    )


def to_python_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return an array's contiguous data buffer and value offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from `data` and its byte `offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers, for use in chained hashes."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def _limit_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size unless the session sets it, since several copies of a batch are held off-heap."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def _release_memory_after[T](results: Iterator[T]) -> Iterator[T]:
    """Yield `results`, then release freed memory that a reused worker's allocators would otherwise retain."""
    yield from results
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
