"""Tokenized corpus storage using wavelet matrices, which support reads, counts and searches without decoding.

A shard is a contiguous range of whole documents in `doc_id` order, each followed by an end-of-document
token. It is stored as a single-row, zstd-compressed Parquet file, written and committed by Spark:

| Column | Description |
|---|---|
| `part`, `offset` | The writing task's partition id, and the number of tokens it wrote before this shard |
| `n_tokens` | The number of tokens in this shard |
| `doc_ids`, `doc_ends` | Each document's id and end offset within the shard |
| `planes`, `ranks` | The matrix's bit-planes, and their counts for rank and select |
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crosstown.llm.batches import (
    WorkerSingleton,
    binary_array,
    list_array,
    map_batches,
    lengths_to_offsets,
    iter_slices,
)
from crosstown.llm.pieces import PieceEncoder, load_tokenizer
from crosstown.llm.wavelet import WaveletMatrix
from crosstown.operators.frames import aggregate
from crosstown.scratch import checkpoint_lookup

SHARD_TOKENS = 2**21
MAX_REMEMBERED_PIECES = 2_000_000
OCCURRENCES_PER_BATCH = 8192
SHARD_SCHEMA = "part int, offset long, n_tokens long, doc_ids array<long>, doc_ends array<long>, planes binary, ranks binary"


class Shard(NamedTuple):
    """A shard loaded in a task. `start` is its first token's corpus position, and `offsets` delimit its documents."""

    start: int
    doc_ids: pa.Array
    offsets: np.ndarray
    matrix: WaveletMatrix


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int = 0,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each text in full and write the shards to a new directory. `tokenizer` is a JSON definition string.

    A null or empty text encodes to just `end_id`. Null document ids sort first, and duplicate ids are
    ordered by text hash. A shard is flushed soon after it reaches `shard_tokens`.
    """
    encoder = WorkerSingleton(docs.sparkSession, _build_library_encoder, tokenizer)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_tokens, offset = [], 0, 0
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"], share=2)
        ):
            ids, doc_offsets = encoder.get()(chunk["text"])
            buffer.append(
                (
                    chunk["doc_id"].to_pylist(),
                    np.diff(doc_offsets) + 1,
                    np.insert(ids, doc_offsets[1:], end_id),
                )
            )
            buffered_tokens += len(ids) + len(chunk)
            if buffered_tokens >= shard_tokens:
                yield _build_shard_row(offset, *zip(*buffer))
                buffer, buffered_tokens, offset = [], 0, offset + buffered_tokens
        if buffer:
            yield _build_shard_row(offset, *zip(*buffer))

    keyed_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS tie", "text"
    )
    sorted_df = keyed_df.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    shards_df = map_batches(
        sorted_df, build_shards, SHARD_SCHEMA.removeprefix("part int, ")
    )
    options = {
        "compression": "zstd",
        "maxRecordsPerFile": 1,
        "parquet.enable.dictionary": False,
    }
    shards_df.withColumn("part", F.spark_partition_id()).write.options(
        **options
    ).parquet(path)


class TokenShards:
    """Query interface for a directory written by `write_token_shards`. No query shuffles the token data."""

    def __init__(self, spark: SparkSession, path: str):
        shards_df = spark.read.schema(SHARD_SCHEMA).parquet(path)
        partition_sizes_df = aggregate(shards_df, ["part"], size="sum(n_tokens)")
        preceding_tokens = F.sum("size").over(Window.orderBy("part")) - F.col("size")
        partition_offsets = checkpoint_lookup(
            partition_sizes_df.select("part", preceding_tokens.alias("earlier"))
        )
        self._shards = shards_df.join(partition_offsets.join_side, "part").withColumn(
            "start", F.expr("earlier + offset")
        )

    def documents(self, packed: bool = False) -> DataFrame:
        """Return each document's `doc_id`, corpus `start` position, `n_tokens` and `ids`, including the end token.

        If `packed`, `ids` is a binary column of little-endian 32-bit integers, ready for a data loader to map.
        """

        def read_documents(shard: Shard) -> Iterator[dict]:
            ids = shard.matrix.values().astype("<i4")
            offsets = shard.offsets
            yield {
                "doc_id": shard.doc_ids,
                "start": shard.start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": (
                    binary_array(ids, 4 * offsets).cast(pa.binary())
                    if packed
                    else list_array(ids, offsets)
                ),
            }

        ids_type = "binary" if packed else "array<int>"
        return _map_shards(
            self._shards,
            read_documents,
            f"doc_id long, start long, n_tokens long, ids {ids_type}",
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return `position` and `token` for corpus positions in [`start`, `end`), using wavelet access queries."""

        def read_tokens(shard: Shard) -> Iterator[dict]:
            for positions in _batched_range(
                max(start - shard.start, 0), min(end - shard.start, shard.matrix.length)
            ):
                yield {
                    "position": shard.start + positions,
                    "token": shard.matrix.access(positions),
                }

        overlapping_df = self._shards.filter(
            f"start < {end:d} AND start + n_tokens > {start:d}"
        )
        return _map_shards(overlapping_df, read_tokens, "position long, token long")

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Return the corpus-wide `count` of each given `token`, using wavelet rank queries."""
        distinct_tokens = sorted(set(tokens))

        def count_tokens(shard: Shard) -> Iterator[dict]:
            counts = [shard.matrix.rank(token) for token in distinct_tokens]
            yield {
                "token": pa.array(distinct_tokens, pa.int64()),
                "count": pa.array(counts, pa.int64()),
            }

        return aggregate(
            _map_shards(self._shards, count_tokens, "token long, count long"),
            ["token"],
            count="sum(count)",
        )

    def occurrences(self, token: int) -> DataFrame:
        """Return each occurrence's corpus `position`, `doc_id` and document `offset`, using wavelet select queries."""

        def find_occurrences(shard: Shard) -> Iterator[dict]:
            for ranks in _batched_range(0, shard.matrix.rank(token)):
                positions = shard.matrix.select(token, ranks)
                doc_indices = (
                    np.searchsorted(shard.offsets, positions, side="right") - 1
                )
                offsets_in_doc = positions - shard.offsets[doc_indices]
                yield {
                    "position": shard.start + positions,
                    "doc_id": shard.doc_ids.take(doc_indices),
                    "offset": offsets_in_doc,
                }

        return _map_shards(
            self._shards, find_occurrences, "position long, doc_id long, offset long"
        )


def _build_library_encoder(definition: str) -> PieceEncoder:
    tokenizer = load_tokenizer(definition)
    # Skip post-processing: with no special tokens to add, it would only compute offsets.
    tokenizer.post_processor = None

    def encode(pieces: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                pieces, add_special_tokens=False
            )
        ]

    return PieceEncoder(tokenizer, encode, MAX_REMEMBERED_PIECES)


def _build_shard_row(
    offset: int,
    doc_ids: Sequence[list],
    doc_lengths: Sequence[np.ndarray],
    token_ids: Sequence[np.ndarray],
) -> pa.RecordBatch:
    matrix = WaveletMatrix.of(np.concatenate(token_ids))
    planes, ranks = matrix.to_bytes()
    return pa.record_batch(
        {
            "offset": [offset],
            "n_tokens": [matrix.length],
            "doc_ids": pa.array(
                [[doc_id for chunk in doc_ids for doc_id in chunk]],
                pa.list_(pa.int64()),
            ),
            "doc_ends": [lengths_to_offsets(np.concatenate(doc_lengths))[1:]],
            "planes": [planes],
            "ranks": [ranks],
        }
    )


def _map_shards(
    shards_df: DataFrame, shard_fn: Callable[[Shard], Iterator[dict]], schema: str
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            buffers = (row[name].as_buffer() for name in ("planes", "ranks"))
            matrix = WaveletMatrix.from_bytes(row["n_tokens"].as_py(), *buffers)
            offsets = np.append(0, row["doc_ends"].values.to_numpy())
            yield from map(
                pa.record_batch,
                shard_fn(
                    Shard(row["start"].as_py(), row["doc_ids"].values, offsets, matrix)
                ),
            )

    return map_batches(shards_df, process_batches, schema)


def _batched_range(start: int, end: int) -> Iterator[np.ndarray]:
    for batch_start in range(start, end, OCCURRENCES_PER_BATCH):
        yield np.arange(batch_start, min(batch_start + OCCURRENCES_PER_BATCH, end))
