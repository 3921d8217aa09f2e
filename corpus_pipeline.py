"""Corpus pipeline: filter toxic documents, deduplicate, decontaminate and tokenize.

Each stage consumes the previous stage's output. Results are materialized as Parquet in the cluster's
shared scratch directory and read back, so losing an executor does not recompute earlier stages.
"""

from pyspark.sql import DataFrame, SparkSession

from crosstown.llm import bpe, queries
from crosstown.llm.decontamination import drop_contaminated
from crosstown.llm.near_dedup import drop_near_duplicates
from crosstown.llm.pieces import read_tokenizer
from crosstown.llm.toxicity import drop_toxic
from crosstown.scratch import scratch_path
from crosstown.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score 0.7 or higher under a toxicity model trained on the `labels` table."""
    return drop_toxic(docs, queries.train_toxicity_model(docs, sf_dir))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the document with the smallest id."""
    return queries.create_digest_index(docs).drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingles, similarity threshold 0.8)."""
    return drop_near_duplicates(docs)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token `ids`, the token count, and digests of the ids and the decoded text."""
    encoded = bpe.round_trip(docs, read_tokenizer(queries.WORD_TOKENIZER))
    return queries.with_token_digests(encoded).drop("decoded")


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark_items),
    ("bpe", as_tokens),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Null texts are treated as empty; empty input gives empty output."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
