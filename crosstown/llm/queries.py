"""Queries that run the corpus operators with default settings on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstown.llm import bpe
from crosstown.llm.decontamination import find_contamination
from crosstown.llm.exact_dedup import DigestIndex
from crosstown.llm.html_extraction import extract_main_text, fit_block_labeller
from crosstown.llm.licenses import fit_license_model, scan_licenses
from crosstown.llm.minmax_hash import Similarity
from crosstown.llm.near_dedup import near_duplicate_groups
from crosstown.llm.pieces import read_tokenizer
from crosstown.llm.sharding import assign_shards
from crosstown.llm.token_shards import TokenShards, write_token_shards
from crosstown.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from crosstown.llm.url_filter import fit_url_model, classify_urls, label_by_terms
from crosstown.operators.frames import get_shuffle_partitions
from crosstown.scratch import scratch_path, store
from crosstown.sources.tables import read_table, repartition_small_scan

HOLDOUT_PREDICATE = "coalesce(crc32(binary(string(doc_id))) % 3 = 1, false)"
SHARDS = 16
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
URL_RULES = """
VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
       ('org', '/fr/', 'allow') AS rules (host, path, verdict)
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Labels for a third of the ids are held out for evaluation."""
    docs = _read_documents(spark, data_dir)
    scored_df = score_toxicity(docs, train_toxicity_model(docs, data_dir))
    return scored_df.selectExpr(
        "doc_id", f"{HOLDOUT_PREDICATE} AS held_out", "score", "predicted"
    )


def mixed_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards with equal row counts, including each one's size and checksum for verification."""
    doc_stats_df = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "source",
        "octet_length(coalesce(text, '')) + 1L AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
    )
    return assign_shards(store(doc_stats_df).frame, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained when deduplicating on whitespace-normalized text."""
    docs = read_table(spark, data_dir, "documents")
    dedup_results_df = create_digest_index(docs).add(docs)
    return dedup_results_df.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page URL as allowed or blocked. The tree model's labels come from blocked terms in host names."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    classified_df = classify_urls(
        pages, spark.sql(URL_RULES), fit_url_model(label_by_terms(pages))
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents with at least 80% of a benchmark item's five-word shingles, one row per document and item."""
    return find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking texts at 85% three-word shingle similarity."""
    return near_duplicate_groups(
        _read_documents(spark, data_dir), Similarity(shingle_words=3, threshold=0.85)
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards, then read them back and return each document's position and checksum."""
    path = scratch_path(spark, "token-shards")
    write_token_shards(
        read_table(spark, data_dir, "documents"), path, read_tokenizer(BYTE_TOKENIZER)
    )
    stored_df = TokenShards(spark, path).documents(packed=True)
    return stored_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    round_trip_df = bpe.round_trip(
        _read_documents(spark, data_dir), read_tokenizer(WORD_TOKENIZER)
    )
    return with_token_digests(round_trip_df).drop("ids", "decoded")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = repartition_small_scan(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extract_main_text(pages, fit_block_labeller(pages)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license families mentioned in each document, with the matching paragraphs."""
    docs = _read_documents(spark, data_dir)
    return scan_licenses(docs, fit_license_model(docs)).drop("text")


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels outside the holdout set."""
    return fit_toxicity(
        docs,
        read_table(docs.sparkSession, data_dir, "labels").filter(
            f"NOT {HOLDOUT_PREDICATE}"
        ),
    )


def create_digest_index(docs: DataFrame) -> DigestIndex:
    """Create an empty index in the shared scratch directory, with one bucket per shuffle partition."""
    return DigestIndex(
        docs.sparkSession,
        scratch_path(docs.sparkSession, "digests"),
        get_shuffle_partitions(docs),
    )


def with_token_digests(round_trip_df: DataFrame) -> DataFrame:
    """Add `n_tokens` and SHA-256 digests of the `ids` (as space-separated decimals) and the `decoded` text."""
    return round_trip_df.withColumns(
        {
            "n_tokens": F.size("ids").cast("long"),
            "ids_sha256": F.sha2(
                F.array_join(F.col("ids").cast("array<string>"), " "), 256
            ),
            "decoded_sha256": F.sha2("decoded", 256),
        }
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "documents")).select(
        "doc_id", "text"
    )
