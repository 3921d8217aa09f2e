"""Document helpers: text digests, row keys, tokenization and key-based row filtering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstown.operators.frames import unique_column_name
from crosstown.operators.skew import count_groups, lookup_join
from crosstown.scratch import SizedCheckpoint, checkpoint_lookup

TEXT_DIGEST = "unhex(sha2(coalesce(text, ''), 256))"
# Identifies rows even when IDs are null or duplicated. Rows with the same key are interchangeable.
ROW_KEY = "named_struct('doc_id', doc_id, 'text', xxhash64(text))"


def normalized_words(text_expr: str) -> str:
    """Return a SQL expression that splits text into lowercase alphanumeric words. Null yields an empty array."""
    return f"array_remove(split(lower(coalesce({text_expr}, '')), r'[^a-z\\p{{L}}\\p{{N}}\\p{{M}}]+'), '')"


def filter_by_keys(
    docs: DataFrame, key_expr: str, lookup: SizedCheckpoint, how: str
) -> DataFrame:
    """Return the documents whose `key_expr` is (`left_semi`) or is not (`left_anti`) in the first column of `lookup`.

    The texts are not shuffled as long as the lookup table is small.
    """
    key_col = unique_column_name("key", docs)
    keys = SizedCheckpoint(
        lookup.frame.select(lookup.frame[0].alias(key_col)), lookup.measures
    )
    return lookup_join(
        docs.withColumn(key_col, F.expr(key_expr)), keys, [key_col], how
    ).drop(key_col)


def filter_kept_rows(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the rows of `docs` marked as `kept` in `keep_flags`, unchanged.

    `keep_flags` must have a `row_key` for every row of `docs`. Among rows with the same key, either none,
    one or all may be kept.
    """
    keys_with_drops = count_groups(
        keep_flags, ["row_key"], "kept < count", kept="count_if(kept)"
    )
    unaffected_docs = filter_by_keys(docs, ROW_KEY, keys_with_drops, "left_anti")
    duplicate_keys = checkpoint_lookup(keys_with_drops.frame.filter("kept > 0"))
    if not duplicate_keys.rows:
        return unaffected_docs
    key_col = unique_column_name("key", docs)
    duplicate_docs = filter_by_keys(
        docs, ROW_KEY, duplicate_keys, "left_semi"
    ).withColumn(key_col, F.expr(ROW_KEY))
    return unaffected_docs.union(duplicate_docs.dropDuplicates([key_col]).drop(key_col))
