"""Corpus preparation for language model training: filtering, deduplication, tokenization and sharding.

Operators take a DataFrame of documents (`doc_id`, `text`) or pages (`url`, `html`). Unless
documented otherwise, null text is treated as empty, duplicate rows are processed independently,
empty input gives empty output, and extra columns pass through regardless of their names. An input
column with the same name as an output column is overwritten.
"""
