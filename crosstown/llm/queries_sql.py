"""Reference implementations of selected queries in DuckDB SQL, using the same table names."""

EXACT_DUPLICATES = r"""
WITH digests AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id NULLS LAST) = 1 AS kept, text_sha256
FROM digests
WINDOW copies AS (PARTITION BY text_sha256)
"""

CONTAMINATED_DOCUMENTS = r"""
WITH item_words AS (
    SELECT DISTINCT item_id, regexp_extract_all(lower(text), '[\pL\pN\pM]+') AS words FROM benchmark
), items AS (
    SELECT row_number() OVER () AS item, item_id, least(len(words), 5) AS width, list_distinct(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 4, 1) + 1)]) AS shingles
    FROM item_words WHERE len(words) > 0
), wanted AS (
    SELECT item, item_id, len(shingles) AS n_shingles, unnest(shingles) AS shingle FROM items
), docs AS (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(lower(text), '[\pL\pN\pM]+') AS words FROM documents
), words AS (
    SELECT doc, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), runs AS (
    SELECT doc, doc_id, list(word) OVER (PARTITION BY doc ORDER BY place ROWS 4 PRECEDING) AS run FROM words
), present AS (
    SELECT DISTINCT doc, doc_id, array_to_string(run[-width:], ' ') AS shingle
    FROM runs JOIN (SELECT DISTINCT width FROM items) ON width <= len(run)
)
SELECT doc_id, item_id, n_shingles, count(*) AS n_shared, count(*) / n_shingles AS containment
FROM present JOIN wanted USING (shingle)
GROUP BY doc, doc_id, item, item_id, n_shingles
HAVING 5 * count(*) >= 4 * n_shingles
"""
