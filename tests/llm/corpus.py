"""Small synthetic corpora and pure-Python reference implementations of the operators."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

# Names that collide with the operators' intermediate and output columns, plus some that need quoting.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "salt",
    "count",
    "digest",
    "draw",
    "Node",
    "size",
    "words",
    "found",
    "row_key",
    "a.b",
    "x`y",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "It's  two spaces , I'LL say.\n\n\nThen\tmore \n x  ",
    "e\N{COMBINING ACUTE ACCENT} été ΟΔΟΣ İstanbul straße 漢字 😀👍🏽 \N{COMBINING ACUTE ACCENT}a",
    "nbsp\xa0 and \N{EM SPACE}\xa0 wide\N{IDEOGRAPHIC SPACE} space \x85 x \x1c y \x00 nul\x0b\x0c",
    "before  <|endoftext|>after<|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "12345 3.14 1,000 a1b2 ''s 's don't!!! ... a<b>c",
    "a" * 3001 + " " + "ab" * 2000 + "!" * 500,
]


def documents(spark, rows, partitions=3):
    """Build a (doc_id, text) DataFrame from pairs, or from texts with their zero-based index as the ID."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(partitions)


def with_conflicting_columns(df):
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def random_words(seed, length):
    """Return a list of random words that are unlikely to be generated by any other seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(4, 8)))
        for _ in range(length)
    ]


def shingle_set(text, shingle_size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def near_duplicate_rows(docs, shingle_size, threshold_percent):
    """Return (doc_id, n_shingles, component_id, kept) rows using the exact Jaccard similarity of texts sharing a shingle."""
    texts = list({text for _, text in docs})
    shingle_sets = [shingle_set(text, shingle_size) for text in texts]
    inverted_index = defaultdict(list)
    for text_index, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(text_index)
    overlaps = Counter()
    for text_indices, shingles in Counter(map(tuple, inverted_index.values())).items():
        for pair in combinations(text_indices, 2):
            overlaps[pair] += shingles

    groups = {text: {text} for text in texts}
    for (a, b), overlap in overlaps.items():
        if (
            100 * overlap
            >= threshold_percent
            * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            and texts[b] not in groups[texts[a]]
        ):
            merged = groups[texts[a]] | groups[texts[b]]
            groups.update(dict.fromkeys(merged, merged))
    ids_by_text = defaultdict(list)
    for doc_id, text in docs:
        ids_by_text[text] += [] if doc_id is None else [doc_id]
    shingle_counts = dict(zip(texts, map(len, shingle_sets)))
    min_ids = {
        text: min(
            (doc_id for member in groups[text] for doc_id in ids_by_text[member]),
            default=None,
        )
        for text in texts
    }
    component_ids = [
        min_ids[text] if shingle_counts[text] else doc_id for doc_id, text in docs
    ]
    return [
        (doc_id, shingle_counts[text], component_id, doc_id == component_id)
        for (doc_id, text), component_id in zip(docs, component_ids)
    ]
