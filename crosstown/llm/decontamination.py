"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

A benchmark item is contained in a document if most of its word shingles occur in that document. Jaccard
similarity is unsuitable because it approaches zero for long documents, so containment is used directly:

1. Items are partitioned by size, in powers of two (as in Zhu et al., "LSH Ensemble", 2016). Each gets
   a bottom-k MinHash sketch, whose length is tuned to the largest size in its partition.
2. A document's sketch holds all its shingle hashes up to the maximum hash in any item sketch, so it grows
   with the document. The fraction of an item's sketch found in it estimates containment (Broder, 1997).
3. A pair is a candidate unless more sketch hashes are missing than the threshold allows for the whole
   item. There are no false negatives, regardless of document length.
4. Candidate pairs are verified against the exact shingles.

Only DataFrame operations and SQL functions are used. Words are lowercased runs of letters and digits.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstown.llm.documents import TEXT_DIGEST, normalized_words, filter_by_keys
from crosstown.operators.frames import aggregate, union_all, with_columns_evaluated_once
from crosstown.operators.skew import count_groups, join_groups, lookup_join, salted_join
from crosstown.scratch import SizedCheckpoint, store, checkpoint_lookup

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Sketch hashes in addition to the number allowed to be missing. A candidate pair shares at least this many.
EXTRA_SKETCH_HASHES = 2
# Shingles that occur in more items than this (e.g. a standard instruction) get the lowest priority in a sketch.
COMMON_ITEMS = 8


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return one row for each document and each `benchmark` item (`item_id`, `text`) it contains.

    The output columns are `doc_id`, `item_id`, `n_shingles` (shingles in the item), `n_shared` (those also
    in the document) and their ratio `containment`, which is at least `threshold`. An item shorter than one
    shingle must match in full. Texts without words never match. Duplicate items count once, while duplicate
    documents are reported once per occurrence.
    """
    candidate_docs, matches = _find_matches(
        docs, _build_item_shingles(benchmark, shingle_words), threshold
    )
    item_ids = benchmark.selectExpr(
        f"{_item_key(normalized_words('text'))} AS item", "item_id"
    ).distinct()
    matches_with_ids = salted_join(matches, item_ids, ["item"])
    return salted_join(
        candidate_docs.select("doc_id", "digest"), matches_with_ids, ["digest"]
    ).selectExpr(
        "doc_id",
        "item_id",
        "n_shingles",
        "n_shared",
        "n_shared / n_shingles AS containment",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Drop the documents that `find_contamination` would flag and return the other rows unchanged."""
    _, matches = _find_matches(
        docs, _build_item_shingles(benchmark, shingle_words), threshold
    )
    return filter_by_keys(
        docs,
        TEXT_DIGEST,
        checkpoint_lookup(matches.select("digest").distinct()),
        "left_anti",
    )


def _item_key(words_expr: str) -> str:
    return f"unhex(sha2(array_join({words_expr}, ' '), 256))"


def _build_item_shingles(benchmark: DataFrame, shingle_words: int) -> SizedCheckpoint:
    """Checkpoint the distinct shingles of each distinct `item`, recording the set of shingle `widths`."""
    tokenized = (
        benchmark.selectExpr(f"{normalized_words('text')} AS words")
        .filter("size(words) > 0")
        .distinct()
    )
    items = with_columns_evaluated_once(
        tokenized,
        item=_item_key("words"),
        width=f"least(size(words), {shingle_words:d})",
    )
    shingles_expr = "transform(sequence(1, size(words) - width + 1), start -> slice(words, start, width))"
    shingles = with_columns_evaluated_once(
        items, shingles=f"array_distinct({shingles_expr})"
    ).selectExpr(
        "item",
        "width",
        "bigint(size(shingles)) AS n_shingles",
        "explode(shingles) AS shingle",
    )
    # xxhash64 returns the same hash for an array of words as for the words passed as separate arguments.
    hashed = shingles.withColumns(
        {"hash": F.xxhash64("shingle"), "shingle": F.array_join("shingle", " ")}
    )
    return checkpoint_lookup(hashed, widths="collect_set(width)")


def _max_missing_shingles(size_expr: str, threshold: float) -> str:
    """Return a SQL expression for the maximum number of an item's shingles a matching document may lack."""
    missing_fraction = 1 - Fraction(threshold).limit_denominator(10**6)
    return f"({size_expr} * {missing_fraction.numerator} div {missing_fraction.denominator})"


def _build_item_sketches(
    item_shingles: SizedCheckpoint, threshold: float
) -> SizedCheckpoint:
    """Build a bottom-k sketch per `item`, with the minimum number of matches for a candidate in `needs`."""
    common_hashes = count_groups(
        item_shingles.frame, ["hash"], f"count > {COMMON_ITEMS}"
    )
    sorted_hashes = aggregate(
        join_groups(item_shingles.frame, common_hashes, ["hash"], "left"),
        ["item", "n_shingles"],
        hashes="sort_array(collect_set(struct(coalesce(count, 0), hash))).hash",
    )
    partition_bound = "shiftleft(1L, int(ceil(log2(n_shingles))))"
    sketch_size = f"int({_max_missing_shingles(partition_bound, threshold)}) + {EXTRA_SKETCH_HASHES}"
    sketches = sorted_hashes.withColumn(
        "sketch", F.expr(f"slice(hashes, 1, {sketch_size})")
    ).selectExpr(
        "item",
        f"size(sketch) - {_max_missing_shingles('n_shingles', threshold)} AS needs",
        "explode(sketch) AS hash",
    )
    return checkpoint_lookup(sketches, ceiling="coalesce(max(hash), 0)")


def _explode_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Return the text `digest`, `hash` and `shingle` at each document position, using codegen-friendly expressions."""
    tokenized = with_columns_evaluated_once(
        docs.select("text"), digest=TEXT_DIGEST, words=normalized_words("text")
    )

    def explode_for_width(width: int) -> DataFrame:
        word_args = ", ".join(f"words[start + {offset}]" for offset in range(width))
        return (
            tokenized.filter(f"size(words) >= {width}")
            .selectExpr(
                "digest",
                "words",
                f"explode(sequence(0, size(words) - {width})) AS start",
            )
            .selectExpr(
                "digest",
                f"xxhash64({word_args}) AS hash",
                f"concat_ws(' ', {word_args}) AS shingle",
            )
        )

    return union_all(map(explode_for_width, sorted(widths)))


def _find_matches(
    docs: DataFrame, item_shingles: SizedCheckpoint, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate documents and the verified (`digest`, `item`) pairs."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    widths = item_shingles.measures["widths"] or [1]
    item_sketches = _build_item_sketches(item_shingles, threshold)
    doc_sketches = (
        _explode_shingles(docs, widths)
        .select("digest", "hash")
        .filter(F.col("hash") <= item_sketches.measures["ceiling"])
    )
    hits = lookup_join(doc_sketches, item_sketches, ["hash"]).distinct()
    candidate_pairs = store(
        hits.groupBy("digest", "item", "needs").count().filter("count >= needs")
    ).frame

    candidate_digests = checkpoint_lookup(candidate_pairs.select("digest").distinct())
    filtered_docs = filter_by_keys(
        docs.select("doc_id", "text"), TEXT_DIGEST, candidate_digests, "left_semi"
    )
    candidate_docs = store(
        filtered_docs.withColumn("digest", F.expr(TEXT_DIGEST))
    ).frame

    doc_shingles = lookup_join(
        _explode_shingles(candidate_docs, widths), item_shingles, ["hash"], "left_semi"
    ).select("digest", "shingle")
    expected_shingles = salted_join(
        candidate_pairs.select("digest", "item"), item_shingles.frame, ["item"]
    )
    shared_shingles = expected_shingles.join(
        doc_shingles.distinct(), ["digest", "shingle"]
    )
    shared_counts = aggregate(
        shared_shingles, ["digest", "item", "n_shingles"], n_shared="count(1)"
    )
    return (
        candidate_docs,
        store(
            shared_counts.filter(
                f"n_shingles - n_shared <= {_max_missing_shingles('n_shingles', threshold)}"
            )
        ).frame,
    )
