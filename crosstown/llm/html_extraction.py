"""Extract the main text of web pages using neural sequence labelling (Leonhardt et al., 2020).

A page is represented as a sequence of leaf blocks, each encoded as a vector of its tag path and hashed
words. A bidirectional LSTM processes the sequence and classifies each block as main content or boilerplate.

No manual labels are needed. The model is trained on sampled pages whose markup identifies the main content,
augmented with synthetic layouts of the same texts, so it generalizes to pages without semantic markup.
"""

import math
import random
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstown.llm.batches import map_column, lengths_to_offsets
from crosstown.llm.html_blocks import FEATURES, block_features, extract_leaf_blocks
from crosstown.llm.html_layouts import generate_synthetic_page
from crosstown.llm.lstm import BiLstm, fit_lstm
from crosstown.llm.training import bounded_sample
from crosstown.scratch import store

# Pages are split into windows of this many blocks during training only.
WINDOW_BLOCKS = 96
WINDOWS_PER_PAGE = 4
# Longer words are excluded from synthetic pages.
MAX_WORD_LENGTH = 40


def fit_block_labeller(pages: DataFrame, max_pages: int = 500, seed: int = 0) -> BiLstm:
    """Train the block labeller on up to `max_pages` sampled pages and about twice as many synthetic pages.

    At most `WINDOWS_PER_PAGE * max_pages` block windows are collected to the driver for training.
    """
    empty_page = pages.sparkSession.range(1, numPartitions=1).select(
        F.lit("").alias("html")
    )
    sample = store(
        bounded_sample(pages.select("html"), F.col("html"), max_pages).union(empty_page)
    )
    layouts_per_page = math.ceil(2 * max_pages / sample.rows)

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for html in (html for batch in batches for html in batch["html"]):
            yield pa.RecordBatch.from_pylist(
                list(_training_windows(html.as_py() or "", layouts_per_page, seed))
            )

    utf8_pages = sample.frame.select(F.make_valid_utf8("html").alias("html"))
    examples = utf8_pages.mapInArrow(generate_windows, "features binary, labels binary")
    training_rows = (
        examples.orderBy(F.xxhash64("features"))
        .limit(WINDOWS_PER_PAGE * max_pages)
        .collect()
    )
    sequences = [
        np.frombuffer(row.features, np.uint8).reshape(-1, FEATURES)
        for row in training_rows
    ]
    return fit_lstm(
        sequences,
        [np.frombuffer(row.labels, np.uint8) for row in training_rows],
        seed=seed,
    )


def extract_main_text(pages: DataFrame, labeller: BiLstm) -> DataFrame:
    """Replace the `html` column with `text`: the main content blocks in page order, joined by single spaces.

    The whole page is processed, even if it is very long or malformed. Null input and pages without main
    content yield an empty string. No shuffle is required.
    """

    def extract_batch(html_batch: pa.Array) -> list[pa.Array]:
        parsed_pages = [extract_leaf_blocks(html) for html in html_batch.to_pylist()]
        features = block_features(
            [block for blocks in parsed_pages for block in blocks]
        )
        logits = labeller.logits(
            np.split(
                features,
                lengths_to_offsets([len(blocks) for blocks in parsed_pages])[1:-1],
            )
        )
        content_blocks = (
            compress(blocks, page_logits > 0)
            for blocks, page_logits in zip(parsed_pages, logits)
        )
        return [
            pa.array(
                [" ".join(block.text for block in blocks) for blocks in content_blocks],
                pa.string(),
            )
        ]

    return map_column(
        pages.withColumn("html", F.make_valid_utf8("html")),
        "html",
        extract_batch,
        "text string",
    )


def _training_windows(
    html: str, num_layouts: int, seed: int
) -> Iterator[dict[str, bytes]]:
    """Yield training windows from a page's synthetic layouts, and from the page itself if its markup provides labels."""
    page_blocks = extract_leaf_blocks(html)
    labels = [block.looks_main for block in page_blocks]
    content_texts = [block.text for block in page_blocks if block.looks_main] or [
        block.text for block in page_blocks if not block.linked_share
    ]
    words = [
        word
        for text in content_texts
        for word in text.split()
        if len(word) <= MAX_WORD_LENGTH
    ]
    rng = random.Random(f"{seed}:{html}")
    synthetic_pages = [generate_synthetic_page(words, rng) for _ in range(num_layouts)]
    for blocks, labels in (
        [*synthetic_pages, (page_blocks, labels)] if any(labels) else synthetic_pages
    ):
        for start in range(0, len(blocks), WINDOW_BLOCKS):
            window = slice(start, start + WINDOW_BLOCKS)
            yield {
                "features": block_features(blocks[window]).tobytes(),
                "labels": bytes(labels[window]),
            }
