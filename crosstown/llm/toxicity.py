"""Toxicity scoring with a bag-of-subwords classifier (Joulin et al., 2017; Bojanowski et al., 2017).

A text is represented by the mean embedding of its subwords: each word, plus its character n-grams with
word boundary markers. A linear softmax layer, trained jointly with the embeddings, maps that mean to a
score. An unseen misspelling still shares most n-grams, and so their embeddings, with the original word.

Only subwords associated with the label get an embedding; the rest are treated as zero vectors.
This feature selection keeps the model small and prevents overfitting to rare words.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstown.llm.batches import (
    WordBatch,
    arrow_udf_column,
    list_array,
    map_batches,
    map_column,
    mix64,
    lengths_to_offsets,
    to_python_list,
    concat_ranges,
    iter_slices,
    split_words,
)
from crosstown.llm.training import Adam, bounded_sample
from crosstown.operators.frames import aggregate
from crosstown.scratch import Checkpoint, store

THRESHOLD = 0.7
NGRAM_LENGTHS = range(3, 8)
# Neutral subwords added to every bag (about 30 words), so a single n-gram cannot dominate a very short text.
PADDING = 400


@dataclass(frozen=True)
class Training:
    """Training hyperparameters. The first three fields limit the data collected for local training."""

    max_examples: int = 20_000
    max_subwords: int = 10_000
    # Maximum number of (example, subword) entries. The least informative subwords are dropped to fit.
    max_entries: int = 3_000_000
    # Minimum likelihood-ratio statistic for selecting a subword; 10.8 corresponds to p = 0.001.
    min_evidence: float = 10.8
    dimensions: int = 16
    steps: int = 800
    batch_size: int = 512
    learning_rate: float = 0.05
    # L2 regularization strength, relative to the loss summed over all examples.
    penalty: float = 0.03
    seed: int = 0


class Bags(NamedTuple):
    """A sparse (CSR) matrix of relative subword frequencies, with one row per text."""

    subwords: np.ndarray
    shares: np.ndarray
    offsets: np.ndarray

    @property
    def text_numbers(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def take(self, row_indices: np.ndarray) -> "Bags":
        lengths = np.diff(self.offsets)[row_indices]
        entry_indices = concat_ranges(self.offsets[row_indices], lengths)
        return Bags(
            self.subwords[entry_indices],
            self.shares[entry_indices],
            lengths_to_offsets(lengths),
        )

    def average(self, vectors: np.ndarray) -> np.ndarray:
        """Return the mean subword vector of each text."""
        return _sum_by_group(
            self.text_numbers,
            self.shares[:, None] * vectors[self.subwords],
            len(self.offsets) - 1,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The hashes of the `subwords`, their `embeddings`, and the softmax layer for (clean, toxic)."""

    subwords: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, bags: Bags) -> np.ndarray:
        # The layer is linear, so it is applied to each embedding once rather than to each text's average.
        logits = bags.average(self.embeddings @ self.weights) + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def scores(self, texts: pa.Array) -> pa.Array:
        chunk_scores = [
            self.probabilities(_build_bags(texts[row_slice], self.subwords))[:, 1]
            for row_slice in iter_slices(texts)
        ]
        return pa.array(np.concatenate([np.empty(0), *chunk_scores]))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: Training = Training()
) -> ToxicityModel:
    """Fit a model on the full texts of a sample of the documents in `labels` (`doc_id`, `toxic`).

    Labels other than 0 and 1 are ignored. Identical texts are deduplicated into one example, toxic if any
    of its labels is. With no labels every score is 0.5; with a single class, scores are biased toward it.
    """
    valid_labels_df = aggregate(
        labels.filter("int(toxic) IN (0, 1)"), ["doc_id"], toxic="max(int(toxic))"
    )
    sampled_labels_df = bounded_sample(
        valid_labels_df, F.col("doc_id"), config.max_examples
    )
    labelled_df = docs.selectExpr("doc_id", "coalesce(text, '') AS text").join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    deduplicated_df = aggregate(labelled_df, ["text"], toxic="max(toxic)")
    examples = store(
        deduplicated_df.withColumn("text", F.make_valid_utf8("text")),
        toxic="count_if(toxic = 1)",
    )

    subwords, llr_scores = _select_top_subwords(examples, config)
    bags, targets = _collect_bags(examples.frame, subwords)
    return _descend(subwords, llr_scores, bags, targets, config)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a `score` from 0 to 1 for each full text, and `predicted`, which is 1 if the score is at least `threshold`.

    A null or empty text scores the same as one with no in-vocabulary subwords. Requires no shuffle.
    """
    scored_df = docs.withColumn("score", _score(docs, model))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, with their columns unchanged."""
    return docs.filter(_score(docs, model) < threshold)


def _score(docs: DataFrame, model: ToxicityModel) -> Column:
    return arrow_udf_column(docs, model.scores, "double", F.make_valid_utf8("text"))


def _words(texts: pa.Array) -> WordBatch:
    words = split_words(texts)
    return words._replace(
        distinct=pc.utf8_lower(pc.ascii_trim(words.distinct, string.punctuation))
    )


def _hash_subwords(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield parallel arrays of word indices and subword hashes that together cover every subword."""
    nonempty_indices = np.flatnonzero(pc.utf8_length(words).to_numpy())
    if not len(nonempty_indices):
        return
    marked_words = [
        f"<{word}>" for word in to_python_list(words.take(nonempty_indices))
    ]
    lengths = np.fromiter(map(len, marked_words), np.int64)
    code_points = np.frombuffer("".join(marked_words).encode("utf-32-le"), np.uint32)
    word_indices = np.repeat(nonempty_indices.astype(np.int32), lengths)
    positions = concat_ranges(np.zeros_like(lengths), lengths).astype(np.uint64)
    yield nonempty_indices, np.add.reduceat(
        mix64(mix64(positions << np.uint64(32) | code_points)),
        lengths_to_offsets(lengths)[:-1],
    ).view(np.int64)

    hashes = mix64(code_points.astype(np.uint64))
    for length in range(2, NGRAM_LENGTHS.stop):
        hashes = mix64(hashes[:-1] + code_points[length - 1 :])
        if length in NGRAM_LENGTHS:
            valid_starts = np.flatnonzero(
                word_indices[: len(hashes)] == word_indices[length - 1 :]
            )
            yield word_indices[valid_starts], hashes[valid_starts].view(np.int64)


def _count_subwords_per_text(
    words: WordBatch, word_indices: np.ndarray, subword_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each text's words into subwords, returning `text << 32 | subword` entries and their counts."""
    order = np.argsort(word_indices, kind="stable")
    subwords_per_word = np.bincount(word_indices, minlength=len(words.distinct))
    text_word_keys, counts = np.unique(
        (words.text_numbers << 32 | words.codes)[subwords_per_word[words.codes] > 0],
        return_counts=True,
    )
    word_codes = text_word_keys & 0xFFFFFFFF
    expanded_ids = subword_ids[order][
        concat_ranges(
            lengths_to_offsets(subwords_per_word)[word_codes],
            subwords_per_word[word_codes],
        )
    ]
    return np.repeat(
        text_word_keys - word_codes, subwords_per_word[word_codes]
    ) | expanded_ids, np.repeat(counts.astype(np.int32), subwords_per_word[word_codes])


def _build_bags(texts: pa.Array, vocabulary: np.ndarray) -> Bags:
    words = _words(texts)
    vocab_hashes = pa.array(vocabulary)
    subwords_per_word = np.zeros(len(words.distinct))
    matched_word_indices = [np.empty(0, np.int32)]
    subword_ids = [np.empty(0, np.int32)]
    for word_indices, hashes in _hash_subwords(words.distinct):
        subwords_per_word += np.bincount(word_indices, minlength=len(subwords_per_word))
        vocab_indices = pc.index_in(hashes, vocab_hashes).fill_null(-1).to_numpy()
        matched_word_indices.append(word_indices[vocab_indices >= 0])
        subword_ids.append(vocab_indices[vocab_indices >= 0])
    entries, counts = _count_subwords_per_text(
        words, np.concatenate(matched_word_indices), np.concatenate(subword_ids)
    )
    entries, group_ids = np.unique(entries, return_inverse=True)
    text_totals = (
        np.bincount(words.text_numbers, subwords_per_word[words.codes], len(texts))
        + PADDING
    )
    frequencies = np.bincount(group_ids, counts) / text_totals[entries >> 32]
    offsets = np.searchsorted(entries >> 32, np.arange(len(texts) + 1))
    return Bags(
        (entries & 0xFFFFFFFF).astype(np.int32), frequencies.astype(np.float32), offsets
    )


def _count_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts per chunk: how many `texts` contain each subword, and how many of those are `toxic`."""
    # A text has several times as many subwords as bytes, so use smaller chunks than usual.
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"], share=0.25)
    ):
        words = _words(chunk["text"])
        if hashed_subwords := list(_hash_subwords(words.distinct)):
            word_indices, hashes = map(np.concatenate, zip(*hashed_subwords))
            encoded = pa.array(hashes).dictionary_encode()
            entries = _count_subwords_per_text(
                words, word_indices, encoded.indices.to_numpy()
            )[0]
            entries.sort()
            subword_ids, text_indices = (
                entries[np.append(True, entries[1:] != entries[:-1])]
                .view("<i4")
                .reshape(-1, 2)
                .T
            )
            is_toxic = chunk["toxic"].to_numpy().astype(bool)[text_indices]
            toxic_counts = np.bincount(
                subword_ids[is_toxic], minlength=len(encoded.dictionary)
            )
            yield pa.record_batch(
                {
                    "subword": encoded.dictionary,
                    "texts": np.bincount(subword_ids),
                    "toxic": toxic_counts,
                }
            )


def _select_top_subwords(
    examples: Checkpoint, config: Training
) -> tuple[np.ndarray, np.ndarray]:
    """Return the subwords most associated with the label and their log-likelihood ratio (LLR; Dunning, 1993)."""
    n_total = examples.rows
    n_toxic = examples.measures["toxic"]

    def sum_xlogx_sql(*counts: str | int) -> str:
        return (
            "("
            + " + ".join(f"({count}) * ln(greatest({count}, 1))" for count in counts)
            + ")"
        )

    cells_expr = sum_xlogx_sql(
        "toxic",
        "texts - toxic",
        f"{n_toxic} - toxic",
        f"{n_total - n_toxic} - texts + toxic",
    )
    marginals_expr = sum_xlogx_sql(
        "texts", f"{n_total} - texts", n_toxic, n_total - n_toxic
    )
    partial_counts_df = map_batches(
        examples.frame, _count_subwords, "subword long, texts long, toxic long"
    )
    top_subwords = (
        aggregate(
            partial_counts_df, ["subword"], texts="sum(texts)", toxic="sum(toxic)"
        )
        .selectExpr(
            "subword",
            "texts",
            f"2 * ({cells_expr} - {marginals_expr} + {sum_xlogx_sql(n_total)}) AS evidence",
        )
        .filter(F.col("evidence") >= config.min_evidence)
        .orderBy(F.desc("evidence"), "subword")
        .limit(config.max_subwords)
        .toArrow()
    )
    within_limit = np.cumsum(top_subwords["texts"].to_numpy()) <= config.max_entries
    return (
        top_subwords["subword"].to_numpy()[within_limit],
        top_subwords["evidence"].to_numpy()[within_limit],
    )


def _collect_bags(
    examples_df: DataFrame, vocabulary: np.ndarray
) -> tuple[Bags, np.ndarray]:
    def featurize(texts: pa.Array) -> list[pa.Array]:
        bags = _build_bags(texts, vocabulary)
        return [
            list_array(bags.subwords, bags.offsets),
            list_array(bags.shares, bags.offsets),
        ]

    hashed_df = examples_df.withColumn("draw", F.xxhash64("text"))
    bags_df = map_column(
        hashed_df, "text", featurize, "subwords array<int>, shares array<float>"
    )
    table = bags_df.toArrow().sort_by("draw")
    subword_ids, frequencies = (
        pc.list_flatten(table[name]).to_numpy() for name in ("subwords", "shares")
    )
    offsets = lengths_to_offsets(pc.list_value_length(table["shares"]).to_numpy())
    return Bags(subword_ids, frequencies, offsets), table["toxic"].to_numpy()


def _descend(
    subwords: np.ndarray,
    llr_scores: np.ndarray,
    bags: Bags,
    targets: np.ndarray,
    config: Training,
) -> ToxicityModel:
    """Jointly train the embeddings and softmax layer by minibatch gradient descent on the cross-entropy loss."""
    rng = np.random.default_rng(config.seed)
    parameters = {
        "embeddings": np.zeros((len(subwords), config.dimensions)),
        "weights": rng.normal(0, config.dimensions**-0.5, (config.dimensions, 2)),
        "bias": np.log(np.bincount(targets, minlength=2) + 1.0),
    }
    model = ToxicityModel(subwords, **parameters)
    if not len(subwords):
        return model

    # Relative frequencies are tiny, so scale them up for training, more so for subwords with a higher LLR.
    feature_scale = PADDING * np.sqrt(llr_scores / llr_scores.max())
    bags = bags._replace(shares=bags.shares * feature_scale[bags.subwords])
    weight_decay = config.penalty / len(targets)
    optimizer = Adam(parameters, config.learning_rate, config.steps)
    for _ in range(config.steps):
        batch_indices = rng.choice(
            len(targets), min(config.batch_size, len(targets)), replace=False
        )
        batch = bags.take(batch_indices)
        logit_grads = (
            model.probabilities(batch) - np.eye(2)[targets[batch_indices]]
        ) / len(batch_indices)
        subword_grads = _sum_by_group(
            batch.subwords,
            batch.shares[:, None] * logit_grads[batch.text_numbers],
            len(subwords),
        )
        optimizer.step(
            {
                "embeddings": subword_grads @ model.weights.T
                + weight_decay * model.embeddings,
                "weights": model.embeddings.T @ subword_grads
                + weight_decay * model.weights,
                "bias": logit_grads.sum(axis=0),
            }
        )
    return ToxicityModel(
        subwords, model.embeddings * feature_scale[:, None], model.weights, model.bias
    )


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_ids, column, n_groups) for column in values.T]
    )
