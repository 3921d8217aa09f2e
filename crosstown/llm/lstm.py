"""A bidirectional LSTM for binary sequence labelling, implemented in NumPy.

Sequences are byte arrays with one row per timestep. A dense layer embeds each row, an LSTM processes the
embeddings in each direction, and a logistic output layer takes a timestep's embedding and both hidden states.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from crosstown.llm.training import Adam

# Timesteps per inference batch, including padding.
STEPS_PER_BATCH = 8192


@dataclass(frozen=True)
class BiLstm:
    """Bidirectional LSTM parameters.

    `cells` and `cell_bias` have one layer per direction: the input, forget and output gates, then the candidate.
    """

    embedding: np.ndarray
    embedding_bias: np.ndarray
    cells: np.ndarray
    cell_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(cls, n_features: int, width: int, rng: np.random.Generator) -> "BiLstm":
        def init(*shape: int) -> np.ndarray:
            return rng.normal(0, (2 * width) ** -0.5, shape).astype(np.float32)

        cell_bias = np.zeros((2, 1, 4 * width), np.float32)
        cell_bias[..., width : 2 * width] = 1
        cell_weights = init(2, 2 * width, 4 * width)
        return cls(
            init(n_features, width),
            init(width),
            cell_weights,
            cell_bias,
            init(3 * width),
            init(1),
        )

    def logits(self, sequences: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return the logit of every timestep. Sequences are batched by similar length and never truncated."""
        results = [np.empty(0)] * len(sequences)
        pending = sorted(
            (i for i, sequence in enumerate(sequences) if len(sequence)),
            key=lambda i: -len(sequences[i]),
        )
        while pending:
            batch_size = max(1, STEPS_PER_BATCH // len(sequences[pending[0]]))
            batch, pending = pending[:batch_size], pending[batch_size:]
            logits = _ForwardPass(self, [sequences[i] for i in batch]).logits
            for batch_index, i in enumerate(batch):
                results[i] = logits[: len(sequences[i]), batch_index]
        return results

    def gradients(
        self, sequences: Sequence[np.ndarray], labels: Sequence[np.ndarray]
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the mean cross-entropy over all timesteps by backpropagation through time."""
        return _ForwardPass(self, sequences, remember=True).backward(labels)


def fit_lstm(
    sequences: Sequence[np.ndarray],
    labels: Sequence[np.ndarray],
    width: int = 24,
    steps: int = 600,
    batch_size: int = 16,
    seed: int = 0,
) -> BiLstm:
    rng = np.random.default_rng(seed)
    model = BiLstm.random(sequences[0].shape[1], width, rng)
    optimiser = Adam(vars(model), 0.02, steps)
    lengths = np.array([len(sequence) for sequence in sequences])
    batches: list[np.ndarray] = []
    for _ in range(steps):
        if not batches:
            # Batch sequences of similar length together to reduce padding.
            order = np.argsort(lengths * rng.uniform(1, 3, len(lengths)))
            batches = np.array_split(order, max(1, len(order) // batch_size))
        batch = batches.pop(rng.integers(len(batches)))
        optimiser.step(
            model.gradients([sequences[i] for i in batch], [labels[i] for i in batch])
        )
    return model


class _ForwardPass:
    """Forward pass over one batch. Leading array axes are (timestep, sequence) or (timestep, direction, sequence)."""

    def __init__(
        self, model: BiLstm, sequences: Sequence[np.ndarray], remember: bool = False
    ):
        self._model = model
        self._inputs = _pad_sequences(sequences) / model.embedding.dtype.type(255)
        lengths = np.array([len(sequence) for sequence in sequences])
        steps = np.arange(len(self._inputs))[:, None]
        self._is_real = steps < lengths
        # This index reverses each sequence but keeps its padding at the end, where it cannot affect valid timesteps.
        self._mirror = np.where(self._is_real, lengths - 1 - steps, steps), np.arange(
            len(sequences)
        )

        embedded = np.tanh(
            np.tensordot(self._inputs, model.embedding, 1) + model.embedding_bias
        )
        width = embedded.shape[-1]
        states = np.stack([embedded, embedded[self._mirror]], axis=1)
        hidden = cell = np.zeros_like(states[0])
        self._tape = []
        for step in range(len(states)):
            cell_input = np.concatenate([states[step], hidden], axis=-1)
            preact = cell_input @ model.cells + model.cell_bias
            gates = _sigmoid(preact[..., :-width])
            candidate = np.tanh(preact[..., -width:])
            prev_cell = cell
            cell = gates[..., :width] * candidate + gates[..., width:-width] * cell
            states[step] = hidden = gates[..., -width:] * (tanh_cell := np.tanh(cell))
            if remember:
                self._tape.append((cell_input, gates, candidate, prev_cell, tanh_cell))
        self._top = np.concatenate(
            [embedded, states[:, 0], states[:, 1][self._mirror]], axis=-1
        )
        self.logits = self._top @ model.output + model.output_bias

    def backward(self, labels: Sequence[np.ndarray]) -> dict[str, np.ndarray]:
        model = self._model
        width = len(self._model.embedding_bias)
        d_logits = (
            (_sigmoid(self.logits) - _pad_sequences(labels))
            * self._is_real
            / int(self._is_real.sum())
        )
        d_embedded, d_forward, d_backward = np.split(
            d_logits[..., None] * model.output, 3, axis=-1
        )
        d_states = np.stack([d_forward, d_backward[self._mirror]], axis=1)

        d_cell_weights = np.zeros_like(model.cells)
        d_cell_bias = np.zeros_like(model.cell_bias)
        d_hidden = d_cell = np.zeros_like(d_states[0])
        for step, (cell_input, gates, candidate, prev_cell, tanh_cell) in reversed(
            list(enumerate(self._tape))
        ):
            d_hidden = d_hidden + d_states[step]
            d_cell = d_cell + d_hidden * gates[..., -width:] * (1 - tanh_cell**2)
            d_gates = np.concatenate(
                [d_cell * candidate, d_cell * prev_cell, d_hidden * tanh_cell], axis=-1
            )
            d_candidate = d_cell * gates[..., :width]
            d_preact = np.concatenate(
                [d_gates * gates * (1 - gates), d_candidate * (1 - candidate**2)],
                axis=-1,
            )
            d_cell_weights += cell_input.mT @ d_preact
            d_cell_bias += d_preact.sum(axis=1, keepdims=True)
            d_cell_input = d_preact @ model.cells.mT
            d_states[step], d_hidden = (
                d_cell_input[..., :width],
                d_cell_input[..., width:],
            )
            d_cell = d_cell * gates[..., width:-width]

        d_dense = (d_embedded + d_states[:, 0] + d_states[:, 1][self._mirror]) * (
            1 - self._top[..., :width] ** 2
        )
        return {
            "embedding": np.tensordot(self._inputs, d_dense, ([0, 1], [0, 1])),
            "embedding_bias": d_dense.sum(axis=(0, 1)),
            "cells": d_cell_weights,
            "cell_bias": d_cell_bias,
            "output": np.tensordot(d_logits, self._top, 2),
            "output_bias": d_logits.sum().reshape(1),
        }


def _pad_sequences(sequences: Sequence[np.ndarray]) -> np.ndarray:
    padded = np.zeros(
        (max(map(len, sequences)), len(sequences), *sequences[0].shape[1:]),
        sequences[0].dtype,
    )
    for batch_index, sequence in enumerate(sequences):
        padded[: len(sequence), batch_index] = sequence
    return padded


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
