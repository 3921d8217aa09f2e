"""Reference tokenization, hashing, ranking and exactly solved logistic regression in NumPy."""

import math
import re

import numpy as np


def tokenize(text):
    tokens = re.split("[ \t\n\v\f\r]", text.lower())
    while text and tokens and not tokens[-1]:
        tokens.pop()
    return tokens


def murmur3(data, seed=42):
    """Return the signed 32-bit x86 MurmurHash3 of `data`."""

    def rotate_left(value, bits):
        value %= 2**32
        return (value << bits | value >> (32 - bits)) % 2**32

    state = seed
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51, 15)
            * 0x1B873593
            % 2**32
        )
        if len(block) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) % 2**32
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor % 2**32
    return state - 2**32 * (state >> 31)


def is_finite_list(values, length):
    return (
        values is not None
        and len(values) == length
        and all(v is not None and math.isfinite(v) for v in values)
    )


def to_dense(vector, dim):
    """Convert a dense or sparse vector to a list of components, or return None if it is invalid."""
    if vector is None or vector["dim"] != dim:
        return None
    indices = range(dim) if vector["indices"] is None else vector["indices"]
    if not is_finite_list(vector["entries"], len(indices)) or len(
        set(indices) & set(range(dim))
    ) != len(indices):
        return None
    entries = dict(zip(indices, vector["entries"]))
    return [entries.get(index, 0.0) for index in range(dim)]


def mean_ranks(values):
    sorted_values = np.sort(values)
    return (
        np.searchsorted(sorted_values, values, "left")
        + np.searchsorted(sorted_values, values, "right")
        + 1
    ) / 2


def correlations(matrix):
    """Yield (i, j, Pearson correlation) for each pair of matrix columns."""
    has_variance = [len(set(column)) > 1 for column in matrix.T]
    for i, a in enumerate(matrix.T):
        for j, b in enumerate(matrix.T):
            is_defined = has_variance[i] and has_variance[j]
            yield i, j, (
                1.0
                if i == j
                else float(np.corrcoef(a, b)[0, 1]) if is_defined else None
            )


def chi_square_tail(statistic, dof):
    """Return the chi-square upper-tail probability, using the finite series for integer degrees of freedom."""
    half_statistic = statistic / 2
    if dof == 0 or half_statistic == 0:
        return 1.0
    powers = np.arange(dof % 2 / 2, dof / 2)
    return dof % 2 * math.erfc(half_statistic**0.5) + sum(
        math.exp(k * math.log(half_statistic) - half_statistic - math.lgamma(k + 1))
        for k in powers
    )


def chi_square_independence(values, labels):
    """Return the statistic, degrees of freedom and p-value for the full contingency table of values by labels."""
    rows, columns = (
        np.unique(column, return_inverse=True)[1] for column in (values, labels)
    )
    observed = np.zeros((rows.max() + 1, columns.max() + 1))
    np.add.at(observed, (rows, columns), 1)
    expected = np.outer(observed.sum(1), observed.sum(0)) / observed.sum()
    dof = int(rows.max() * columns.max())
    statistic = float(((observed - expected) ** 2 / expected).sum()) if dof else 0.0
    return statistic, dof, chi_square_tail(statistic, dof)


def area_under_curve(labels, scores):
    is_positive = np.array(labels) == 1
    num_pos = is_positive.sum()
    num_neg = (~is_positive).sum()
    return (
        mean_ranks(np.array(scores))[is_positive].sum() - num_pos * (num_pos + 1) / 2
    ) / (num_pos * num_neg)


class LogisticModel:
    """Logistic regression fitted by Newton's method.

    Minimises mean log loss plus 0.005 times the sum of squared standardised coefficients.
    """

    def __init__(self, features, labels):
        self.features = np.array(features, float)
        self.labels = np.array(labels, int)
        self.mean, self.deviation = self.features.mean(0), self.features.std(0, ddof=1)
        inputs = self._standardised(self.features)
        num_classes = self.labels.max() + 1
        num_cols = inputs.shape[1]
        # A binary model's weights are split into two opposite half-magnitude vectors, so double the L2 penalty.
        penalty = np.tile(
            [1e-10] + [0.02 if num_classes == 2 else 0.01] * (num_cols - 1), num_classes
        )
        self.weights = np.zeros((num_classes, num_cols))
        for _ in range(25):
            probs = self.predict(self.features)
            gradient = (
                (probs - np.eye(num_classes)[self.labels]).T @ inputs
            ).ravel() / len(inputs)
            blocks = [
                [
                    (inputs.T * (probs[:, a] * ((a == b) - probs[:, b]))) @ inputs
                    for b in range(num_classes)
                ]
                for a in range(num_classes)
            ]
            hessian = np.block(blocks) / len(inputs) + np.diag(penalty)
            self.weights -= np.linalg.solve(
                hessian, gradient + penalty * self.weights.ravel()
            ).reshape(num_classes, num_cols)

    def predict(self, features):
        margins = self._standardised(np.array(features, float)) @ self.weights.T
        exp_margins = np.exp(margins - margins.max(1, keepdims=True))
        return exp_margins / exp_margins.sum(1, keepdims=True)

    def objective(self, intercept, coefficients):
        """Evaluate the binary objective for weights on the original feature scale."""
        margins = self.features @ coefficients + intercept
        loss = np.logaddexp(0, margins) - self.labels * margins
        return loss.mean() + 0.005 * ((coefficients * self.deviation) ** 2).sum()

    def minimum(self):
        intercept, *standardised = self.weights[1] - self.weights[0]
        coefficients = standardised / np.where(
            self.deviation > 0, self.deviation, np.inf
        )
        return self.objective(intercept - self.mean @ coefficients, coefficients)

    def _standardised(self, features):
        scaled = (features - self.mean) / np.where(
            self.deviation > 0, self.deviation, np.inf
        )
        return np.column_stack([np.ones(len(features)), scaled])
