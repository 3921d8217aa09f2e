"""Shared training utilities for the small models: bounded sampling and an Adam optimizer."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstown.operators.frames import unique_column_name


def bounded_sample(df: DataFrame, key: Column, limit: int) -> DataFrame:
    """Return one row for each of the `limit` keys with the lowest hashes, regardless of partitioning.

    A prefilter passes only about twice that many rows from the scan. Duplicate keys are no more likely to be sampled.
    """
    hash_col = unique_column_name("draw", df)
    hashed_df = df.withColumn(hash_col, F.xxhash64(key))
    approx_key_count = hashed_df.agg(F.approx_count_distinct(hash_col)).first()[0]
    fraction = (2 * limit + 100) / max(approx_key_count, 1)
    candidates_df = hashed_df.filter(F.col(hash_col) / 2.0**64 + 0.5 <= fraction)
    return (
        candidates_df.dropDuplicates([hash_col])
        .orderBy(hash_col)
        .limit(limit)
        .drop(hash_col)
    )


class Adam:
    """In-place Adam optimizer (Kingma and Ba, 2015) whose learning rate decays linearly to zero over `steps`."""

    def __init__(
        self, parameters: dict[str, np.ndarray], learning_rate: float, steps: int
    ):
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = steps
        self._means = {name: np.zeros_like(value) for name, value in parameters.items()}
        self._squares = {
            name: np.zeros_like(value) for name, value in parameters.items()
        }
        self._taken = 0

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        learning_rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            direction = (
                first_moment
                / (1 - 0.9**self._taken)
                / (np.sqrt(second_moment / (1 - 0.99**self._taken)) + 1e-8)
            )
            self._parameters[name] -= learning_rate * direction
