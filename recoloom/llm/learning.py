"""Shared utilities for the lightweight classifiers: sparse features, minibatch sampling and AdaGrad."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from recoloom.operators.arrays import (
    lengths_to_offsets,
    concat_ranges,
    ship_module_with_tasks,
    whole,
)

ship_module_with_tasks(__name__)

FEATURES_SCHEMA = "struct<columns: array<int>, values: array<float>>"


class CsrMatrix(NamedTuple):
    """A matrix in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def from_entries(
        cls,
        rows: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
        shape: tuple[int, int],
    ):
        """Build a matrix from its non-zero entries, which must be sorted by row."""
        return cls(
            lengths_to_offsets(np.bincount(rows, minlength=shape[0])),
            np.int32(columns),
            np.float32(values),
            shape[1],
        )

    @classmethod
    def from_arrow(cls, features: pa.ChunkedArray, width: int):
        """Build a matrix from an Arrow column matching :data:`FEATURES_SCHEMA`."""
        columns, values = whole(features).flatten()
        entries = (list_array.flatten().to_numpy() for list_array in (columns, values))
        return cls(lengths_to_offsets(columns.value_lengths()), *entries, width)

    def to_arrow(self) -> pa.StructArray:
        list_arrays = [
            pa.ListArray.from_arrays(self.offsets, entries)
            for entries in (self.columns, self.values)
        ]
        return pa.StructArray.from_arrays(list_arrays, ["columns", "values"])

    def dense(self, rows: np.ndarray) -> np.ndarray:
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        entry_indices = concat_ranges(self.offsets[rows], lengths)
        matrix = np.zeros((len(rows), self.width), np.float32)
        matrix[
            np.repeat(np.arange(len(rows)), lengths), self.columns[entry_indices]
        ] = self.values[entry_indices]
        return matrix


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def sample_minibatches(
    weights: np.ndarray, batch_size: int, steps: int, seed: int
) -> np.ndarray:
    """Sample a batch of example indices for each step, with probability proportional to ``weights``."""
    return np.random.default_rng(seed).choice(
        len(weights), (steps, batch_size), p=weights / weights.sum()
    )


def run_adagrad(
    parameters: Sequence[np.ndarray],
    compute_gradients: Callable[[np.ndarray], Sequence[np.ndarray]],
    batches: np.ndarray,
    rates: Sequence[float],
) -> None:
    """Update ``parameters`` in place with AdaGrad, using a separate learning rate for each."""
    accumulators = [np.full_like(parameter, 1e-6) for parameter in parameters]
    for batch in batches:
        for parameter, gradient, accumulator, rate in zip(
            parameters, compute_gradients(batch), accumulators, rates
        ):
            accumulator += gradient**2
            parameter -= rate * gradient / np.sqrt(accumulator)
