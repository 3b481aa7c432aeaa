"""Executor-side conversions between Arrow columns and NumPy matrices."""

import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

MAX_ELEMENTS_PER_BATCH = 500_000


def ship_module_with_tasks(module_name: str) -> None:
    """Register a module to be pickled by value, so executors don't need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


ship_module_with_tasks(__name__)


def whole(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return a column as one contiguous array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty ``array<double>`` column of equal-length vectors to a matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray) and vectors.num_chunks == 1:
        vectors = vectors.chunk(0)
    return whole(vectors).flatten().to_numpy().reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an ``array<double>`` column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def without_vectors(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Copy all columns except ``vector``. An input batch's columns share one buffer, so freeing it requires a copy."""
    return batch.drop_columns("vector").take(np.arange(len(batch)))


def concat_batches(batches: Iterable[pa.RecordBatch]) -> pa.Table:
    """Concatenate batches without retaining them. :func:`to_matrix` is zero-copy on the result's ``vector`` column."""
    vector_buffer, metadata_batches = bytearray(), []
    for batch in filter(len, batches):
        vector_buffer += to_matrix(batch["vector"]).data
        metadata_batches.append(without_vectors(batch))
    table = pa.Table.from_batches(metadata_batches)
    return table.append_column(
        "vector", to_vectors(np.frombuffer(vector_buffer).reshape(len(table), -1))
    )


def split_batches_by_elements(
    batches: Iterable[pa.RecordBatch], list_col: str
) -> Iterator[pa.RecordBatch]:
    """Split batches to bound the number of elements in ``list_col``, not counting each output batch's first row."""
    for batch in batches:
        cumulative_lengths = (
            pc.list_value_length(batch[list_col]).fill_null(0).to_numpy().cumsum()
        )
        starts = np.flatnonzero(
            np.diff(cumulative_lengths // MAX_ELEMENTS_PER_BATCH, prepend=-1)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch[start:end]


def normalize_rows(matrix: np.ndarray, min_norm: float = 0.0) -> np.ndarray:
    """L2-normalize each row. Rows whose norm is zero or below ``min_norm`` become zeros."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where((norms > 0) & (norms >= min_norm), norms, np.inf)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def random_normal_rows(
    seeds: pa.Array | pa.ChunkedArray | list[int], width: int
) -> np.ndarray:
    """Generate one row of standard normal values per 64-bit seed, determined only by that seed."""
    return np.stack(
        [
            np.random.default_rng(int(seed) % 2**64).standard_normal(width)
            for seed in np.asarray(seeds)
        ]
    )
