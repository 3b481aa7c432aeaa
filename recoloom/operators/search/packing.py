"""Sparse storage for candidate vectors, which are mostly zeros when built from one-hot features and text weights."""

from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa

from recoloom.operators.arrays import (
    concat_batches,
    lengths_to_offsets,
    concat_ranges,
    ship_module_with_tasks,
    to_matrix,
    without_vectors,
)

ship_module_with_tasks(__name__)

# Denser vectors save too little memory to justify unpacking them on every use.
MAX_DENSITY = 0.5
PACKED_COLUMNS = ("vector", "places", "width")


def pack_batches(batches: Iterable[pa.RecordBatch]) -> pa.Table:
    """Like :func:`concat_batches`, but use a lossless sparse encoding if the first batch is mostly zeros.

    In that encoding, ``vector`` holds the nonzero values, ``places`` their indices and ``width`` the number of dimensions.
    """
    batches = filter(len, batches)
    batch = next(batches)
    batches = chain(iter([batch]), batches)
    matrix = to_matrix(batch["vector"])
    if np.count_nonzero(matrix) >= MAX_DENSITY * matrix.size:
        return concat_batches(batches)

    num_dims = matrix.shape[1]
    all_indices = np.arange(num_dims, dtype=np.min_scalar_type(num_dims))
    values = bytearray()
    indices = bytearray()
    counts = []
    metadata_batches = []
    for batch in batches:
        matrix = to_matrix(batch["vector"])
        is_nonzero = matrix != 0
        values += matrix[is_nonzero].data
        indices += np.broadcast_to(all_indices, matrix.shape)[is_nonzero].data
        counts.append(is_nonzero.sum(axis=1))
        metadata_batches.append(without_vectors(batch))
    table = pa.Table.from_batches(metadata_batches)
    offsets = lengths_to_offsets(np.concatenate(counts))
    return (
        table.append_column(
            "vector", pa.ListArray.from_arrays(offsets, np.frombuffer(values))
        )
        .append_column(
            "places",
            pa.ListArray.from_arrays(
                offsets, np.frombuffer(indices, all_indices.dtype)
            ),
        )
        .append_column(
            "width", pa.array(np.full(len(table), num_dims, all_indices.dtype))
        )
    )


class PackedMatrix:
    """Zero-copy CSR view of the vectors in a table with ``places``. Indexing densifies only the requested rows."""

    def __init__(self, table: pa.Table):
        [values], [indices] = table["vector"].chunks, table["places"].chunks
        self.numbers = values.values.to_numpy()
        self.places = indices.values.to_numpy()
        self.offsets = values.offsets.to_numpy()
        self.shape = len(table), table["width"][0].as_py()

    def __getitem__(self, rows: np.ndarray) -> np.ndarray:
        counts = self.offsets[rows + 1] - self.offsets[rows]
        entries = concat_ranges(self.offsets[rows], counts)
        num_dims = self.shape[1]
        dense = np.zeros(len(rows) * num_dims)
        dense[
            np.repeat(np.arange(len(rows)) * num_dims, counts) + self.places[entries]
        ] = self.numbers[entries]
        return dense.reshape(len(rows), num_dims)
