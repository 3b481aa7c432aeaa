"""Truncated SVD using a broadcast or tiled basis, chosen by matrix size. The choice does not affect the factors."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from recoloom.operators.lineage import materialize
from recoloom.operators.summaries import empty_df
from recoloom.operators.svd.broadcast_basis import BroadcastBasis
from recoloom.operators.svd.lanczos import MAX_BLOCKS, leading_eigenvectors
from recoloom.operators.svd.tiled_basis import TiledBasis

# Oversampling makes the trailing requested components converge in fewer passes.
EXTRA_VECTORS = 30

# A broadcast basis is held on the driver, where it uses up to six times this much memory.
MAX_BROADCAST_BYTES = 16 * 2**20


@dataclass(frozen=True)
class Decomposition:
    """``matrix`` ~ U S V', largest singular value first. ``rows`` is U S and ``columns`` is V, as ``id`` and ``vector``."""

    singular_values: np.ndarray
    rows: DataFrame
    columns: DataFrame
    matrix: DataFrame


def truncated_svd(
    matrix_df: DataFrame,
    rank: int,
    seed: int = 42,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> Decomposition:
    """Compute the top ``min(rank, rows, columns)`` components of a sparse (``row``, ``column``, ``value``) matrix.

    Row and column ids must be non-null strings, and each (row, column) pair must be unique. The data is not centred.
    """
    matrix_df = materialize(matrix_df)
    width = rank + EXTRA_VECTORS
    max_columns = max_broadcast_bytes // (8 * width)
    columns_df = (
        matrix_df.groupBy("column")
        .count()
        .withColumn("seed", xxhash64(lit(seed), "column"))
    )
    columns = columns_df.limit(max(max_columns, MAX_BLOCKS * width) + 1).toArrow()
    if not len(columns):
        empty_vectors = empty_df(
            matrix_df.sparkSession, "id string, vector array<double>"
        )
        return Decomposition(np.zeros(0), empty_vectors, empty_vectors, matrix_df)

    entry_counts = columns["count"].to_numpy()
    # A column's entries are in distinct rows, so only count rows if every column has fewer than `rank` entries.
    capped_row_count = (
        rank
        if entry_counts.max() >= rank
        else matrix_df.select("row").distinct().limit(rank).count()
    )
    # With very few columns the basis would soon span the whole space, so start at full width and finish in one pass.
    width = len(columns) if len(columns) <= MAX_BLOCKS * width else width
    if len(columns) <= max_columns:
        initial_basis = BroadcastBasis.random(matrix_df, columns, width)
    else:
        initial_basis = TiledBasis.random(matrix_df, columns_df, width)
    eigenvalues, basis = leading_eigenvectors(
        initial_basis, min(rank, capped_row_count, len(columns))
    )
    return Decomposition(
        np.sqrt(eigenvalues), basis.row_vectors(), basis.column_vectors(), matrix_df
    )
