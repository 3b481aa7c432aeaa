"""Lanczos basis for a matrix with few enough columns to broadcast one vector per column.

The rows are packed once into one block per task, so subsequent passes never shuffle the matrix.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from recoloom.operators.arrays import (
    random_normal_rows,
    ship_module_with_tasks,
    to_vectors,
    whole,
)
from recoloom.operators.lineage import materialize
from recoloom.session import estimate_task_count

ship_module_with_tasks(__name__)

MIN_BLOCK_ENTRIES = 30_000
MAX_BLOCK_ENTRIES = 4_000_000

# Partial products are emitted in chunks. If they are too large to collect, they are summed on the executors first.
MIN_SLAB_VALUES = 4096
MAX_FETCHED_BYTES = 64 * 2**20

BLOCK_SCHEMA = "ids array<string>, entries binary"
CHUNK_SCHEMA = "slab bigint, numbers binary"
ENTRY_DTYPE = np.dtype([("row", np.int32), ("column", np.int32), ("value", np.float64)])


def num_row_partitions(spark: SparkSession, entries: int) -> int:
    """Return the number of row partitions for a matrix with the given number of entries."""
    return estimate_task_count(spark, entries, MIN_BLOCK_ENTRIES, MAX_BLOCK_ENTRIES)


@dataclass(frozen=True)
class BroadcastBasis:
    """Packed row blocks of A, its sorted column ids, and a driver-side basis with one row per column id."""

    blocks: DataFrame
    block_count: int
    column_ids: Broadcast
    tall: np.ndarray

    @classmethod
    def random(
        cls, matrix_df: DataFrame, columns: pa.Table, width: int
    ) -> "BroadcastBasis":
        """Pack the matrix and initialize ``width`` random vectors from the per-column ``seed`` in ``columns``."""
        spark = matrix_df.sparkSession
        columns = columns.sort_by("column")
        ids_bc = spark.sparkContext.broadcast(whole(columns["column"]))
        block_count = num_row_partitions(spark, pc.sum(columns["count"]).as_py())
        # Even the densest row has at most one entry per column, so block sizes stay bounded.
        blocks = matrix_df.repartition(block_count, "row").mapInArrow(
            lambda batches: _pack_block(batches, ids_bc.value), BLOCK_SCHEMA
        )
        return cls(
            materialize(blocks),
            block_count,
            ids_bc,
            random_normal_rows(columns["seed"], width),
        )

    @property
    def width(self) -> int:
        return self.tall.shape[1]

    def inner(self, start: int) -> np.ndarray:
        return self.tall.T @ self.tall[:, start:]

    def recombined(self, start: int, weights: np.ndarray) -> "BroadcastBasis":
        return replace(
            self, tall=np.hstack([self.tall[:, :start], self.tall @ weights])
        )

    def extended(self, start: int) -> "BroadcastBasis":
        """Append A'A times the vectors from ``start`` onward, summing per-block partial products in one pass."""
        basis_bc = self._share(start)
        chunk_size = max(
            MIN_SLAB_VALUES, self.tall[:, start:].size // (4 * self.block_count)
        )

        def compute_partial_products(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, rows, columns, values in _unpack_blocks(batches):
                product = np.empty_like(basis_bc.value)
                for i, vector in enumerate(basis_bc.value):
                    row_sums = np.bincount(rows, values * vector[columns])
                    product[i] = np.bincount(
                        columns, values * row_sums[rows], len(vector)
                    )
                for offset in range(0, product.size, chunk_size):
                    yield _pack_chunk(
                        offset, product.ravel()[offset : offset + chunk_size]
                    )

        chunks = self.blocks.mapInArrow(compute_partial_products, CHUNK_SCHEMA)
        if self.block_count * self.tall[:, start:].nbytes > MAX_FETCHED_BYTES:
            chunks = chunks.repartition("slab").mapInArrow(_merge_chunks, CHUNK_SCHEMA)
        product = np.concatenate(
            list(_sum_by_offset(chunks.toArrow().to_batches()).values())
        )
        basis_bc.destroy()
        return replace(
            self, tall=np.hstack([self.tall, product.reshape(-1, len(self.tall)).T])
        )

    def column_vectors(self) -> DataFrame:
        """Return the basis as a DataFrame of ``id`` and ``vector``."""
        ids_bc, basis_bc = self.column_ids, self._share()

        def lookup_vectors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = to_vectors(basis_bc.value.T[batch["id"].to_numpy()])
                yield pa.record_batch(
                    {"id": ids_bc.value.take(batch["id"]), "vector": vectors}
                )

        indices_df = self.blocks.sparkSession.range(
            0, len(self.tall), 1, ceil(len(self.tall) / MIN_BLOCK_ENTRIES)
        )
        return indices_df.mapInArrow(lookup_vectors, "id string, vector array<double>")

    def row_vectors(self) -> DataFrame:
        """Project the rows of A onto the basis."""
        basis_bc = self._share()

        def project_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ids, rows, columns, values in _unpack_blocks(batches):
                projected = np.stack(
                    [
                        np.bincount(rows, values * vector[columns])
                        for vector in basis_bc.value
                    ],
                    axis=1,
                )
                yield from pa.table(
                    {"id": ids, "vector": to_vectors(projected)}
                ).to_batches(max_chunksize=10_000)

        return self.blocks.mapInArrow(project_rows, "id string, vector array<double>")

    def _share(self, start: int = 0) -> Broadcast:
        return self.blocks.sparkSession.sparkContext.broadcast(
            np.ascontiguousarray(self.tall[:, start:].T)
        )


def _pack_block(
    batches: Iterator[pa.RecordBatch], column_ids: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Pack a partition's entries into one block, sorted so that floating-point sums are deterministic."""
    if batches := list(batches):
        table = pa.Table.from_batches(batches).sort_by(
            [("row", "ascending"), ("column", "ascending")]
        )
        rows = whole(table["row"]).dictionary_encode()
        fields = rows.indices, pc.index_in(table["column"], column_ids), table["value"]
        entries = np.rec.fromarrays(
            [field.to_numpy() for field in fields], dtype=ENTRY_DTYPE
        )
        ids = pa.ListArray.from_arrays([0, len(rows.dictionary)], rows.dictionary)
        yield pa.record_batch({"ids": ids, "entries": [entries.tobytes()]})


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for ids, packed in zip(batch["ids"], batch["entries"]):
            entries = np.frombuffer(packed.as_buffer(), ENTRY_DTYPE)
            yield ids.values, entries["row"].astype(np.intp), entries["column"].astype(
                np.intp
            ), entries["value"].copy()


def _pack_chunk(offset: int, numbers: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"slab": [offset], "numbers": [numbers.tobytes()]})


def _sum_by_offset(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
    totals = {}
    for batch in batches:
        for offset, chunk in zip(batch["slab"].to_pylist(), batch["numbers"]):
            totals[offset] = totals.get(offset, 0.0) + np.frombuffer(chunk.as_buffer())
    return dict(sorted(totals.items()))


def _merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        _pack_chunk(offset, total) for offset, total in _sum_by_offset(batches).items()
    )
