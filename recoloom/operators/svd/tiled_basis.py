"""Lanczos basis for a matrix with too many columns to broadcast. Only small inner products are collected to the driver.

A is split once into *tiles* of complete rows, stored in partitions (*stripes*) that are never shuffled again. The basis
is stored as *panels*, the vectors added by one pass, each split into *blocks* of a few thousand columns of A. All
panels are co-partitioned, so cogrouping them needs no shuffle either.

In each pass, a task multiplies a *slice* of a few new vectors by a streamed group of stripes (a *band*). Each vector is
therefore shuffled once to distribute it and once per band to aggregate the result, regardless of the number of stripes.
"""

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct

from recoloom.functions.arithmetic import floor_div
from recoloom.operators.arrays import (
    random_normal_rows,
    ship_module_with_tasks,
    to_vectors,
    whole,
)
from recoloom.operators.joins import broadcast_if_small, join_dimension
from recoloom.operators.lineage import materialize, materialize_rdd, compute_stats
from recoloom.operators.ordered import row_numbers
from recoloom.operators.svd.broadcast_basis import num_row_partitions
from recoloom.session import estimate_task_count

ship_module_with_tasks(__name__)

BLOCK_COLUMNS = 4096
BLOCKS_PER_TASK = 4
TILE_ENTRIES = 500_000
# Small enough for the intermediate products to fit in the CPU cache.
ENTRY_BATCH_SIZE = 16_384
# Soft limit: a slice always holds at least one vector.
SLICE_BYTES = 16 * 2**20
# A band outputs one value per column and vector, so it should aggregate about this many entries per output value.
BAND_ENTRIES_PER_COLUMN = 32
MIN_BANDS = 2
# Sort key that places the ids of a block or tile before its numeric arrays.
HEAD = -1

TILE_SCHEMA = "ids array<string>, rows binary, columns binary, values binary"
VECTOR_SCHEMA = "id string, vector array<double>"

# (first row id, all row ids, row indices, column indices, values). Ids stay pickled until they are joined to their
# vectors, as strings use five times the memory. Entries are sorted by column to keep vector reads sequential.
Tile = tuple[str, bytes, np.ndarray, np.ndarray, np.ndarray]
# Task input for each stripe in its band: ((slice id, array with one row per vector), the stripe's tiles).
JoinedBlock = tuple[tuple[int, np.ndarray], list[Tile]]
# Linear combinations not yet applied to the panels. They are applied lazily on read to avoid rewriting blocks.
PendingUpdates = tuple[tuple[int, np.ndarray], ...]


def _pack_tile(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    entries = pa.Table.from_batches(batches)
    rows = whole(entries["row"]).dictionary_encode()
    column_order = pc.sort_indices(entries["position"]).to_numpy()
    fields = {
        "rows": rows.indices,
        "columns": entries["position"],
        "values": entries["value"],
    }
    packed = {
        name: [field.to_numpy()[column_order].tobytes()]
        for name, field in fields.items()
    }
    return pa.record_batch(
        {"ids": pa.ListArray.from_arrays([0, len(rows.dictionary)], rows.dictionary)}
        | packed
    )


def _split_into_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack row-sorted entries into tiles, splitting only at row boundaries."""
    buffered = []
    for batch in batches:
        last_row_start = pc.index(batch["row"], batch["row"][-1]).as_py()
        if last_row_start and sum(map(len, buffered)) + last_row_start >= TILE_ENTRIES:
            yield _pack_tile([*buffered, batch[:last_row_start]])
            buffered, batch = [], batch[last_row_start:]
        buffered.append(batch)
    if buffered:
        yield _pack_tile(buffered)


def _downcast(numbers: np.ndarray) -> np.ndarray:
    """Downcast counts and indices to the smallest lossless unsigned dtype. Return other arrays unchanged."""
    if numbers.min() >= 0 and numbers.max() < 2**32:
        narrowed = numbers.astype(np.min_scalar_type(int(numbers.max())))
        if np.array_equal(narrowed, numbers):
            return narrowed
    return numbers


def _unpack_tile(packed: Row) -> Tile:
    ids, rows, columns, values = packed
    entries = (
        np.frombuffer(rows, np.int32),
        np.frombuffer(columns, np.int32),
        np.frombuffer(values),
    )
    return ids[0], pickle.dumps(ids), *map(_downcast, entries)


def _values_sorted_by_key(pairs: Iterable[tuple]) -> list:
    """Return the values of key-value pairs in key order, which keeps floating-point sums deterministic."""
    return [value for _, value in sorted(pairs, key=itemgetter(0))]


def _apply_pending_updates(
    pending: PendingUpdates, panels: Iterable[tuple[int, np.ndarray]]
) -> np.ndarray:
    matrix = np.hstack(_values_sorted_by_key(panels))
    for start, weights in pending:
        matrix = np.hstack([matrix[:, :start], matrix @ weights])
    return matrix


def _scatter_add(
    out: np.ndarray,
    targets: np.ndarray,
    sources: np.ndarray,
    values: np.ndarray,
    vector: np.ndarray,
) -> None:
    """Accumulate ``values * vector[sources]`` into ``out[targets]`` in place."""
    for start in range(0, len(values), ENTRY_BATCH_SIZE):
        batch = slice(start, start + ENTRY_BATCH_SIZE)
        # Unpickled arrays have their own dtype instance, which would disable the np.add.at fast path without the view.
        np.add.at(
            out,
            targets[batch],
            (values[batch] * vector.take(sources[batch])).view(float),
        )


def _multiply_tile(tile: Tile, vector: np.ndarray) -> np.ndarray:
    *_, rows, columns, values = tile
    product = np.zeros(int(rows.max()) + 1)
    _scatter_add(product, rows, columns, values, vector)
    return product


def _partial_gram_product(
    partition_id: int, joined_blocks: Iterator[JoinedBlock]
) -> Iterator[tuple]:
    """Yield one band's partial product of G and a slice, keyed by block id."""
    products = None
    for (slice_id, vectors), tiles in joined_blocks:
        products = np.zeros(vectors.shape) if products is None else products
        for vector, product in zip(vectors, products):
            for tile in tiles:
                *_, rows, columns, values = tile
                _scatter_add(
                    product, columns, rows, values, _multiply_tile(tile, vector)
                )
    if products is not None:
        for block_id, offset in enumerate(range(0, products.shape[1], BLOCK_COLUMNS)):
            yield block_id, (
                (slice_id, partition_id),
                (slice_id, products[:, offset : offset + BLOCK_COLUMNS]),
            )


def _total(partial_products: Iterable[tuple]) -> np.ndarray:
    slice_totals = {}
    for slice_id, product in _values_sorted_by_key(partial_products):
        slice_totals[slice_id] = slice_totals.get(slice_id, 0.0) + product
    return np.vstack(list(slice_totals.values())).T


def _project(joined_block: JoinedBlock) -> Iterator[tuple]:
    """Multiply each tile by a slice, keyed by the tile's first row id. The first slice also emits the row ids."""
    (slice_id, vectors), tiles = joined_block
    for tile in tiles:
        first_id, ids, *_ = tile
        if not slice_id:
            yield first_id, (HEAD, ids)
        yield first_id, (
            slice_id,
            np.column_stack([_multiply_tile(tile, vector) for vector in vectors]),
        )


def _pack_vectors(parts: Iterable[tuple]) -> tuple[list[str], bytes]:
    ids, *arrays = _values_sorted_by_key(parts)
    return pickle.loads(ids), np.hstack(arrays).tobytes()


def _unpack_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, packed in (row for batch in batches for row in zip(*batch.columns)):
        matrix = np.frombuffer(packed.as_buffer()).reshape(len(ids), -1)
        yield pa.record_batch({"id": ids.values, "vector": to_vectors(matrix)})


@dataclass
class TiledBasis:
    """The stripes of A in ``bands``, its column ids by block, and materialized (``stored``) and lazy (``fresh``) panels.

    Each basis panel is keyed by the offset of its first vector and is an RDD of ``(block id, (offset, values))``.
    """

    spark: SparkSession
    bands: RDD
    column_ids: RDD
    column_count: int
    width: int
    stored: dict[int, RDD]
    fresh: dict[int, RDD]
    pending: PendingUpdates = ()

    @classmethod
    def random(
        cls, matrix_df: DataFrame, columns: DataFrame, width: int
    ) -> "TiledBasis":
        """Tile the matrix and initialize ``width`` random vectors from the per-column ``seed`` in ``columns``."""
        spark = matrix_df.sparkSession
        columns = row_numbers(materialize(columns), [], ["column"], "position", start=0)
        stats = compute_stats(columns, entries=F.sum("count"))
        # The slice is resent with every stripe, so a stripe should be at least as large as a vector.
        stripe_count = min(
            num_row_partitions(spark, stats.entries), stats.entries // stats.rows
        )
        band_count = max(
            MIN_BANDS, stats.entries // (BAND_ENTRIES_PER_COLUMN * stats.rows)
        )
        num_block_partitions = estimate_task_count(
            spark, ceil(stats.rows / BLOCK_COLUMNS), 1, BLOCKS_PER_TASK
        )

        indexed_df = join_dimension(
            matrix_df,
            broadcast_if_small(columns.select("column", "position")),
            "column",
            "inner",
        )
        entries_df = indexed_df.select(
            "row", col("position").cast("int"), col("value").cast("double")
        )
        partitioned_df = entries_df.repartition(
            max(stripe_count, band_count), "row"
        ).sortWithinPartitions("row", "position")
        stripes = materialize_rdd(
            spark,
            partitioned_df.mapInArrow(_split_into_tiles, TILE_SCHEMA)
            .rdd.map(_unpack_tile)
            .glom(),
        )

        block_columns = sort_array(collect_list(struct("position", "column", "seed")))
        blocks_df = columns.groupBy(floor_div(col("position"), BLOCK_COLUMNS)).agg(
            block_columns["column"], block_columns["seed"]
        )
        keyed_rdd = blocks_df.rdd.map(lambda block: (block[0], block[1:]))
        blocks = materialize_rdd(spark, keyed_rdd.partitionBy(num_block_partitions))
        ids = blocks.mapValues(lambda block: (HEAD, pickle.dumps(block[0])))
        random_panel = blocks.mapValues(
            lambda block: (0, random_normal_rows(block[1], width))
        )
        return cls(
            spark,
            stripes.coalesce(band_count),
            ids,
            stats.rows,
            width,
            {},
            {0: random_panel},
        )

    def inner(self, start: int) -> np.ndarray:
        return (
            self._blocks()
            .values()
            .map(lambda numbers: numbers.T @ numbers[:, start:])
            .treeReduce(np.add)
        )

    def recombined(self, start: int, weights: np.ndarray) -> "TiledBasis":
        return replace(
            self,
            pending=(*self.pending, (start, weights)),
            width=start + weights.shape[1],
        )

    def extended(self, start: int) -> "TiledBasis":
        """Extend the basis in one pass over the tiles. The new panel is read from shuffle files until recombined."""
        offset = self.width
        partial_products = self._meetings(start).mapPartitionsWithIndex(
            _partial_gram_product
        )
        panel = partial_products.groupByKey(
            self.column_ids.getNumPartitions()
        ).mapValues(lambda parts: (offset, _total(parts)))
        return replace(self, fresh={offset: panel}, width=2 * offset - start)

    def column_vectors(self) -> DataFrame:
        """Return the basis as a DataFrame of ``id`` and ``vector``."""
        self._settle()
        return self._as_table(
            self._side_by_side(self.column_ids, *self.stored.values())
        )

    def row_vectors(self) -> DataFrame:
        """Project the rows of A onto the basis."""
        row_count = self.bands.map(
            lambda tiles: sum(len(pickle.loads(tile[1])) for tile in tiles)
        ).sum()
        num_partitions = estimate_task_count(
            self.spark, 8 * self.width * row_count, 1, SLICE_BYTES
        )
        return self._as_table(
            self._meetings(0).flatMap(_project).groupByKey(num_partitions)
        )

    def _side_by_side(self, *panels: RDD) -> RDD:
        return reduce(RDD.union, panels).groupByKey(self.column_ids.getNumPartitions())

    def _blocks(self) -> RDD:
        """Return each block's values across all panels, with pending updates applied."""
        panels = self._side_by_side(*self.stored.values(), *self.fresh.values())
        return panels.mapValues(partial(_apply_pending_updates, self.pending))

    def _panel_of(self, position: int) -> int:
        return max(
            offset for offset in (*self.stored, *self.fresh) if offset <= position
        )

    def _settle(self) -> None:
        """Materialize new and updated vectors as one panel, and clean up their shuffle dependencies."""
        if dirty_offsets := [*self.fresh, *(start for start, _ in self.pending)]:
            offset = self._panel_of(min(dirty_offsets))
            panel = materialize_rdd(
                self.spark,
                self._blocks().mapValues(lambda numbers: (offset, numbers[:, offset:])),
            )
            for lazy_panel in self.fresh.values():
                lazy_panel.cleanShuffleDependencies(blocking=True)
            unchanged = {
                position: stored_panel
                for position, stored_panel in self.stored.items()
                if position < offset
            }
            self.stored, self.fresh, self.pending = unchanged | {offset: panel}, {}, ()

    def _meetings(self, start: int) -> RDD:
        """Cross join slices of the vectors from ``start`` onward with the stripes, using one task per slice and band."""
        self._settle()
        offset = self._panel_of(start)
        num_vectors = self.width - start
        min_slices = ceil(
            self.spark.sparkContext.defaultParallelism / self.bands.getNumPartitions()
        )
        num_slices = min(
            num_vectors,
            max(min_slices, ceil(8 * self.column_count * num_vectors / SLICE_BYTES)),
        )

        def split_into_slices(block: tuple) -> Iterator[tuple]:
            vectors = _apply_pending_updates((), block[1])[:, start - offset :].T.copy()
            return (
                (slice_id, (block[0], chunk))
                for slice_id, chunk in enumerate(np.array_split(vectors, num_slices))
            )

        panels = self._side_by_side(
            *(panel for position, panel in self.stored.items() if position >= offset)
        )
        return (
            panels.flatMap(split_into_slices)
            .groupByKey(num_slices)
            .mapValues(partial(_apply_pending_updates, ()))
            .cartesian(self.bands)
        )

    def _as_table(self, grouped_rdd: RDD) -> DataFrame:
        """Convert grouped ids and value arrays to a DataFrame of ``id`` and ``vector``."""
        packed_df = self.spark.createDataFrame(
            grouped_rdd.values().map(_pack_vectors),
            "ids array<string>, numbers binary",
            verifySchema=False,
        )
        return packed_df.mapInArrow(_unpack_vectors, VECTOR_SCHEMA)
