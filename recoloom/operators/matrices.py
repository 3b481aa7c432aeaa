"""Products of sparse and dense matrices stored as DataFrames.

A sparse matrix has the columns ``row``, ``column`` and ``value``. A dense one has ``id`` and ``vector``.
"""

from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    inline,
    isnotnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from recoloom.operators.arrays import (
    split_batches_by_elements,
    concat_batches,
    ship_module_with_tasks,
    to_matrix,
    whole,
)
from recoloom.operators.joins import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    join_dimension,
)
from recoloom.operators.lineage import materialize, compute_stats
from recoloom.session import get_default_task_count, estimate_task_count

ship_module_with_tasks(__name__)

# Vectors are summed in slices of at most this many elements to keep the aggregation within Spark's codegen limits.
MAX_SLICE = 48

MIN_STRIPE_ENTRIES = 30_000
MAX_STRIPE_ENTRIES = 1_000_000
MAX_STREAMED_ENTRIES = 8_000_000
MAX_ROW_ENTRIES = 250_000
# Per-task memory budget for a stripe's rows, and per-row overhead on top of the vector data, both in bytes.
MAX_HELD_BYTES, ROW_OVERHEAD = 128 * 2**20, 64
PRODUCTS_PER_BATCH = 10_000


class VectorTable:
    """A materialized table of ``id``, ``vector`` and optional extra columns, with size statistics."""

    def __init__(self, df: DataFrame):
        metadata = struct(*df.drop("vector").columns).cast("string")
        self.table = materialize(df)
        stats = compute_stats(
            self.table,
            width=F.max(size("vector")),
            other_bytes=F.sum(octet_length(metadata)),
        )
        self.count: int = stats.rows
        self.width: int = stats.width
        self.bytes: int = 8 * stats.width * stats.rows + stats.other_bytes

    def for_joining(self, max_broadcast_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
        """Add a broadcast or sort-merge join hint based on size. Spark's estimate assumes one element per vector."""
        return self.table.hint(
            "broadcast" if self.bytes <= max_broadcast_bytes else "merge"
        )


class StripedMatrix:
    """A sparse matrix partitioned into bounded row blocks (stripes), each needing a column's vector only once.

    ``table`` has one row per ``stripe`` and ``column`` with its ``entries``. A matrix row with more than
    ``max_row_entries`` entries is salted across several stripes, and its entries are flagged as ``split``.
    ``rows`` maps each ``row`` to every ``stripe`` it is assigned to.

    A task that streams the columns and holds only ``row_width`` values per row can process a much larger stripe,
    which reduces replication of the column vectors.
    """

    def __init__(
        self,
        sparse: DataFrame,
        max_row_entries: int = MAX_ROW_ENTRIES,
        row_width: int = 0,
    ):
        entry_counts = materialize(sparse.groupBy("row").count())
        stats = compute_stats(
            entry_counts, entries=F.sum("count"), longest=F.max("count")
        )
        max_entries = MAX_STREAMED_ENTRIES if row_width else MAX_STRIPE_ENTRIES
        min_stripes = estimate_task_count(
            sparse.sparkSession, stats.entries, MIN_STRIPE_ENTRIES, max_entries
        )
        self.count = max(
            min_stripes,
            ceil((8 * row_width + ROW_OVERHEAD) * stats.rows / MAX_HELD_BYTES),
        )
        self.has_split_rows: bool = stats.longest > max_row_entries
        num_splits = F.ceil(col("count") / max_row_entries)
        with_counts = join_dimension(
            sparse, broadcast_if_small(entry_counts.filter(num_splits > 1)), "row"
        )
        salt = zeroifnull(pmod(xxhash64("column"), num_splits))
        entries = collect_list(
            struct("row", "value", num_splits.isNotNull().alias("split"))
        ).alias("entries")
        self.table = materialize(
            with_counts.groupBy(self._stripe_of(salt), "column").agg(entries)
        )
        all_salts = explode(sequence(lit(0), least(num_splits, lit(self.count)) - 1))
        self.rows = entry_counts.withColumn("part", all_salts).select(
            self._stripe_of(col("part")), "row"
        )

    def _stripe_of(self, salt: Column) -> Column:
        return pmod(F.hash("row") + salt, lit(self.count)).cast("int").alias("stripe")

    @cached_property
    def _in_tasks(self) -> DataFrame:
        return materialize(self.table.repartitionById(self.count, "stripe"))

    def with_vectors(
        self, dense: VectorTable, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Join in each column's ``vector``, with one partition per stripe. Columns without a vector are dropped."""
        if dense.bytes <= max_broadcast_bytes:
            return _with_vectors(self._in_tasks, dense, max_broadcast_bytes)
        return _with_vectors(self.table, dense, max_broadcast_bytes).repartitionById(
            self.count, "stripe"
        )


def _with_vectors(
    columns: DataFrame, dense: VectorTable, max_broadcast_bytes: int
) -> DataFrame:
    vectors = dense.for_joining(max_broadcast_bytes).select(
        col("id").alias("column"), "vector"
    )
    return join_dimension(columns, vectors, "column", "inner")


def _slice_vectors(vectors: DataFrame, width: int) -> DataFrame:
    starts = sequence(lit(1), lit(max(width, 1)), lit(_slice_length(width)))
    sliced = vectors.withColumn("start", explode(starts))
    return sliced.withColumn("vector", F.slice("vector", "start", _slice_length(width)))


def _slice_length(width: int) -> int:
    return ceil(width / ceil(width / MAX_SLICE)) if width else 1


def _sum_slices(terms: DataFrame, width: int) -> DataFrame:
    """Sum the ``vector`` slices of each ``id``, weighted by ``value``, and reassemble the full vector."""
    sums = ", ".join(
        f"sum(value * get(vector, {position}))"
        for position in range(_slice_length(width))
    )
    slices = terms.groupBy("id", "start").agg(expr(f"array({sums})").alias("vector"))
    sorted_slices = sort_array(collect_list(struct("start", "vector")))["vector"]
    return slices.groupBy("id").agg(
        F.slice(flatten(sorted_slices), 1, width).alias("vector")
    )


def sum_vectors(vectors: DataFrame, width: int) -> DataFrame:
    """Sum the vectors of each ``id`` element-wise."""
    return _sum_slices(
        _slice_vectors(vectors, width).withColumn("value", lit(1.0)), width
    )


def multiply(
    sparse: DataFrame,
    dense: VectorTable,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Compute ``sparse @ dense`` as one vector per ``row``, skipping columns without a vector."""
    if dense.bytes > max_broadcast_bytes:
        columns = _slice_vectors(
            StripedMatrix(sparse, row_width=dense.width).with_vectors(
                dense, max_broadcast_bytes
            ),
            dense.width,
        )
        terms = columns.select("start", "vector", inline("entries"))
    else:
        # A row has at most one matching entry per broadcast vector, so it can be summed in a single
        # partition, and only the narrow entries are shuffled.
        vectors = broadcast(dense.table).select(col("id").alias("column"), "vector")
        matched = sparse.join(vectors.select("column"), "column", "left_semi")
        entries = matched.repartition(
            get_default_task_count(sparse.sparkSession), "row"
        )
        terms = join_dimension(
            entries, _slice_vectors(vectors, dense.width), "column", "inner"
        )
    return _sum_slices(terms.withColumnRenamed("row", "id"), dense.width)


def _tile_residuals(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
    """Compute residuals for the ``entries`` of ``left_table``, each holding a ``right_table`` id and a value."""
    chunks = []
    if len(left_table) and len(right_table):
        entries = whole(left_table["entries"])
        right_ids, values, *_ = entries.flatten().flatten()
        indices = {
            "own": pc.list_parent_indices(entries),
            "partner": pc.index_in(right_ids, right_table["id"]),
        }
        left = to_matrix(left_table["vector"])
        right = to_matrix(right_table["vector"])
        for batch in (
            pa.table(indices | {"value": values})
            .drop_null()
            .to_batches(PRODUCTS_PER_BATCH)
        ):
            left_indices, right_indices, targets = (
                field.to_numpy() for field in batch.columns
            )
            chunks.append(np.vecdot(left[left_indices], right[right_indices]) - targets)
    return pa.table({"residual": pa.chunked_array(chunks, pa.float64())})


def _stripe_residuals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer a stripe's leading row vectors (null ``entries``), then compute residuals for each batch of columns."""
    splits = ((batch, batch["entries"].null_count) for batch in batches)
    chunks = (
        chunk
        for batch, split_index in splits
        for chunk in (batch[:split_index], batch[split_index:])
        if len(chunk)
    )
    rows = None
    for is_row_chunk, group in groupby(
        chunks, lambda chunk: chunk["entries"].null_count > 0
    ):
        if is_row_chunk:
            rows = concat_batches(chunk.select(["id", "vector"]) for chunk in group)
        elif rows is not None:
            for columns in split_batches_by_elements(group, "entries"):
                yield from _tile_residuals(pa.table(columns), rows).to_batches()


def residuals(
    sparse: DataFrame,
    left: DataFrame,
    right: VectorTable,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Compute ``residual`` as dot(row vector, column vector) - ``value`` for each entry that has both vectors.

    Vectors are not replicated per entry. A task receives each one once, by broadcast or with its stripe.
    """
    if right.bytes > max_broadcast_bytes:
        stripes = StripedMatrix(sparse, row_width=right.width)
        stripe_rows = stripes.rows.withColumnRenamed("row", "id")
        columns = _with_vectors(stripes.table, right, max_broadcast_bytes).drop(
            "column"
        )
        combined = stripe_rows.join(left, "id").unionByName(
            columns, allowMissingColumns=True
        )
        sorted_stripes = combined.repartitionById(
            stripes.count, "stripe"
        ).sortWithinPartitions(isnotnull("entries"))
        return sorted_stripes.mapInArrow(_stripe_residuals, "residual double")

    right_broadcast = sparse.sparkSession.sparkContext.broadcast(
        right.table.toArrow().combine_chunks()
    )

    def compute_residuals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_elements(batches, "entries"):
            yield from _tile_residuals(
                pa.table(batch), right_broadcast.value
            ).to_batches()

    matched = sparse.join(
        broadcast(right.table.select(col("id").alias("column"))), "column", "left_semi"
    )
    rows = matched.groupBy(col("row").alias("id")).agg(
        collect_list(struct("column", "value")).alias("entries")
    )
    return rows.join(left.hint("merge"), "id").mapInArrow(
        compute_residuals, "residual double"
    )


def sum_over_batches(
    rows: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum the small matrices ``batch_fn`` returns for each batch of ``rows``, first per partition and then by cell."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_fn, batches), np.zeros(shape)).ravel()
        yield pa.record_batch(
            {"cell": np.flatnonzero(total), "value": total[total != 0]}
        )

    cells = (
        rows.mapInArrow(sum_partition, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    return np.bincount(
        *(column.to_numpy() for column in cells.columns), np.prod(shape)
    ).reshape(shape)


def transpose(sparse: DataFrame) -> DataFrame:
    return sparse.select(
        col("column").alias("row"), col("row").alias("column"), "value"
    )
