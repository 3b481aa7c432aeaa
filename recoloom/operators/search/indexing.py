"""Build a cell index over the candidates and calibrate it on a sample of queries."""

from collections.abc import Iterator
from dataclasses import replace
from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, posexplode, xxhash64

from recoloom.operators.arrays import to_vectors
from recoloom.operators.lineage import materialize
from recoloom.operators.matrices import VectorTable
from recoloom.operators.ranking import score_desc_keys, top_per_group
from recoloom.operators.search.cells import Cells, Similarity
from recoloom.operators.search.points import Points
from recoloom.operators.search.shard import (
    CellIndex,
    Shard,
    slice_batches,
    split_candidate_vectors,
)
from recoloom.operators.search.spec import Search

SAMPLES_PER_CELL = 40
CALIBRATION_QUERIES = 500
MAX_SAMPLE_BYTES = 128 * 2**20


def _sample_vectors(vectors: VectorTable, sample_size: int, search: Search) -> Points:
    """Sample about ``sample_size`` vectors by id hash and prepare them for scoring."""
    sample_size = min(
        sample_size,
        max(SAMPLES_PER_CELL, MAX_SAMPLE_BYTES * vectors.count // (2 * vectors.bytes)),
    )
    sample_df = vectors.table.filter(
        pmod(xxhash64("id"), lit(vectors.count)) < sample_size
    )
    return search.similarity.prepare(
        Points.of(sample_df.limit(2 * sample_size).toArrow().sort_by("id"))
    )


def _build_cell_index(
    cells: Cells, assigned_df: DataFrame, similarity: Similarity
) -> CellIndex:
    """Build an index of each cell's size and maximum extents. Batches are pre-aggregated by cell before the shuffle."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (unsorted.sort_by("cell") for unsorted in batches):
            cell_ids = batch["cell"].to_numpy()
            unique_cells, starts, sizes = np.unique(
                cell_ids, return_index=True, return_counts=True
            )
            max_extents = np.maximum.reduceat(
                cells.extents(similarity.prepare(Points.of(batch)), cell_ids), starts
            )
            yield pa.record_batch(
                {"cell": unique_cells, "size": sizes, "reach": to_vectors(max_extents)}
            )

    partial_df = assigned_df.mapInArrow(
        aggregate_batches, "cell bigint, size bigint, reach array<double>"
    )
    extents_df = partial_df.select(
        "cell", "size", posexplode("reach").alias("place", "extent")
    )
    summary_df = extents_df.groupBy("cell", "place").agg(F.sum("size"), F.max("extent"))
    cell, dim, size, extent = (
        column.to_numpy() for column in summary_df.toArrow().columns
    )
    sizes = np.zeros(len(cells), dtype=np.int64)
    max_extents = np.zeros((len(cells), dim.max() + 1))
    sizes[cell], max_extents[cell, dim] = size, extent
    return CellIndex(cells, sizes, max_extents)


def build_index(candidates: VectorTable, search: Search) -> tuple[DataFrame, CellIndex]:
    """Fit cells on a sample and assign every candidate. Return the candidates with a ``cell`` column, and the index."""
    similarity = search.similarity
    num_cells = ceil(similarity.cells_per_root * sqrt(candidates.count))
    cells = similarity.fit_cells(
        _sample_vectors(candidates, num_cells * SAMPLES_PER_CELL, search), num_cells
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, len(cells)):
            yield batch.append_column(
                "cell", pa.array(cells.place(similarity.prepare(Points.of(batch))))
            )

    assigned_df = materialize(
        candidates.table.mapInArrow(
            assign_cells, f"{candidates.table.schema.toDDL()}, cell bigint"
        )
    )
    return assigned_df, _build_cell_index(cells, assigned_df, similarity)


class Calibration(NamedTuple):
    """Sampled ``queries``, their exact k-th best scores (``floors``), and the ``probes`` needed to find each match."""

    queries: Points
    floors: np.ndarray
    probes: np.ndarray

    def calibrate(self, index: CellIndex, recall: float) -> CellIndex:
        """Return the index with the smallest probe count that achieves ``recall`` on the sample."""
        return replace(
            index,
            probes=(
                int(np.quantile(self.probes, recall, method="higher"))
                if len(self.probes)
                else 1
            ),
        )


def run_calibration(
    index: CellIndex,
    assigned_df: DataFrame,
    queries: VectorTable,
    search: Search,
    skip_self: bool,
) -> Calibration:
    """Run an exact search for a sample of the queries, in one pass over the candidates without shuffling them."""
    query_sample = _sample_vectors(queries, CALIBRATION_QUERIES, search)
    similarity = search.similarity
    k = search.limit + skip_self

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probes_needed = (-index.promise(query_sample)).argsort(axis=1).argsort(
            axis=1
        ) + 1
        # A zero query vector scores the same against every candidate, so one probe is enough.
        probes_needed[query_sample.lengths() == 0] = 1
        for batch in batches:
            candidates = pa.Table.from_batches([batch]).sort_by("id")
            shard = Shard(*split_candidate_vectors(candidates, similarity), None)
            no_exclusions = pa.nulls(len(query_sample), pa.list_(shard.ids.type))
            (rows, positions, scores), _ = shard.search(
                query_sample, no_exclusions, np.full(len(query_sample), -np.inf), k
            )
            probes = probes_needed[rows, candidates["cell"].to_numpy()[positions]]
            yield pa.record_batch({"trial": rows, "score": scores, "probes": probes})

    matches_df = assigned_df.mapInArrow(
        search_batches, "trial bigint, score double, probes bigint"
    )
    top_k_df = top_per_group(
        matches_df, ["trial"], score_desc_keys("score", "probes"), k, "rank"
    )
    query_row, score, probes, rank = (
        column.to_numpy() for column in top_k_df.toArrow().columns
    )
    thresholds = np.full(len(query_sample), -np.inf)
    thresholds[query_row[rank == k]] = score[rank == k]
    return Calibration(query_sample, thresholds, probes[rank > skip_self])
