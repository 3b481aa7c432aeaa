"""Task-level search: score a batch of queries against an in-memory shard of candidates."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from recoloom.operators.arrays import (
    ship_module_with_tasks,
    to_matrix,
    to_vectors,
    whole,
)
from recoloom.operators.ranking import SCORE_DECIMALS
from recoloom.operators.search.cells import Cells, Similarity
from recoloom.operators.search.packing import PACKED_COLUMNS, PackedMatrix
from recoloom.operators.search.points import Points

ship_module_with_tasks(__name__)

# A score this far below the k-th best may still tie with it after rounding.
TIE_MARGIN = 2 * 10.0**-SCORE_DECIMALS
SCORES_PER_BATCH = 1_000_000
UPPER_BOUNDS_PER_BATCH = 4_000_000
QUERIES_PER_BATCH = 1_000
CANDIDATES_PER_BATCH = 2_000

# Early pruning pays off once a query has more than this many candidates per top-k slot.
PRUNE_FACTOR = 4
# Number of highest-priority cells scanned to establish a query's initial threshold.
HOME_CELLS = 3


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    num_cells: int,
    max_elements: int = SCORES_PER_BATCH,
) -> Iterator[pa.RecordBatch]:
    """Slice batches to limit each (rows, cells) matrix to about ``max_elements``."""
    batch_size = max(1, max_elements // num_cells)
    return (
        batch[start : start + batch_size]
        for batch in batches
        for start in range(0, len(batch), batch_size)
    )


class Matches(NamedTuple):
    """Parallel arrays of query row, candidate position in id order, and score."""

    rows: np.ndarray
    positions: np.ndarray
    scores: np.ndarray

    def take(self, selector: np.ndarray) -> "Matches":
        return Matches(*(column[selector] for column in self))


@dataclass(frozen=True)
class CellIndex:
    """Selects the cells to scan for a query: all that cannot be pruned, or only the top ``probes`` by priority."""

    cells: Cells
    sizes: np.ndarray
    reach: np.ndarray
    probes: int | None = None

    def promise(self, queries: Points) -> np.ndarray:
        """Return a (queries, cells) matrix of probe priorities, with empty cells ranked last."""
        return np.where(self.sizes > 0, self.cells.promise(queries), -np.inf)

    def worth_a_visit(self, queries: Points, thresholds: np.ndarray) -> np.ndarray:
        """Return a (queries, cells) mask of the cells that may contain a score reaching the query's threshold."""
        should_scan = (
            self.cells.ceilings(queries, self.reach) >= thresholds[:, None] - TIE_MARGIN
        ) & (self.sizes > 0)
        return (
            should_scan & _top_k_per_row(self.promise(queries), self.probes)
            if self.probes
            else should_scan
        )


def split_candidate_vectors(
    candidates: pa.Table, similarity: Similarity
) -> tuple[pa.Table, np.ndarray | PackedMatrix]:
    """Split candidates into a metadata table and a vector matrix shared across shards, linked by the ``row`` column.

    Each vector must be divided by its ``divisor`` before scoring; ``weight`` and ``length`` are already scaled.
    """
    vectors = (
        PackedMatrix(candidates)
        if "places" in candidates.column_names
        else to_matrix(candidates["vector"])
    )
    metadata = candidates.select(
        [name for name in candidates.column_names if name not in PACKED_COLUMNS]
    )
    chunks = []
    for start in range(0, len(metadata), CANDIDATES_PER_BATCH):
        batch = metadata[start : start + CANDIDATES_PER_BATCH]
        rows = start + np.arange(len(batch))
        points = Points.of(batch.append_column("vector", to_vectors(vectors[rows])))
        divisors, (labels, weights) = similarity.divisors(points), points.only_label()
        passthrough_cols = {
            name: batch[name] for name in batch.column_names if name != "labels"
        }
        scaled_cols = {
            "divisor": divisors,
            "weight": weights / divisors,
            "length": points.lengths() / divisors,
        }
        chunks.append(
            pa.table(passthrough_cols | scaled_cols | {"row": rows, "label": labels})
        )
    return pa.concat_tables(chunks), vectors


class Shard:
    """A size-bounded set of candidates from :func:`split_candidate_vectors`, sorted by id. Vectors are copied one cell at a time."""

    def __init__(
        self,
        candidates: pa.Table,
        vectors: np.ndarray | PackedMatrix,
        index: CellIndex | None,
    ):
        candidates = candidates.sort_by("id")
        self.ids = whole(candidates["id"])
        self.index = index
        self.vectors = vectors
        self.vector_rows, self.divisors, self.labels, self.weights = (
            candidates[name].to_numpy()
            for name in ("row", "divisor", "label", "weight")
        )
        self.cell_of = (
            candidates["cell"].to_numpy()
            if index
            else np.zeros(len(self.ids), dtype=int)
        )
        self.members = _positions_by_value(self.cell_of)
        # Upper bound on the float32 rounding error in the score of a unit-norm query.
        self.rough_error = (
            (vectors.shape[1] + 3)
            * np.finfo(np.float32).eps
            * candidates["length"].to_numpy().max()
        )

    def search(
        self,
        queries: Points,
        excluded: pa.Array,
        thresholds: np.ndarray,
        limits: np.ndarray | int,
    ) -> tuple[Matches, np.ndarray]:
        """Return each query's top matches that reach its threshold and are not excluded, along with their ranks."""
        limits, max_limit = np.broadcast_to(limits, len(queries)), int(np.max(limits))
        positions = pc.index_in(excluded.flatten(), self.ids).fill_null(-1).to_numpy()
        exclusions = np.stack([pc.list_parent_indices(excluded).to_numpy(), positions])[
            :, positions >= 0
        ]
        if self.index is None:
            return _ranked(
                self._scan(
                    0,
                    queries,
                    np.arange(len(queries)),
                    exclusions,
                    thresholds,
                    max_limit,
                ),
                limits,
            )

        exclusions_by_cell = _positions_by_value(self.cell_of[exclusions[1]])
        top_k = _TopKAccumulator(thresholds, limits)
        upper_bounds, *pass_masks = self._outlook(queries)
        for pass_mask in pass_masks:
            for cell, upper_bound, query_mask in zip(
                self.members, upper_bounds, pass_mask
            ):
                if len(
                    rows := np.flatnonzero(
                        query_mask & (upper_bound >= top_k.floors - TIE_MARGIN)
                    )
                ):
                    top_k.add(
                        self._scan(
                            cell,
                            queries,
                            rows,
                            exclusions[:, exclusions_by_cell.get(cell, [])],
                            top_k.floors,
                            max_limit,
                        )
                    )
            result = top_k.trimmed()
        return result

    def _outlook(self, queries: Points) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (cells, queries) matrices for this shard: score upper bounds, and first- and second-pass scan masks."""
        cell_ids = np.array(list(self.members))
        index = self.index
        cells = index.cells.only(cell_ids)
        max_extents = index.reach[cell_ids]
        upper_bounds, first_pass, probe_mask = (
            np.ones((len(cell_ids), len(queries)), dtype=dtype)
            for dtype in (float, bool, bool)
        )
        batch_size = max(
            1, SCORES_PER_BATCH // len(index.cells if index.probes else cell_ids)
        )
        for start in range(0, len(queries), batch_size):
            batch_rows = slice(start, start + batch_size)
            query_batch = queries.take(np.arange(len(queries))[batch_rows])
            upper_bounds[:, batch_rows] = cells.ceilings(query_batch, max_extents).T
            first_pass[:, batch_rows] = _top_k_per_row(
                cells.promise(query_batch), 1 if index.probes else HOME_CELLS
            ).T
            if index.probes:
                probe_mask[:, batch_rows] = _top_k_per_row(
                    index.promise(query_batch), index.probes
                )[:, cell_ids].T
        return upper_bounds, first_pass, probe_mask & ~first_pass

    def _scan(
        self,
        cell: int,
        queries: Points,
        rows: np.ndarray,
        exclusions: np.ndarray,
        thresholds: np.ndarray,
        limit: int,
    ) -> list[Matches]:
        """Score the given query rows against a whole cell in float32, then rescore the shortlist in float64."""
        members, chunks = self.members[cell], []
        (labels, label_indices), weights = (
            np.unique(self.labels[members], return_inverse=True),
            self.weights[members, None],
        )
        vectors = self.vectors[self.vector_rows[members]]
        vectors /= self.divisors[members, None]
        vectors_f32 = vectors.astype(np.float32)
        batch_size = max(1, min(SCORES_PER_BATCH // len(members), QUERIES_PER_BATCH))
        for start in range(0, len(rows), batch_size):
            batch_rows = rows[start : start + batch_size]
            query_batch = queries.take(batch_rows)
            scores_f32 = vectors_f32 @ query_batch.dense.astype(np.float32).T
            if (query_weights := query_batch.weights_of(labels)).any():
                scores_f32 += (
                    weights.astype(np.float32)
                    * query_weights.astype(np.float32)[label_indices]
                )
            excluded_rows, excluded_positions = exclusions[
                :, np.isin(exclusions[0], batch_rows)
            ]
            scores_f32[
                np.searchsorted(members, excluded_positions),
                np.searchsorted(batch_rows, excluded_rows),
            ] = -np.inf
            margins = TIE_MARGIN + 2 * self.rough_error * query_batch.lengths()
            cutoffs = (
                _raise_thresholds(thresholds[batch_rows], scores_f32, limit)
                if np.isneginf(thresholds[batch_rows]).any()
                else thresholds[batch_rows]
            )
            shortlist = scores_f32 > (cutoffs - margins).astype(np.float32)
            member_indices, query_indices = np.divmod(
                np.flatnonzero(shortlist), len(batch_rows)
            )
            if len(
                to_prune := np.flatnonzero(
                    np.bincount(query_indices) > PRUNE_FACTOR * limit
                )
            ):
                exact_scores = (
                    vectors @ query_batch.dense[to_prune].T
                    + weights * query_weights[:, to_prune][label_indices]
                )
                shortlist[:, to_prune] &= _prune_near_ties(
                    np.where(shortlist[:, to_prune], exact_scores, -np.inf), limit
                )
                member_indices, query_indices = np.divmod(
                    np.flatnonzero(shortlist), len(batch_rows)
                )
            scores = np.vecdot(
                vectors[member_indices], query_batch.dense[query_indices]
            )
            scores += (
                weights[member_indices, 0]
                * query_weights[label_indices[member_indices], query_indices]
            )
            chunks.append(
                Matches(batch_rows[query_indices], members[member_indices], scores)
            )
        return chunks


class _TopKAccumulator:
    """Buffers matches and trims them to the top k when the buffer fills, which also raises the thresholds (``floors``)."""

    def __init__(self, thresholds: np.ndarray, limits: np.ndarray):
        self.floors = thresholds.copy()
        self.limits = limits
        self.places = limits.sum()
        self.parts = [Matches(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        self.added = 0

    def add(self, chunks: list[Matches]) -> None:
        self.parts += chunks
        self.added += sum(len(chunk.rows) for chunk in chunks)
        if self.added > self.places:
            self.trimmed()

    def trimmed(self) -> tuple[Matches, np.ndarray]:
        """Keep only each query's top matches, and return them with their ranks."""
        matches, ranks = _ranked(self.parts, self.limits)
        is_kth = ranks == self.limits[matches.rows]
        np.maximum.at(self.floors, matches.rows[is_kth], matches.scores[is_kth])
        self.parts, self.added = [matches], 0
        return matches, ranks


def _positions_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct value to its positions, with both keys and positions in ascending order."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return dict(zip(distinct, np.split(order, starts[1:])))


def _top_k_per_row(values: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` largest values in each row."""
    mask = np.zeros(values.shape, dtype=bool)
    k = min(k, values.shape[1])
    np.put_along_axis(mask, np.argpartition(values, -k, axis=1)[:, -k:], True, axis=1)
    return mask


def _quantize_scores(scores: np.ndarray) -> np.ndarray:
    return np.rint(scores * 10.0**SCORE_DECIMALS)


def _raise_thresholds(
    thresholds: np.ndarray | float, scores: np.ndarray, limit: int
) -> np.ndarray | float:
    """Raise each query's threshold to a value reached by at least ``limit`` scores in its column, without sorting."""
    num_candidates, num_queries = scores.shape
    num_buckets = min(num_candidates, PRUNE_FACTOR * limit)
    if num_buckets < limit:
        return thresholds
    maxima = (
        scores[: num_candidates - num_candidates % num_buckets]
        .reshape(-1, num_buckets, num_queries)
        .max(axis=0)
    )
    return np.maximum(thresholds, np.partition(maxima, -limit, axis=0)[-limit])


def _prune_near_ties(scores: np.ndarray, limit: int) -> np.ndarray:
    """Return a mask of the exact scores that can make the top k: those above a threshold, plus the first ``limit`` ties."""
    rounded = _quantize_scores(scores)
    thresholds = _raise_thresholds(-np.inf, rounded, limit)
    is_tied = rounded == thresholds
    return (rounded > thresholds) | (
        is_tied & (is_tied.cumsum(axis=0, dtype=np.int32) <= limit)
    )


def _ranked(chunks: list[Matches], limits: np.ndarray) -> tuple[Matches, np.ndarray]:
    """Return each query's top matches, up to its limit, and their 1-based ranks."""
    matches = Matches(*(np.concatenate(column) for column in zip(*chunks)))
    matches = matches.take(
        np.lexsort((matches.positions, -_quantize_scores(matches.scores), matches.rows))
    )
    ranks = (
        np.arange(len(matches.rows)) - np.searchsorted(matches.rows, matches.rows) + 1
    )
    within_limit = ranks <= limits[matches.rows]
    return matches.take(within_limit), ranks[within_limit]
