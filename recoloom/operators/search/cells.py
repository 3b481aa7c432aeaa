"""Similarity measures and the cell partitioning each one uses to prune candidates.

A cell's ``reach`` is the element-wise maximum of its members' ``extents``. It gives an upper bound
(``ceilings``) on the score between a query and any member of the cell.
"""

from dataclasses import dataclass
from math import ceil, isqrt
from typing import ClassVar

import numpy as np

from recoloom.operators.arrays import ship_module_with_tasks, normalize_rows
from recoloom.operators.search.boxes import BoxCells, PartedCosine
from recoloom.operators.search.points import Points

ship_module_with_tasks(__name__)

KMEANS_ITERATIONS = 6

# Absorbs the numerical error of arccos near 1, so upper bounds are never underestimated.
ANGLE_MARGIN = 1e-6


@dataclass(frozen=True)
class DirectionCells:
    """Cells that partition vectors by direction, as cones around unit-length centroids (``axes``)."""

    axes: np.ndarray

    def __len__(self) -> int:
        return len(self.axes)

    def only(self, cell_ids: np.ndarray) -> "DirectionCells":
        """Select cells by ascending ``cell_ids``. The result supports only ``promise`` and ``ceilings``."""
        return DirectionCells(self.axes[cell_ids])

    def place(self, points: Points) -> np.ndarray:
        """Return the cell id of each point."""
        return self.promise(points).argmax(axis=1)

    def extents(self, points: Points, cell_ids: np.ndarray) -> np.ndarray:
        """Return the angle between each point and its cell's centroid."""
        return np.arccos(np.vecdot(points.dense, self.axes[cell_ids]).clip(-1.0, 1.0))[
            :, None
        ]

    def promise(self, queries: Points) -> np.ndarray:
        """Return a (queries, cells) matrix of probe priorities. Higher means more likely to contain top matches."""
        return np.clip(queries.dense @ self.axes.T, -1.0, 1.0)

    def ceilings(self, queries: Points, max_extents: np.ndarray) -> np.ndarray:
        """Return a (queries, cells) matrix of score upper bounds: the cosine to the closest direction in each cone."""
        return np.cos(
            np.maximum(
                np.arccos(self.promise(queries)) - max_extents.T - ANGLE_MARGIN, 0.0
            )
        )


@dataclass(frozen=True)
class LengthCells:
    """Cells that bucket vectors by norm, with ascending ``limits`` as the bucket boundaries."""

    limits: np.ndarray

    def __len__(self) -> int:
        return len(self.limits) + 1

    def only(self, cell_ids: np.ndarray) -> "LengthCells":
        """Select cells by ascending ``cell_ids``. The result supports only ``promise`` and ``ceilings``."""
        return LengthCells(self.limits[::-1][cell_ids[:-1]][::-1])

    def place(self, points: Points) -> np.ndarray:
        """Return the cell id of each point. Cell 0 holds the largest norms."""
        return len(self.limits) - np.searchsorted(self.limits, points.lengths())

    def extents(self, points: Points, cell_ids: np.ndarray) -> np.ndarray:
        return points.lengths()[:, None]

    def promise(self, queries: Points) -> np.ndarray:
        """Return a (queries, cells) matrix of probe priorities. Larger norms come first for every query."""
        return np.broadcast_to(
            -np.arange(len(self), dtype=float), (len(queries), len(self))
        )

    def ceilings(self, queries: Points, max_extents: np.ndarray) -> np.ndarray:
        """Return a (queries, cells) matrix of score upper bounds: the query's norm times the cell's largest norm."""
        return np.outer(queries.lengths(), max_extents) * (1 + 1e-12)


@dataclass(frozen=True)
class Cosine:
    """Cosine similarity of dense vectors; 0 if either is all zeros or has a norm below ``min_length``."""

    min_length: float = 0.0

    # Cones overlap heavily in high dimensions, so they only speed up exact search on large candidate sets.
    cells_pay_from: ClassVar[int] = 50_000
    # Number of cells as a multiple of the square root of the candidate count.
    cells_per_root: ClassVar[float] = 0.5

    def prepare(self, points: Points) -> Points:
        """Normalize the points so that their dot products equal their cosine similarities."""
        return points.unit(self.min_length)

    def divisors(self, points: Points) -> np.ndarray:
        """Return the divisor that :meth:`prepare` applies to each point."""
        return points.divisors(self.min_length)

    def fit_cells(self, sample: Points, num_cells: int) -> DirectionCells:
        """Cluster a prepared sample into about ``num_cells`` cells with two-level spherical k-means.

        Two levels keep fitting cheap for large cell counts and give nearby cells consecutive ids, so they share a shard.
        """
        coarse_ids = (
            sample.dense @ _spherical_kmeans(sample.dense, isqrt(num_cells)).T
        ).argmax(axis=1)
        groups = (
            sample.dense[coarse_ids == coarse_id] for coarse_id in np.unique(coarse_ids)
        )
        return DirectionCells(
            np.vstack(
                [
                    _spherical_kmeans(group, ceil(num_cells * len(group) / len(sample)))
                    for group in groups
                ]
            )
        )


@dataclass(frozen=True)
class DotProduct:
    """Unnormalized dot product of dense vectors."""

    cells_pay_from: ClassVar[int] = 15_000
    cells_per_root: ClassVar[float] = 0.5

    def prepare(self, points: Points) -> Points:
        return points

    def divisors(self, points: Points) -> np.ndarray:
        return np.ones(len(points))

    def fit_cells(self, sample: Points, num_cells: int) -> LengthCells:
        """Split a sample into ``num_cells`` quantile buckets by norm."""
        return LengthCells(
            np.quantile(sample.lengths(), np.arange(1, num_cells) / num_cells)
        )


Cells = DirectionCells | LengthCells | BoxCells
Similarity = Cosine | DotProduct | PartedCosine


def _spherical_kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Run spherical k-means and return at most ``num_clusters`` centroids."""
    centroids = points[np.random.default_rng(0).permutation(len(points))[:num_clusters]]
    for _ in range(KMEANS_ITERATIONS):
        _, assignments = np.unique(
            (points @ centroids.T).argmax(axis=1), return_inverse=True
        )
        centroids = normalize_rows(
            np.stack(
                [np.bincount(assignments, coordinate) for coordinate in points.T],
                axis=1,
            )
        )
    return centroids
