"""Cosine similarity with bounding-box pruning for vectors made of one-hot and other feature blocks.

Cone bounds ignore the block structure. When the products in a box share a label and a brand, those features'
contribution to the score is known exactly. Only the rest is bounded, using value ranges and per-block norms.
"""

from dataclasses import dataclass, replace
from heapq import heappop, heappush
from itertools import pairwise
from typing import ClassVar

import numpy as np

from recoloom.operators.arrays import ship_module_with_tasks
from recoloom.operators.search.points import Points

ship_module_with_tasks(__name__)

CELLS_PER_LABEL_RANGE = 4
# Splitting on one dimension of a wide block barely tightens its upper bound, so its variance is down-weighted.
WIDE_PART, WIDE_EMPHASIS = 20, 0.1
NODE_DTYPE = np.dtype([("axis", int), ("cut", float), ("lower", int), ("cell", int)])


@dataclass(frozen=True)
class BoxCells:
    """Cells defined by the leaves of one k-d tree per label range. Leaf nodes point to themselves."""

    parts: list[slice]
    label_limits: np.ndarray
    nodes: np.ndarray
    label_ranges: np.ndarray
    centres: np.ndarray

    def __len__(self) -> int:
        return len(self.label_ranges)

    def only(self, cell_ids: np.ndarray) -> "BoxCells":
        """Select cells by ascending ``cell_ids``. The result supports only ``promise`` and ``ceilings``."""
        return replace(
            self,
            label_ranges=self.label_ranges[cell_ids],
            centres=self.centres[cell_ids],
        )

    def place(self, points: Points) -> np.ndarray:
        """Return the cell id of each point."""
        nodes = self.nodes[
            np.searchsorted(self.label_limits, points.only_label()[0], side="right")
        ]
        while (nodes["cell"] < 0).any():
            nodes = self.nodes[
                nodes["lower"]
                + (points.dense[np.arange(len(points)), nodes["axis"]] > nodes["cut"])
            ]
        return nodes["cell"].copy()

    def extents(self, points: Points, cell_ids: np.ndarray) -> np.ndarray:
        """Return each point's values, negated values, per-block norms and label weight."""
        block_norms = [
            np.linalg.norm(points.dense[:, block], axis=1) for block in self.parts
        ]
        return np.column_stack(
            [points.dense, -points.dense, *block_norms, points.only_label()[1]]
        )

    def _label_weights(self, queries: Points) -> np.ndarray:
        """Return a (queries, cells) matrix of each query's largest label weight in the cell's label range."""
        max_weights = np.zeros((len(queries), len(self.label_limits) + 1))
        label_ranges = np.searchsorted(self.label_limits, queries.labels, side="right")
        np.maximum.at(max_weights, (queries.rows, label_ranges), queries.weights)
        return max_weights.take(self.label_ranges, axis=1)

    def promise(self, queries: Points) -> np.ndarray:
        """Return a (queries, cells) matrix of probe priorities: the score against each cell's centroid."""
        return (
            queries.dense @ self.centres[:, :-1].T
            + self._label_weights(queries) * self.centres[:, -1]
        )

    def ceilings(self, queries: Points, max_extents: np.ndarray) -> np.ndarray:
        """Return a (queries, cells) matrix of score upper bounds, using the tighter of each block's box and norm bounds."""
        num_dims = queries.dense.shape[1]
        highs = max_extents[:, :num_dims]
        lows = -max_extents[:, num_dims : 2 * num_dims]
        max_norms = max_extents[:, 2 * num_dims : -1]
        upper_bounds = self._label_weights(queries) * max_extents[:, -1]
        for block, max_norm in zip(self.parts, max_norms.T):
            values = queries.dense[:, block]
            box_bound = (
                np.hstack([values.clip(min=0), values.clip(max=0)])
                @ np.hstack([highs[:, block], lows[:, block]]).T
            )
            upper_bounds += np.minimum(
                box_bound,
                np.outer(np.linalg.norm(values, axis=1), max_norm),
                out=box_bound,
            )
        return upper_bounds


@dataclass(frozen=True)
class PartedCosine:
    """Cosine similarity of vectors whose dense blocks end at ``part_ends``. Candidates have at most one label."""

    part_ends: tuple[int, ...]

    cells_pay_from: ClassVar[int] = 25_000
    cells_per_root: ClassVar[float] = 4.0

    def prepare(self, points: Points) -> Points:
        return points.unit()

    def divisors(self, points: Points) -> np.ndarray:
        return points.divisors()

    def fit_cells(self, sample: Points, num_cells: int) -> BoxCells:
        """Fit about ``num_cells`` cells: isolate frequent labels, then repeatedly split the leaf with the largest squared error."""
        labels, weights = sample.only_label()
        frequent_labels = np.sort(labels)[
            :: max(1, CELLS_PER_LABEL_RANGE * len(sample) // num_cells)
        ]
        label_limits = np.union1d(frequent_labels, frequent_labels + np.uint64(1))
        widths = np.diff(self.part_ends, prepend=0)
        dim_weights = np.repeat(
            np.where(widths > WIDE_PART, WIDE_EMPHASIS, 1.0), widths
        )
        nodes = []
        leaves = []

        def add_leaf(members: np.ndarray, path: tuple[int, ...]) -> None:
            values = sample.dense[members]
            squared_error = (
                len(members) * dim_weights * (values - values[:1]).var(axis=0)
                if len(members)
                else 0 * dim_weights
            )
            heappush(
                leaves,
                (
                    -squared_error.sum(),
                    path,
                    len(nodes),
                    squared_error.argmax(),
                    members,
                ),
            )
            nodes.append((0, np.inf, len(nodes), -1))

        label_ranges = np.searchsorted(label_limits, labels, side="right")
        for label_range in range(len(label_limits) + 1):
            add_leaf(np.flatnonzero(label_ranges == label_range), (label_range,))
        while len(leaves) < num_cells and leaves[0][0] < 0:
            _, path, node_id, axis, members = heappop(leaves)
            values = sample.dense[members, axis]
            nodes[node_id] = (axis, values.mean(), len(nodes), -1)
            for side in (0, 1):
                add_leaf(members[(values > values.mean()) == side], (*path, side))

        # Consecutive cells share a shard, so number the leaves in path order.
        _, paths, leaf_ids, _, members = zip(*sorted(leaves, key=lambda leaf: leaf[1]))
        tree = np.array(nodes, NODE_DTYPE)
        features = np.column_stack([sample.dense, weights])
        tree["cell"][list(leaf_ids)] = range(len(leaf_ids))
        centroids = np.array(
            [features[rows].sum(axis=0) / max(len(rows), 1) for rows in members]
        )
        blocks = [slice(*bounds) for bounds in pairwise((0, *self.part_ends))]
        return BoxCells(
            blocks, label_limits, tree, np.array([path[0] for path in paths]), centroids
        )
