"""Vectors inside a task."""

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from recoloom.operators.arrays import (
    concat_ranges,
    ship_module_with_tasks,
    to_matrix,
    whole,
)

ship_module_with_tasks(__name__)


@dataclass(frozen=True)
class Points:
    """A ``dense`` matrix, and further places that are too many to lay out: entries of row, label and weight.

    Labels are 64-bit hashes of their names, and entries are ordered by row.
    """

    dense: np.ndarray
    rows: np.ndarray
    labels: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch) -> "Points":
        """From the column ``vector`` and, if there is one, ``labels``: structs of name and positive weight."""
        dense = to_matrix(table["vector"])
        if "labels" not in table.schema.names:
            return cls(dense, np.zeros(0, int), np.zeros(0, np.uint64), np.zeros(0))
        lists = whole(table["labels"])
        names, weights = lists.flatten().flatten()
        names = names.dictionary_encode(null_encoding="encode")
        hashes = pd.util.hash_array(
            names.dictionary.to_numpy(zero_copy_only=False), categorize=False
        )
        rows = pc.list_parent_indices(lists).to_numpy()
        return cls(
            dense,
            rows,
            hashes[names.indices.to_numpy()],
            weights.to_numpy(zero_copy_only=False),
        )

    def __len__(self) -> int:
        return len(self.dense)

    def take(self, rows: np.ndarray) -> "Points":
        starts = np.searchsorted(self.rows, rows)
        counts = np.searchsorted(self.rows, rows, side="right") - starts
        at = concat_ranges(starts, counts)
        return Points(
            self.dense[rows],
            np.repeat(np.arange(len(rows)), counts),
            self.labels[at],
            self.weights[at],
        )

    def lengths(self) -> np.ndarray:
        return np.sqrt(
            np.vecdot(self.dense, self.dense)
            + np.bincount(self.rows, self.weights**2, len(self))
        )

    def divisors(self, min_length: float = 0.0) -> np.ndarray:
        """What :meth:`unit` divides each point by."""
        lengths = self.lengths()
        lengths[(lengths == 0) | (lengths < min_length)] = np.inf
        return lengths

    def unit(self, min_length: float = 0.0) -> "Points":
        """Scaled to length 1. Zero vectors, and those shorter than ``min_length``, become zeros."""
        lengths = self.divisors(min_length)
        return replace(
            self,
            dense=self.dense / lengths[:, None],
            weights=self.weights / lengths[self.rows],
        )

    def only_label(self) -> tuple[np.ndarray, np.ndarray]:
        """For points with one label at most: each one's label and weight, or zeros."""
        labels = np.zeros(len(self), np.uint64)
        weights = np.zeros(len(self))
        labels[self.rows], weights[self.rows] = self.labels, self.weights
        return labels, weights

    def weights_of(self, labels: np.ndarray) -> np.ndarray:
        """Some ascending ``labels`` by points: the weights, laid out for just those."""
        places = np.searchsorted(labels, self.labels)
        found = labels.take(places, mode="clip") == self.labels
        matrix = np.zeros((len(labels), len(self)))
        matrix[places[found], self.rows[found]] = self.weights[found]
        return matrix
