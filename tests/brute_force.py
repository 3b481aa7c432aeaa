"""Brute-force references for validating the distributed recommenders, computed per user on dense matrices."""

import numpy as np

from recoloom.queries.content_sql import CB_LITE_EXPORT_JOB
from tests.support import records

INTERACTION_WEIGHTS = {"like": 2, "add_to_cart": 3, "review": 4, "purchase": 5}


def get_top_k(scores: dict, k: int, exclude=()) -> dict:
    """Return the ``k`` highest-scoring entries in rank order, skipping keys in ``exclude``."""
    candidates = (entry for entry in scores.items() if entry[0] not in exclude)
    return dict(
        sorted(candidates, key=lambda entry: (-round(entry[1], 9), entry[0]))[:k]
    )


def cosine(left: np.ndarray, right: np.ndarray, min_length: float = 1e-300) -> float:
    norms = np.linalg.norm(left), np.linalg.norm(right)
    return (
        float(left @ right / norms[0] / norms[1]) if min(norms) >= min_length else 0.0
    )


def dense(entries: dict[tuple, float]) -> tuple[list, list, np.ndarray]:
    """Return the sorted row IDs, sorted column IDs and dense matrix for the given sparse entries."""
    row_ids, col_ids = (sorted({key[axis] for key in entries}) for axis in (0, 1))
    return (
        row_ids,
        col_ids,
        np.array(
            [
                [entries.get((row_id, col_id), 0.0) for col_id in col_ids]
                for row_id in row_ids
            ]
        ),
    )


def group_ranked_lists(
    df,
    group_col: str,
    rank_col: str = "rec_rank",
    item_col: str = "product_id",
    score_col: str = "score",
) -> dict:
    """Return each group's items and scores in rank order. Ranks must be consecutive and start at 1."""
    rankings = {}
    for row in sorted(records(df), key=lambda row: row[rank_col]):
        item_scores = rankings.setdefault(row[group_col], {})
        item_scores[row[item_col]] = row[score_col]
        assert row[rank_col] == len(item_scores)
    return rankings


def assert_same_rankings(actual: dict, expected: dict) -> None:
    expected = {
        group_id: item_scores
        for group_id, item_scores in expected.items()
        if item_scores
    }
    assert actual.keys() == expected.keys()
    for group_id, item_scores in expected.items():
        assert list(actual[group_id]) == list(item_scores), group_id
        np.testing.assert_allclose(
            list(actual[group_id].values()), list(item_scores.values()), atol=1e-8
        )
