"""Tests for the shuffle volume of operators shared across jobs."""

from dataclasses import replace

import numpy as np
import pytest
from recoloom.operators import matrices
from recoloom.operators.matrices import VectorTable
from recoloom.operators.search import DotProduct, Search, nearest
from recoloom.operators.search.cells import DirectionCells
from recoloom.operators.search.shard import CellIndex
from recoloom.operators.search.sharded import ShardedCandidates
from recoloom.plans import lists
from recoloom.session import overridden
from tests.brute_force import assert_same_rankings, get_top_k, group_ranked_lists
from tests.support import assert_same_rows, frame, measure_shuffle_write_bytes

VECTOR_DIM = 40


@pytest.fixture(autouse=True)
def no_guessed_broadcasts(spark):
    """Disable automatic broadcast joins, which Spark would not use for large tables."""
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def noise(count: int) -> np.ndarray:
    return np.random.default_rng(count).normal(size=(count, VECTOR_DIM))


def table(spark, vectors: np.ndarray, **extra_columns):
    return frame(spark, id=range(len(vectors)), vector=list(vectors), **extra_columns)


def test_filter_by_few_ids_does_not_shuffle_vectors(spark):
    vectors = noise(2000)
    user_ids_df = frame(spark, user_id=[3, 3, 5, None, -1])
    results = []
    vectors_df = table(spark, vectors)
    shuffle_bytes = measure_shuffle_write_bytes(
        spark,
        lambda: results.extend(
            lists.filter_by_ids(vectors_df, user_ids_df, "user_id").collect()
        ),
    )
    assert sorted(row.id for row in results) == [3, 5]
    assert shuffle_bytes < vectors.nbytes / 100


def scores(spark, row_count: int, column_count: int):
    """Return a random score matrix with 10% density and a DataFrame of its nonzero entries."""
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 6, (row_count, column_count)) * (
        rng.random((row_count, column_count)) < 0.1
    ).astype(float)
    rows, columns = np.nonzero(matrix)
    return matrix, frame(spark, row=rows, column=columns, value=matrix[rows, columns])


def test_multiply_shuffle_size_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(matrices, "MAX_STRIPE_ENTRIES", 500)
    monkeypatch.setattr(matrices, "MAX_HELD_BYTES", 40_000)
    (matrix, sparse_df), right, results = scores(spark, 200, 500), noise(500), []
    dense = VectorTable(table(spark, right))
    shuffle_bytes = measure_shuffle_write_bytes(
        spark, lambda: results.extend(matrices.multiply(sparse_df, dense, 0).collect())
    )
    np.testing.assert_allclose(
        [row.vector for row in sorted(results)], matrix @ right, atol=1e-10
    )
    assert shuffle_bytes < 9 * right.nbytes


def assert_top_k_by_dot_product(
    matches_df, queries: np.ndarray, candidates: np.ndarray, limits
) -> None:
    expected = {
        i: get_top_k(dict(enumerate(candidates @ queries[i])), limit)
        for i, limit in enumerate(limits)
    }
    assert matches_df.columns == ["query_id", "rank", "match_id", "score"]
    assert_same_rankings(
        group_ranked_lists(matches_df, "query_id", "rank", "match_id"), expected
    )


@pytest.mark.parametrize("shard_bytes", [2**27, 20_000])
def test_nearest_respects_per_query_limit(spark, shard_bytes):
    queries = noise(30)
    candidates = noise(300) / np.arange(1, 301)[:, None] ** 0.7
    limits = [1, 4, 12] * 10
    search = Search(12, DotProduct(), shard_bytes=shard_bytes)
    matches_df = nearest(
        table(spark, queries, limit=limits),
        VectorTable(table(spark, candidates)),
        search,
    )
    assert_top_k_by_dot_product(matches_df, queries, candidates, limits)


def test_hot_shard_replication_is_small_relative_to_query_count(spark):
    index = CellIndex(
        DirectionCells(np.eye(1, VECTOR_DIM)), np.array([20]), np.zeros((1, 1))
    )
    shards = ShardedCandidates(
        table(spark, noise(20), cell=[0] * 20), None, index, Search(3), 20
    )
    partitioned_df = shards._in_lanes(table(spark, noise(800), shard=[0] * 800))
    candidate_count, query_count = partitioned_df.selectExpr(
        "count(candidate)", "count(visit)"
    ).first()
    assert query_count == 800
    assert 0 < candidate_count <= query_count / 4


def test_residuals_shuffle_size_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(matrices, "MAX_STRIPE_ENTRIES", 500)
    monkeypatch.setattr(matrices, "MAX_HELD_BYTES", 40_000)
    (matrix, sparse_df), left, right, results = (
        scores(spark, 200, 500),
        noise(200),
        noise(500),
        [],
    )
    factors = table(spark, left), VectorTable(table(spark, right))
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        shuffle_bytes = measure_shuffle_write_bytes(
            spark,
            lambda: results.extend(
                matrices.residuals(sparse_df, *factors, 0).collect()
            ),
        )
    expected = (left @ right.T - matrix)[matrix > 0]
    np.testing.assert_allclose(
        sorted(row.residual for row in results), np.sort(expected), atol=1e-10
    )
    assert shuffle_bytes < 9 * right.nbytes


@pytest.mark.parametrize(
    "decay", [0.5, 2.0], ids=["some lists need other shards", "none does"]
)
def test_query_is_routed_to_each_shard_at_most_once(spark, monkeypatch, decay):
    query_shard_pairs = []
    original_in_lanes = ShardedCandidates._in_lanes

    def in_lanes_spy(self, queries_df):
        query_shard_pairs.extend(queries_df.select("id", "shard").collect())
        return original_in_lanes(self, queries_df)

    monkeypatch.setattr(ShardedCandidates, "_in_lanes", in_lanes_spy)
    monkeypatch.setattr(ShardedCandidates, "_floors_pay", lambda *_: True)
    queries = noise(30)
    candidates = noise(300) / np.arange(1, 301)[:, None] ** decay
    search = Search(10, DotProduct(), shard_bytes=20_000 if decay < 1 else 60_000)
    matches_df = nearest(
        table(spark, queries), VectorTable(table(spark, candidates)), search
    )
    assert_top_k_by_dot_product(matches_df, queries, candidates, [10] * 30)
    assert len(query_shard_pairs) == len(set(query_shard_pairs))


def test_row_to_stripe_mapping_requires_no_shuffle(spark, monkeypatch):
    monkeypatch.setattr(matrices, "MAX_STRIPE_ENTRIES", 100)
    row_ids = ["longest"] * 300 + ["long"] * 60 + list("abcdefgh")
    stripes = matrices.StripedMatrix(
        frame(spark, row=row_ids, column=range(368), value=[1.0] * 368), 40
    )
    results = []
    assert (
        measure_shuffle_write_bytes(
            spark, lambda: results.extend(stripes.rows.collect())
        )
        == 0
    )
    assert sorted(results) == sorted(
        stripes.table.selectExpr("stripe", "explode(entries.row)").distinct().collect()
    )


def test_routing_drops_queries_with_final_results(spark):
    index = CellIndex(
        DirectionCells(np.eye(1, VECTOR_DIM)), np.array([20]), np.zeros((1, 1))
    )
    shards = ShardedCandidates(
        table(spark, noise(20), cell=[0] * 20), None, index, Search(3), 10
    )
    queries_df = table(
        spark, noise(3), floor=[2.0, None, None], shards=[[0], [0], [0, 1]]
    )
    assert_same_rows(
        shards._routed(queries_df, index).select("id", "shards"),
        [{"id": 1, "shards": [1]}],
    )
