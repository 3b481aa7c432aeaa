from dataclasses import dataclass, replace

import numpy as np
import pytest

from recoloom.operators.svd import (
    broadcast_basis,
    decomposition,
    lanczos,
    tiled_basis,
    truncated_svd,
)
from recoloom.operators.svd.lanczos import leading_eigenvectors
from recoloom.session import overridden
from tests.support import frame, measure_shuffle_write_bytes


def make_random_score_matrix(
    row_count: int, column_count: int, density: float = 0.1
) -> np.ndarray:
    rng = np.random.default_rng(row_count)
    matrix = rng.integers(1, 6, size=(row_count, column_count)) * (
        rng.random((row_count, column_count)) < density
    )
    matrix[0], matrix[:, 0] = 1, 1
    return matrix.astype(float)


def with_hot_row_and_column(matrix: np.ndarray) -> np.ndarray:
    matrix[0] *= 300
    matrix[:, 0] *= 50
    return matrix


def run_svd(
    spark, matrix: np.ndarray, rank: int, **options
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows, columns = np.nonzero(matrix)
    row_ids, column_ids = (
        [f"{index:04d}" for index in indices] for indices in (rows, columns)
    )
    svd = truncated_svd(
        frame(spark, row=row_ids, column=column_ids, value=matrix[rows, columns]),
        rank,
        **options,
    )
    left, right = (
        np.array([row.vector for row in sorted(df.collect())])
        for df in (svd.rows, svd.columns)
    )
    return left, svd.singular_values, right


def assert_valid_svd(
    matrix: np.ndarray,
    rank: int,
    left: np.ndarray,
    singular_values: np.ndarray,
    right: np.ndarray,
):
    expected = np.linalg.svd(matrix, compute_uv=False)[:rank]
    np.testing.assert_allclose(
        singular_values, expected, rtol=1e-3, atol=1e-7 * expected[0]
    )
    np.testing.assert_allclose(right.T @ right, np.eye(len(expected)), atol=1e-7)
    np.testing.assert_allclose(left, matrix @ right, atol=1e-8)
    np.testing.assert_allclose(
        np.linalg.norm(left, axis=0), expected, rtol=1e-3, atol=1e-7 * expected[0]
    )


@pytest.mark.parametrize(
    "matrix",
    [
        pytest.param(
            with_hot_row_and_column(make_random_score_matrix(300, 260)),
            id="hot row and column",
        ),
        pytest.param(make_random_score_matrix(4, 320), id="fewer rows than the rank"),
        pytest.param(make_random_score_matrix(90, 3), id="fewer columns than the rank"),
        pytest.param(np.ones((30, 250)), id="rank one"),
        pytest.param(np.full((1, 1), 3.0), id="single cell"),
    ],
)
def test_matches_dense_svd(spark, matrix):
    assert_valid_svd(matrix, 10, *run_svd(spark, matrix, 10))


@pytest.mark.parametrize("stripe_entries", [10_000, 70], ids=["one lane", "two lanes"])
def test_tiled_and_broadcast_bases_produce_same_factors(
    spark, monkeypatch, stripe_entries
):
    matrix = with_hot_row_and_column(make_random_score_matrix(120, 90))
    monkeypatch.setattr(decomposition, "EXTRA_VECTORS", 12)
    broadcast_svd = run_svd(spark, matrix, 3)
    monkeypatch.setattr(broadcast_basis, "MAX_BLOCK_ENTRIES", stripe_entries)
    monkeypatch.setattr(tiled_basis, "BLOCK_COLUMNS", 25)
    monkeypatch.delattr(decomposition, "BroadcastBasis")
    tiled_svd = run_svd(spark, matrix, 3, max_broadcast_bytes=0)
    assert_valid_svd(matrix, 3, *tiled_svd)
    for actual, expected in zip(tiled_svd, broadcast_svd):
        np.testing.assert_allclose(np.abs(actual), np.abs(expected), atol=1e-7)


def test_shuffle_size_per_pass_is_bounded_with_many_stripes(spark, monkeypatch):
    monkeypatch.setattr(broadcast_basis, "MAX_BLOCK_ENTRIES", 2_000)
    matrix = make_random_score_matrix(300, 1000)
    width = 40
    rows, columns = np.nonzero(matrix)
    sparse_df = frame(
        spark, row=map(str, rows), column=map(str, columns), value=matrix[rows, columns]
    )
    column_seeds_df = (
        sparse_df.groupBy("column").count().selectExpr("*", "xxhash64(column) AS seed")
    )
    basis = tiled_basis.TiledBasis.random(sparse_df, column_seeds_df, width)
    assert (
        0
        < measure_shuffle_write_bytes(spark, lambda: basis.extended(0).inner(width))
        < 4 * 8 * 1000 * width
    )


def test_svd_handles_rows_spanning_batches_tiles_and_slices(spark, monkeypatch):
    monkeypatch.setattr(tiled_basis, "TILE_ENTRIES", 10)
    monkeypatch.setattr(tiled_basis, "SLICE_BYTES", 800)
    monkeypatch.setattr(tiled_basis, "BLOCK_COLUMNS", 6)
    matrix = make_random_score_matrix(60, 20, density=0.3)
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_valid_svd(matrix, 5, *run_svd(spark, matrix, 5, max_broadcast_bytes=0))


def test_svd_with_executor_side_block_aggregation(spark, monkeypatch):
    monkeypatch.setattr(broadcast_basis, "MAX_BLOCK_ENTRIES", 300)
    monkeypatch.setattr(broadcast_basis, "MAX_FETCHED_BYTES", 0)
    monkeypatch.setattr(broadcast_basis, "MIN_SLAB_VALUES", 1000)
    matrix = make_random_score_matrix(120, 190)
    assert_valid_svd(matrix, 4, *run_svd(spark, matrix, 4))


def test_svd_is_deterministic(spark):
    first_run, second_run = (
        run_svd(spark, make_random_score_matrix(150, 200), 5) for _ in range(2)
    )
    for first_factor, second_factor in zip(first_run, second_run):
        np.testing.assert_allclose(first_factor, second_factor, atol=1e-10)


@dataclass(frozen=True)
class DenseBasis:
    matrix: np.ndarray
    tall: np.ndarray

    @property
    def width(self):
        return self.tall.shape[1]

    def extended(self, start):
        return replace(
            self,
            tall=np.hstack(
                [self.tall, self.matrix.T @ (self.matrix @ self.tall[:, start:])]
            ),
        )

    def inner(self, start):
        return self.tall.T @ self.tall[:, start:]

    def recombined(self, start, weights):
        return replace(
            self, tall=np.hstack([self.tall[:, :start], self.tall @ weights])
        )


@pytest.mark.parametrize("dominance", [1.0, 1e6])
def test_lanczos_converges_with_restarts_on_flat_spectrum(dominance):
    matrix = make_random_score_matrix(900, 600, density=0.02)
    matrix[0, 0] = dominance
    initial_basis = DenseBasis(matrix, np.random.default_rng(0).normal(size=(600, 14)))
    eigenvalues, basis = leading_eigenvectors(initial_basis, 10)
    assert_valid_svd(matrix, 10, matrix @ basis.tall, np.sqrt(eigenvalues), basis.tall)


def test_lanczos_continues_when_convergence_is_slow(monkeypatch, caplog):
    monkeypatch.setattr(lanczos, "TOLERANCE", 1e-6)
    caplog.set_level("INFO", lanczos.__name__)
    matrix = np.diag(np.sqrt(np.linspace(2, 1, 1500)))
    eigenvalues, _ = leading_eigenvectors(
        DenseBasis(matrix, np.random.default_rng(0).normal(size=(1500, 2))), 2
    )
    np.testing.assert_allclose(eigenvalues, matrix.diagonal()[:2] ** 2, rtol=1e-7)
    assert caplog.records[-1].args[1] > 100


def test_lanczos_raises_when_convergence_stalls(monkeypatch):
    monkeypatch.setattr(lanczos, "_worst_residual", lambda *_: 2.0)
    initial_basis = DenseBasis(
        make_random_score_matrix(900, 600, density=0.02),
        np.random.default_rng(0).normal(size=(600, 14)),
    )
    with pytest.raises(ArithmeticError, match="stuck at 2 times"):
        leading_eigenvectors(initial_basis, 10)
