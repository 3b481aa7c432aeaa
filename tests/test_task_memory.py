"""Tests for peak Python worker memory usage per task."""

import pickle
import tracemalloc
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pytest

from recoloom.operators import matrices
from recoloom.operators.arrays import lengths_to_offsets, concat_ranges, to_vectors
from recoloom.operators.search import DotProduct, Search, nearest, sharded
from recoloom.operators.search.cells import LengthCells
from recoloom.operators.search.shard import CellIndex
from recoloom.operators.svd import tiled_basis
from tests.brute_force import (
    assert_same_rankings,
    get_top_k,
    cosine,
    group_ranked_lists,
)
from tests.support import frame


def measure_peak_bytes(func: Callable[[], object]) -> tuple[object, int]:
    """Call ``func`` and return its result and the peak bytes allocated by Python and NumPy."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def serialize_stripe(
    row_ids: list[str], column_indices: np.ndarray, values: np.ndarray
) -> bytes:
    """Serialize matrix entries, already sorted by row, into the stripe format that a task receives."""
    entries = pa.record_batch(
        {"row": row_ids, "position": column_indices.astype(np.int32), "value": values}
    )
    packed_tiles = pa.Table.from_batches(
        tiled_basis._split_into_tiles([entries])
    ).to_pylist()
    return pickle.dumps(
        [tiled_basis._unpack_tile(tuple(tile.values())) for tile in packed_tiles]
    )


def test_user_factors_are_buffered_for_shuffle_without_per_user_strings():
    ids = np.char.mod("U%08d", np.arange(100_000))
    vectors = np.array([[2.0]])
    stripes = [
        serialize_stripe(chunk.tolist(), np.zeros(len(chunk)), np.ones(len(chunk)))
        for chunk in np.split(ids, 10)
    ]
    vector_stripe_pairs = (((0, vectors), pickle.loads(stripe)) for stripe in stripes)
    parts, peak_bytes = measure_peak_bytes(
        lambda: [
            part
            for pair in vector_stripe_pairs
            for _, part in tiled_basis._project(pair)
        ]
    )
    id_chunks, factor_buffers = zip(
        *map(tiled_basis._pack_vectors, zip(parts[::2], parts[1::2]))
    )
    np.testing.assert_array_equal(np.concatenate(id_chunks), ids)
    np.testing.assert_array_equal(
        np.frombuffer(b"".join(factor_buffers)), np.full(len(ids), 2.0)
    )
    assert peak_bytes < 35 * len(ids)


def test_gram_product_memory_per_integer_score_is_bounded():
    rows, columns = np.divmod(np.arange(200_000), 500)
    stripe = serialize_stripe(
        np.char.mod("%03d", rows).tolist(), 200 * columns, 1.0 + columns % 5
    )
    vectors = np.ones((1, 100_000))
    vector_stripe_pairs = (((0, vectors), pickle.loads(stripe)) for _ in range(3))
    _, peak_bytes = measure_peak_bytes(
        lambda: list(tiled_basis._partial_gram_product(0, vector_stripe_pairs))
    )
    assert peak_bytes < vectors.nbytes + 20 * len(rows)


@pytest.mark.parametrize(
    "score", [0.0, 255.0, 256.0, 65_536.0, 2.0**32, 0.1, -3.0, 1e300, np.inf, np.nan]
)
def test_tile_score_encoding_is_lossless(score):
    values = np.append(np.ones(255), score)
    vector = np.random.default_rng(0).normal(size=256)
    [tile] = pickle.loads(
        serialize_stripe(
            np.char.mod("%03d", np.arange(256)).tolist(), np.arange(256), values
        )
    )
    np.testing.assert_array_equal(
        tiled_basis._multiply_tile(tile, vector), values * vector
    )


def test_long_exclusion_lists_are_processed_in_small_batches():
    history_lengths = np.tile([0, 1000, 2000, 2999], 500)
    candidates = pa.table(
        {"id": np.arange(3000), "vector": to_vectors(-np.arange(3000.0)[:, None])}
    )
    excluded_ids = pa.ListArray.from_arrays(
        lengths_to_offsets(history_lengths),
        concat_ranges(0, history_lengths),
        mask=pa.array(history_lengths == 0),
    )
    users = {
        "id": np.arange(len(history_lengths)),
        "vector": to_vectors(np.ones((len(history_lengths), 1))),
    }
    batch = pa.record_batch(
        users
        | {
            "excluded": excluded_ids,
            "floor": pa.nulls(len(history_lengths), pa.float64()),
        }
    )
    result_batches = Search(1, DotProduct()).answer(
        [batch[:0], batch], candidates, None
    )
    matches, peak_bytes = measure_peak_bytes(
        lambda: pa.Table.from_batches(result_batches)
    )
    np.testing.assert_array_equal(
        matches.sort_by("query_id")["match_id"], history_lengths
    )
    assert peak_bytes < 50 * 2**20


def test_residuals_for_popular_products_are_streamed_in_batches():
    users = np.arange(2000.0)
    products = np.arange(1000.0)
    flat_entries = pa.StructArray.from_arrays(
        [np.tile(np.arange(2000), 1000), np.ones(2_000_000)], ["row", "value"]
    )
    entries = pa.ListArray.from_arrays(
        lengths_to_offsets(np.full(1000, 2000)), flat_entries
    )
    rows = {
        "id": np.arange(2000),
        "vector": to_vectors(users[:, None]),
        "entries": pa.nulls(2000, entries.type),
    }
    columns = {
        "id": pa.nulls(1000, pa.int64()),
        "vector": to_vectors(products[:, None]),
        "entries": entries,
    }
    result_batches = list(
        matrices._stripe_residuals(map(pa.record_batch, [rows, columns]))
    )
    np.testing.assert_array_equal(
        pa.Table.from_batches(result_batches)["residual"],
        np.outer(products, users).ravel() - 1,
    )
    stream = matrices._stripe_residuals(map(pa.record_batch, [rows, columns]))
    assert measure_peak_bytes(lambda: sum(map(len, stream)))[1] < 4 * len(flat_entries)


def make_sparse_vectors(count: int, width: int) -> np.ndarray:
    rng = np.random.default_rng(count)
    return np.where(
        rng.random((count, width)) < 0.1, rng.normal(size=(count, width)), 0.0
    )


def test_score_lane_stores_candidates_in_sparse_format():
    vectors = make_sparse_vectors(30_000, 120)
    ids = np.arange(30_000)[::-1]
    query_vector = np.linspace(-1, 1, 120)
    scores = dict(zip(ids.tolist(), vectors @ query_vector))
    cell_ids = ids % 100
    excluded_ids = sorted(scores, key=scores.get)[-3:]
    index = CellIndex(
        LengthCells(np.zeros(99)), np.bincount(cell_ids), np.full((100, 1), 99.0)
    )
    candidates = pa.record_batch(
        {"id": ids, "vector": to_vectors(vectors), "cell": cell_ids}
    ).to_struct_array()
    queries = pa.array(
        [
            {
                "id": 0,
                "vector": query_vector.tolist(),
                "excluded": excluded_ids,
                "floor": -np.inf,
            }
        ]
    )
    batches = pa.table(
        {"candidate": candidates, "visit": pa.nulls(len(candidates), queries.type)}
    ).to_batches(1000)
    batches.append(
        pa.record_batch({"candidate": pa.nulls(1, candidates.type), "visit": queries})
    )
    result_batches = sharded._score_lane(Search(10, DotProduct()), index, iter(batches))
    matches, peak_bytes = measure_peak_bytes(
        lambda: pa.Table.from_batches(result_batches)
    )
    eligible_scores = {
        match_id: score
        for match_id, score in scores.items()
        if match_id not in excluded_ids
    }
    assert_same_rankings(
        group_ranked_lists(matches, "query_id", "rank", "match_id"),
        {0: get_top_k(eligible_scores, 10)},
    )
    assert peak_bytes < vectors.nbytes / 2


def test_candidates_are_broadcast_in_sparse_format(spark, broadcasts):
    queries = make_sparse_vectors(5, 300)
    vectors = make_sparse_vectors(60, 300)
    vectors[[0, -1]], vectors[30] = 0.0, np.arange(1, 301) / 7
    queries_df, candidates_df = (
        frame(spark, id=range(len(matrix)), vector=list(matrix))
        for matrix in (queries, vectors)
    )
    matches_df = nearest(
        queries_df, matrices.VectorTable(candidates_df.repartition(3)), Search(60)
    )
    expected = {
        query_id: get_top_k(
            {
                match_id: cosine(query, vector)
                for match_id, vector in enumerate(vectors)
            },
            60,
        )
        for query_id, query in enumerate(queries)
    }
    assert_same_rankings(
        group_ranked_lists(matches_df, "query_id", "rank", "match_id"), expected
    )
    [broadcast_table] = broadcasts
    assert broadcast_table.nbytes < vectors.nbytes / 4
