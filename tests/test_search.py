import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from recoloom.operators.arrays import to_matrix, to_vectors, normalize_rows
from recoloom.operators.matrices import VectorTable
from recoloom.operators.search import (
    Cosine,
    DotProduct,
    PartedCosine,
    Search,
    nearest,
    neighbours,
    sharded,
)
from recoloom.operators.search.cells import DirectionCells
from recoloom.operators.search.points import Points
from recoloom.operators.search.shard import CellIndex, Shard
from recoloom.session import overridden
from tests.brute_force import (
    assert_same_rankings,
    get_top_k,
    cosine,
    group_ranked_lists,
)
from tests.support import assert_same_rows, frame, records

ONE_SHARD, MANY_SHARDS = 2**27, 2_000


def make_clustered_vectors(count: int, seed: int, width: int = 6) -> np.ndarray:
    """Generate vectors with varying norms, clustered around a few directions."""
    rng = np.random.default_rng(seed)
    centroids = np.random.default_rng(0).normal(size=(8, width))
    return (
        rng.choice(centroids, count) + 0.3 * rng.normal(size=(count, width))
    ) * rng.lognormal(size=(count, 1))


def make_edge_case_vectors(count: int, seed: int) -> np.ndarray:
    """Generate vectors where a third are duplicates of one vector and two are zero vectors."""
    vectors = make_clustered_vectors(count, seed)
    vectors[::3] = make_clustered_vectors(1, 99)
    vectors[[1, -1]] = 0.0
    return vectors


def brute_force_top_k(
    similarity, query: np.ndarray, candidates, excluded_ids, k: int
) -> dict:
    score_fn = np.dot if isinstance(similarity, DotProduct) else cosine
    return get_top_k(
        {
            match_id: float(score_fn(query, vector))
            for match_id, vector in candidates
            if match_id not in excluded_ids
        },
        k,
    )


def table(spark, vectors: np.ndarray, **extra_columns):
    return frame(spark, id=range(len(vectors)), vector=list(vectors), **extra_columns)


def to_ranked_lists(matches) -> dict:
    return group_ranked_lists(matches, "query_id", "rank", "match_id")


@pytest.mark.parametrize("shard_bytes", [ONE_SHARD, MANY_SHARDS])
class TestAgainstBruteForce:
    def test_neighbours(self, spark, shard_bytes):
        vectors = make_edge_case_vectors(200, 1)
        matches_df = neighbours(
            VectorTable(table(spark, vectors)), Search(5, shard_bytes=shard_bytes)
        )
        expected = {
            query_id: get_top_k(
                {i: cosine(vector, vectors[i]) for i in range(200) if i != query_id}, 5
            )
            for query_id, vector in enumerate(vectors)
        }
        assert_same_rankings(to_ranked_lists(matches_df), expected)

    @pytest.mark.parametrize(
        "similarity", [Cosine(), DotProduct()], ids=["cosine", "dot"]
    )
    def test_excluded_pairs(self, spark, shard_bytes, similarity):
        queries = make_edge_case_vectors(40, 2)
        candidates = make_edge_case_vectors(200, 3)
        # Exclude all candidates for query 0 and all but three for query 2. Candidate 999 does not exist.
        excluded_pairs = (
            {(0, match_id) for match_id in range(200)}
            | {(2, match_id) for match_id in range(3, 200)}
            | {(4, 999)}
        )
        excluded_pairs |= {
            (query_id, match_id)
            for query_id in range(3, 40)
            for match_id in range(0, 200, query_id)
        }
        excluded_df = frame(
            spark,
            query_id=[q for q, _ in excluded_pairs],
            match_id=[m for _, m in excluded_pairs],
        )
        search = Search(5, similarity, shard_bytes=shard_bytes)
        matches_df = nearest(
            table(spark, queries),
            VectorTable(table(spark, candidates)),
            search,
            excluded_df.union(excluded_df),
        )
        expected = {
            query_id: brute_force_top_k(
                similarity,
                query,
                enumerate(candidates),
                {m for q, m in excluded_pairs if q == query_id},
                5,
            )
            for query_id, query in enumerate(queries)
        }
        assert_same_rankings(to_ranked_lists(matches_df), expected)

    def test_top_k_per_group(self, spark, shard_bytes):
        queries = make_edge_case_vectors(15, 4)
        candidates = make_edge_case_vectors(120, 5)
        groups = ["lonely", "", ""] + ["large", "large", "small"] * 39
        search = Search(3, per_group=True, shard_bytes=shard_bytes)
        matches = records(
            nearest(
                table(spark, queries),
                VectorTable(table(spark, candidates, group=groups)),
                search,
            )
        )
        for group in set(groups):
            members = [
                (i, vector) for i, vector in enumerate(candidates) if groups[i] == group
            ]
            expected = {
                query_id: brute_force_top_k(Cosine(), query, members, (), 3)
                for query_id, query in enumerate(queries)
            }
            assert_same_rankings(
                to_ranked_lists([row for row in matches if row["group"] == group]),
                expected,
            )

        query_groups = ["lonely", "small", "no such"] * 5
        filtered_df = nearest(
            table(spark, queries, group=query_groups),
            VectorTable(table(spark, candidates, group=groups)),
            search,
        )
        assert_same_rows(
            filtered_df,
            [row for row in matches if row["group"] == query_groups[row["query_id"]]],
        )

    def test_approximate_search_has_exact_scores_and_high_recall(
        self, spark, shard_bytes
    ):
        vectors = make_clustered_vectors(1500, 6, width=12)
        search = Search(10, recall=0.95, shard_bytes=10 * shard_bytes)
        matches = records(neighbours(VectorTable(table(spark, vectors)), search))
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        scores = unit_vectors @ unit_vectors.T - 9 * np.eye(len(unit_vectors))
        kth_scores = np.sort(scores, axis=1)[:, -10]
        query_ids, match_ids, actual_scores = (
            np.array([row[name] for row in matches])
            for name in ("query_id", "match_id", "score")
        )
        np.testing.assert_allclose(
            actual_scores, scores[query_ids, match_ids], atol=1e-12
        )
        assert (
            0.92
            <= np.sum(actual_scores >= kth_scores[query_ids] - 1e-12)
            / (10 * len(vectors))
            < 1
        )


def test_returns_empty_without_queries_or_eligible_candidates(spark):
    single_row_df = table(spark, np.ones((1, 3)))
    assert neighbours(VectorTable(single_row_df), Search(5)).isEmpty()
    assert neighbours(VectorTable(single_row_df), Search(5, recall=0.9)).isEmpty()
    assert nearest(
        single_row_df, VectorTable(single_row_df.limit(0)), Search(5)
    ).isEmpty()
    assert nearest(
        single_row_df.limit(0), VectorTable(single_row_df), Search(5, recall=0.9)
    ).isEmpty()


@pytest.mark.parametrize(
    "options", [{"limit": 0}, {"recall": 0.0}, {"recall": 0.9, "per_group": True}]
)
def test_rejects_invalid_search_options(options):
    with pytest.raises(ValueError):
        replace(Search(5), **options)


def search_in_one_task(
    search: Search,
    queries: dict,
    candidates: pa.Table,
    cell_count: int,
    sample_size: int,
) -> dict:
    index, query_count = None, len(queries["vector"])
    if cell_count:
        points = search.similarity.prepare(Points.of(candidates))
        cells = search.similarity.fit_cells(
            points.take(np.arange(min(sample_size, len(points)))), cell_count
        )
        cell_ids = cells.place(points)
        extents = cells.extents(points, cell_ids)
        max_extents = np.zeros((len(cells), extents.shape[1]))
        max_extents[np.unique(cell_ids)] = [
            extents[cell_ids == cell_id].max(axis=0) for cell_id in np.unique(cell_ids)
        ]
        candidates = candidates.append_column("cell", pa.array(cell_ids))
        index = CellIndex(
            cells, np.bincount(cell_ids, minlength=len(cells)), max_extents
        )
    batch = pa.record_batch(
        queries
        | {"id": np.arange(query_count), "floor": pa.nulls(query_count, pa.float64())}
    )
    return to_ranked_lists(
        pa.Table.from_batches(search.answer([batch], candidates, index))
    )


def to_label_array(weights: np.ndarray) -> pa.Array:
    label_weights = [
        [(f"label {i}", row[i]) for i in np.flatnonzero(row)] for row in weights
    ]
    return pa.array(
        label_weights,
        pa.list_(pa.struct({"label": pa.string(), "weight": pa.float64()})),
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    seed=st.integers(0, 10**6),
    count=st.integers(1, 150),
    limit=st.integers(1, 12),
    cell_count=st.integers(0, 30),
    similarity=st.sampled_from([Cosine(), DotProduct(), PartedCosine((1, 3))]),
)
def test_cell_pruning_preserves_rankings_with_ties(
    seed, count, limit, cell_count, similarity
):
    rng = np.random.default_rng(seed)
    queries, vectors = (
        rng.integers(-2, 3, size=(row_count, 3)).astype(float)
        for row_count in (12, count)
    )
    ids = rng.permutation(count)
    excluded_ids = [
        rng.choice(count, rng.integers(count + 1)).tolist() for _ in queries
    ]
    candidate_columns = {"id": ids, "vector": to_vectors(vectors)}
    query_columns = {
        "vector": to_vectors(queries),
        "excluded": pa.array(excluded_ids, pa.list_(pa.int64())),
    }
    if isinstance(similarity, PartedCosine):
        query_labels = rng.integers(0, 3, size=(12, 6)) / 2
        candidate_labels = np.eye(7, 6)[rng.integers(7, size=count)]
        query_columns["labels"], candidate_columns["labels"] = to_label_array(
            query_labels
        ), to_label_array(candidate_labels)
        queries, vectors = np.hstack([queries, query_labels]), np.hstack(
            [vectors, candidate_labels]
        )
    expected = {
        i: brute_force_top_k(
            similarity, query, zip(ids, vectors), excluded_ids[i], limit
        )
        for i, query in enumerate(queries)
    }
    actual = search_in_one_task(
        Search(limit, similarity),
        query_columns,
        pa.table(candidate_columns),
        cell_count,
        sample_size=40,
    )
    assert_same_rankings(actual, expected)


def make_synthetic_catalog(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate product features (one-hot brand, price and rating) and one-hot category labels."""
    rng = np.random.default_rng(count)
    numeric_features = np.column_stack(
        [rng.lognormal(size=count) - 1.5, rng.integers(25, 51, size=count) / 50]
    )
    return (
        np.hstack([np.eye(11, 10)[rng.integers(11, size=count)], numeric_features]),
        np.eye(8)[rng.integers(8, size=count)],
    )


def test_fraction_of_pairs_scored_decreases_with_catalog_size(monkeypatch):
    original_scan, pair_counts = Shard._scan, []

    def scan_spy(shard, cell_id, queries, rows, *args):
        pair_counts.append(len(shard.members[cell_id]) * len(rows))
        return original_scan(shard, cell_id, queries, rows, *args)

    monkeypatch.setattr(Shard, "_scan", scan_spy)
    user_profiles, category_weights = (
        matrix.reshape(100, 6, -1).mean(axis=1)
        for matrix in make_synthetic_catalog(600)
    )
    queries = {
        "vector": to_vectors(user_profiles),
        "labels": to_label_array(category_weights),
        "excluded": pa.nulls(100, pa.list_(pa.int64())),
    }
    search = Search(10, PartedCosine((10, 11, 12)))
    scored_fractions = []
    for count in (1_000, 8_000, 64_000):
        features, labels = make_synthetic_catalog(count)
        candidates = pa.table(
            {
                "id": np.arange(count),
                "vector": to_vectors(features),
                "labels": to_label_array(labels),
            }
        )
        expected = search_in_one_task(search, queries, candidates, 0, 0)
        pair_counts.clear()
        cell_count = int(search.similarity.cells_per_root * count**0.5)
        assert_same_rankings(
            search_in_one_task(
                search, queries, candidates, cell_count, 40 * cell_count
            ),
            expected,
        )
        scored_fractions.append(sum(pair_counts) / (100 * count))
    assert scored_fractions[0] > 1.5 * scored_fractions[1] > 3 * scored_fractions[2]
    assert scored_fractions[2] < 0.05


def test_labelled_vectors_across_multiple_shards(spark):
    features, labels = make_synthetic_catalog(600)
    vectors = np.hstack([features, labels])
    vectors_df = spark.createDataFrame(
        pa.table(
            {
                "id": range(600),
                "vector": to_vectors(features),
                "labels": to_label_array(labels),
            }
        )
    )
    matches_df = neighbours(
        VectorTable(vectors_df),
        Search(3, PartedCosine((10, 11, 12)), shard_bytes=5_000),
    )
    expected = {
        i: brute_force_top_k(Cosine(), vectors[i], enumerate(vectors), {i}, 3)
        for i in range(0, 600, 10)
    }
    assert_same_rankings(
        to_ranked_lists(matches_df.filter("query_id % 10 = 0")), expected
    )


def measure_search_peak_bytes(
    queries: np.ndarray, vectors: np.ndarray, cell_count: int
) -> int:
    """Return the peak bytes allocated by Python and NumPy while one task scores ``queries`` without cell pruning."""
    search = Search(10)
    cell_ids = np.arange(len(vectors)) % cell_count
    index = CellIndex(
        DirectionCells(normalize_rows(vectors[:cell_count])),
        np.bincount(cell_ids),
        np.full((cell_count, 1), 4.0),
    )
    candidates = pa.table(
        {"id": np.arange(len(vectors)), "vector": to_vectors(vectors), "cell": cell_ids}
    )
    null_columns = {
        "excluded": pa.nulls(len(queries), pa.list_(pa.int64())),
        "floor": pa.nulls(len(queries), pa.float64()),
    }
    batch = pa.record_batch(
        {"id": np.arange(len(queries)), "vector": to_vectors(queries)} | null_columns
    )
    tracemalloc.start()
    try:
        assert sum(
            map(len, search.answer([batch], candidates, index))
        ) == search.limit * len(queries)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_search_task_does_not_copy_candidates():
    vectors = make_clustered_vectors(20_000, 7, width=100)
    assert measure_search_peak_bytes(vectors[:50], vectors, 50) < vectors.nbytes / 2


def test_memory_is_bounded_when_all_candidates_tie():
    vectors = make_clustered_vectors(30_000, 8)
    queries = make_clustered_vectors(500, 9)
    queries[::20] = 0.0
    assert measure_search_peak_bytes(queries, vectors, 100) < 10 * 2**20


def test_score_lane_consumes_query_batches_lazily():
    vectors = make_clustered_vectors(30, 10)
    shard = pa.record_batch({"id": np.arange(30), "vector": to_vectors(vectors)})
    query_batch = shard.append_column("excluded", pa.nulls(30, pa.list_(pa.int64())))
    candidates = shard.to_struct_array()
    queries = query_batch.append_column(
        "floor", pa.nulls(30, "double")
    ).to_struct_array()
    candidate_batch = pa.record_batch(
        {"candidate": candidates, "visit": pa.nulls(30, queries.type)}
    )
    batches = iter(
        [
            candidate_batch,
            *[
                pa.record_batch(
                    {"candidate": pa.nulls(30, candidates.type), "visit": queries}
                )
            ]
            * 5,
        ]
    )
    assert len(next(sharded._score_lane(Search(3), None, batches))) == 3 * 30
    assert len(list(batches)) == 4


def test_broadcast_candidates_are_read_without_copying(spark, broadcasts):
    vectors_df = table(spark, make_clustered_vectors(30, 11))
    assert (
        nearest(vectors_df, VectorTable(vectors_df.repartition(3)), Search(2)).count()
        == 60
    )
    [broadcast_table] = broadcasts
    assert np.shares_memory(
        to_matrix(broadcast_table["vector"]), to_matrix(broadcast_table["vector"])
    )


def test_shard_replication_does_not_grow_with_shuffle_partitions(spark):
    vectors_df = table(spark, make_clustered_vectors(200, 12), cell=[0] * 200)
    index = CellIndex(DirectionCells(np.eye(1, 6)), np.array([200]), np.zeros((1, 1)))
    shards = sharded.ShardedCandidates(vectors_df, None, index, Search(3), 200)
    with overridden(spark, {"spark.sql.shuffle.partitions": "50"}):
        replica_count = (
            shards._in_lanes(vectors_df.withColumnRenamed("cell", "shard"))
            .filter("candidate.id = 0")
            .count()
        )
    assert (
        0
        < replica_count
        <= sharded.LANES_PER_CORE * spark.sparkContext.defaultParallelism
    )
