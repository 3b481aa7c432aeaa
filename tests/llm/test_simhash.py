import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, getbit, lit, shiftleft

from recoloom.llm import queries, simhash
from recoloom.llm.components import connected_components
from tests.llm import plain
from tests.llm.corpora import (
    documents,
    collect_sorted_by_doc_id,
    generate_text,
    create_dataframe,
)
from tests.support import frame, records


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def make_clustered_fingerprints(seed):
    rng, fingerprints = random.Random(seed), {0, 2**64 - 1, 2**63}
    for _ in range(20):
        centre, bit_positions = rng.getrandbits(64), [63, 62, *rng.sample(range(62), 6)]
        fingerprints |= {
            centre
            ^ sum(1 << bit for bit in rng.sample(bit_positions, rng.randint(0, 4)))
            for _ in range(25)
        }
    return sorted(fingerprint - 2**63 for fingerprint in fingerprints)


def test_fingerprints_match_reference_on_edge_case_texts(spark):
    texts = [
        None,
        "",
        " \t",
        "One",
        "ONE\x0btwo",
        "É é x\x1cy z",
        "a a a a a b",
        "a b c d",
        generate_text(30_000, 1),
    ]
    results = collect_sorted_by_doc_id(
        simhash.near_duplicate_groups(documents(spark, texts))
    )
    assert [row["fingerprint"] % 2**64 for row in results] == [
        plain.simhash(text) for text in texts
    ]
    assert [row["component_id"] for row in results] == [0, 0, 0, 3, 4, 5, 6, 7, 8]


def test_embedding_distance_equals_manhattan_distance_of_segment_counts(spark):
    pairs = list(pairwise(make_clustered_fingerprints(1)))
    pairs_df = frame(
        spark, one=[pair[0] for pair in pairs], other=[pair[1] for pair in pairs]
    )
    lower_bound = simhash.hamming_distance(
        *(simhash.segment_count_embedding(col(name)) for name in pairs_df.columns)
    )
    for left, right, actual in pairs_df.withColumn("bound", lower_bound).collect():
        counts = [
            [(value >> 2 * segment & 3).bit_count() for segment in range(32)]
            for value in (left, right)
        ]
        assert (
            actual == sum(abs(a - b) for a, b in zip(*counts)) <= distance(left, right)
        )


@pytest.mark.parametrize("points", [10, 10**7, 10**11])
def test_every_axis_pair_is_excluded_from_some_grid_mask(points):
    masks = simhash.grid_masks(2, points)
    assert all(
        any(not mask & (3 << 2 * a | 3 << 2 * b) for mask in masks)
        for a, b in combinations(range(32), 2)
    )


@pytest.mark.parametrize(
    ("radius", "tile_points"), [(0, 1000), (2, 1000), (2, 3), (3, 1000)]
)
def test_range_join_returns_each_matching_pair_once(spark, radius, tile_points):
    fingerprints = make_clustered_fingerprints(radius)
    pairs_df = simhash.find_near_duplicate_pairs(
        frame(spark, fingerprint=fingerprints), radius, tile_points
    )
    expected = [
        pair for pair in combinations(fingerprints, 2) if distance(*pair) <= radius
    ]
    assert sorted(map(tuple, pairs_df.collect())) == expected


@pytest.mark.parametrize(
    ("radius", "tile_points", "crowd"),
    [(1, 1000, 1), (2, 3, 1), (2, 1000, 8), (3, 1000, 8)],
)
def test_range_join_finds_all_pairs_in_oversized_cells(
    spark, radius, tile_points, crowd
):
    fingerprints = make_clustered_fingerprints(radius)
    pairs_df = simhash.find_near_duplicate_pairs(
        frame(spark, fingerprint=fingerprints), radius, tile_points, crowd
    )
    expected = [
        pair for pair in combinations(fingerprints, 2) if distance(*pair) <= radius
    ]
    assert sorted(map(tuple, pairs_df.collect())) == expected


def test_comparisons_per_point_grow_slowly_with_near_duplicate_cluster_size(spark):
    def count_comparisons_per_point(num_varying_bits):
        fingerprint = sum(
            shiftleft(getbit("id", lit(bit)).cast("long"), 4 * bit)
            for bit in range(num_varying_bits)
        )
        cells_df = simhash.assign_candidate_cells(
            spark.range(2**num_varying_bits).select(fingerprint.alias("fingerprint")),
            crowd=16,
        )
        return cells_df.agg(F.sum("count")).first()[0] / 2**num_varying_bits

    assert count_comparisons_per_point(14) < 2 * count_comparisons_per_point(10) < 300


def test_connected_components_handles_long_chains_and_hubs_across_partitions(
    spark, many_ranges
):
    chain = random.Random(4).sample(range(-40, 40), 80)
    edges = [
        *pairwise(chain),
        *pairwise(range(100, 130)),
        *((999, n) for n in range(200, 300)),
        (7, 7),
        (500, 500),
    ]
    roots_df = connected_components(
        spark.createDataFrame(edges + edges[:9], "one long, other long")
    )
    expected = [
        (node, root)
        for node, root in plain.find_connected_components(edges).items()
        if node != root
    ]
    assert sorted(map(tuple, roots_df.collect())) == sorted(expected)


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    first, second, third = (generate_text(3000, seed) for seed in range(3))
    assert distance(plain.simhash(first), plain.simhash(f"{first} more")) <= 2
    rows = [
        (5, first),
        (3, f"{first} more"),
        (None, first),
        (7, second),
        (7, second),
        (5, third),
        (9, None),
        (8, ""),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        create_dataframe(spark, "documents", [*rows, (None, "no id"), (None, "no id")])
    )
    expected = [(3, f"{first} more"), (5, third), (7, second), (8, ""), (None, "no id")]
    assert (
        sorted(
            ((row["doc_id"], row["text"]) for row in records(deduplicated_df)), key=str
        )
        == expected
    )


def test_query_matches_reference_on_sample_data(
    spark, larger_sample_dir, sample_documents
):
    fingerprints = {
        document["doc_id"]: plain.simhash(document["text"])
        for document in sample_documents
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    roots = plain.find_connected_components(edges)
    result_df = queries.simhash_groups(spark, larger_sample_dir).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", roots.get(doc_id, doc_id))
        for doc_id in fingerprints
    )
    assert roots
