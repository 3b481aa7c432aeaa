"""SimHash near-duplicate detection, with candidate pairs found through a segment-popcount embedding.

A fingerprint is split into 32 two-bit segments, whose popcounts are the coordinates of a point.
Flipping a bit moves that point by one step, so Manhattan distance is a lower bound on Hamming
distance. A grid range join finds the points within the radius, and their fingerprints are then
compared exactly. Exact duplicates share a fingerprint and are processed as one point. Near duplicates
skew the coarse grid cells, so they are joined on a fine grid, whose cells hold only close neighbours.
"""

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from recoloom.functions.literals import array_literal
from recoloom.llm.batches import map_text_batches
from recoloom.llm.components import connected_components
from recoloom.llm.corpus import join_findings, row_key, unique_column_name
from recoloom.operators.arrays import ship_module_with_tasks
from recoloom.operators.joins import join_dimension
from recoloom.operators.lineage import materialize
from recoloom.session import get_default_task_count

ship_module_with_tasks(__name__)

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
SEGMENTS = 32
SEGMENT_LOW_BITS_MASK = 0x5555555555555555
# Probability that two random segments have the same popcount.
EQUAL_COUNT_PROBABILITY = 3 / 8
# Approximate cost of shuffling a point into one more cell, measured in comparisons.
COMPARISONS_PER_PLACEMENT = 16
MAX_FINE_RADIUS = 6
# Larger cells are split into tiles of about this many points to spread their comparisons across tasks.
TILE_POINTS = 1000


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        # On bytes, lower() and split() only recognize ASCII letters and whitespace.
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        majority_bits[row] = 2 * np.unpackbits(hashes.view(np.uint8)).reshape(
            -1, 64
        ).sum(axis=0) > len(hashes)
    return pa.array(np.packbits(majority_bits).view(np.int64))


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit fingerprint from the bits set in over half of the XXH64 hashes of a text's word shingles.

    A-Z are lowercased and words are split on ASCII whitespace. Repeated shingles count each time. A text with
    fewer than ``shingle_words`` words is one shingle. Null texts and texts without words have fingerprint 0.
    """
    return map_text_batches(partial(_compute_fingerprints, shingle_words), "long", text)


def segment_count_embedding(fingerprint: Column) -> Column:
    """Pack the segments' popcounts into one long, each unary-encoded as 00, 01 or 11."""
    low = fingerprint.bitwiseAND(SEGMENT_LOW_BITS_MASK)
    high = shiftrightunsigned(fingerprint, 1).bitwiseAND(SEGMENT_LOW_BITS_MASK)
    return low.bitwiseOR(high).bitwiseOR(shiftleft(low.bitwiseAND(high), 1))


def hamming_distance(left: Column, right: Column) -> Column:
    """Compute the Hamming distance between fingerprints. For unary-encoded embeddings it equals the Manhattan distance."""
    return bit_count(left.bitwiseXOR(right))


def grid_masks(radius: int, n_points: int) -> list[int]:
    """Return one bit mask per grid, selecting the axes it splits into unit-width cells; other axes are ignored.

    The axes form groups, and each grid ignores ``radius`` groups. Points within the radius differ in at
    most that many groups, so they share a cell in some grid. More groups mean more grids with sparser
    cells; the group count is chosen to minimize the number of rows plus random collisions.
    """

    def build_masks(n_groups: int) -> list[int]:
        group_subsets = combinations(range(n_groups), radius)
        return [
            sum(
                3 << 2 * axis
                for axis in range(SEGMENTS)
                if axis % n_groups not in ignored
            )
            for ignored in group_subsets
        ]

    def estimate_cost(masks: list[int]) -> float:
        return sum(
            1 + n_points * EQUAL_COUNT_PROBABILITY ** (mask.bit_count() / 2) / 2
            for mask in masks
        )

    best_masks = min(
        (build_masks(n_groups) for n_groups in range(radius + 1, radius + 8)),
        key=estimate_cost,
    )
    return np.array(best_masks, np.uint64).view(np.int64).tolist()


def _assign_coarse_cells(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Assign each point to its cell in every grid from :func:`grid_masks`."""
    masks = lit(grid_masks(radius, fingerprints.count())).cast("array<long>")
    per_grid = fingerprints.select(
        "fingerprint", posexplode(masks).alias("grid", "mask")
    )
    cell = xxhash64(
        "grid", segment_count_embedding(col("fingerprint")).bitwiseAND(col("mask"))
    )
    return per_grid.select("fingerprint", "grid", cell.alias("cell"))


def _probe_masks(max_bits: int) -> list[int]:
    """Return all 64-bit masks with at most ``max_bits`` bits set."""
    masks = [
        sum(1 << bit for bit in bits)
        for count in range(max_bits + 1)
        for bits in combinations(range(64), count)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_fine_cells(fingerprints: DataFrame, probe_masks: list[int]) -> DataFrame:
    """Assign each distinct point to all cells reachable via ``probe_masks`` in the fine grid, which splits every axis."""
    # Repartition explicitly, as adaptive execution would size the tasks by the row count before the explode.
    points = fingerprints.repartition(
        get_default_task_count(fingerprints.sparkSession), "fingerprint"
    ).distinct()
    probes = points.select(
        "fingerprint", explode(array_literal(probe_masks, "long")).alias("move")
    )
    cell = segment_count_embedding(col("fingerprint")).bitwiseXOR(col("move"))
    return probes.filter(segment_count_embedding(cell) == cell).select(
        "fingerprint", lit(-1).alias("grid"), cell.alias("cell")
    )


def _drop_singleton_cells(assignments: DataFrame) -> DataFrame:
    """Drop cells that contain only one point, and add each remaining cell's ``count``."""
    return join_dimension(
        assignments,
        assignments.groupBy("cell").count().filter(col("count") > 1),
        "cell",
        "inner",
    )


def assign_candidate_cells(
    fingerprints: DataFrame, radius: int = MAX_DISTANCE, crowd: int | None = None
) -> DataFrame:
    """Return ``fingerprint``, ``grid``, ``cell`` and cell ``count`` rows such that points within the radius share a cell.

    Points in coarse cells larger than ``crowd`` move to the fine grid. There each point probes the cells within
    half the radius, so nearby points share a cell between them. By default they move when that is cheaper than
    an all-pairs comparison. A radius above :data:`MAX_FINE_RADIUS` needs too many probes and skips the fine grid.
    """
    coarse_cells = materialize(
        _drop_singleton_cells(_assign_coarse_cells(fingerprints, radius))
    )
    if radius > MAX_FINE_RADIUS:
        return coarse_cells
    probe_masks = _probe_masks((radius + 1) // 2)
    is_oversized = col("count") > (
        crowd or COMPARISONS_PER_PLACEMENT * len(probe_masks)
    )
    fine_cells = _drop_singleton_cells(
        _assign_fine_cells(
            coarse_cells.filter(is_oversized).select("fingerprint"), probe_masks
        )
    )
    return coarse_cells.filter(~is_oversized).unionByName(fine_cells)


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    radius: int = MAX_DISTANCE,
    tile_points: int = TILE_POINTS,
    crowd: int | None = None,
) -> DataFrame:
    """Return the unique pairs of distinct ``fingerprint`` values that differ in at most ``radius`` bits.

    ``tile_points`` and ``crowd`` (see :func:`assign_candidate_cells`) affect only partitioning, not the result.
    """
    n_tiles = ceil(col("count") / tile_points)
    assigned_tile = pmod(xxhash64("fingerprint"), n_tiles)
    probe_tile = explode(sequence(lit(0), n_tiles - 1))
    tiled = assign_candidate_cells(fingerprints, radius, crowd).select(
        "fingerprint", "grid", "cell", assigned_tile, probe_tile
    )

    join_keys = ["grid", "cell", "row", "column"]
    left_df = tiled.toDF("one", *join_keys).repartition(
        get_default_task_count(fingerprints.sparkSession), *join_keys
    )
    candidate_pairs = left_df.join(
        tiled.toDF("other", "grid", "cell", "column", "row"), join_keys
    )
    left, right = col("one"), col("other")
    in_range = (
        hamming_distance(segment_count_embedding(left), segment_count_embedding(right))
        <= radius
    )
    matched_pairs = candidate_pairs.filter(
        (left < right) & in_range & (hamming_distance(left, right) <= radius)
    )
    return matched_pairs.select("one", "other").distinct()


def _with_roots(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add the ``root`` fingerprint of each row's connected component. Input fingerprints must be distinct."""
    roots = connected_components(
        find_near_duplicate_pairs(fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    return fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )


def _assign_groups(members: DataFrame, max_distance: int) -> DataFrame:
    """Add the group's smallest member (``first``) and ``group_size`` to rows of ``member`` and ``fingerprint``."""
    members = materialize(members)
    per_fingerprint = materialize(
        members.groupBy("fingerprint").agg(
            F.min("member").alias("first"), F.count("*").alias("size")
        )
    )
    components = _with_roots(per_fingerprint, max_distance)
    groups = components.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("size").alias("group_size")
    )
    return join_dimension(
        members,
        join_dimension(components.select("fingerprint", "root"), groups, "root").drop(
            "root"
        ),
        "fingerprint",
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, :func:`simhash` ``fingerprint``, ``component_id`` and ``group_size``.

    Rows are linked if their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is the
    smallest id in the row's connected component. Texts are never truncated; null and empty texts form a group
    like any other. Duplicate rows are kept and share a group, but a shared id alone doesn't link rows.
    ``component_id`` is null only if every id in the group is null. Other columns are dropped,
    so no text is shuffled. Empty input returns no rows.
    """
    members = docs.select(
        col(doc_id).alias("member"), simhash(text, shingle_words).alias("fingerprint")
    )
    return _assign_groups(members, max_distance).select(
        col("member").alias("doc_id"),
        "fingerprint",
        col("first").alias("component_id"),
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged row per group from :func:`near_duplicate_groups`: the one with the smallest id.

    Null ids sort last. Ties are broken by a hash of the text, and any remaining ties arbitrarily.
    """
    key = row_key(doc_id, text)
    member = struct(isnull(doc_id).alias("unnamed"), key.alias("key"))
    members = docs.select(
        member.alias("member"), simhash(text, shingle_words).alias("fingerprint")
    )
    is_first = (col("member") == col("first")).alias("is_first")
    key_counts = (
        _assign_groups(members, max_distance)
        .filter(col("group_size") > 1)
        .groupBy("member.key", is_first)
        .count()
    )
    duplicate_keys = materialize(
        key_counts.filter(~col("is_first") | (col("count") > 1))
    )

    unique_docs = join_findings(
        docs, key, duplicate_keys.select("key"), "left_anti", sift=True
    )
    tied_keys = duplicate_keys.filter("is_first").select("key")
    if tied_keys.isEmpty():
        return unique_docs
    key_col = unique_column_name(docs, "_key")
    tied_docs = join_findings(docs, key, tied_keys, "left_semi", sift=True)
    return unique_docs.union(
        tied_docs.withColumn(key_col, key).dropDuplicates([key_col]).drop(key_col)
    )
