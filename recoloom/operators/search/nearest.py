"""Nearest-neighbour search that picks a broadcast or sharded strategy from the measured size of the candidates."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    least,
    lit,
    xxhash64,
)

from recoloom.operators.matrices import VectorTable
from recoloom.operators.ranking import top_per_group
from recoloom.operators.search.indexing import build_index, run_calibration
from recoloom.operators.search.packing import pack_batches
from recoloom.operators.search.shard import CellIndex
from recoloom.operators.search.sharded import ShardedCandidates
from recoloom.operators.search.spec import Search
from recoloom.operators.spread import repartition_evenly
from recoloom.operators.summaries import empty_df


def nearest(
    queries: DataFrame,
    candidates: VectorTable,
    search: Search,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Find the top candidates for each ``id`` and ``vector`` in ``queries``. Both sides may also have sparse ``labels``.

    Returns ``query_id``, a 1-based ``rank``, ``match_id``, ``score`` and, if the search is per group,
    ``group``. The (``query_id``, ``match_id``) pairs in ``excluded`` are never returned.
    """
    if not search.recall and candidates.bytes <= search.shard_bytes:
        return _run_search(queries, candidates, search, excluded=excluded)
    measured = VectorTable(queries)
    return _run_search(
        measured.table, candidates, search, excluded=excluded, measured=measured
    )


def neighbours(
    vectors: VectorTable, search: Search, among: VectorTable | None = None
) -> DataFrame:
    """Like :func:`nearest`, but match ``vectors`` against themselves (or ``among``, if given), excluding self-matches by id."""
    return _run_search(
        vectors.table, among or vectors, search, skip_self=True, measured=vectors
    )


def _run_search(
    queries: DataFrame,
    candidates: VectorTable,
    search: Search,
    *,
    excluded: DataFrame | None = None,
    skip_self: bool = False,
    measured: VectorTable | None = None,
) -> DataFrame:
    if not candidates.count or (measured and not measured.count):
        return empty_df(
            queries.sparkSession,
            search.result_schema(queries.drop("limit"), candidates.table),
        )

    is_sharded = candidates.bytes > search.shard_bytes
    is_large = is_sharded or candidates.count >= search.similarity.cells_pay_from
    if is_large and excluded is None:
        candidates = _drop_excess_duplicates(candidates, keep=search.limit + skip_self)
    candidates_df, index = (
        build_index(candidates, search)
        if is_large or search.recall
        else (candidates.table, None)
    )
    calibration = (
        run_calibration(index, candidates_df, measured, search, skip_self)
        if is_sharded or search.recall
        else None
    )
    if search.recall:
        index = calibration.calibrate(index, search.recall)

    self_exclusion = (
        array("id")
        if skip_self
        else array().cast(f"array<{dict(candidates_df.dtypes)['id']}>")
    )
    queries = queries.withColumns(
        {"excluded": self_exclusion, "floor": lit(None).cast("double")}
    )
    if "limit" in queries.columns:
        queries = queries.withColumn(
            "limit", least("limit", lit(search.limit)).cast("int")
        )
    if not is_sharded:
        return _search_broadcast(queries, candidates_df, excluded, index, search).drop(
            "limit"
        )
    rows_per_shard = ceil(
        candidates.count / ceil(candidates.bytes / search.shard_bytes)
    )
    return (
        ShardedCandidates(candidates_df, excluded, index, search, rows_per_shard)
        .best_for(queries, calibration)
        .drop("limit")
    )


def _drop_excess_duplicates(candidates: VectorTable, keep: int) -> VectorTable:
    """Retain the ``keep`` smallest ids of each distinct vector. Duplicates always tie, so the rest cannot make the top k."""
    dedup_cols = candidates.table.drop("id").columns
    hashed_df = candidates.table.withColumn("_digest", xxhash64(*dedup_cols))
    return VectorTable(
        top_per_group(
            hashed_df, ["_digest", *dedup_cols], ["id"], keep, "_copy"
        ).select(*candidates.table.columns)
    )


def _search_broadcast(
    queries: DataFrame,
    candidates: DataFrame,
    excluded: DataFrame | None,
    index: CellIndex | None,
    search: Search,
) -> DataFrame:
    candidates_bc = queries.sparkSession.sparkContext.broadcast(
        pack_batches(candidates.toArrow().to_batches())
    )
    if excluded is not None:
        # Filter exclusions to candidate ids, so each query's exclusion set is bounded by the candidate count.
        exclusions_df = excluded.join(
            broadcast(candidates.select(col("id").alias("match_id"))),
            "match_id",
            "left_semi",
        )
        exclusion_sets_df = exclusions_df.groupBy(col("query_id").alias("id")).agg(
            collect_set("match_id").alias("excluded")
        )
        queries = queries.drop("excluded").join(
            exclusion_sets_df.hint("merge"), "id", "left"
        )
    schema = search.result_schema(queries, candidates)
    return repartition_evenly(queries, "id").mapInArrow(
        lambda batches: search.answer(batches, candidates_bc.value, index), schema
    )
