"""Similarity search over candidate sets that do not fit in a single task.

Candidates are ordered by cell and split into equal-sized shards, so a large cell spans several.
Each query is routed once to each shard that may improve its results. A shard's queries are salted across
partitions (the ``lane`` column), which bounds the work per task even for a hot shard. A task keeps only its
shard in memory and streams queries and matches.
"""

import logging
from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from recoloom.functions.arithmetic import floor_div
from recoloom.functions.literals import array_literal
from recoloom.operators.arrays import ship_module_with_tasks
from recoloom.operators.joins import join_dimension
from recoloom.operators.lineage import materialize
from recoloom.operators.ranking import score_desc_keys, top_per_group
from recoloom.operators.search.indexing import Calibration
from recoloom.operators.search.packing import pack_batches
from recoloom.operators.search.points import Points
from recoloom.operators.search.shard import HOME_CELLS, CellIndex, slice_batches
from recoloom.operators.search.spec import Search

ship_module_with_tasks(__name__)

logger = logging.getLogger(__name__)

# More partitions reduce task skew, but each needs its own replica of the shard.
LANES_PER_CORE = 2
# Probes per candidate in a full partition, high enough to amortize the cost of replicating the shard.
VISITS_PER_CANDIDATE = 4


class ShardedCandidates:
    """Candidates assigned to the cells of ``index`` and split into shards of ``capacity`` rows."""

    def __init__(
        self,
        assigned_df: DataFrame,
        excluded: DataFrame | None,
        index: CellIndex,
        search: Search,
        capacity: int,
    ):
        self.index = index
        self.search = search
        self.capacity = capacity
        global_offset = _start_offset("cell", index.sizes) + pmod(
            xxhash64("id"), _lookup_by_index("cell", index.sizes)
        )
        self.candidates = assigned_df.withColumn(
            "shard", floor_div(global_offset, capacity)
        )
        self.exclusions = None if excluded is None else self._by_shard(excluded)

    def best_for(self, queries: DataFrame, calibration: Calibration) -> DataFrame:
        """Return ranked matches for queries with columns ``id``, ``vector``, ``excluded`` and ``floor``."""
        nearest_index = replace(self.index, probes=HOME_CELLS)
        queries = queries.withColumn("shards", array().cast("array<bigint>"))
        if (
            self.index.probes
            or self.search.per_group
            or not self._floors_pay(nearest_index, calibration)
        ):
            return self._ranked(self._sweep(self._routed(queries, self.index)))
        # The k-th best score in a query's nearest shards is a lower bound that prunes most other shards.
        nearest_routes = self._routed(queries, nearest_index)
        first_pass = materialize(self._ranked(self._sweep(nearest_routes)))
        min_scores = (
            first_pass.filter(col("rank") == self._limit_of(first_pass))
            .select("query_id", "score")
            .toDF("id", "floor")
        )
        remaining_routes = self._routed(
            nearest_routes.drop("floor").join(min_scores, "id", "left"), self.index
        )
        return self._ranked(first_pass.unionByName(self._sweep(remaining_routes)))

    def _limit_of(self, df: DataFrame) -> Column:
        return col("limit") if "limit" in df.columns else lit(self.search.limit)

    def _floors_pay(self, nearest_index: CellIndex, calibration: Calibration) -> bool:
        """Return whether a two-pass search with score pruning probes fewer shards than a full scan."""
        masks = [
            _shard_probe_mask(
                index, self.capacity, calibration.queries, calibration.floors
            )
            for index in (nearest_index, self.index)
        ]
        (first_probes, second_probes), num_shards = (
            mask.sum(axis=1).mean() for mask in masks
        ), masks[0].shape[1]
        logger.info(
            "with floors, a query visits %.1f and then %.1f of %d shards",
            first_probes,
            second_probes,
            num_shards,
        )
        return first_probes + second_probes < num_shards

    def _by_shard(self, excluded: DataFrame) -> DataFrame:
        """Collect excluded ids per query and shard, so each set is bounded by the shard size."""
        shard_lookup = self.candidates.select(col("id").alias("match_id"), "shard")
        joined_df = join_dimension(
            excluded, shard_lookup, "match_id", "inner"
        ).withColumnRenamed("query_id", "id")
        return joined_df.groupBy("id", "shard").agg(
            collect_set("match_id").alias("excluded")
        )

    def _sweep(self, routed_df: DataFrame) -> DataFrame:
        """Return the top matches for each query in each of its ``shards``."""
        partitioned_df = self._in_lanes(
            routed_df.withColumn("shard", explode("shards")).drop("shards")
        )
        schema = self.search.result_schema(routed_df, self.candidates)
        return partitioned_df.mapInArrow(
            partial(_score_lane, self.search, self.index), schema
        )

    def _ranked(self, matches: DataFrame) -> DataFrame:
        group_keys = ["query_id", "group"] if self.search.per_group else ["query_id"]
        top_matches = top_per_group(
            matches,
            group_keys,
            score_desc_keys("score", "match_id"),
            self.search.limit,
            "rank",
        )
        return top_matches.filter(col("rank") <= self._limit_of(matches))

    def _routed(self, queries: DataFrame, index: CellIndex) -> DataFrame:
        """Replace each query's already probed ``shards`` with those left to probe, dropping queries with none."""
        similarity = self.search.similarity
        capacity = self.capacity

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, len(index.cells)):
                min_scores = batch["floor"].fill_null(-np.inf).to_numpy()
                probed_shards = batch["shards"]
                probe_mask = _shard_probe_mask(
                    index, capacity, similarity.prepare(Points.of(batch)), min_scores
                )
                probe_mask[
                    pc.list_parent_indices(probed_shards).to_numpy(),
                    probed_shards.flatten().to_numpy(),
                ] = False
                offsets = np.append(0, probe_mask.sum(axis=1).cumsum())
                shards = pa.ListArray.from_arrays(offsets, np.nonzero(probe_mask)[1])
                yield batch.drop_columns("shards").append_column(
                    "shards", shards
                ).filter(probe_mask.any(axis=1))

        return materialize(
            queries.mapInArrow(
                route_queries,
                f"{queries.drop('shards').schema.toDDL()}, shards array<bigint>",
            )
        )

    def _in_lanes(self, probes: DataFrame) -> DataFrame:
        """Salt probes across partitions, each holding its shard's ``candidate`` rows followed by its ``visit`` rows."""
        probe_counts = np.zeros(ceil(self.index.sizes.sum() / self.capacity))
        for shard, count in probes.groupBy("shard").count().collect():
            probe_counts[shard] = count
        num_cores = probes.sparkSession.sparkContext.defaultParallelism
        partition_size = min(
            VISITS_PER_CANDIDATE * self.capacity,
            probe_counts.sum() // (LANES_PER_CORE * num_cores) + 1,
        )
        partition_counts = np.ceil(probe_counts / partition_size).astype(np.int64)
        offset = _start_offset("shard", partition_counts)
        count = _lookup_by_index("shard", partition_counts)

        if self.exclusions is not None:
            probes = probes.drop("excluded").join(
                self.exclusions, ["id", "shard"], "left"
            )
        probe_partition = (offset + pmod(xxhash64("id", "shard"), count)).cast("int")
        replica_partition = explode(
            sequence(offset, offset + count - 1).cast("array<int>")
        )
        salted_df = probes.select(
            struct("*").alias("visit"), probe_partition.alias("lane")
        )
        replicated_df = self.candidates.filter(count > 0).select(
            struct("*").alias("candidate"), replica_partition.alias("lane")
        )
        partitioned_df = replicated_df.unionByName(
            salted_df, allowMissingColumns=True
        ).repartitionById(max(1, int(partition_counts.sum())), "lane")
        return partitioned_df.sortWithinPartitions(isnull("candidate"))


def _score_lane(
    search: Search, index: CellIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Load the candidates at the start of a partition, then score the queries that follow batch by batch."""
    chunks = (
        (side, batch[side].drop_null())
        for batch in batches
        for side in ("candidate", "visit")
    )
    shard = None
    for side, side_chunks in groupby(
        (chunk for chunk in chunks if len(chunk[1])), itemgetter(0)
    ):
        side_batches = (
            pa.RecordBatch.from_struct_array(structs) for _, structs in side_chunks
        )
        if side == "candidate":
            shard = pack_batches(side_batches)
        elif shard is not None:
            yield from search.answer(side_batches, shard, index)


def _shard_probe_mask(
    index: CellIndex, capacity: int, queries: Points, min_scores: np.ndarray
) -> np.ndarray:
    """Return a (queries, shards) boolean mask of the shards that overlap a cell the query must probe."""
    cell_ends = index.sizes.cumsum()
    shard_starts = np.arange(0, cell_ends[-1], capacity)
    first_cell = np.searchsorted(cell_ends, shard_starts, side="right")
    last_cell = np.searchsorted(
        cell_ends, np.minimum(shard_starts + capacity, cell_ends[-1])
    )
    cell_mask = index.worth_a_visit(queries, min_scores)
    prefix_sums = cell_mask.cumsum(axis=1, dtype=np.int32)
    return cell_mask[:, first_cell] | (
        prefix_sums[:, last_cell] > prefix_sums[:, first_cell]
    )


def _lookup_by_index(column: str, values: np.ndarray) -> Column:
    return array_literal(values.tolist(), "bigint")[col(column).cast("int")]


def _start_offset(column: str, lengths: np.ndarray) -> Column:
    return _lookup_by_index(column, lengths.cumsum() - lengths)
