"""Top-k similarity search specification and its per-task execution."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from recoloom.operators.arrays import (
    split_batches_by_elements,
    ship_module_with_tasks,
    whole,
)
from recoloom.operators.search.cells import Cosine, Similarity
from recoloom.operators.search.points import Points
from recoloom.operators.search.shard import (
    UPPER_BOUNDS_PER_BATCH,
    CellIndex,
    Shard,
    slice_batches,
    split_candidate_vectors,
)

ship_module_with_tasks(__name__)


@dataclass(frozen=True)
class Search:
    """A search for the top ``limit`` candidates by ``similarity``, with ties broken by ascending id.

    ``per_group`` ranks candidates separately for each value of their ``group`` column. If the queries
    also have that column, each searches only its own group. Queries can request fewer matches
    through a ``limit`` column (minimum 1).
    ``recall`` enables approximate search with that target recall; reported scores are still exact.
    ``shard_bytes`` caps the size of the candidates that a task holds in memory.
    """

    limit: int
    similarity: Similarity = Cosine()
    per_group: bool = False
    recall: float | None = None
    shard_bytes: int = 128 * 2**20

    def __post_init__(self):
        if self.limit < 1:
            raise ValueError("limit must be at least 1")
        if self.recall is not None and (self.per_group or not 0 < self.recall <= 1):
            raise ValueError(
                "recall must lie in (0, 1] and can't be combined with per_group"
            )

    def result_schema(self, queries: DataFrame, candidates: DataFrame) -> str:
        """Return the DDL schema of the batches that :meth:`answer` yields for these DataFrames."""
        query_id_type = dict(queries.dtypes)["id"]
        candidate_types = dict(candidates.dtypes)
        schema = f"query_id {query_id_type}, rank int, match_id {candidate_types['id']}, score double"
        if "limit" in queries.columns:
            schema += ", limit int"
        return (
            f"{schema}, group {candidate_types['group']}" if self.per_group else schema
        )

    def answer(
        self,
        queries: Iterable[pa.RecordBatch],
        candidates: pa.Table,
        index: CellIndex | None,
    ) -> Iterator[pa.RecordBatch]:
        """Yield ranked matches for batches of ``id``, ``vector``, ``excluded`` and ``floor``. Runs inside a task."""
        candidates, vectors = split_candidate_vectors(candidates, self.similarity)
        groups = _split_by_group(candidates) if self.per_group else [candidates]
        min_indexed_rows = self.similarity.cells_pay_from if self.per_group else 0
        shards = [
            Shard(group, vectors, index if len(group) >= min_indexed_rows else None)
            for group in groups
        ]
        queries = split_batches_by_elements(queries, "excluded")
        for query_batch in slice_batches(
            queries, max(len(shard.members) for shard in shards), UPPER_BOUNDS_PER_BATCH
        ):
            query_points = self.similarity.prepare(Points.of(query_batch))
            for group, shard in zip(groups, shards):
                batch, points = query_batch, query_points
                if "group" in query_batch.schema.names:
                    if not len(
                        query_indices := np.flatnonzero(
                            pc.equal(query_batch["group"], group["group"][0])
                        )
                    ):
                        continue
                    batch = query_batch.take(query_indices)
                    points = query_points.take(query_indices)
                min_scores = batch["floor"].fill_null(-np.inf).to_numpy()
                limits = (
                    batch["limit"].to_numpy()
                    if "limit" in batch.schema.names
                    else self.limit
                )
                matches, ranks = shard.search(
                    points, batch["excluded"], min_scores, limits
                )
                columns = {
                    "query_id": batch["id"].take(matches.rows),
                    "rank": ranks.astype(np.int32),
                    "match_id": shard.ids.take(matches.positions),
                    "score": matches.scores + 0.0,
                }
                if "limit" in batch.schema.names:
                    columns["limit"] = batch["limit"].take(matches.rows)
                if self.per_group:
                    columns["group"] = pa.repeat(group["group"][0], len(ranks))
                yield pa.record_batch(columns)


def _split_by_group(candidates: pa.Table) -> list[pa.Table]:
    sorted_candidates = candidates.sort_by("group")
    group_ends = pc.run_end_encode(
        whole(sorted_candidates["group"])
    ).run_ends.to_pylist()
    return [
        sorted_candidates[start:end] for start, end in zip([0, *group_ends], group_ends)
    ]
