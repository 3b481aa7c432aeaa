"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014).

Each step is an aggregation and a join, so no adjacency list or component has to fit in a single task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from recoloom.operators.arrays import ship_module_with_tasks
from recoloom.operators.joins import join_dimension
from recoloom.operators.lineage import materialize

ship_module_with_tasks(__name__)

MAX_EDGES_IN_MEMORY = 2**20


def _local_components(edges: pa.Table) -> pa.RecordBatch:
    """Return an edge from each non-root node to the smallest node reachable through ``edges``."""
    nodes, endpoints = np.unique(
        np.stack([column.to_numpy() for column in edges.columns]), return_inverse=True
    )
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
    is_leaf = parent != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[parent[is_leaf]]})


def _contract_edge_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract edges locally in bounded batches, which sparsifies dense clusters and avoids most iterations."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= MAX_EDGES_IN_MEMORY:
            yield _local_components(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _local_components(pa.Table.from_batches(buffer))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    return join_dimension(edges, min_neighbours, "root").select(
        "node", coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    non_min_edges = join_dimension(edges, min_neighbours, "node", "inner").filter(
        col("root") != col("smallest")
    )
    return min_neighbours.union(non_min_edges.select("root", "smallest")).toDF(
        "node", "root"
    )


def _has_converged(edges: DataFrame) -> bool:
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("root").alias("smallest"))
    )
    return not degrees.filter(
        (col("degree") > 1) & (col("smallest") < col("node"))
    ).count()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must have two non-null long columns. Edges are undirected, and duplicates and self-loops
    are ignored. Root nodes have no output row of their own.
    """
    while True:
        edges = materialize(
            edges.distinct().mapInArrow(_contract_edge_batches, "node long, root long")
        )
        if _has_converged(edges):
            return edges
        edges = _small_star(_large_star(edges))
