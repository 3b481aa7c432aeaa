"""Join helpers that handle key skew and check table size before broadcasting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from recoloom.operators.lineage import materialize, compute_stats

MAX_BROADCAST_BYTES = 128 * 2**20
MAX_PUSHED_KEYS = 200


def join_dimension(
    facts: DataFrame, dimension: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join ``dimension`` onto ``facts``, whose join keys may be arbitrarily skewed.

    Spark broadcasts a dimension that is under the broadcast threshold. For larger ones, AQE splits
    skewed partitions across tasks, but only if both sides come directly from a shuffle. A dimension
    that was just aggregated by the join key doesn't, so the key's hash is added to the join
    condition to force that shuffle.
    """
    join_keys = [on] if isinstance(on, str) else on
    # Equal values of different types hash differently, so cast both sides to their common type first.
    common_schema = facts.select(*join_keys).union(dimension.select(*join_keys)).schema
    key_hash = xxhash64(
        *(col(field.name).cast(field.dataType) for field in common_schema)
    )
    hashed = [side.withColumn("_key_hash", key_hash) for side in (facts, dimension)]
    return hashed[0].join(hashed[1], [*join_keys, "_key_hash"], how).drop("_key_hash")


def is_broadcastable(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Scan ``df`` and return whether it is small enough to broadcast."""
    row_bytes = 16 * len(df.columns) + octet_length(struct("*").cast("string"))
    return compute_stats(df, bytes=F.sum(row_bytes)).bytes <= max_bytes


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the measured size of ``df`` is at most ``max_bytes``.

    Spark can only estimate the size of a derived table, and runtime statistics arrive after the other side is shuffled.
    """
    return broadcast(df) if is_broadcastable(df, max_bytes) else df


def prepare_dimension(df: DataFrame) -> DataFrame:
    """Materialize a derived table for joins, and add a broadcast hint if it is small."""
    return broadcast_if_small(materialize(df))


def filter_to_batch_range(
    df: DataFrame, batch_df: DataFrame, *columns: str
) -> DataFrame:
    """Filter ``df`` to the min/max range of each given column in ``batch_df``.

    Unlike a join, this predicate is pushed down to the scan, where it prunes partitions, files and pages.
    """
    ranges = batch_df.agg(
        *(array(F.min(name), F.max(name)) for name in columns)
    ).toArrow()
    for name, [bounds] in zip(columns, ranges.columns):
        df = df.filter(col(name).between(*map(lit, bounds.as_py())))
    return df


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` on all columns of ``keys_df``, pushing down key predicates for data skipping."""
    distinct_keys = keys_df.distinct().limit(MAX_PUSHED_KEYS + 1).toArrow()
    if len(distinct_keys) > MAX_PUSHED_KEYS:
        df = filter_to_batch_range(df, keys_df, *keys_df.columns)
    else:
        for name, values in distinct_keys.to_pydict().items():
            df = df.filter(col(name).isin(list(set(values))))
    return df.join(keys_df, keys_df.columns, "left_semi")
