"""Repartitioning and cross join helpers that distribute rows across tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from recoloom.operators.lineage import materialize
from recoloom.session import get_default_task_count

MAX_INLINED_ROWS = 10_000


def repartition_evenly(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small but compute-heavy DataFrame across all cores; Spark would otherwise use only a few tasks."""
    # Hash the key: right after a groupBy on it, Spark skips a repartition by the raw key and ignores the partition count.
    return df.repartition(get_default_task_count(df.sparkSession), xxhash64(key))


def explode_shared_array(df: DataFrame, array_df: DataFrame) -> DataFrame:
    """Repeat each row of ``df`` for every struct in the single array in ``array_df``, which must be small."""
    return df.withColumn("entries", array_df.scalar()).select(
        *df.columns, inline("entries")
    )


def cross_join(
    left_df: DataFrame, right_df: DataFrame, max_inlined_rows: int = MAX_INLINED_ROWS
) -> DataFrame:
    """Return the Cartesian product of two DataFrames, for outputs that require every combination.

    A small ``right_df`` is sent to the tasks as a single array, which avoids shuffling ``left_df``.
    A large one is replicated to one salt bucket per task, and ``left_df`` is hashed evenly across the buckets.
    """
    right_df = materialize(right_df)
    if right_df.count() <= max_inlined_rows:
        return explode_shared_array(left_df, right_df.agg(collect_list(struct("*"))))
    num_buckets = get_default_task_count(left_df.sparkSession)
    replicated_df = right_df.withColumn(
        "_lane", explode(sequence(lit(0), lit(num_buckets - 1)))
    )
    salted_df = left_df.withColumn(
        "_lane", pmod(F.hash(*left_df.columns), lit(num_buckets))
    )
    return salted_df.join(replicated_df.hint("merge"), "_lane").drop("_lane")
