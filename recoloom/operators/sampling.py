"""Exact-size random sampling that depends only on the keys and seed, not on row order or partitioning."""

from collections.abc import Sequence
from fractions import Fraction
from math import ceil

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from recoloom.operators.lineage import materialize
from recoloom.operators.ranking import top_rows

ROWS_PER_BUCKET = 1_000_000
MIN_BUCKETS = 64


def _seeded_hash(key_cols: Sequence[str], seed: int) -> Column:
    return xxhash64(lit(seed), *key_cols)


def sample_exactly(
    df: DataFrame, key_cols: Sequence[str], size: int, seed: int, rank_col: str
) -> DataFrame:
    """Uniformly sample ``size`` rows from a DataFrame with unique keys, numbered from 1 in ``rank_col``."""
    return top_rows(df, [_seeded_hash(key_cols, seed), *key_cols], size, rank_col)


def flag_exact_fraction(
    df: DataFrame, key_cols: Sequence[str], fraction: Fraction, seed: int, flag_col: str
) -> DataFrame:
    """Set ``flag_col`` to true for exactly ``fraction`` of the rows, rounded up. Keys must be unique.

    Rows are hashed into buckets. Entire buckets are flagged while they fit within the target count,
    so only the bucket at the boundary needs to be sorted.
    """
    df = materialize(df)
    total = df.count()
    num_buckets = max(MIN_BUCKETS, total // ROWS_PER_BUCKET)
    bucketed = df.withColumn(
        "_bucket", pmod(_seeded_hash(key_cols, seed), lit(num_buckets))
    )
    counts = bucketed.groupBy("_bucket").count().toArrow()
    offsets = np.append(
        0,
        np.bincount(
            counts["_bucket"].to_numpy(), counts["count"].to_numpy(), num_buckets
        ).cumsum(),
    )
    target_count = ceil(fraction * total)
    boundary_bucket = int(np.searchsorted(offsets, target_count, side="right")) - 1

    bucket = col("_bucket")
    row_number = F.row_number().over(
        Window.partitionBy(bucket).orderBy(_seeded_hash(key_cols, seed), *key_cols)
    )
    non_boundary_df = bucketed.filter(bucket != boundary_bucket).withColumn(
        flag_col, bucket < boundary_bucket
    )
    boundary_df = bucketed.filter(bucket == boundary_bucket).withColumn(
        flag_col, row_number <= target_count - int(offsets[boundary_bucket])
    )
    return non_boundary_df.union(boundary_df).drop("_bucket")
