"""Top-N row selection, globally or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    rint,
    sort_array,
    struct,
    transform,
)

# Scores are compared at this many decimals so that floating-point noise doesn't change the ranking.
SCORE_DECIMALS = 9

SortKeys = Sequence[Column | str]


def score_desc_keys(score_col: str, tiebreak_col: str) -> list[Column]:
    """Return ascending sort keys that put the highest score first and break ties by the smaller ``tiebreak_col``."""
    return [0.0 - rint(col(score_col) * 10.0**SCORE_DECIMALS), col(tiebreak_col)]


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_keys: SortKeys,
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based rank in ``rank_col``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles at most ``limit`` rows per task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*sort_keys)
    )
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def top_list(
    df: DataFrame, sort_keys: SortKeys, limit: int, rank_col: str
) -> DataFrame:
    """Return one row whose ``entries`` array holds the top ``limit`` rows by ascending sort keys, ranked from 1."""
    keyed = (
        df.orderBy(*sort_keys)
        .limit(limit)
        .select(struct(*sort_keys).alias("key"), struct("*").alias("row"))
    )
    sorted_entries = sort_array(collect_list(struct("key", "row")))
    return keyed.agg(
        transform(
            sorted_entries, lambda entry, i: entry["row"].withField(rank_col, i + 1)
        ).alias("entries")
    )


def top_rows(
    df: DataFrame, sort_keys: SortKeys, limit: int, rank_col: str
) -> DataFrame:
    """Return the entries of :func:`top_list` as separate rows."""
    return top_list(df, sort_keys, limit, rank_col).select(inline("entries"))
