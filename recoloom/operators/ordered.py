"""Running totals, row numbers and percentiles for groups too large for one task.

A window function sends an entire group to a single task. These operators range-partition the rows,
sum each partition independently, and combine the results using only per-partition subtotals.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    floor,
    lit,
    spark_partition_id,
    struct,
    when,
)

from recoloom.operators.lineage import materialize
from recoloom.operators.ranking import SortKeys


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_keys: SortKeys,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add an inclusive running total ``<name>_so_far`` and group total ``<name>_total`` for non-null ``sum_cols``."""
    # Range boundaries are sampled, so materialize them before two branches of the plan depend on them.
    helper_cols = {
        "_range": spark_partition_id(),
        "_group": struct(lit(0), *group_cols),
    }
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *sort_keys).withColumns(helper_cols)
    )
    num_partitions = partitioned.rdd.getNumPartitions()
    local_window = Window.partitionBy("_range", "_group")
    running_window = local_window.orderBy(*sort_keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_sums = {name: F.sum(name).over(running_window) for name in sum_cols}
    totals = {name: F.sum(name).over(local_window) for name in sum_cols}
    if num_partitions > 1:
        boundary_totals = broadcast(_boundary_group_totals(partitioned, sum_cols))
        partitioned = partitioned.repartitionById(num_partitions, "_range").join(
            boundary_totals, ["_range", "_group"], "left"
        )
        running_sums = {
            name: local_sum + coalesce(f"_earlier.{name}", lit(0))
            for name, local_sum in running_sums.items()
        }
        totals = {
            name: coalesce(f"_total.{name}", local_sum)
            for name, local_sum in totals.items()
        }
    return partitioned.select(
        *df.columns,
        *(running_sums[name].alias(f"{name}_so_far") for name in sum_cols),
        *(totals[name].alias(f"{name}_total") for name in sum_cols),
    )


def _boundary_group_totals(
    partitioned: DataFrame, sum_cols: Sequence[str]
) -> DataFrame:
    """For each partition of a multi-partition group, return the group's sums over preceding and all partitions.

    Only a partition's first and last groups can cross its boundaries, so there are at most two rows per partition.
    """
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = partitioned.groupBy("_range", "_group").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    group_totals = subtotals.select(
        "_range",
        "_group",
        count("*").over(group_window).alias("_parts"),
        struct(
            *(F.sum(name).over(preceding_window).alias(name) for name in sum_cols)
        ).alias("_earlier"),
        struct(
            *(F.sum(name).over(group_window).alias(name) for name in sum_cols)
        ).alias("_total"),
    )
    return group_totals.filter(col("_parts") > 1)


def row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_keys: SortKeys,
    output_col: str,
    start: int = 1,
) -> DataFrame:
    """Assign consecutive row numbers within each group, beginning at ``start``."""
    counted = running_totals(
        df.withColumn("_row", lit(1)), group_cols, sort_keys, ["_row"]
    )
    return counted.select(
        *df.columns, (col("_row_so_far") + (start - 1)).alias(output_col)
    )


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute linearly interpolated percentiles of each group's non-null values, one column per named quantile.

    Matches Spark's ``percentile`` without holding all of a group's values in one task's memory.
    ``sum_cols`` are summed over the same rows, which saves a second pass and a join.
    """
    sums = [F.sum(name).alias(name) for name in sum_cols]
    counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(count("*").alias("_n"), *sums)
    )
    cumulative_counts = running_totals(counts, group_cols, [value_col], ["_n"])
    first_index = col("_n_so_far") - col("_n")
    last_index = col("_n_so_far") - 1
    percentiles = []
    for name, quantile in quantiles.items():
        position = (col("_n_total") - 1) * quantile
        lower = F.max(
            when(floor(position).between(first_index, last_index), col(value_col))
        )
        upper = F.max(
            when(ceil(position).between(first_index, last_index), col(value_col))
        )
        percentiles.append(
            (lower + (upper - lower) * F.max(position - floor(position))).alias(name)
        )
    return cumulative_counts.groupBy(*group_cols).agg(*percentiles, *sums)
