"""Approximate aggregates that trade a small, known error for fixed-size state."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
    when,
    xxhash64,
)

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def approx_distinct_count(
    columns: Sequence[str], condition: Column, precision: int = 14
) -> Column:
    """Estimate the number of distinct combinations of ``columns`` among rows matching ``condition``.

    Uses HyperLogLog, with a relative standard error of 1.04 / sqrt(2 ** precision).
    """
    return hll_sketch_estimate(
        hll_sketch_agg(when(condition, xxhash64(*columns)), precision)
    )


def approx_quantile(column: str, probabilities: float | list[float]) -> Column:
    """Return the approximate quantiles of ``column`` at one or more ``probabilities``."""
    return percentile_approx(column, probabilities, QUANTILE_ACCURACY)
