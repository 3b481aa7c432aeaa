"""Bucketing expressions that map a number to a label or weight."""

from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, lit, when

Bands = Iterable[tuple[float | Column, Any]]


def bucketize_exclusive(value: Column, bands: Bands, default: Any) -> Column:
    """Return the label of the first ``(limit, label)`` pair with ``value < limit``, or ``default``."""
    return coalesce(
        *(when(value < limit, label) for limit, label in bands), lit(default)
    )


def bucketize_inclusive(value: Column, bands: Bands, default: Any) -> Column:
    """Return the label of the first ``(limit, label)`` pair with ``value <= limit``, or ``default``."""
    return coalesce(
        *(when(value <= limit, label) for limit, label in bands), lit(default)
    )


def matching_labels(*rules: tuple[Column, str | Column]) -> Column:
    """Return an array of the labels of all matching ``(condition, label)`` rules, in the given order."""
    return array_compact(array(*(when(condition, label) for condition, label in rules)))
