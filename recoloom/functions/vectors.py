"""Vector operations on ``array<double>`` columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    coalesce,
    concat,
    flatten,
    get,
    lit,
    sqrt,
    transform,
    try_divide,
    zeroifnull,
    zip_with,
)


def dot(left: Column | str, right: Column | str) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def _label_weight(labels: Column, label: Column) -> Column:
    return zeroifnull(
        get(F.filter(labels, lambda entry: entry["label"] == label), 0)["weight"]
    )


def cosine(left: Column, right: Column) -> Column:
    """Compute the cosine similarity of two structs, each with a dense ``vector`` and sparse ``labels``.

    Returns 0 if either is all zeros. ``right`` should have few labels, as each requires a scan of the left labels.
    """
    left_vec, right_vec = (
        concat(side["vector"], side["labels"]["weight"]) for side in (left, right)
    )
    aligned_weights = transform(
        right["labels"], lambda entry: _label_weight(left["labels"], entry["label"])
    )
    product = dot(concat(left["vector"], aligned_weights), right_vec)
    return coalesce(
        try_divide(
            product, sqrt(dot(left_vec, left_vec)) * sqrt(dot(right_vec, right_vec))
        ),
        lit(0.0),
    )


def l2_normalize(vector_col: str) -> Column:
    """Scale a vector to unit L2 norm. Zero vectors are unchanged."""

    def divide_by_norm(squared_norm: Column) -> Column:
        return transform(
            vector_col, lambda x: coalesce(try_divide(x, sqrt(squared_norm)), lit(0.0))
        )

    return aggregate(vector_col, lit(0.0), lambda acc, x: acc + x * x, divide_by_norm)


def zero_vector(size: int) -> Column:
    return array_repeat(lit(0.0), size)


def to_dense_vector(
    entries: Column, value_fn: Callable[[Column], Column], size: int
) -> Column:
    """Build a dense vector from sparse entries sorted by their ``place`` index, filling missing indices with 0."""

    def zero_fill(end: Column, prev_idx: Column) -> Column:
        return array_repeat(
            lit(0.0),
            (end - zeroifnull(get(entries, prev_idx)["place"] + 1)).cast("int"),
        )

    segments = transform(
        entries,
        lambda entry, i: array_append(
            zero_fill(entry["place"], i - 1), value_fn(entry)
        ),
    )
    return concat(flatten(segments), zero_fill(lit(size), F.size(entries) - 1))
