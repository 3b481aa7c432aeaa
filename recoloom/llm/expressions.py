"""Per-row array expressions that run in near-linear time in the length of the text."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    coalesce,
    flatten,
    get,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

POSITION_MASK = 2**31 - 1

BinaryOperator = Callable[[Column, Column], Column]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding per-element re-evaluation inside lambdas."""
    # Aggregating an empty array passes the initial value to the finish function. Unlike transform, it doesn't copy the result.
    return aggregate(F.array(), value, lambda acc, _: acc, body)


def sliding_reduce(
    values: Column, width: int, combine: Callable[[list[Column], Column], Column]
) -> Column:
    """Apply ``combine`` to each window of ``width`` values and its start index. Shorter inputs yield an empty array."""

    def reduce_windows(array: Column) -> Column:
        first_values = F.slice(array, 1, greatest(size(array) - (width - 1), lit(0)))
        return transform(
            first_values,
            lambda first, i: combine(
                [first, *(array[i + offset] for offset in range(1, width))], i
            ),
        )

    return let(values, reduce_windows)


def ngram_hashes(words: Column, width: int) -> Column:
    """Encode each n-gram of ``width`` words as a long, with its hash in the high bits and its position in the low bits."""
    hashes = transform(words, lambda word: xxhash64(word))
    return sliding_reduce(
        hashes, width, lambda ngram, position: hash_part(xxhash64(*ngram)) + position
    )


def hash_part(ngram_hash: Column) -> Column:
    return ngram_hash.bitwiseAND(~POSITION_MASK)


def ngram_position(ngram_hash: Column) -> Column:
    return ngram_hash.bitwiseAND(POSITION_MASK).cast("int")


def covered_positions(spans: Column) -> Column:
    """Return the sorted, distinct positions covered by ``struct<start, end>`` spans. Each span must be non-empty."""
    span_positions = transform(
        spans, lambda span: sequence(span["start"], span["end"] - 1)
    )
    return sort_array(array_distinct(flatten(span_positions)))


def split_into_runs(
    values: Column, is_same_run: BinaryOperator, build_run: BinaryOperator
) -> Column:
    """Split an array where ``is_same_run(previous, current)`` is false and map each run to ``build_run(first_value, length)``."""

    def split_array(array: Column) -> Column:
        def start_or_null(value: Column, i: Column) -> Column:
            return when((i == 0) | ~is_same_run(get(array, i - 1), value), i)

        def summarize_runs(starts: Column) -> Column:
            def summarize_run(start: Column, run_idx: Column) -> Column:
                end = coalesce(get(starts, run_idx + 1), size(array))
                return build_run(array[start], end - start)

            return transform(starts, summarize_run)

        return let(array_compact(transform(array, start_or_null)), summarize_runs)

    return let(values, split_array)
