"""Test helpers for building DataFrames and comparing them, ignoring row order and floating-point noise."""

import math
import uuid
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Values near a rounding boundary can differ by 1e-9 after rounding to nine decimal places.
ABSOLUTE_TOLERANCE = 1.1e-9
RELATIVE_TOLERANCE = 1e-10


def frame(spark: SparkSession, **columns) -> DataFrame:
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


def measure_shuffle_write_bytes(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Run the action and return the total shuffle bytes written by its stages."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if sc.statusTracker().getStageInfo(stage_id)
    }
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in stage_ids
    )


def records(table: DataFrame | pa.Table | list[dict]) -> list[dict]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return table.to_pylist() if isinstance(table, pa.Table) else table


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=RELATIVE_TOLERANCE, abs_tol=tolerance)
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and _values_match(
            list(left.values()), list(right.values()), tolerance
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
    return left == right


def _sort_key(row: dict) -> tuple[list[str], list[float]]:
    exact_values = [
        str(value)
        for value in row.values()
        if not isinstance(value, float | list | dict)
    ]
    return exact_values, [value for value in row.values() if isinstance(value, float)]


def assert_same_rows(actual, expected, tolerance: float = ABSOLUTE_TOLERANCE) -> None:
    """Assert that both tables have the same rows, column names and column order, ignoring row order."""
    actual = sorted(records(actual), key=_sort_key)
    expected = sorted(records(expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"
