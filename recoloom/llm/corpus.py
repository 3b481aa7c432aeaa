"""Helpers for reading corpus tables and joining results back to their rows without column name collisions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from recoloom.llm import sieve
from recoloom.operators.joins import is_broadcastable
from recoloom.operators.lineage import materialize, with_column_once
from recoloom.sources.files import size_in_bytes

MAX_BROADCAST_BYTES = 32 * 2**20
# Typical Parquet row group size. A row group can't be split across tasks.
ROW_GROUP_BYTES = 128 * 2**20
MIN_TASK_BYTES = 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark``, ``labels`` or ``pages`` table with all its stored columns.

    Processing text costs far more than shuffling it, so a small table is repartitioned if it has so few
    files that most cores would be idle.
    """
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    size_bytes = size_in_bytes(spark, path)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // MIN_TASK_BYTES
    )
    needs_repartition = (
        2 * size_bytes / ROW_GROUP_BYTES < num_partitions
        and 2 * len(df.inputFiles()) < num_partitions
    )
    return df.repartition(num_partitions) if needs_repartition else df


def sanitize_text(column: str) -> Column:
    """Cast a column to valid UTF-8 text, replacing nulls with an empty string."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def row_key(id_col: str, text_col: str) -> Column:
    """Build a join key for findings from the id and text hash, since the id alone may be null or duplicated."""
    return struct(
        col(id_col).alias("id"), xxhash64(sanitize_text(text_col)).alias("text_hash")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as columns."""
    temp_col = unique_column_name(df, "_result")
    struct_df = with_column_once(df, temp_col, struct_expr)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def join_findings(
    df: DataFrame, join_key: Column, findings: DataFrame, how: str, sift: bool = False
) -> DataFrame:
    """Left, semi or anti join ``findings`` on their ``key`` column, which is dropped from the result.

    The findings are materialized once and broadcast if small enough, to avoid shuffling the text. Otherwise
    both join inputs come directly from a shuffle, so adaptive query execution can split skewed partitions.

    Callers that keep the text column should set ``sift``: ``df`` is then scanned twice, but rows that the
    prefilter rules out bypass the shuffle.
    """
    key_col = unique_column_name(df, "_key")
    findings = materialize(findings.withColumnRenamed("key", key_col))
    if is_broadcastable(findings, MAX_BROADCAST_BYTES):
        findings = broadcast(findings)
    elif sift and findings.count() <= sieve.CAPACITY:
        return _join_prefiltered(
            with_column_once(df, key_col, join_key), findings, key_col, how
        ).drop(key_col)
    return df.withColumn(key_col, join_key).join(findings, key_col, how).drop(key_col)


def _join_prefiltered(
    df: DataFrame, findings: DataFrame, key_col: str, how: str
) -> DataFrame:
    prefilter = sieve.JoinPrefilter(findings, xxhash64(key_col))
    joined = prefilter.suspects(df).join(findings, key_col, how)
    return (
        joined
        if how == "left_semi"
        else joined.unionByName(prefilter.cleared(df), allowMissingColumns=True)
    )


def with_findings(
    df: DataFrame,
    join_key: Column,
    findings: DataFrame,
    transform_fn: Callable[[DataFrame, Column], DataFrame],
    sift: bool = False,
) -> DataFrame:
    """Left join ``findings`` and call ``transform_fn`` with the result and the finding struct (null if unmatched)."""
    finding_col = unique_column_name(df, "_finding")
    finding_struct = struct(*(column for column in findings.columns if column != "key"))
    joined = join_findings(
        df,
        join_key,
        findings.select("key", finding_struct.alias(finding_col)),
        "left",
        sift,
    )
    return transform_fn(joined, col(finding_col)).drop(finding_col)
