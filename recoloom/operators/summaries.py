"""Helpers for empty, single-row and small DataFrames, and for using them in larger plans without a cross join."""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType


def as_scalar_subquery(summary: DataFrame) -> Column:
    """Return a single-row DataFrame as a struct-typed scalar subquery, which Spark evaluates once."""
    return summary.select(struct(*summary.columns)).scalar()


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row. Spark computes the inputs concurrently."""
    subqueries = [
        as_scalar_subquery(summary).alias(f"part_{i}")
        for i, summary in enumerate(summaries)
    ]
    combined_df = single_row_df(summaries[0].sparkSession).select(*subqueries)
    return combined_df.select(*(f"{column}.*" for column in combined_df.columns))


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect settings or column names needed to build a plan. Raise rather than truncate above ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, for selecting constants and scalar subqueries."""
    return spark.range(0, 1, numPartitions=1).drop("id")


def empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return single_row_df(spark).select(*null_columns).limit(0)
