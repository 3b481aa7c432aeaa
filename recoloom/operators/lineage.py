"""Avoid recomputation with checkpoints that survive executor loss and single evaluation of expensive columns."""

import tempfile
import uuid

from pyspark import RDD
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, coalesce, count, explode, lit

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. If it is unset, only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="recoloom-"))
    return configured_dir or sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so that every downstream use reads the same rows."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_rdd(spark: SparkSession, rdd: RDD) -> RDD:
    """Eagerly checkpoint an RDD. Unlike :func:`materialize`, this preserves the partitioner."""
    get_checkpoint_dir(spark)
    rdd.checkpoint()
    # Checkpointing recomputes the RDD after its first job, so run that job on no partitions.
    spark.sparkContext.runJob(rdd, iter, partitions=[])
    return rdd


def compute_stats(df: DataFrame, **aggregates: Column) -> Row:
    """Return the row count as ``rows`` along with the named aggregates, replacing nulls with 0."""
    exprs = {"rows": count("*"), **aggregates}
    return df.agg(
        *(coalesce(aggregate, lit(0)).alias(name) for name, aggregate in exprs.items())
    ).first()


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row.

    The optimizer inlines an ordinary column's expression into every filter that uses it. Wrapping the
    expression in a generator prevents this.
    """
    return df.withColumn(name, explode(array(expr)))
