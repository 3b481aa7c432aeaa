"""Read and write Parquet datasets and JSON documents on any Hadoop-compatible file system."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from recoloom.operators.joins import filter_to_batch_range
from recoloom.operators.summaries import empty_df

SUCCESS_MARKER = "_SUCCESS"
JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path including its scheme, so that it resolves identically on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def list_complete_datasets(spark: SparkSession, base_dir: str) -> list[str]:
    """Return the sorted names of the fully written datasets directly under ``base_dir``."""
    file_system, pattern = _resolve_hadoop_path(spark, f"{base_dir}/*/{SUCCESS_MARKER}")
    return sorted(
        marker.getPath().getParent().getName()
        for marker in file_system.globStatus(pattern) or []
    )


def iter_complete_datasets_reversed(
    spark: SparkSession, base_dir: str
) -> Iterator[str]:
    """Yield the same names as :func:`list_complete_datasets` in reverse order, checking success markers lazily."""
    file_system, pattern = _resolve_hadoop_path(spark, f"{base_dir}/*")
    statuses = file_system.globStatus(pattern) or []
    names = (
        statuses[index].getPath().getName() for index in reversed(range(len(statuses)))
    )
    return (name for name in names if is_complete(spark, f"{base_dir}/{name}"))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet dataset, or return an empty DataFrame if the path does not exist."""
    return (
        spark.read.schema(schema).parquet(path)
        if exists(spark, path)
        else empty_df(spark, schema)
    )


def overwrite_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet dataset at ``path`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_json_document(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the JSON document at ``path`` with a single-row DataFrame and read it back."""
    df.repartition(1).write.mode("overwrite").options(**JSON_OPTIONS).json(path)
    return read_json_documents(df.sparkSession, path, df.schema)


def read_json_documents(
    spark: SparkSession, paths: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read JSON documents into a DataFrame, failing on malformed records."""
    return (
        spark.read.schema(schema).options(mode="FAILFAST", **JSON_OPTIONS).json(paths)
    )


def append_new_rows(
    df: DataFrame, path: str, key_cols: list[str], time_col: str
) -> DataFrame:
    """Idempotently append rows whose key is not yet in the dataset, and return the full dataset.

    Duplicates are assumed to share the same ``time_col`` value, so only the batch's time range is scanned.
    If ``time_col`` is a date, it is also used as the partition column.
    """
    existing_df = filter_to_batch_range(
        read_or_empty(df.sparkSession, path, df.schema), df, time_col
    )
    new_df = df.join(existing_df.select(*key_cols), key_cols, "left_anti").select(
        *df.columns
    )
    new_df.write.parquet(
        path,
        "append",
        partitionBy=time_col if (time_col, "date") in df.dtypes else None,
    )
    return read_or_empty(df.sparkSession, path, df.schema).select(*df.columns)
