"""Row deduplication that tolerates heavily skewed keys."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct


def deduplicate_by_key(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Keep one row per key in a batch or streaming DataFrame.

    In batch queries, Spark drops most duplicates before the shuffle. In streaming queries it shuffles every
    duplicate to the task that holds the key's state, so each task deduplicates locally first. Only the keys
    leave the JVM for that step. Pre-aggregating would also work, but update mode allows no further aggregation.
    """

    def is_first_occurrence(keys: pa.Array) -> pa.Array:
        indexed = pa.Table.from_struct_array(keys).append_column(
            "_row", [np.arange(len(keys))]
        )
        first_rows = indexed.group_by(key_cols, use_threads=False).aggregate(
            [("_row", "min")]
        )
        return pa.array(np.bincount(first_rows["_row_min"], minlength=len(keys)) > 0)

    if df.isStreaming:
        df = df.filter(
            arrow_udf(is_first_occurrence, "boolean").asNondeterministic()(
                struct(*key_cols)
            )
        )
    return df.dropDuplicates(key_cols)
