"""Configure and start streaming queries that maintain stored tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from recoloom.session import overridden, estimate_task_count
from recoloom.sources.files import size_in_bytes
from recoloom.sources.stored import StoredTable
from recoloom.sources.tables import Tables

# Without a watermark, state grows with the number of distinct keys. RocksDB keeps it off the JVM heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Bounds on the input size per state partition.
MIN_PARTITION_BYTES = 2**20
MAX_PARTITION_BYTES = 2**30


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and a reader for its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def final(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.read()


@dataclass(frozen=True)
class StreamRun:
    """Configuration for a streaming query. Restarting with the same ``out_dir`` resumes from its checkpoint.

    With a trigger ``interval`` such as "1 minute", the query runs until stopped; without one, it processes
    all available data and terminates. ``state_partitions`` defaults to the session's shuffle partitions and
    cannot change after the first start.
    """

    out_dir: str
    interval: str | None = None
    state_partitions: int | None = None

    @classmethod
    def backfill(cls, out_dir: str, tables: Tables, *table_names: str) -> "StreamRun":
        """Configure a one-off run over stored tables, deriving the state partition count from their size."""
        total_bytes = sum(
            size_in_bytes(tables.spark, tables.path(name)) for name in table_names
        )
        return cls(
            out_dir,
            None,
            estimate_task_count(
                tables.spark, total_bytes, MIN_PARTITION_BYTES, MAX_PARTITION_BYTES
            ),
        )

    def table(self, stream: DataFrame, name: str, *key_cols: str) -> StoredTable:
        """Return a stored table under this run's output directory."""
        return StoredTable(stream.sparkSession, f"{self.out_dir}/{name}", key_cols)

    def start(
        self,
        stream: DataFrame,
        configure_sink: Callable[[DataStreamWriter], DataStreamWriter],
    ) -> StreamingQuery:
        """Start or resume ``stream``, using ``configure_sink`` to set the writer's destination."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.trigger(**trigger).option(
            "checkpointLocation", f"{self.out_dir}/checkpoint"
        )
        spark = stream.sparkSession
        settings = {
            name: spark.conf.get(name, value)
            for name, value in STATE_STORE_DEFAULTS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with overridden(spark, settings):
            return configure_sink(writer).start()

    def maintain(
        self,
        table: StoredTable,
        stream: DataFrame,
        on_batch: Callable[[DataFrame, int], object] | None = None,
    ) -> LiveTable:
        """Pass each micro-batch's new and updated rows to ``on_batch``, which defaults to upserting into ``table``."""
        query = self.start(
            stream,
            lambda writer: writer.outputMode("update").foreachBatch(
                on_batch or table.upsert
            ),
        )
        return LiveTable(query, table.read)
