"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tagweave.session import default_setting
from tagweave.sources.scratch import scratch_scope

# Use RocksDB: exact counts keep every id in state indefinitely, which outgrows the executor heap.
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamingJob(ABC):
    """A job that transforms a stream into changes and applies each micro-batch to its tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Define the streaming transformations: parsing and any stateful operations."""

    @abstractmethod
    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        """Update the tables. After a failure, the last batch is retried with the same id."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start the query. Keyword arguments set the trigger, ``availableNow`` by default."""
        writer = (
            self.changes(stream_df)
            .writeStream.foreachBatch(self._take)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**(trigger or {"availableNow": True}))
        )
        with default_setting(
            stream_df.sparkSession, _STATE_STORE_SETTING, _ROCKSDB_PROVIDER
        ):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data available since the last checkpoint, then stop."""
        self.start(stream_df).awaitTermination()

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        # Staging evaluates the stateful plan exactly once and lets later steps run in the job's own
        # session. The streaming session disables AQE, and therefore skew handling.
        with scratch_scope(self.spark) as staging_dir:
            batch_df.write.parquet(f"{staging_dir}/batch")
            staged_df = self.spark.read.schema(batch_df.schema).parquet(
                f"{staging_dir}/batch"
            )
            self.apply(str(batch_id), staged_df)
