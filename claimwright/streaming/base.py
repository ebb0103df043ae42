"""Base class for streaming jobs, covering output locations, triggers and checkpointing."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from threading import Lock
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from claimwright.context import RunContext
from claimwright.plans.staging import work_scope
from claimwright.session import (
    SHUFFLE_PARTITIONS_SETTING,
    fixed_partition_count,
    session_settings,
)
from claimwright.sinks.keyed import KeyedTable

# Use RocksDB because state may hold one entry per claim, far more than fits in executor heap memory.
DEFAULT_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_START_LOCK = Lock()


@dataclass
class StreamJob(ABC):
    """One or more streaming queries that write their output and checkpoints under ``output_dir``.

    A job accepts streaming DataFrames from any source, provided they have the columns of its ``inputs`` tables.
    ``clock`` is a fixed run context or, for a long-running job, a callable that returns the current one.
    ``state_partitions`` cannot change after the job's first start, so choose it for the eventual state size.
    """

    inputs: ClassVar[tuple[str, ...]]

    spark: SparkSession
    output_dir: str
    clock: RunContext | Callable[[], RunContext]
    state_partitions: int | None = field(default=None, kw_only=True)

    @property
    def context(self) -> RunContext:
        return self.clock() if callable(self.clock) else self.clock

    @abstractmethod
    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's unstarted stream writers, keyed by query name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output."""

    def tick(self) -> None:
        """Run time-driven work that does not depend on new input. No-op by default."""

    def start(
        self, *streams: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries with a processing-time trigger of ``interval``, or ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with _START_LOCK, session_settings(self.spark, self._settings()):
            return [
                writer.option(
                    "checkpointLocation", f"{self.output_dir}/progress/{name}"
                )
                .trigger(**trigger)
                .start()
                for name, writer in self.writers(*streams).items()
            ]

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all input available since the last checkpoint, then stop."""
        queries = self.start(*streams)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _settings(self) -> dict[str, str]:
        """Return session config overrides, needed only at startup because a query copies its config then."""
        defaults = {
            key: value
            for key, value in DEFAULT_STATE_STORE_CONFIG.items()
            if self.spark.conf.get(key, None) is None
        }
        return {
            **defaults,
            SHUFFLE_PARTITIONS_SETTING: str(
                self.state_partitions or fixed_partition_count(self.spark)
            ),
        }

    def _table(
        self, name: str, schema: str, keys: Sequence[str], version: Sequence[str] = ()
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.output_dir}/{name}", schema, keys, version=version
        )

    def _to_folder(self, stream: DataFrame, name: str) -> DataStreamWriter:
        return stream.writeStream.format("parquet").option(
            "path", f"{self.output_dir}/{name}"
        )

    @staticmethod
    def _per_batch(
        stream: DataFrame, batch_handler: Callable[[DataFrame, int], object]
    ) -> DataStreamWriter:
        """Return a writer that passes each micro-batch (for aggregations, the updated groups) to ``batch_handler``."""
        return stream.writeStream.outputMode("update").foreachBatch(
            work_scope()(batch_handler)
        )
