"""Base class for streaming jobs, providing checkpointing and exactly-once micro-batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from filingferry.sources.scratch import materialize, temporary_scratch
from filingferry.sources.stored_table import CommitMetadata, StoredTable
from filingferry.tasks import get_task_count

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"

# Data can arrive arbitrarily late, so state can't be evicted. RocksDB keeps it on disk, off-heap.
_STATE_STORE_DEFAULTS = {
    f"{_STATE_STORE_CONF_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_CONF_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job whose micro-batches update the table at ``<workspace>/results``.

    Spark checkpoints offsets and state in ``<workspace>/progress`` and may replay the last batch
    after a restart. Each batch is committed together with its batch ID, so batches that are
    already committed are skipped.
    """

    partition_by: str | None = None
    has_state: bool = True

    def __init__(self, workspace: str):
        self.workspace = workspace

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Build the change stream from the input streams."""

    @abstractmethod
    def apply(
        self, changes: DataFrame, table: StoredTable, metadata: CommitMetadata
    ) -> None:
        """Apply one micro-batch of changes. The last step must commit ``metadata`` to ``table``."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` (e.g. ``'1 minute'``) or ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.changes(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self._apply_once)
            .option("checkpointLocation", f"{self.workspace}/progress")
            .trigger(**trigger)
        )
        with _use_state_store_defaults(streams[0].sparkSession):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the results table."""
        self.start(*streams).awaitTermination()
        return self.read(streams[0].sparkSession)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the results table as of the last committed batch."""
        df = self._table(spark).read()
        return df.drop(self.partition_by) if self.partition_by else df

    def _table(self, spark: SparkSession) -> StoredTable:
        return StoredTable(spark, f"{self.workspace}/results", self.partition_by)

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self._table(batch_df.sparkSession)
        with temporary_scratch(batch_df.sparkSession):
            # A skipped batch must still be materialized, or its state would not be checkpointed.
            changes = materialize(batch_df, "changes") if self.has_state else batch_df
            if batch_id > table.notes().get("batch_id", -1):
                self.apply(changes, table, {"batch_id": batch_id})


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset configs while a query starts and copies them."""
    defaults = _STATE_STORE_DEFAULTS | {
        "spark.sql.shuffle.partitions": str(get_task_count(spark))
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
