"""Base class and shared settings for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidegauge.session import session_settings
from tidegauge.sources.warehouse import Warehouse
from tidegauge.streaming.inbox import TableReplayer, read_inbox_streams

NUM_REPLAY_BATCHES = 3
ZERO_INTERVAL_TRIGGER = {"processingTime": "0 seconds"}

# State grows with the number of users, so keep it off-heap unless the session overrides this.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamingJob(ABC):
    """A streaming job that stores its checkpoint, state and results under one ``folder``.

    Spark retries a batch if the job stops before committing it, so every :meth:`write_batch`
    implementation must be idempotent.
    """

    tables: tuple[str, ...] = ("feed_actions", "message_actions")
    output_mode = "append"

    # Default Spark settings for the job. Values set on the session take precedence.
    settings: Mapping[str, str] = STATE_STORE_SETTINGS

    # Whether the result depends on arrival order, so rate limits must not split a delivery.
    needs_whole_deliveries = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, inbox: Warehouse) -> DataFrame:
        """Build the job's streaming DataFrame."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the job's tables."""

    def caught_up(self) -> None:
        """Notify a stopped job that all of its input has been processed."""

    def start(self, inbox: Warehouse, **trigger: Any) -> StreamingQuery:
        """Start or resume the job. By default it processes the available data and then stops."""
        return self._start(inbox, self.write_batch, trigger or {"availableNow": True})

    def replay(
        self,
        sources: Warehouse,
        deliveries: int = NUM_REPLAY_BATCHES,
        complete: bool = True,
    ) -> DataFrame:
        """Stream stored tables through the job, one batch per delivery, and return its result.

        If ``complete`` is false, the last hour stays open and the job can continue with live data
        from ``<folder>/inbox``.
        """
        inbox = f"{self.folder}/inbox"
        replayer = TableReplayer(sources, self.tables, inbox, deliveries)

        def write_and_deliver(batch_df: DataFrame, batch_id: int) -> None:
            self.write_batch(batch_df, batch_id)
            replayer.deliver_next()

        replayer.deliver_next()
        query = self._start(
            read_inbox_streams(self.spark, inbox),
            write_and_deliver,
            ZERO_INTERVAL_TRIGGER,
        )
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        if complete:
            self.caught_up()
        return self.result()

    def _start(
        self,
        inbox: Warehouse,
        sink: Callable[[DataFrame, int], None],
        trigger: Mapping[str, Any],
    ) -> StreamingQuery:
        writer = (
            self.transform(inbox)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(sink)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        # A query captures the session settings when it starts.
        query_conf = {
            key: self.spark.conf.get(key, value) for key, value in self.settings.items()
        }
        with session_settings(self.spark, query_conf):
            return writer.start()
