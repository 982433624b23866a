"""Helpers for streaming queries that apply each micro-batch to a table exactly once."""

from __future__ import annotations

import json
import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelfolio.settings import session_settings
from reelfolio.sources import files
from reelfolio.sources.keyed_table import KeyedTable
from reelfolio.sources.parquet import BUILD_MANIFEST_FILE
from reelfolio.sources.scratch import scratch_scope

_STATE_STORE = "spark.sql.streaming.stateStore"

# There is no watermark, so state is never evicted and must be kept on disk, not on the heap.
_STATE_DEFAULTS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}
_SETTINGS_LOCK = threading.Lock()


@dataclass(frozen=True)
class LiveTable:
    """A streaming query and a function that reads the current rows of its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.read()


@dataclass(frozen=True)
class Run:
    """Storage location, trigger and partitioning of a streaming query.

    `folder` is shared by all executors and holds the output table and the checkpoint. With an
    `interval` such as "1 minute" the query runs until stopped; otherwise it processes the available
    data and terminates. `partitions` overrides the session's shuffle partition count, which is
    fixed when the query first starts.
    """

    folder: str
    interval: str | None = None
    partitions: int | None = None

    def path(self, name: str) -> str:
        """Return the path of `name` in the stream's folder."""
        return files.join_path(self.folder, name)

    def fix(self, spark: SparkSession, **params: object) -> None:
        """Record the parameters that the stream's state depends on, raising if they changed."""
        manifest_path = self.path(BUILD_MANIFEST_FILE)
        manifest = json.dumps(params, sort_keys=True)
        saved_manifest = files.read_metadata_file(spark, manifest_path)
        if saved_manifest is None:
            files.write_metadata_file(spark, manifest_path, manifest)
        elif saved_manifest != manifest:
            raise ValueError(
                f"the stream in {self.folder} was started with {saved_manifest}"
            )

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query, resuming from its checkpoint if one exists."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": str(self.partitions)}
            if self.partitions
            else {}
        )
        writer = writer.option("checkpointLocation", self.path("progress")).trigger(
            **trigger
        )
        # A query copies the session config at startup, so the overrides are only needed until then.
        with _SETTINGS_LOCK, session_settings(spark, _STATE_DEFAULTS, shuffle_conf):
            return writer.start()


def create_idempotent_writer(
    changes: DataFrame,
    table: KeyedTable,
    apply_batch: Callable[[DataFrame, str], None],
    after_batch: Callable[[DataFrame, str], None] | None = None,
) -> DataStreamWriter:
    """Create a writer that passes each micro-batch and its commit label to `apply_batch`.

    Spark replays the last batch after a restart. If it is already committed, it goes to a no-op
    sink, because the query must evaluate it to save its own state. In both cases `after_batch` then
    receives the full table. A batch's scratch tables are released when it completes.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        with scratch_scope():
            if table.has(label):
                batch_df.write.format("noop").mode("append").save()
            else:
                apply_batch(batch_df, label)
            if after_batch:
                after_batch(table.read(), label)

    return changes.writeStream.outputMode("update").foreachBatch(process_batch)
