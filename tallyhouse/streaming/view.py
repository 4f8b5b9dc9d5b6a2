"""Base classes for streaming views."""

from __future__ import annotations

import math
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import DataType

from tallyhouse.model import build_schema
from tallyhouse.session import overridden
from tallyhouse.sources.files import total_bytes
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.streaming.feeds import backfill_landing_folder, read_landing_stream

BATCH_BYTES = 16 << 30

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Without a watermark, deduplication state grows unbounded, so keep it on disk in RocksDB.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_stream_start_lock = threading.Lock()


@contextmanager
def _stream_settings(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Temporarily set the session configuration that a streaming query captures at startup."""
    with _stream_start_lock:
        unset_keys = [
            key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None
        ]
        overrides = {key: _STATE_DEFAULTS[key] for key in unset_keys}
        if partitions:
            overrides[_SHUFFLE_PARTITIONS_KEY] = str(partitions)
        with overridden(spark, overrides):
            yield


class StreamView(ABC):
    """A materialized view stored in `folder`, along with its streaming checkpoint."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the stream writer that maintains the view."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the view as of the last completed micro-batch."""

    def start(
        self, *streams: DataFrame, partitions: int | None = None, **trigger: object
    ) -> StreamingQuery:
        """Start the streaming query with the given trigger, such as processingTime="1 minute".

        The first start permanently fixes the number of state partitions at `partitions`, which
        defaults to the session's shuffle partition count. Each partition adds overhead to every
        micro-batch, regardless of row count.
        """
        writer = self.writer(*streams).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        with _stream_settings(self.spark, partitions):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def backfill(
        self,
        sources: Mapping[str, DataFrame],
        batches: int,
        batch_bytes: int = BATCH_BYTES,
    ) -> DataFrame:
        """Replay static tables through `landing/<name>` in micro-batches, and return the view.

        Large sources use more than `batches` batches, so that none greatly exceeds `batch_bytes`.
        State has one partition per file (roughly one scan task) or per core, whichever is more.
        """
        streams, total_files = [], 0
        for name, source_df in sources.items():
            folder = f"{self.folder}/landing/{name}"
            file_count = backfill_landing_folder(source_df, folder, batches)
            max_files_per_batch = (
                batch_bytes * file_count // max(total_bytes(self.spark, folder), 1)
            )
            files_per_batch = max(
                1, min(math.ceil(file_count / batches), max_files_per_batch)
            )
            streams.append(
                read_landing_stream(
                    self.spark, folder, source_df.schema, files_per_batch
                )
            )
            total_files += file_count
        partitions = max(total_files, self.spark.sparkContext.defaultParallelism)
        self.start(
            *streams, partitions=partitions, availableNow=True
        ).awaitTermination()
        return self.read()


class KeyedView(StreamView):
    """A view backed by a keyed table. Batch IDs are table versions, making writes idempotent."""

    key: Mapping[str, DataType]
    values: Mapping[str, DataType]
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = build_schema({**self.key, **self.values})
        self.table = KeyedTable(spark, f"{folder}/table", schema, list(self.key))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming engine, using its state store."""
        return stream_df

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a prepared micro-batch. `self.table` must be written last."""
        self.table.upsert(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self.table.read()

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id >= self.table.next_version():
                self.apply(batch_df, batch_id)
            else:
                # A batch replayed on restart is already written, but must run to commit its state.
                batch_df.write.format("noop").mode("append").save()

        prepared_df = self.prepare(*streams)
        return prepared_df.writeStream.outputMode(self.output_mode).foreachBatch(
            process_batch
        )
