"""Shared streaming utilities: job startup, idempotent batch writes and table replay."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from covisit.scratch import new_scratch_path, scratch_scope
from covisit.sources import filesystem
from covisit.sources.versioned import VersionedTable

REPLAY_BATCHES = 3

# State never expires in these jobs, so store it on disk in RocksDB instead of on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for resumable streaming jobs that store their tables and checkpoint under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the last committed batch."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the writer for the job's query over `stream`."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job, passing any keyword arguments to `DataStreamWriter.trigger`."""
        writer = self._writer(stream).option(
            "checkpointLocation", f"{self.root}/progress"
        )
        conf = stream.sparkSession.conf
        unset_keys = [key for key in _STATE_SETTINGS if conf.get(key, None) is None]
        for key in unset_keys:
            conf.set(key, _STATE_SETTINGS[key])
        try:
            return (writer.trigger(**trigger) if trigger else writer).start()
        finally:
            for key in unset_keys:
                conf.unset(key)

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input in micro-batches, then stop and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()


def idempotent_batch_writer(
    table: VersionedTable, write: Callable[[DataFrame, str], None]
) -> Callable[[DataFrame, int], None]:
    """Return a `foreachBatch` function that calls `write(batch, label)` unless `table` last committed that label."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if table.ends_with(label):
            # A retried batch must still be executed so that Spark rebuilds its state for that batch.
            batch.write.format("noop").mode("append").save()
        else:
            with scratch_scope(batch.sparkSession):
                write(batch, label)

    return process_batch


def files_per_batch(
    spark: SparkSession, pattern: str, batches: int = REPLAY_BATCHES
) -> int:
    """Return the number of files per trigger needed to process all matching files within `batches` batches."""
    return max(1, math.ceil(filesystem.count_glob_matches(spark, pattern) / batches))


def replay_as_stream(df: DataFrame, batches: int = REPLAY_BATCHES) -> DataFrame:
    """Replay a static DataFrame as a file stream over several micro-batches."""
    spark = df.sparkSession
    staging_path = new_scratch_path(spark, "inbox")
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / (2 * batches))).parquet(
        staging_path
    )
    max_files = files_per_batch(spark, f"{staging_path}/part-*", batches)
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", max_files)
        .parquet(staging_path)
    )
