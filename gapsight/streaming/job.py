"""Shared helpers for streaming jobs: file sources, checkpointing and micro-batch processing.

Each job stores its tables and checkpoint in one directory on the shared file system. Restarting
with the same directory resumes from the checkpoint. No job uses a watermark, because orders can
arrive months late and must still be processed.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gapsight.schemas import TABLES
from gapsight.session import session_settings
from gapsight.storage import files
from gapsight.storage.scratch import staged
from gapsight.storage.versioned import VersionedTable

_CHECKPOINT_DIR = "checkpoint"

# Without a watermark, state outgrows the heap. Default to the RocksDB state store, which spills
# to disk, unless the session overrides these settings.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(NamedTuple):
    """A running streaming query and its target table."""

    query: StreamingQuery
    table: VersionedTable

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return the table's contents."""
        self.query.awaitTermination()
        return self.table.read()


def read_stream(
    spark: SparkSession,
    source_dir: str,
    table_name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``source_dir`` using the schema declared for ``table_name``."""
    reader = spark.readStream.schema(TABLES[table_name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.option("recursiveFileLookup", True).parquet(source_dir)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row only in the batch where it first arrives.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas partial
    aggregation combines them before the shuffle. A row is new if its minimum and maximum batch
    timestamps are equal.
    """
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    timestamped_df = stream_df.withColumn("_batch_time", F.current_timestamp())
    return (
        timestamped_df.groupBy(*stream_df.columns)
        .agg(is_new)
        .filter("_is_new")
        .drop("_is_new")
    )


def start_job(
    stream_df: DataFrame,
    job_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each batch's new or updated rows and its ID.

    With a ``trigger_interval``, such as ``"5 minutes"``, the query runs until stopped. Otherwise it
    processes all available data and terminates. After a restart, the last batch may be replayed
    with the same ID.

    Each batch is staged and read back through the caller's session. This updates the streaming
    state only once, however often ``process_batch`` reads the batch, and lets its joins use
    adaptive query execution.
    """
    spark = stream_df.sparkSession
    # Without a checkpoint, batch IDs restart at 0 and new batches would be skipped as replays.
    if files.glob_file_sizes(spark, job_dir, "*") and not files.glob_file_sizes(
        spark, job_dir, _CHECKPOINT_DIR
    ):
        raise FileExistsError(
            f"{job_dir} is not empty, but has no checkpoint to resume from"
        )

    def stage_and_process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df, spark) as staged_df:
            process_batch(staged_df, batch_id)

    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{job_dir}/{_CHECKPOINT_DIR}")
        .foreachBatch(stage_and_process_batch)
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    settings = {
        key: spark.conf.get(key, value) for key, value in _STATE_SETTINGS.items()
    }
    with session_settings(spark, settings):
        return writer.start()
