"""Shared helpers for the streaming jobs: readers, triggers and load names.

Every job takes a trigger ``interval``. With ``None``, it processes all available data and stops.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from logsieve.schemas import Schema, to_ddl
from logsieve.sources.inputs import read_raw_events
from logsieve.sources.table import STREAM_LOAD_PREFIX, is_current

TriggerInterval = timedelta | None


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that picks up new files regardless of modification time.

    By default, Spark skips files over a week older than the newest, e.g. after a restore. Batch
    size is not capped, as that would split landing windows and reorder duplicates.
    """
    return spark.readStream.option("maxFileAge", "1000000d")


def read_parquet_stream(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Stream Parquet files recursively from ``path``; columns missing from a file are null."""
    return (
        create_file_stream_reader(spark)
        .schema(to_ddl(schema))
        .parquet(path, recursiveFileLookup=True)
    )


def read_raw_event_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream raw events from ``path``, excluding files superseded by a rerun."""
    return read_raw_events(
        create_file_stream_reader(spark), path, is_current(spark, path)
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: TriggerInterval,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` per micro-batch. Failed batches are replayed."""
    return _start_query(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        checkpoint,
        interval,
    )


def start_parquet_append(
    stream_df: DataFrame, path: str, checkpoint: str, interval: TriggerInterval
) -> StreamingQuery:
    """Append every row of ``stream_df`` to a Parquet table exactly once."""
    return _start_query(
        stream_df.writeStream.format("parquet").option("path", path),
        checkpoint,
        interval,
    )


def build_load_name(batch_df: DataFrame, batch_id: int) -> str:
    """Build a micro-batch's load name from the query ID and batch ID.

    A new checkpoint restarts batch IDs at 0 but has a different query ID, so its batches are not
    mistaken for replays of earlier ones.
    """
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return f"{STREAM_LOAD_PREFIX}{query_id[:8]}-{batch_id}"


def _start_query(
    writer: DataStreamWriter, checkpoint: str, interval: TriggerInterval
) -> StreamingQuery:
    if interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{interval.total_seconds()} seconds")
    return writer.option("checkpointLocation", checkpoint).start()
