"""Streaming jobs that read directories of log files and raw events."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftright, xxhash64
from pyspark.sql.streaming import StreamingQuery

from logsieve.operators.features import BATCH_INTERVAL
from logsieve.schemas import EVENT_SCHEMA, LINE_SCHEMA, to_ddl
from logsieve.sources.store import Store
from logsieve.streaming.batches import (
    TriggerInterval,
    create_file_stream_reader,
    read_parquet_stream,
    start_parquet_append,
)

SCANNED_EVENT_SCHEMA = {"event_id": "bigint"} | EVENT_SCHEMA


def read_log_stream(spark: SparkSession, logs_path: str) -> DataFrame:
    """Stream the non-empty lines of fully written text files.

    ``received_at`` is the file's modification time, and ``line_id`` is a hash of the file's path
    and modification time plus the line's offset. IDs are therefore stable across rereads, and the
    earlier of two duplicates in a file has the smaller ID, so deduplication keeps it.
    """
    text_df = create_file_stream_reader(spark).text(logs_path, recursiveFileLookup=True)
    file_hash = shiftright(
        xxhash64("_metadata.file_path", "_metadata.file_modification_time"), 1
    )
    lines_df = text_df.filter(col("value") != "").select(
        (file_hash + col("_metadata.file_block_start")).alias("line_id"),
        col("_metadata.file_modification_time").alias("received_at"),
        col("value").alias("line"),
    )
    return lines_df.mapInArrow(_add_line_offsets, to_ddl(LINE_SCHEMA))


def start_tailing(
    spark: SparkSession,
    logs_path: str,
    store: Store,
    *,
    interval: TriggerInterval = BATCH_INTERVAL,
) -> StreamingQuery:
    """Append lines from new log files to the ingestion stream's source table."""
    lines_df = read_log_stream(spark, logs_path)
    return start_parquet_append(
        lines_df, store.lines.path, store.checkpoint("tailing"), interval
    )


def start_raw_event_scan(
    spark: SparkSession,
    raw_path: str,
    output_path: str,
    checkpoint: str,
    *,
    interval: TriggerInterval = BATCH_INTERVAL,
) -> StreamingQuery:
    """Append new raw files from any writer version to a single table with the event schema."""
    events_df = read_parquet_stream(spark, raw_path, SCANNED_EVENT_SCHEMA)
    return start_parquet_append(events_df, output_path, checkpoint, interval)


def _add_line_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each row's offset within its file split to its ``line_id``.

    Text files have no row index, so the offset is found by counting consecutive equal IDs.
    """
    last_split_id, next_offset = None, 0
    for batch in filter(len, batches):
        split_ids = batch["line_id"].to_numpy()
        row_indices = np.arange(len(batch))
        split_starts = np.maximum.accumulate(
            np.where(np.diff(split_ids, prepend=split_ids[0]), row_indices, 0)
        )
        offsets = (
            row_indices - split_starts + next_offset * (split_ids == last_split_id)
        )
        last_split_id = split_ids[-1]
        next_offset = offsets[-1] + 1
        yield batch.set_column(0, "line_id", pa.array(split_ids + offsets))
