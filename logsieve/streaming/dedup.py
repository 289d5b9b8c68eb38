"""Deduplication across micro-batches and restarts, with duplicates written to a side output.

``dropDuplicatesWithinWatermark`` discards duplicates and expires keys only between batches, so its
result would depend on batch boundaries. Instead, each batch is checked against the unexpired keys,
and unmatched records go through the batch deduplication operator.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from logsieve.execution import cached, run_in_parallel
from logsieve.operators.dedup import mark_duplicates
from logsieve.operators.features import BATCH_INTERVAL
from logsieve.plans.keys import DedupKeyStore
from logsieve.schemas import RECORD_SCHEMA
from logsieve.sources.store import Store
from logsieve.streaming.batches import (
    TriggerInterval,
    read_parquet_stream,
    build_load_name,
    start_foreach_batch,
)


def start_deduplication(
    spark: SparkSession,
    records_path: str,
    store: Store,
    *,
    interval: TriggerInterval = BATCH_INTERVAL,
) -> StreamingQuery:
    """Route incoming text records to the ``kept_records`` and ``duplicate_records`` tables."""
    checkpoint = store.checkpoint("deduplication")
    key_store = DedupKeyStore(spark, f"{checkpoint}/keys", expiring=True)

    def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> None:
        load = build_load_name(batch_df, batch_id)
        is_known_duplicate = col("kept_id").isNotNull()
        with (
            cached(key_store.recall(batch_df, load)) as checked_df,
            cached(
                mark_duplicates(
                    checked_df.filter(~is_known_duplicate).drop("kept_id"), "record_id"
                )
            ) as marked_df,
        ):
            unique_df = marked_df.filter(~col("is_duplicate"))
            duplicates_df = marked_df.filter("is_duplicate").select(*checked_df.columns)
            duplicates_df = duplicates_df.union(checked_df.filter(is_known_duplicate))
            run_in_parallel(
                batch_df.sparkSession,
                partial(store.kept_records.replace_load, unique_df, load),
                partial(store.duplicate_records.replace_load, duplicates_df, load),
                partial(key_store.remember, unique_df, "record_id", load),
            )

    return start_foreach_batch(
        read_parquet_stream(spark, records_path, RECORD_SCHEMA),
        deduplicate_batch,
        checkpoint,
        interval,
    )
