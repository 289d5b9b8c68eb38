"""Streaming ingestion. Applies the same rules and writes the same datasets as the batch job."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logsieve.execution import cached, run_in_parallel, ensure_parallelism
from logsieve.operators import intake
from logsieve.operators.contract import EVENT_CONTRACT, Contract
from logsieve.operators.features import BATCH_INTERVAL
from logsieve.operators.geo import build_geo_index
from logsieve.operators.syslog import PROGRAM, matches_program
from logsieve.plans.ingest import (
    build_side_output_writers,
    reject_cross_load_duplicates,
)
from logsieve.plans.keys import DedupKeyStore
from logsieve.schemas import GEO_RANGE_SCHEMA, LINE_SCHEMA
from logsieve.sources.inputs import read_parquet
from logsieve.sources.store import Store
from logsieve.streaming.batches import (
    TriggerInterval,
    read_parquet_stream,
    build_load_name,
    start_foreach_batch,
)


def start_ingestion(
    spark: SparkSession,
    lines_path: str,
    geo_path: str,
    store: Store,
    *,
    contract: Contract = EVENT_CONTRACT,
    program: str | None = PROGRAM,
    interval: TriggerInterval = BATCH_INTERVAL,
) -> StreamingQuery:
    """Start a stream that ingests Parquet files of log lines arriving under ``lines_path``.

    Each line is stored or dead-lettered exactly once, and each raw file appears exactly once, so
    the scoring job can stream from the raw table. The GeoIP ranges are loaded at startup.
    """
    key_store = DedupKeyStore(spark, store.location("keys"), expiring=True)
    geo_index = build_geo_index(read_parquet(spark, geo_path, GEO_RANGE_SCHEMA))

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_name = build_load_name(batch_df, batch_id)
        validated_df = intake.validate_lines(
            ensure_parallelism(batch_df, "line_id"), contract, program
        )
        with cached(
            reject_cross_load_duplicates(validated_df, batch_df, key_store, load_name)
        ) as dedup_checked_df:
            outcomes_df = intake.assign_outcomes(dedup_checked_df)
            events_df = intake.build_enriched_events(outcomes_df, geo_index)
            write_events = partial(store.raw.append_once, events_df, load_name)
            run_in_parallel(
                batch_df.sparkSession,
                write_events,
                *build_side_output_writers(outcomes_df, store, key_store, load_name),
            )

    lines_df = read_parquet_stream(spark, lines_path, LINE_SCHEMA).filter(
        matches_program(program)
    )
    return start_foreach_batch(
        lines_df, ingest_batch, store.checkpoint("ingestion"), interval
    )
