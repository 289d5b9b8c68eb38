"""Batch ingestion of log lines into the raw, quarantine and dead-letter tables."""

import hashlib
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_to_timestamp, when, xxhash64

from logsieve.execution import cached, run_in_parallel, materialize
from logsieve.functions.clock import DAY
from logsieve.operators import intake
from logsieve.operators.contract import EVENT_CONTRACT, Contract, is_rejected
from logsieve.operators.events import UNROUTED
from logsieve.operators.geo import build_geo_index
from logsieve.operators.syslog import PROGRAM, matches_program
from logsieve.plans.keys import DedupKeyStore
from logsieve.plans.quarantine import replay_quarantine, write_quarantine
from logsieve.schemas import GEO_RANGE_SCHEMA
from logsieve.sources.inputs import read_lines, read_parquet
from logsieve.sources.store import Store
from logsieve.sources.table import STREAM_LOAD_PREFIX, SUPPLEMENT_SEPARATOR


def ingest(
    spark: SparkSession,
    lines_path: str,
    geo_path: str,
    store: Store,
    *,
    contract: Contract = EVENT_CONTRACT,
    program: str | None = PROGRAM,
    load: str | None = None,
) -> None:
    """Validate, deduplicate, enrich and store the log lines from ``program``.

    Each line is written to either the raw table or the dead-letter table, including duplicates of
    records from another load or the stream. A run overwrites all earlier output with the same
    ``load`` ID, which is derived from ``lines_path`` by default.
    """
    lines = read_lines(spark, lines_path).filter(matches_program(program))
    geo_index = build_geo_index(read_parquet(spark, geo_path, GEO_RANGE_SCHEMA))
    _ingest_load(
        lines,
        geo_index,
        store,
        contract,
        program,
        load or _load_id_from_path(lines_path),
    )


def ingest_period(
    spark: SparkSession,
    lines_path: str,
    geo_path: str,
    store: Store,
    start: datetime,
    length: timedelta = DAY,
    *,
    contract: Contract = EVENT_CONTRACT,
    program: str | None = PROGRAM,
) -> None:
    """Run a scheduled :func:`ingest` of the lines received in ``[start, start + length)``.

    The load ID is derived from ``start``, so a rerun overwrites only that period. Processing
    periods in chronological order gives every line the same outcome as a single run.
    """
    if start.tzinfo is None:
        raise ValueError(
            f"the start of a period needs a time zone, and {start} has none"
        )
    start = start.astimezone(UTC)
    received_at = col("received_at")
    in_period = (received_at >= start) & (received_at < start + length)
    lines = read_lines(spark, lines_path).filter(in_period & matches_program(program))
    geo_index = build_geo_index(read_parquet(spark, geo_path, GEO_RANGE_SCHEMA))
    _ingest_load(
        lines, geo_index, store, contract, program, f"period-{start:%Y%m%dT%H%M%SZ}"
    )


def period_start() -> Column:
    """Parse the period start from a row's load ID, or return null for other load types."""
    return try_to_timestamp("load", lit("'period-'yyyyMMdd'T'HHmmssX"))


def ingest_leniently(
    spark: SparkSession,
    lines_path: str,
    geo_path: str,
    store: Store,
    *,
    program: str | None = PROGRAM,
    load: str | None = None,
) -> None:
    """Like :func:`ingest`, but accept any parseable, routable line and discard rejects."""
    load = load or _load_id_from_path(lines_path)
    keys = DedupKeyStore(spark, store.location("keys"))
    lines = read_lines(spark, lines_path).filter(matches_program(program))
    geo_index = build_geo_index(read_parquet(spark, geo_path, GEO_RANGE_SCHEMA))
    validated = reject_cross_load_duplicates(
        intake.validate_lines_leniently(lines, program), lines, keys, load
    )
    valid_lines = validated.filter(col("outcome").isNull()).drop("payload")
    with (
        cached(valid_lines) as cached_lines,
        store.quarantine.superseding(spark, [load]),
        store.dead_letters.superseding(spark, [load]),
        store.violations.superseding(spark, [load]),
    ):
        settled = intake.assign_outcomes(cached_lines)
        events = intake.build_enriched_events(settled, geo_index)
        write_events = partial(store.raw.replace_load, events, load)
        run_in_parallel(
            spark, write_events, partial(_register_dedup_keys, settled, keys, load)
        )


def replay_lines(
    spark: SparkSession, geo_path: str, store: Store, contract: Contract
) -> None:
    """Replay the quarantine and reingest the log lines that now pass validation.

    Each recovered line is stored or dead-lettered at a later stage. Lines that still fail get an
    updated rejection reason. Lines recovered from a batch load are written as a supplement to that
    load, and are replaced if it is rerun.
    """

    def reprocess_dead_letters(changed: DataFrame) -> None:
        updates = changed.select(
            "load", "record_id", "rejection_reason", ~is_rejected()
        )
        dead_letters = store.dead_letters.read(spark, [f"stage={intake.CONTRACT}"])
        dead_letters = dead_letters.join(
            changed.select("load").distinct(), "load", "left_semi"
        )
        updates = updates.toDF("load", "line_id", "new_reason", "passes")
        dead_letters = materialize(
            dead_letters.join(updates, ["load", "line_id"], "left").fillna(False)
        )

        # Micro-batches are never rerun, so they can all share one supplemental load.
        origin = when(
            col("load").startswith(STREAM_LOAD_PREFIX), STREAM_LOAD_PREFIX
        ).otherwise(col("load"))
        recovered = dead_letters.filter("passes").withColumn("origin", origin)
        geo_index = build_geo_index(read_parquet(spark, geo_path, GEO_RANGE_SCHEMA))
        origins = recovered.groupBy("origin").agg(
            F.hex(F.min(xxhash64("line_id"))), F.min("received_at").alias("since")
        )
        # Process loads chronologically so cross-load deduplication keeps the earlier record.
        for base_load, suffix in (
            origins.orderBy("since", "origin").drop("since").collect()
        ):
            load_rows = recovered.filter(col("origin") == base_load)
            lines = load_rows.select(
                "line_id", "received_at", col("payload").alias("line")
            )
            _ingest_load(
                lines,
                geo_index,
                store,
                contract,
                None,
                f"{base_load}{SUPPLEMENT_SEPARATOR}{suffix}",
            )
        updated = dead_letters.withColumn("reason", coalesce("new_reason", "reason"))
        store.dead_letters.replace_keeping(updated, ~col("passes"))

    replay_quarantine(spark, store, contract, reprocess_dead_letters)


def reject_cross_load_duplicates(
    validated: DataFrame, lines: DataFrame, keys: DedupKeyStore, load: str
) -> DataFrame:
    """Mark valid lines as duplicates if another load has already registered their key."""
    is_duplicate = col("outcome").isNull() & col("kept_id").isNotNull()
    outcome_columns = {
        "kept_line_id": when(is_duplicate, col("kept_id")),
        "outcome": when(is_duplicate, intake.DUPLICATE).otherwise(col("outcome")),
    }
    return (
        keys.recall(validated, load, lines).withColumns(outcome_columns).drop("kept_id")
    )


def build_side_output_writers(
    settled: DataFrame, store: Store, keys: DedupKeyStore, load: str
) -> list[Callable[[], None]]:
    """Return independent writers for a load's dead letters, quarantined records and dedup keys."""
    return [
        partial(write_dead_letters, settled, store, load),
        partial(write_quarantine, intake.get_contract_rejects(settled), store, load),
        partial(_register_dedup_keys, settled, keys, load),
    ]


def write_dead_letters(settled: DataFrame, store: Store, load: str) -> None:
    """Write a load's rejected lines to the dead-letter table, partitioned by stage."""
    store.dead_letters.replace_load(intake.dead_letters(settled), load)


def _ingest_load(
    lines: DataFrame,
    geo_index: DataFrame,
    store: Store,
    contract: Contract,
    program: str | None,
    load: str,
) -> None:
    spark = lines.sparkSession
    keys = DedupKeyStore(spark, store.location("keys"))
    validated = reject_cross_load_duplicates(
        intake.validate_lines(lines, contract, program), lines, keys, load
    )
    with cached(validated) as cached_lines:
        settled = intake.assign_outcomes(cached_lines)
        events = intake.build_enriched_events(settled, geo_index)
        write_events = partial(store.raw.replace_load, events, load)
        run_in_parallel(
            spark, write_events, *build_side_output_writers(settled, store, keys, load)
        )


def _register_dedup_keys(settled: DataFrame, keys: DedupKeyStore, load: str) -> None:
    keys.remember(
        settled.filter(intake.has_outcome(intake.STORED, UNROUTED)), "line_id", load
    )


def _load_id_from_path(path: str) -> str:
    return "input-" + hashlib.sha256(path.rstrip("/").encode()).hexdigest()[:16]
