"""Queries on syslog lines, covering the individual parsing stages and the ingestion jobs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_seconds, when

from logsieve.execution import cached, materialize
from logsieve.functions.clock import DAY, HOUR, hour_partition_path, shift, window_start
from logsieve.operators import intake, syslog
from logsieve.operators.dedup import EVENT_KEY
from logsieve.plans import ingest, scoring
from logsieve.plans.publishing import cast_alert_numeric_columns
from logsieve.queries.records import REVISED_CONTRACT
from logsieve.schemas import LOGGED_FIELDS
from logsieve.sources.inputs import input_path, read_input, read_lines
from logsieve.sources.store import Store

# The time of day, in UTC, at which one daily load ends and the next begins.
LOAD_BOUNDARY_OFFSET = 12 * HOUR


def _read_syslog_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, input_path(data_dir, "syslog_lines"))


def _read_program_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_syslog_lines(spark, data_dir).filter(syslog.matches_program())


def _parse_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    payloads = syslog.with_payload(_read_program_lines(spark, data_dir))
    return syslog.with_fields(payloads.filter(col("payload").isNotNull()))


def _job_input_paths(data_dir: str) -> tuple[str, str]:
    return input_path(data_dir, "syslog_lines"), input_path(data_dir, "geo_ranges")


def _read_stored_events(
    spark: SparkSession, store: Store, *metadata_columns: str
) -> DataFrame:
    return store.raw.read(spark).select(
        col("event_id").alias("line_id"),
        *LOGGED_FIELDS,
        "country",
        "is_vpn",
        *metadata_columns,
        hour_partition_path().alias("folder"),
    )


def _read_line_outcomes(spark: SparkSession, store: Store) -> DataFrame:
    """Read each line's outcome from the raw and dead-letter tables."""
    stored = store.raw.read(spark).select(
        col("event_id").alias("line_id"),
        lit(intake.STORED).alias("outcome"),
        "load",
        "lane",
        "country",
        hour_partition_path().alias("folder"),
    )
    rejected = store.dead_letters.read(spark).select(
        "line_id",
        col("stage").alias("outcome"),
        "load",
        "kept_line_id",
        when(col("stage") == intake.CONTRACT, col("reason")).alias("rejection_reason"),
    )
    return stored.unionByName(rejected, allowMissingColumns=True)


def extract_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the JSON payload from each web application line, or null if there is none."""
    program_lines = read_input(spark, data_dir, "syslog_lines").filter(
        syslog.matches_program()
    )
    return syslog.with_payload(program_lines).select("line_id", "payload")


def extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each payload is strict JSON and extract its nine logged fields as strings."""
    return _parse_lines(spark, data_dir).select("line_id", "is_json", *LOGGED_FIELDS)


def require_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the required keys missing from each valid JSON payload."""
    missing = syslog.missing_keys()
    valid_payloads = _parse_lines(spark, data_dir).filter("is_json")
    return valid_payloads.select(
        "line_id", (missing == "").alias("has_keys"), missing.alias("missing_keys")
    )


def ingest_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion and return the raw table with each event's hourly partition path."""
    store = Store.scratch(spark)
    ingest.ingest(spark, *_job_input_paths(data_dir), store)
    return _read_stored_events(
        spark, store, "pipeline_version", "processed_at", "lane", "is_bot"
    )


def ingest_scheduled_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run incremental daily loads (noon to noon) into one store and return each line's outcome.

    The last load runs twice to simulate a scheduler retry after a crash. Each duplicate
    references the retained line, which may have been ingested by an earlier load.
    """
    store = Store.scratch(spark)
    load_start = shift(
        window_start(shift("received_at", -LOAD_BOUNDARY_OFFSET), DAY),
        LOAD_BOUNDARY_OFFSET,
    )
    periods = (
        read_input(spark, data_dir, "syslog_lines")
        .select(unix_seconds(load_start))
        .distinct()
    )
    start_times = sorted(
        datetime.fromtimestamp(epoch_seconds, UTC)
        for (epoch_seconds,) in periods.collect()
    )
    for start_time in start_times + start_times[-1:]:
        ingest.ingest_period(spark, *_job_input_paths(data_dir), store, start_time)
    return _read_line_outcomes(spark, store).select(
        "line_id", ingest.period_start().alias("load_start"), "outcome", "kept_line_id"
    )


def recover_quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, replay the quarantine under a relaxed contract, score, and return line outcomes."""
    store = Store.scratch(spark)
    lines_path, geo_path = _job_input_paths(data_dir)
    ingest.ingest(spark, lines_path, geo_path, store)
    scoring.recover_and_score(spark, geo_path, store, REVISED_CONTRACT)

    flag_columns = col("record_id").alias("line_id"), lit(True).alias("was_quarantined")
    quarantined = store.quarantine.read(spark).select(*flag_columns)
    recovered = store.accepted.read(spark).select(*flag_columns)
    scores = store.scored.read(spark).select(
        col("event_id").alias("line_id"), "anomaly_score"
    )
    return (
        _read_line_outcomes(spark, store)
        .join(quarantined.union(recovered), "line_id", "left")
        .join(scores, "line_id", "left")
        .fillna({"was_quarantined": False})
        .select(
            "line_id",
            "was_quarantined",
            "outcome",
            "lane",
            "country",
            "rejection_reason",
            "folder",
            "anomaly_score",
        )
    )


def ingest_without_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run lenient ingestion and return the raw table with each event's hourly partition path."""
    store = Store.scratch(spark)
    ingest.ingest_leniently(spark, *_job_input_paths(data_dir), store)
    return _read_stored_events(spark, store, "lane")


def write_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lines rejected by ingestion to the dead-letter table and return that table."""
    store = Store.scratch(spark)
    with cached(
        intake.validate_lines(_read_program_lines(spark, data_dir))
    ) as validated:
        ingest.write_dead_letters(intake.assign_outcomes(validated), store, "lines")
    return store.dead_letters.read(spark).select(
        "line_id", "stage", "reason", "payload"
    )


def ingest_funnel_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of lines received, stored and dropped at each stage."""
    validated = intake.validate_lines(_read_syslog_lines(spark, data_dir))
    required_columns = (
        "line_id",
        "received_at",
        *EVENT_KEY,
        "lane",
        "outcome",
        "kept_line_id",
    )
    return intake.count_outcomes_by_hour(
        intake.assign_outcomes(materialize(validated.select(*required_columns)))
    )


def log_lines_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion and then scoring, and return the alert table."""
    store = Store.scratch(spark)
    scoring.ingest_and_score(spark, *_job_input_paths(data_dir), store)
    return cast_alert_numeric_columns(store.alerts.read(spark)).select(
        col("event_id").alias("line_id"),
        "event_time",
        "user_id",
        "ip",
        "endpoint",
        "country",
        "lane",
        "anomaly_score",
    )
