"""Queries on HTTP requests and text records: identity, validation, deduplication, enrichment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size, when

from logsieve.execution import materialize
from logsieve.functions.clock import short_hour_partition_path
from logsieve.operators import contract, dedup, events, geo, identity
from logsieve.operators.traffic import country_totals
from logsieve.plans import quarantine
from logsieve.schemas import EVENT_SCHEMA, LOGGED_FIELDS, conform
from logsieve.sources.inputs import read_input
from logsieve.sources.store import Store

# The event contract, relaxed to allow the legacy catalog endpoint and very slow responses.
REVISED_CONTRACT = contract.EVENT_CONTRACT.amend(
    "endpoint", enum=(*contract.ENDPOINTS, "/old-catalog")
).amend("response_time_ms", maximum=200_000)


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "intake_records")


def _enrich_with_geo(records: DataFrame, data_dir: str) -> DataFrame:
    geo_ranges = read_input(records.sparkSession, data_dir, "geo_ranges")
    return geo.with_geo(records, geo.build_geo_index(geo_ranges))


def resolve_client_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's client IP, session ID, user ID and user agent."""
    requests = identity.with_client_identity(
        read_input(spark, data_dir, "http_requests")
    )
    return requests.select("request_id", "ip", "session_id", "user_id", "user_agent")


def write_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log every request as one line of JSON, and return the log."""
    log = Store.scratch(spark).request_log
    log.append(
        identity.with_logged_fields(read_input(spark, data_dir, "http_requests"))
    )
    return log.read(spark)


def validate_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's rejection reason and violation count under the event contract."""
    validated = contract.with_violations(_read_records(spark, data_dir))
    return validated.select(
        "record_id", "rejection_reason", size("violations").alias("violation_count")
    )


def violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contract violations by type, with the first and last occurrence of each."""
    return contract.count_violations(
        contract.with_violations(_read_records(spark, data_dir))
    )


def quarantine_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate records, write the accepted and quarantine tables, and return the quarantine."""
    store = Store.scratch(spark)
    quarantine.split_by_contract(_read_records(spark, data_dir), store, "records")
    return store.quarantine.read(spark).select(
        "record_id",
        *LOGGED_FIELDS,
        "rejection_reason",
        size("violations").alias("violation_count"),
        short_hour_partition_path().alias("folder"),
    )


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, replay the quarantine under the revised contract, and return record states."""
    store = Store.scratch(spark)
    quarantine.split_by_contract(_read_records(spark, data_dir), store, "records")
    quarantine.replay_quarantine(spark, store, REVISED_CONTRACT)
    state = when(col("first_reason") == contract.VALID, "accepted").otherwise(
        "recovered"
    )
    accepted = store.accepted.read(spark).select(
        "record_id", state, "first_reason", lit(contract.VALID)
    )
    quarantined = store.quarantine.read(spark).select(
        "record_id", lit("quarantined"), "first_reason", "rejection_reason"
    )
    return accepted.union(quarantined).toDF(
        "record_id", "state", "first_reason", "current_reason"
    )


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicate records that were resent within 30 minutes."""
    return dedup.drop_duplicates(_read_records(spark, data_dir), "record_id")


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicates, each compared with the record retained by deduplication."""
    duplicates = dedup.describe_duplicates(_read_records(spark, data_dir), "record_id")
    return duplicates.withColumnRenamed("kept_id", "kept_record_id")


def enrich_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each record's country and flag private IP addresses."""
    enriched = _enrich_with_geo(_read_records(spark, data_dir), data_dir)
    return enriched.select("record_id", "ip", "country", "is_vpn")


def serialize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add geolocation and pipeline metadata to each record and serialize it as canonical JSON."""
    enriched = events.with_metadata(
        _enrich_with_geo(_read_records(spark, data_dir), data_dir)
    )
    payload = events.canonical_json().alias("payload")
    return enriched.select("record_id", "country", "is_vpn", "processed_at", payload)


def conform_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast records to the event schema; unparseable numbers and missing columns become null."""
    return conform(
        events.cast_numeric_columns(_read_records(spark, data_dir)),
        {"record_id": "bigint"} | EVENT_SCHEMA,
    )


def route_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record and matching lane."""
    routed = events.fan_out_lanes(
        events.cast_numeric_columns(_read_records(spark, data_dir))
    )
    return routed.select("record_id", "lane", "is_primary")


def country_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate valid, deduplicated traffic by country and private-network flag."""
    valid = contract.with_violations(_read_records(spark, data_dir)).filter(
        ~contract.is_rejected()
    )
    required_columns = (
        "record_id",
        "received_at",
        *dedup.EVENT_KEY,
        "ip",
        "status_code",
        "response_time_ms",
    )
    typed = materialize(events.cast_numeric_columns(valid.select(*required_columns)))
    deduplicated = dedup.drop_duplicates(typed, "record_id")
    return country_totals(_enrich_with_geo(deduplicated, data_dir))
