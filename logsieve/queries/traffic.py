"""Queries on the raw events: features, and reports on traffic and clients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from logsieve.functions.clock import hour_partition_path
from logsieve.operators import alerts, clients, features, traffic
from logsieve.plans import scoring
from logsieve.plans.publishing import read_scores
from logsieve.sources.inputs import input_path, read_input
from logsieve.sources.store import Store

DEVELOPMENT_SAMPLE_RATE = 0.1


def _read_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_events")


def _read_normalized_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.normalize(_read_raw_events(spark, data_dir))


def write_raw_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the events partitioned by hour and return control totals for each partition."""
    table = Store.scratch(spark).raw
    table.replace_load(_read_raw_events(spark, data_dir), "events")
    partitions = table.read(spark).groupBy(hour_partition_path().alias("folder"))
    return partitions.agg(
        count("*").alias("row_count"),
        F.min("event_id").alias("min_event_id"),
        F.max("event_id").alias("max_event_id"),
        F.sum("response_time_ms").alias("latency_sum"),
    )


def sample_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of the events for development."""
    return features.sample(
        _read_raw_events(spark, data_dir), DEVELOPMENT_SAMPLE_RATE
    ).select(
        "event_id",
        "landed_at",
        "timestamp",
        "ip",
        "endpoint",
        "status_code",
        "response_time_ms",
    )


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep events with a parseable timestamp, fill in defaults and add row-level features."""
    return _read_normalized_events(spark, data_dir).select(
        "event_id",
        "event_time",
        "http_method",
        "endpoint",
        "is_bot",
        "hour_of_day",
        "day_of_week",
        "is_weekend",
        "is_server_error",
    )


def requests_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per IP address and 1-minute window."""
    windows_df = features.client_windows(
        _read_normalized_events(spark, data_dir), features.RATE_WINDOW
    )
    return windows_df.select("ip", "window_start", "requests")


def error_rate_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the server error rate per IP address and 5-minute window."""
    windows_df = features.client_windows(
        _read_normalized_events(spark, data_dir), features.ERROR_WINDOW
    )
    return windows_df.select(
        "ip", "window_start", "requests", "server_errors", "error_rate"
    )


def avg_latency_15min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean response time per IP address and 15-minute window."""
    windows_df = features.client_windows(
        _read_normalized_events(spark, data_dir), features.LATENCY_WINDOW
    )
    return windows_df.select(
        "ip", "window_start", "requests", "measured", "avg_latency"
    )


def attach_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with its client's request rate, error rate and mean latency."""
    features_df = features.featurize(_read_raw_events(spark, data_dir))
    return features_df.select("event_id", "ip", "event_time", *features.WINDOW_FEATURES)


def backfill_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and publish rule-based scores for the full table, and return the scored events."""
    store = Store.scratch(spark)
    scoring.backfill(spark, input_path(data_dir, "raw_events"), store)
    return read_scores(spark, store).select(
        "event_id",
        "event_time",
        *features.WINDOW_FEATURES,
        "anomaly_score",
        "is_alert",
        hour_partition_path().alias("folder"),
    )


def batch_alert_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily missed and spurious alerts caused by scoring 30-second batches in isolation."""
    return alerts.batching_errors(_read_normalized_events(spark, data_dir))


def top_anomalous_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 (client, 15-minute window) pairs by peak anomaly score."""
    return clients.top_anomalous_windows(_read_normalized_events(spark, data_dir))


def heavy_hitter_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP addresses that account for at least 1% of a day's requests."""
    return clients.find_heavy_hitters(_read_normalized_events(spark, data_dir))


def session_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bot indicators per session: peak request rate and distinct user and IP counts."""
    return clients.profile_sessions(_read_normalized_events(spark, data_dir))


def linked_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each IP address to a connected component based on shared sessions."""
    return clients.link_by_session(_read_raw_events(spark, data_dir))


def endpoint_traffic_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly volume, errors, slow requests and exact latency percentiles per endpoint."""
    return traffic.endpoint_hours(_read_normalized_events(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize event arrival delays by landing hour."""
    return traffic.landing_delays(_read_raw_events(spark, data_dir))


def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct IP address, user and session counts per day and endpoint."""
    return traffic.daily_distinct_clients(_read_normalized_events(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per day and endpoint."""
    return traffic.daily_latency_quantiles(_read_normalized_events(spark, data_dir))
