"""Queries on scored events: storage, alerts, data quality, lineage and model versions."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from logsieve.functions.clock import hour_partition_path, short_hour_partition_path
from logsieve.operators import (
    alerts,
    lineage,
    model_health,
    precision,
    quality,
    versions,
)
from logsieve.plans.publishing import Publisher, cast_alert_numeric_columns
from logsieve.sources.inputs import read_input, read_input_with_inferred_schema
from logsieve.sources.store import ALERT_NUMERIC_COLUMNS, Store

_NUM_ALERT_LOADS = 3


def _read_scored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "scored_events")


def _read_validation_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input_with_inferred_schema(spark, data_dir, "scored_events")


def write_scored_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all batches, replay the last to simulate crash recovery, and return control totals."""
    store = Store.scratch(spark)
    scored_df = _read_scored_events(spark, data_dir)
    Publisher(store).write_batches(scored_df)
    last_batch_id = scored_df.agg(F.max("batch_id")).scalar()
    Publisher(store).write_batches(scored_df.filter(col("batch_id") == last_batch_id))
    batches = store.scored.read(spark).groupBy(
        hour_partition_path().alias("folder"), "batch_id"
    )
    return batches.agg(
        count("*").alias("row_count"),
        count_distinct("event_id").alias("event_count"),
        F.sum("anomaly_score").alias("score_sum"),
    )


def upsert_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert alerts into a new table in a few loads ordered by batch ID, and return the table."""
    store = Store.scratch(spark)
    scored_df = _read_scored_events(spark, data_dir)
    first_id, last_id = (
        scored_df.agg(F.min("batch_id"), F.max("batch_id")).fillna(0).first()
    )
    step = math.ceil((last_id - first_id + 1) / _NUM_ALERT_LOADS)
    for start_id in range(first_id, last_id + 1, step):
        load_filter = col("batch_id").between(
            start_id, min(start_id + step - 1, last_id)
        )
        Publisher(store).merge_alerts(scored_df.filter(load_filter))
    return cast_alert_numeric_columns(store.standing_alerts.read(spark)).select(
        "event_id",
        "alert_id",
        "batch_id",
        "user_id",
        "ip",
        *ALERT_NUMERIC_COLUMNS,
        "model_version"
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each client's alerts into episodes so that an incident is reviewed only once."""
    return alerts.episodes(_read_scored_events(spark, data_dir))


def precision_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert volume and precision at five candidate thresholds."""
    reviews_df = read_input(spark, data_dir, "alert_reviews")
    return precision.precision_by_threshold(
        _read_scored_events(spark, data_dir), reviews_df
    )


def run_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each expectation on the full table."""
    results_df = quality.explode_results(
        quality.validate(_read_validation_input(spark, data_dir))
    )
    return results_df.select("expectation", "row_count", "failing_rows", "success")


def cap_validation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each expectation on the first 50,000 rows as a quick check."""
    report_df = quality.validate_first_rows(_read_validation_input(spark, data_dir))
    results_df = quality.explode_results(report_df)
    return results_df.select(
        "expectation", "row_count", "skipped_rows", "failing_rows", "success"
    )


def dq_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality summary metrics for each batch."""
    reports_df = quality.validate(
        _read_validation_input(spark, data_dir), by=["batch_id"]
    )
    return quality.with_summary_metrics(reports_df).select(
        "batch_id",
        "row_count",
        "evaluated",
        "failed",
        "failed_share",
        "unflagged_errors",
        "success",
    )


def dq_failing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failing rows per batch, event and expectation."""
    return quality.count_failures(
        _read_validation_input(spark, data_dir), ["batch_id", "event_id"]
    )


def write_quality_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a data quality report for each batch and return the expectation results."""
    store = Store.scratch(spark)
    Publisher(store).write_reports(_read_validation_input(spark, data_dir))
    partition_path = short_hour_partition_path().alias("folder")
    results_df = quality.explode_results(store.reports.read(spark))
    return results_df.select(
        "batch_id",
        "expectation",
        "row_count",
        "failing_rows",
        "success",
        partition_path,
    )


def run_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record and return the start and completion lineage events for each batch's run."""
    store = Store.scratch(spark)
    scored_df = _read_scored_events(spark, data_dir)
    Publisher(store).record_starts(scored_df.select("batch_id").distinct(), "history")
    Publisher(store).record_completions(scored_df, "history")
    return store.lineage.read(spark).select(
        "batch_id",
        "event_type",
        "dataset",
        "direction",
        "run_id",
        "row_count",
        "null_share",
        "anomaly_rate",
    )


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's model version, training metadata and quality report path."""
    manifests_df = versions.parse_manifests(
        read_input(spark, data_dir, "model_objects")
    )
    return lineage.audit_batches(_read_scored_events(spark, data_dir), manifests_df)


def model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the versions in the model store and flag the one that scoring should load."""
    return versions.build_model_catalog(read_input(spark, data_dir, "model_objects"))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ten-bin histogram of anomaly scores for each model version."""
    return model_health.compute_score_histograms(_read_scored_events(spark, data_dir))


def model_decay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure score distribution drift between consecutive model versions."""
    return model_health.drift_by_version(_read_scored_events(spark, data_dir))


def model_quality_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model version's bot and latency predictions against ground truth."""
    return model_health.accuracy_by_version(_read_scored_events(spark, data_dir))
