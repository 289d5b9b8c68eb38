"""Queries that evaluate health checks at every monitor tick, and track service-level objectives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, unix_micros

from logsieve.functions.clock import DAY, from_micros, window_start
from logsieve.functions.scores import is_alert
from logsieve.operators import drift, health, slo
from logsieve.operators.contract import with_violations
from logsieve.operators.model_health import drift_at_ticks
from logsieve.operators.notifications import notifications
from logsieve.operators.precision import precision_at_ticks
from logsieve.operators.ticks import Ticks
from logsieve.plans import monitor
from logsieve.plans.objectives import track_slos
from logsieve.sources.inputs import read_input
from logsieve.sources.store import Store

MAX_SEEN_FILES = 5_000


def _read_ticks(spark: SparkSession, data_dir: str) -> Ticks:
    return Ticks(read_input(spark, data_dir, "monitor_ticks"))


def _read_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "stored_objects")


def _read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_input(spark, data_dir, name) for name in names]


def _read_monitor_inputs(spark: SparkSession, data_dir: str) -> monitor.Evidence:
    names = ("stored_objects", "model_objects", "scored_events", "alert_reviews")
    return monitor.Evidence(*_read_inputs(spark, data_dir, *names))


def _run_check(
    spark: SparkSession, data_dir: str, check: health.HealthCheck
) -> DataFrame:
    return health.evaluate_check(
        _read_ticks(spark, data_dir), _read_objects(spark, data_dir), check
    )


def ingestion_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check at each tick that at least ten new raw files arrived."""
    return _run_check(spark, data_dir, health.ingestion_health())


def partition_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check at each tick that the hour's scored partition got a file in its first 15 minutes."""
    return _run_check(spark, data_dir, health.partition_freshness())


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check new raw files for added or missing columns at each tick."""
    return _run_check(spark, data_dir, health.schema_drift())


def contract_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check at each tick that at most 1% of the last hour's objects were quarantined."""
    return _run_check(spark, data_dir, health.contract_compliance())


def batch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag from the latest raw file to the latest scored file at each tick."""
    return _run_check(spark, data_dir, health.batch_latency())


def dq_report_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check at each tick that a data quality report was written in the last hour."""
    return _run_check(spark, data_dir, health.dq_report_presence())


def cost_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check at each tick that the hour's raw partition does not exceed 500 MiB."""
    return _run_check(spark, data_dir, health.cost_sentinel())


def model_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for score distribution drift between the two latest model versions at each tick."""
    inputs = _read_inputs(spark, data_dir, "model_objects", "scored_events")
    return drift_at_ticks(_read_ticks(spark, data_dir), *inputs)


def anomaly_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check at each tick that the precision of analyst-labeled alerts is at least 60%."""
    scored, reviews = _read_inputs(spark, data_dir, "scored_events", "alert_reviews")
    return precision_at_ticks(
        _read_ticks(spark, data_dir), scored.filter(is_alert()), reviews
    )


def record_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check at each tick that at most 1% of the last hour's records violated the contract."""
    validated = with_violations(read_input(spark, data_dir, "intake_records"))
    return health.compute_record_compliance(_read_ticks(spark, data_dir), validated)


def recent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the files written to each dataset in the hour before each tick."""
    return health.summarize_recent_activity(
        _read_ticks(spark, data_dir), _read_objects(spark, data_dir)
    )


def storage_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than five minutes in which a dataset received no files."""
    return health.detect_outages(_read_objects(spark, data_dir))


def column_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw file's added columns, missing columns and columns whose type changed."""
    files = drift.with_schema_drift(
        _read_objects(spark, data_dir).filter(drift.is_raw_parquet())
    )
    return files.select("object_path", "added", "missing", "retyped", "drifts")


def drift_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five files with schema drift per tick, for the drift notification."""
    findings = drift.first_drifted_files(
        _read_ticks(spark, data_dir), _read_objects(spark, data_dir)
    )
    return findings.select(
        "as_of", "place", "object_path", "added", "missing", "drifting_files"
    )


def merge_seen_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge raw files into the seen-files table at each day's last tick and return the table.

    ``within_cap`` flags the paths that would remain if only the last 5,000 by path were retained.
    """
    store = Store.scratch(spark)
    files = _read_objects(spark, data_dir).filter(drift.is_raw_parquet())
    ticks_by_day = read_input(spark, data_dir, "monitor_ticks").groupBy(
        window_start("as_of", DAY)
    )
    for row in (
        ticks_by_day.agg(F.max(unix_micros("as_of")).alias("tick"))
        .orderBy("tick")
        .collect()
    ):
        monitor.remember_files(files, store, row.tick)
    seen_files = store.seen_files.read(spark)
    capped = seen_files.orderBy(desc("object_path")).limit(MAX_SEEN_FILES)
    min_retained_path = capped.agg(F.min("object_path")).scalar()
    return seen_files.withColumn("within_cap", col("object_path") >= min_retained_path)


def monitor_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor to the midpoint of the tick range, resume, and return the health report."""
    store = Store.scratch(spark)
    ticks = _read_ticks(spark, data_dir)
    inputs = _read_monitor_inputs(spark, data_dir)
    midpoint = from_micros((ticks.first + ticks.last) // 2 if ticks.count else None)
    monitor.run_monitor(
        Ticks(ticks.frame.filter(col("as_of") <= midpoint)), inputs, store
    )
    monitor.run_monitor(ticks, inputs, store)
    return store.health_report.read(spark).select(
        "as_of", "check_name", "severity", "measured"
    )


def monitor_slo_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track SLOs from their associated health checks and return the status at each tick."""
    store = Store.scratch(spark)
    ticks = _read_ticks(spark, data_dir)
    checks = [
        check for check in health.default_checks() if check.name in slo.SLO_BY_CHECK
    ]
    scored, reviews = _read_inputs(spark, data_dir, "scored_events", "alert_reviews")
    check_results = health.evaluate_checks(
        ticks, _read_objects(spark, data_dir), checks
    )
    check_results = check_results.union(
        monitor.evaluate_precision_check(ticks, scored.filter(is_alert()), reviews)
    )
    track_slos(ticks, check_results, read_input(spark, data_dir, "slo_targets"), store)
    return store.slo_status.read(spark).drop("budget_consumed", "date")


def monitor_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor and return notifications triggered by check results and burn rate alerts."""
    store = Store.scratch(spark)
    ticks = _read_ticks(spark, data_dir)
    monitor.run_monitor(ticks, _read_monitor_inputs(spark, data_dir), store)
    check_results = store.health_report.read(spark)
    track_slos(ticks, check_results, read_input(spark, data_dir, "slo_targets"), store)
    findings = drift.first_drifted_files(ticks, _read_objects(spark, data_dir))
    return notifications(check_results, store.slo_status.read(spark), findings)


def slo_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 1,000 observations for each SLO."""
    trimmed = slo.trim_history(read_input(spark, data_dir, "slo_observations"))
    return trimmed.select("slo_name", "recency_rank", "observed_at", "success")


def slo_error_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each SLO's seven-day error budget at each observation time."""
    history, targets = _read_inputs(spark, data_dir, "slo_observations", "slo_targets")
    return slo.budget_at_observations(history, targets).select(
        "slo_name",
        "observed_at",
        "observations",
        "successes",
        "budget_remaining",
        "budget_consumed",
    )


def slo_burn_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each SLO's burn rates and resulting alert severity at each observation time."""
    history, targets = _read_inputs(spark, data_dir, "slo_observations", "slo_targets")
    status = slo.status_at_observations(history, targets)
    return status.select(
        "slo_name", "observed_at", "fast_burn", "slow_burn", "severity"
    )
