"""Health checks over an object store listing.

A listing has ``object_path``, ``dataset``, ``size_bytes``, ``modified_at`` and, for raw files,
their ``footer``. Each function that returns a :class:`HealthCheck` takes its thresholds as
arguments, and any number of checks are evaluated together in one pass over the listing.

Two further columns are optional. ``is_new`` is false for objects that an earlier run examined.
``records`` is an object's weight in the ingestion health and contract compliance checks, for
stores whose files hold many records each.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    greatest,
    inline,
    lag,
    length,
    lit,
    struct,
    substr,
    try_divide,
    when,
    zeroifnull,
)

from logsieve.functions.clock import (
    HOUR,
    MINUTE,
    lookback_expiry,
    folder_hour,
    from_micros,
    seconds_between,
    shift,
    window_start,
)
from logsieve.functions.scores import DEGRADED, verdict
from logsieve.operators import drift
from logsieve.operators.contract import is_rejected
from logsieve.operators.ticks import MetricSpec, Ticks

MIN_COMPLIANCE = 0.99


@dataclass(frozen=True)
class HealthCheck:
    """A metric spec and its ``outputs``, including ``severity`` and the one ``measured`` names."""

    name: str
    tally: MetricSpec
    outputs: Mapping[str, Column]
    measured: str


def _in_dataset(*names: str) -> Column:
    return col("dataset").isin(*names)


def _lookback_metrics(
    lookback: timedelta, condition: Column, **metrics: Mapping[str, Column]
) -> MetricSpec:
    """Build a metric spec over objects modified within ``lookback`` of each tick."""
    return MetricSpec(
        condition,
        col("modified_at"),
        lookback_expiry("modified_at", lookback),
        **metrics,
    )


def _current_partition_metrics(
    condition: Column, sums: Mapping[str, Column]
) -> MetricSpec:
    """Build a metric spec over objects written so far to each tick's hourly partition."""
    hour = col("folder_hour")
    since = when(hour.isNotNull(), greatest("modified_at", hour))
    return MetricSpec(condition, since, shift(hour, HOUR), sums)


def _compliance_columns(
    rejected: Column, total: Column, min_compliance: float
) -> dict[str, Column]:
    compliance = 1 - zeroifnull(try_divide(rejected, total))
    return {"compliance": compliance, "severity": verdict(compliance >= min_compliance)}


def _columns_by_name(*names: str) -> dict[str, Column]:
    return {name: col(name) for name in names}


def ingestion_health(
    min_files: int = 10, lookback: timedelta = 5 * MINUTE
) -> HealthCheck:
    """Check that enough raw files are arriving, excluding those counted at an earlier tick."""
    spec = _lookback_metrics(
        lookback,
        _in_dataset("raw") & col("is_new"),
        arrivals={"new_files": col("records")},
    )
    outputs = _columns_by_name("new_files") | {
        "severity": verdict(col("new_files") >= min_files)
    }
    return HealthCheck("ingestion_health", spec, outputs, "new_files")


def partition_freshness(deadline: timedelta = 15 * MINUTE) -> HealthCheck:
    """Check that this hour's scored partition got a file within ``deadline`` of its start."""
    is_on_time = col("modified_at") <= shift("folder_hour", deadline)
    severity = verdict(col("timely_files") > 0, DEGRADED)
    spec = _current_partition_metrics(
        _in_dataset("scored"), {"timely_files": is_on_time}
    )
    outputs = _columns_by_name("timely_files") | {"severity": severity}
    return HealthCheck("partition_freshness", spec, outputs, "timely_files")


def schema_drift(baseline: drift.Baseline = drift.EVENT_BASELINE) -> HealthCheck:
    """Check that no raw file written since the last tick has added or missing columns."""
    counts = {"new_files_examined": lit(1), "drifting_files": drift.drifts(baseline)}
    spec = MetricSpec(
        drift.is_raw_parquet() & col("is_new"), col("modified_at"), arrivals=counts
    )
    outputs = {
        "new_files": col("new_files_examined"),
        "drifting_files": col("drifting_files"),
        "severity": verdict(col("drifting_files") == 0),
    }
    return HealthCheck("schema_drift", spec, outputs, "drifting_files")


def contract_compliance(
    min_compliance: float = MIN_COMPLIANCE, lookback: timedelta = HOUR
) -> HealthCheck:
    """Check that only a small fraction of recently ingested objects was quarantined."""
    counts = {
        "raw_files": when(_in_dataset("raw"), col("records")),
        "quarantined_files": when(_in_dataset("quarantine"), col("records")),
    }
    spec = _lookback_metrics(lookback, _in_dataset("raw", "quarantine"), sums=counts)
    rejected = col("quarantined_files")
    outputs = _columns_by_name(*counts) | _compliance_columns(
        rejected, col("raw_files") + rejected, min_compliance
    )
    return HealthCheck("contract_compliance", spec, outputs, "compliance")


def batch_latency(
    max_latency: timedelta = 3 * MINUTE, lookback: timedelta = 3 * HOUR
) -> HealthCheck:
    """Check that the latest scored file lags the latest raw file by at most ``max_latency``.

    Stalled scoring makes the latency negative, so the check passes; see ``backlog_seconds``.
    """

    def latest_modified_at(dataset: str) -> Column:
        modified_at = col(f"newest_{dataset}")
        return when(col("as_of") < lookback_expiry(modified_at, lookback), modified_at)

    datasets = ("raw", "scored")
    times = {
        f"newest_{name}": when(_in_dataset(name), col("modified_at"))
        for name in datasets
    }
    latency = seconds_between(latest_modified_at("raw"), latest_modified_at("scored"))
    outputs = {
        "latency_seconds": latency,
        "backlog_seconds": when(latency >= 0, 0.0).otherwise(-latency),
        "severity": verdict(latency <= max_latency.total_seconds()),
    }
    spec = _lookback_metrics(lookback, _in_dataset(*datasets), maxima=times)
    return HealthCheck("batch_latency", spec, outputs, "latency_seconds")


def dq_report_presence(lookback: timedelta = HOUR) -> HealthCheck:
    """Check that a data quality report was written within ``lookback``."""
    spec = _lookback_metrics(lookback, _in_dataset("reports"), sums={"reports": lit(1)})
    outputs = _columns_by_name("reports") | {
        "severity": verdict(col("reports") > 0, DEGRADED)
    }
    return HealthCheck("dq_report_presence", spec, outputs, "reports")


def cost_sentinel(max_bytes: int = 500 * 1024 * 1024) -> HealthCheck:
    """Check that the current hour's raw partition does not exceed ``max_bytes``."""
    sums = {"files": lit(1), "size_bytes": col("size_bytes")}
    outputs = _columns_by_name(*sums) | {
        "severity": verdict(col("size_bytes") <= max_bytes)
    }
    return HealthCheck(
        "cost_sentinel",
        _current_partition_metrics(_in_dataset("raw"), sums),
        outputs,
        "size_bytes",
    )


def default_checks(
    baseline: drift.Baseline = drift.EVENT_BASELINE,
) -> list[HealthCheck]:
    """Return all listing checks with their default thresholds."""
    return [
        ingestion_health(),
        partition_freshness(),
        schema_drift(baseline),
        contract_compliance(),
        batch_latency(),
        dq_report_presence(),
        cost_sentinel(),
    ]


def _compute_metrics(
    ticks: Ticks, objects: DataFrame, checks: Sequence[HealthCheck]
) -> DataFrame:
    prefix = concat("dataset", lit("/"))
    relative_path = substr(col("object_path"), length(prefix) + 1)
    hour = when(col("object_path").startswith(prefix), folder_hour(relative_path))
    for name, default in (("is_new", True), ("records", 1)):
        if name not in objects.columns:
            objects = objects.withColumn(name, lit(default))
    written = objects.filter(col("modified_at") <= from_micros(ticks.last))
    return ticks.measure(
        written.withColumn("folder_hour", hour), [check.tally for check in checks]
    )


def evaluate_check(ticks: Ticks, objects: DataFrame, check: HealthCheck) -> DataFrame:
    """Return all outputs of one check at every tick."""
    outputs = (column.alias(name) for name, column in check.outputs.items())
    return _compute_metrics(ticks, objects, [check]).select("as_of", *outputs)


def evaluate_checks(
    ticks: Ticks, objects: DataFrame, checks: Sequence[HealthCheck]
) -> DataFrame:
    """Return one row per tick and check, with ``check_name``, ``severity`` and ``measured``."""
    results = (
        check_result_struct(
            check.name, check.outputs["severity"], check.outputs[check.measured]
        )
        for check in checks
    )
    return _compute_metrics(ticks, objects, checks).select(
        "as_of", inline(array(*results))
    )


def check_result_struct(
    check_name: str, severity: Column, metric_value: Column
) -> Column:
    """Build a check result struct with the health report's common schema."""
    return struct(
        lit(check_name).alias("check_name"),
        severity.alias("severity"),
        metric_value.cast("double").alias("measured"),
    )


def compute_record_compliance(
    ticks: Ticks,
    validated: DataFrame,
    min_compliance: float = MIN_COMPLIANCE,
    lookback: timedelta = HOUR,
) -> DataFrame:
    """Compute record-level compliance at every tick, since files vary in record count."""
    counts = {"records": lit(1), "rejected": is_rejected()}
    spec = MetricSpec(
        lit(True), col("received_at"), lookback_expiry("received_at", lookback), counts
    )
    metrics = ticks.measure(validated, [spec])
    return metrics.withColumns(
        _compliance_columns(col("rejected"), col("records"), min_compliance)
    )


def summarize_recent_activity(
    ticks: Ticks, objects: DataFrame, lookback: timedelta = HOUR
) -> DataFrame:
    """Summarize recent objects per tick and dataset: count, total size and latest object."""
    spec = _lookback_metrics(
        lookback,
        lit(True),
        sums={"files": lit(1), "size_bytes": col("size_bytes")},
        maxima={"newest": struct("modified_at", "object_path")},
    )
    latest_object = when(col("files") > 0, col("newest"))
    return ticks.measure(objects, [spec], ["dataset"]).select(
        "as_of",
        "dataset",
        "files",
        "size_bytes",
        latest_object["object_path"].alias("newest_path"),
        latest_object["modified_at"].alias("newest_modified_at"),
    )


def detect_outages(objects: DataFrame, max_gap: timedelta = 5 * MINUTE) -> DataFrame:
    """Find periods longer than ``max_gap`` in which a dataset received no objects.

    No such gap fits inside a time bucket of that length, so only one row per bucket is sorted.
    """
    buckets = objects.groupBy(
        "dataset", window_start("modified_at", max_gap).alias("slot")
    ).agg(F.min("modified_at").alias("first_after"), F.max("modified_at").alias("last"))
    gap_start = lag("last").over(Window.partitionBy("dataset").orderBy("slot"))
    return (
        buckets.select("dataset", gap_start.alias("last_before"), "first_after")
        .filter(col("first_after") > shift("last_before", max_gap))
        .withColumn("gap_seconds", seconds_between("last_before", "first_after"))
    )
