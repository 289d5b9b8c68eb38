import os
import time
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, pmod, xxhash64

from logsieve.functions.clock import now
from logsieve.operators import health, slo
from logsieve.operators.notifications import notifications
from logsieve.operators.ticks import Ticks
from logsieve.plans.monitor import Evidence, run_monitor
from logsieve.plans.objectives import build_targets_table, track_slos
from logsieve.plans.status import monitor_now
from logsieve.queries import monitoring, monitoring_sql
from logsieve.schemas import OBSERVATION_SCHEMA, RAW_EVENT_SCHEMA, RECORD_SCHEMA
from logsieve.settings import Environment
from logsieve.sources.filesystem import FileSystem
from logsieve.sources.inputs import INPUT_SCHEMAS, read_input
from tests.support import (
    assert_matches_sql,
    at,
    frame,
    rows,
    run_sql,
    snapshot_datasets,
)

REPORT_COLUMNS = ("as_of", "check_name", "severity", "measured")


def make_ticks(spark, *minutes: float) -> Ticks:
    return Ticks(
        frame(spark, {"as_of": "timestamp"}, ((at(minute),) for minute in minutes))
    )


def make_object_listing(spark, *objects: tuple):
    """Build a listing from (path, size, time) tuples; the first path segment is the dataset."""
    records = ((*entry, entry[0].partition("/")[0]) for entry in objects)
    return frame(spark, INPUT_SCHEMAS["stored_objects"], records)


@pytest.fixture
def evidence(spark, awkward_dir) -> Evidence:
    input_names = ("stored_objects", "model_objects", "scored_events", "alert_reviews")
    return Evidence(*(read_input(spark, awkward_dir, name) for name in input_names))


def test_one_percent_quarantine_rate_is_compliant(spark):
    objects = [(f"raw/{i}", 1, at()) for i in range(99)]
    objects += [("quarantine/a", 1, at()), ("quarantine/b", 1, at(1))]
    check = health.contract_compliance()
    result_df = health.evaluate_check(
        make_ticks(spark, -1, 0, 60, 61, 62),
        make_object_listing(spark, *objects),
        check,
    )
    assert [row[1:] for row in rows(result_df.drop("compliance"))] == [
        (0, 0, "healthy"),
        (99, 1, "healthy"),
        (99, 2, "critical"),
        (0, 1, "critical"),
        (0, 0, "healthy"),
    ]


def test_partition_size_limit_is_inclusive(spark):
    partition_dir = "raw/year=2026/month=03/day=16/hour=14"
    objects_df = make_object_listing(
        spark,
        (f"{partition_dir}/early", 100, at(-90)),
        (f"{partition_dir}/late", 1, at(30)),
    )
    result_df = health.evaluate_check(
        make_ticks(spark, -1, 0, 30, 60), objects_df, health.cost_sentinel(100)
    )
    assert [row[2:] for row in rows(result_df)] == [
        (0, "healthy"),
        (100, "healthy"),
        (101, "critical"),
        (0, "healthy"),
    ]


def test_monitor_is_idempotent_across_failures_and_reruns(
    spark, awkward_dir, evidence, store, monkeypatch
):
    def fail_write(*args):
        raise OSError("connection lost")

    def run_until(minutes: float) -> None:
        ticks_df = read_input(spark, awkward_dir, "monitor_ticks")
        run_monitor(
            Ticks(ticks_df.filter(col("as_of") <= at(minutes))), evidence, store
        )

    run_until(20)
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(FileSystem, "write_json", fail_write)
        run_until(700)
    for minutes in (40, 10**6, 10**6):
        run_until(minutes)
    report_df = store.health_report.read(spark).select(*REPORT_COLUMNS)
    assert_matches_sql(report_df, monitoring_sql.HEALTH_REPORT, awkward_dir)


def test_late_arriving_file_is_checked_once(spark, evidence, store):
    early = ("raw/a.parquet", 1, at(-1))
    late = ("raw/b.parquet", 1, at(-1))
    for minute, objects in enumerate([[early], [early, late], [early, late]]):
        current_evidence = replace(
            evidence, objects=make_object_listing(spark, *objects)
        )
        run_monitor(
            make_ticks(spark, minute), current_evidence, store, [health.schema_drift()]
        )
    drift_df = store.health_report.read(spark).filter("check_name = 'schema_drift'")
    assert rows(drift_df, "as_of", "measured") == [
        (at(0), 1.0),
        (at(1), 1.0),
        (at(2), 0.0),
    ]


def test_long_lookback_counts_records_in_old_files(spark, store):
    records = [(i, at()) for i in range(5)]
    two_hours_ago = time.time() - 7_200
    store.raw.replace_load(frame(spark, RAW_EVENT_SCHEMA, records), "a")
    store.quarantine.replace_load(frame(spark, RECORD_SCHEMA, records), "a")
    for path in Path(store.root).rglob("part-*"):
        os.utime(path, (two_hours_ago, two_hours_ago))
    evidence = Evidence.of(spark, store)
    check = health.contract_compliance(lookback=timedelta(hours=6))
    run_monitor(
        Ticks(spark.range(1).select(now().alias("as_of"))), evidence, store, [check]
    )
    result_df = store.health_report.read(spark).filter(
        "check_name = 'contract_compliance'"
    )
    assert rows(result_df, "severity", "measured") == [("critical", 0.5)]


def test_later_ticks_read_only_new_files_and_report_schema_drift(spark, store):
    store.raw.replace_load(frame(spark, RAW_EVENT_SCHEMA, [(1, at()), (2, at())]), "a")
    monitor_now(spark, Environment("test", store))

    # Corrupt the file but preserve its size and mtime, so only a re-read would change the result.
    (old_file,) = Path(store.raw.path).rglob("part-*")
    original_stat = old_file.stat()
    old_file.write_bytes(bytes(original_stat.st_size))
    os.utime(old_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    Path(store.raw.path, "late.parquet").touch()
    os.utime(Path(store.raw.path, "late.parquet"), (0, 0))

    for _ in range(2):
        monitor_now(spark, Environment("test", store))
    drift_df = store.notifications.read(spark).filter("check_name = 'schema_drift'")
    ((message,),) = rows(drift_df, "message")
    missing_columns = ",".join(sorted(RAW_EVENT_SCHEMA))
    assert message.endswith(
        f"columns: raw/late.parquet adds [] and misses [{missing_columns}]"
    )
    assert rows(Evidence.of(spark, store).objects, "records") == [(0,), (2,)]


@pytest.mark.parametrize(
    ("successes", "observations", "remaining", "consumed", "severity"),
    [
        (99, 100, 98.5, 2, "healthy"),
        (19, 20, 94.5, 10, "degraded"),
        (4, 5, 79.5, 40, "degraded"),
        (0, 1, 0, 200, "critical"),
    ],
)
def test_error_budget_and_burn_rate_alert(
    spark, successes, observations, remaining, consumed, severity
):
    history_df = frame(
        spark,
        OBSERVATION_SCHEMA,
        (("a", at(), n < successes) for n in range(observations)),
    )
    status = slo.status_at_observations(
        history_df, build_targets_table(spark, {"a": 99.5})
    ).first()
    assert (status.budget_remaining, status.budget_consumed) == pytest.approx(
        (remaining, consumed)
    )
    assert status.severity == severity


def test_slo_tracking_is_incremental_and_idempotent(spark, store):
    def track_result(minute: int, severity: str) -> None:
        check_result = {
            "as_of": at(minute),
            "check_name": "batch_latency",
            "severity": severity,
        }
        results_df = frame(spark, store.health_report.schema, [check_result])
        track_slos(
            make_ticks(spark, minute),
            results_df,
            build_targets_table(spark, slo.DEFAULT_TARGETS),
            store,
        )

    for minute, severity in enumerate(["healthy", "degraded", "critical"]):
        track_result(minute, severity)
    before = snapshot_datasets(spark, store, "slo_history", "slo_status")
    track_result(2, "critical")
    assert snapshot_datasets(spark, store, "slo_history", "slo_status") == before
    status = rows(store.slo_status.read(spark), "as_of", "observations", "successes")
    assert status == [(at(0), 1, 1), (at(1), 1, 1), (at(2), 2, 1)]


def test_incremental_history_trim_matches_full_trim(spark, awkward_dir):
    history_df = read_input(spark, awkward_dir, "slo_observations")
    in_first_batch = pmod(xxhash64("observed_at"), 2) == 0
    trimmed_df = slo.trim_history(history_df.filter(in_first_batch), 25).drop(
        "recency_rank"
    )
    incremental_df = slo.trim_history(
        trimmed_df.union(history_df.filter(~in_first_batch)), 25
    )
    assert rows(incremental_df) == rows(slo.trim_history(history_df, 25))


def test_notification_messages_describe_measured_values(spark, store):
    check_results = [
        (at(), "cost_sentinel", "healthy", 1.0),
        (at(), "ingestion_health", "critical", 3.0),
        (at(), "model_decay", "degraded", None),
        (at(), "own_check", "critical", 0.5),
    ]
    status = {
        "as_of": at(),
        "slo_name": "a",
        "severity": "degraded",
        "fast_burn": 0.0,
        "slow_burn": 0.125,
    }
    messages_df = notifications(
        frame(spark, store.health_report.schema, check_results),
        frame(spark, store.slo_status.schema, [status]),
    )
    assert rows(messages_df, "check_name", "message") == [
        ("ingestion_health", "only 3 new arrivals in the raw table"),
        ("model_decay", "nothing to measure yet"),
        ("own_check", "measured 0.5"),
        ("slo:a", "a share of 0.125 of the last six hours' observations failed"),
    ]


def test_each_unhealthy_check_result_produces_one_notification(spark, awkward_dir):
    reference_sql = monitoring_sql.UNHEALTHY_CHECK_RESULTS
    messages_df = monitoring.monitor_notifications(spark, awkward_dir).dropna()
    assert rows(messages_df.drop("message")) == rows(
        run_sql(reference_sql, awkward_dir)
    )
