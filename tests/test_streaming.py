import json
import os
import random
import time
from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass, replace
from datetime import timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from logsieve.models.registry import ModelRegistry
from logsieve.operators import features, slo
from logsieve.operators.contract import count_violations_hourly, with_violations
from logsieve.operators.ticks import Ticks
from logsieve.plans import ingest, status
from logsieve.plans.keys import DedupKeyStore
from logsieve.plans.monitor import Evidence
from logsieve.plans.publishing import read_scores
from logsieve.plans.scoring import backfill
from logsieve.plans.status import get_current_status
from logsieve.queries import traffic_sql
from logsieve.schemas import LINE_SCHEMA, RAW_EVENT_SCHEMA, RECORD_SCHEMA
from logsieve.settings import Environment
from logsieve.sources.inputs import input_path, read_input
from logsieve.sources.store import Store
from logsieve.streaming import dedup, gauges, landing, live, scoring, windows
from logsieve.streaming.ingest import start_ingestion
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    configured,
    frame,
    make_log_line,
    rows,
    run_sql,
    snapshot_datasets,
)

FILE_COUNTER = count()


@dataclass
class FileStreamHarness:
    """Feeds files to a streaming job's source directory. Each run restarts from the checkpoint."""

    folder: Path
    store: Store

    def put(self, table: pa.Table) -> None:
        staging_path = self.folder / ".draft"
        pq.write_table(table, staging_path)
        staging_path.rename(self.folder / f"{next(FILE_COUNTER)}.parquet")

    def deliver(self, table: pa.Table, start: Callable) -> None:
        self.put(table)
        start().awaitTermination()

    def replay_last_batch(self, start: Callable) -> None:
        """Replay the last batch, simulating a crash between its writes and checkpoint commit."""
        commits = Path(self.store.location("checkpoints")).glob("*/commits/*")
        last_commit = max(
            (path for path in commits if path.name.isdigit()),
            key=lambda path: int(path.name),
        )
        for name in (last_commit.name, f".{last_commit.name}.crc"):
            last_commit.with_name(name).unlink(missing_ok=True)
        start().awaitTermination()
        assert last_commit.exists()

    def job(self, start: Callable, spark, *args, **options) -> Callable:
        return lambda: start(
            spark, str(self.folder), *args, self.store, interval=None, **options
        )


@pytest.fixture
def inbox(spark, tmp_path, store) -> FileStreamHarness:
    (tmp_path / "inbox").mkdir()
    return FileStreamHarness(tmp_path / "inbox", store)


def split_input_table(
    input_dir: str, table_name: str, *sort_columns: str
) -> list[pa.Table]:
    """Shuffle a table, sort by any given columns, and split it ignoring window boundaries."""
    table = pq.read_table(input_path(input_dir, table_name))
    table = table.take(random.Random(8).sample(range(len(table)), len(table)))
    if sort_columns:
        table = table.sort_by([(column, "ascending") for column in sort_columns])
    return [table[:333], table[333:334], table[334:]]


def raw_events(*events: tuple) -> pa.Table:
    """Build raw events from (event minute, landing delay in minutes, IP, latency) tuples."""
    records = (
        {
            "event_id": next(FILE_COUNTER),
            "timestamp": at(minute).isoformat(),
            "landed_at": at(minute + delay),
            "ip": ip,
            "status_code": 500,
            "response_time_ms": latency,
        }
        for minute, delay, ip, latency in events
    )
    return make_arrow_table(RAW_EVENT_SCHEMA, records)


def test_streaming_ingestion_matches_batch_after_replays(
    spark, awkward_dir, inbox, tmp_path
):
    lines_path = input_path(awkward_dir, "syslog_lines")
    ranges_path = input_path(awkward_dir, "geo_ranges")
    job = inbox.job(start_ingestion, spark, ranges_path)
    for batch in split_input_table(
        awkward_dir, "syslog_lines", "received_at", "line_id"
    ):
        inbox.deliver(batch, job)
        files_before_replay = set(Path(inbox.store.raw.path).glob("year=*/**/part-*"))
        inbox.replay_last_batch(job)
        assert (
            set(Path(inbox.store.raw.path).glob("year=*/**/part-*"))
            == files_before_replay
        )

    batch_store = Store(str(tmp_path / "at_once"))
    ingest.ingest(spark, lines_path, ranges_path, batch_store)
    datasets = ("raw", "quarantine", "dead_letters")
    assert snapshot_datasets(spark, inbox.store, *datasets) == snapshot_datasets(
        spark, batch_store, *datasets
    )


def test_ingestion_with_new_checkpoint_appends_to_store(
    spark, awkward_dir, store, tmp_path_factory
):
    for first_id in (10, 20):
        run_store = replace(
            store,
            locations={"checkpoints": str(tmp_path_factory.mktemp("checkpoints"))},
        )
        inbox = FileStreamHarness(tmp_path_factory.mktemp("inbox"), run_store)
        valid_line = make_log_line(timestamp=at(seconds=first_id).isoformat())
        lines = [
            (first_id, at(), valid_line),
            (first_id + 1, at(), make_log_line(ip="nowhere")),
        ]
        job = inbox.job(start_ingestion, spark, input_path(awkward_dir, "geo_ranges"))
        inbox.deliver(make_arrow_table(LINE_SCHEMA, lines), job)
    assert rows(store.raw.read(spark), "event_id") == [(10,), (20,)]
    assert rows(store.dead_letters.read(spark), "line_id") == [(11,), (21,)]


def test_dedup_keys_persist_across_restarts_and_empty_batches_until_expiry(
    spark, inbox
):
    job = inbox.job(dedup.start_deduplication, spark)
    store = inbox.store
    batches = [
        [(1, at(0), "a"), (2, at(5), None)],
        [],
        [
            (3, at(-1), "a"),
            (4, at(29), "a"),
            (5, at(30), "a"),
            (6, at(31), "a"),
            (7, at(31), None),
        ],
        [(8, at(36), "")],
    ]
    for records in batches:
        inbox.deliver(make_arrow_table(RECORD_SCHEMA, records), job)
    inbox.replay_last_batch(job)
    assert rows(store.kept_records.read(spark), "record_id") == [(1,), (2,), (5,), (8,)]
    duplicates = rows(store.duplicate_records.read(spark), "record_id", "kept_id")
    assert duplicates == [(3, 1), (4, 1), (6, 5), (7, 2)]
    keys_dir = Path(store.checkpoint("deduplication"), "keys")
    index = json.loads((keys_dir / "index.json").read_text())
    retained_ids = [
        rows(pq.read_table(keys_dir / entry["table"]), "kept_id")
        for entry in index.values()
    ]
    assert retained_ids == [[(1,), (2,)], [(5,)], [(8,)]]


def test_key_store_writes_incrementally_and_removes_expired_keys(spark, tmp_path):
    key_store = DedupKeyStore(spark, str(tmp_path), expiring=True)
    for i, minute in enumerate((0, 20, 40, 45)):
        records_df = frame(spark, RECORD_SCHEMA, [(i, at(minute), str(i))])
        key_store.remember(records_df, "record_id", f"load-{i}")
    tables = (pq.read_table(path) for path in tmp_path.iterdir() if path.is_dir())
    assert sorted(rows(table, "kept_id") for table in tables) == [
        [(1,)],
        [(2,)],
        [(3,)],
    ]


def test_tailing_reads_file_with_month_old_mtime_once(spark, inbox):
    job = inbox.job(landing.start_tailing, spark)
    month_ago = time.time() - 30 * 86_400
    for name, mtime in (
        ("new", time.time()),
        ("restored", month_ago),
        ("newer", time.time()),
    ):
        (inbox.folder / name).write_text(name)
        os.utime(inbox.folder / name, (mtime, mtime))
        job().awaitTermination()
    assert rows(inbox.store.lines.read(spark), "line") == [
        ("new",),
        ("newer",),
        ("restored",),
    ]


def test_line_ids_are_deterministic_and_increase_across_file_splits(
    spark, inbox, tmp_path
):
    lines = [str(i) for i in range(3_000)]
    (inbox.folder / "app.log").write_text("\n".join(lines))
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "4k",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
    }
    stores = inbox.store, Store(str(tmp_path / "again"))
    with configured(spark, small_split_conf):
        for store in stores:
            landing.start_tailing(
                spark, str(inbox.folder), store, interval=None
            ).awaitTermination()
    first_run, second_run = (
        rows(store.lines.read(spark), "line_id", "line") for store in stores
    )
    assert [line for _, line in first_run] == lines
    assert first_run == second_run


def test_tailing_reads_each_physical_line_once(spark, inbox):
    job = inbox.job(landing.start_tailing, spark)
    for name, content in (
        ("first.log", b"a\r\n\n b \ra\n"),
        ("second.log", "é\na".encode()),
    ):
        (inbox.folder / name).write_bytes(content)
        job().awaitTermination()
    inbox.replay_last_batch(job)
    lines_df = inbox.store.lines.read(spark).dropna()
    assert rows(lines_df, "line") == [(" b ",), ("a",), ("a",), ("a",), ("é",)]
    assert lines_df.select("line_id").distinct().count() == 5


def test_ingestion_reads_tailed_json_lines_without_syslog_header(
    spark, awkward_dir, inbox
):
    store = inbox.store
    ranges_path = input_path(awkward_dir, "geo_ranges")
    (inbox.folder / "app.log").write_text(
        "{" + make_log_line(ip="10.0.0.2").partition("{")[2]
    )
    inbox.job(landing.start_tailing, spark)().awaitTermination()
    query = start_ingestion(
        spark, store.lines.path, ranges_path, store, program=None, interval=None
    )
    query.awaitTermination()
    assert rows(store.raw.read(spark), "country", "is_vpn", "lane") == [
        ("outer", True, "normal")
    ]


def test_scanning_applies_the_declared_schema_to_every_file(spark, inbox, tmp_path):
    def start_scan():
        locations = (
            str(inbox.folder),
            str(tmp_path / "out"),
            inbox.store.checkpoint("scan"),
        )
        return landing.start_raw_event_scan(spark, *locations, interval=None)

    inbox.deliver(pa.table({"event_id": [1], "undeclared": ["x"]}), start_scan)
    inbox.deliver(pa.table({"lane": ["slow"], "event_id": [2]}), start_scan)
    scanned_df = spark.read.parquet(str(tmp_path / "out"))
    assert scanned_df.dtypes == list(landing.SCANNED_EVENT_SCHEMA.items())
    assert rows(scanned_df, "event_id", "lane") == [(1, None), (2, "slow")]


def test_windows_aggregate_across_batches_and_emit_once(spark, inbox):
    job = inbox.job(windows.start_window_statistics, spark)
    future_event = (500, -500, "a", 1.0)
    late_event = (0, 10.5, "a", 1.0)
    inbox.deliver(raw_events((0, 0, "a", 10.0), future_event, (10, 0, None, None)), job)
    assert inbox.store.client_windows.read(spark).isEmpty()
    inbox.deliver(raw_events((0.5, 10, "a", 30.0), late_event, (21, 0, "b", 1.0)), job)
    inbox.replay_last_batch(job)
    assert rows(inbox.store.client_windows.read(spark)) == [
        (None, 1, at(10), 1, 1.0, None),
        ("a", 1, at(0), 2, 1.0, 20.0),
        ("a", 5, at(0), 2, 1.0, 20.0),
    ]


def test_burst_across_batches_alerts_when_15_minute_window_closes(spark, inbox):
    job = inbox.job(windows.start_final_alerts, spark)
    inbox.deliver(raw_events(*[(7, 0, "a", 0.0)] * 40, (12, 0, "a", 0.0)), job)
    inbox.deliver(
        raw_events(*[(7, 6, "a", 0.0)] * 40, (24.9, 0, "b", 0.0), (30, 0, None, 0.0)),
        job,
    )
    assert inbox.store.final_alerts.read(spark).isEmpty()
    inbox.deliver(raw_events((25, 5, "b", 0.0)), job)
    assert_same_rows(
        rows(inbox.store.final_alerts.read(spark)), [("a", at(7), 80, 1, 0, 3.1 / 3.5)]
    )


def test_violation_counters_match_batch_counts_for_out_of_order_input(
    spark, awkward_dir, inbox
):
    job = inbox.job(gauges.start_violation_counters, spark)
    for batch in split_input_table(awkward_dir, "intake_records"):
        inbox.deliver(batch, job)
    inbox.replay_last_batch(job)
    expected_df = count_violations_hourly(
        with_violations(read_input(spark, awkward_dir, "intake_records"))
    )
    assert rows(inbox.store.violation_counters.read(spark).drop("date")) == rows(
        expected_df
    )


@pytest.mark.parametrize("order", [(), ("observed_at",)])
def test_slo_gauges_match_full_recompute_after_every_batch(
    spark, awkward_dir, inbox, order
):
    targets_df = read_input(spark, awkward_dir, "slo_targets")
    job = inbox.job(gauges.start_slo_gauges, spark, targets_df)
    for batch in split_input_table(awkward_dir, "slo_observations", *order):
        inbox.deliver(batch, job)
        inbox.replay_last_batch(job)
        observations_df = spark.read.parquet(str(inbox.folder))
        latest_tick = Ticks(observations_df.agg(F.max("observed_at").alias("as_of")))
        expected_df = slo.status_at_ticks(latest_tick, observations_df, targets_df)
        actual_df = inbox.store.slo_gauges.read(spark).drop("load")
        assert rows(actual_df) == rows(expected_df, *actual_df.columns)


def test_heuristic_scores_depend_on_landing_windows_not_micro_batches(
    spark, awkward_dir, inbox
):
    job = inbox.job(scoring.start_heuristic_scoring, spark)
    events_df = read_input(spark, awkward_dir, "raw_events")
    for batch_filter in (col("landed_at") < at(30), col("landed_at") >= at(30)):
        inbox.deliver(events_df.filter(batch_filter).toArrow(), job)
    inbox.replay_last_batch(job)
    columns = ("event_id", "batch_start", "anomaly_score")
    expected_rows = rows(run_sql(traffic_sql.SCORED_IN_BATCHES, awkward_dir), *columns)
    scored_rows = rows(read_scores(spark, inbox.store), *columns, "is_alert")
    assert_same_rows(scored_rows, ((*row, row[-1] > 0.8) for row in expected_rows))


def test_model_scoring_skips_empty_batches_retrains_by_row_count_and_is_idempotent(
    spark, inbox
):
    job = inbox.job(scoring.start_scoring, spark, retrain_after_rows=5)
    store = inbox.store
    datasets = ("scored", "alerts", "reports", "lineage", "audit")
    inbox.deliver(
        make_arrow_table(RAW_EVENT_SCHEMA, [{"event_id": -1, "timestamp": "pending"}]),
        job,
    )
    assert not any(snapshot_datasets(spark, store, *datasets).values())

    for batch_size in (2, 4, 1):
        inbox.deliver(raw_events(*[(0, 1, "a", None)] * batch_size), job)
        before_replay = snapshot_datasets(spark, store, *datasets)
        inbox.replay_last_batch(job)
        assert snapshot_datasets(spark, store, *datasets) == before_replay

    expected_rows = [(1, 1, 2), (2, 1, 4), (3, 2, 1)]
    scored_df = store.scored.read(spark).select(
        "batch_id", "model_version", "req_per_minute_per_ip"
    )
    assert rows(scored_df.distinct()) == expected_rows
    assert (
        rows(store.audit.read(spark), "batch_id", "model_version", "row_count")
        == expected_rows
    )
    assert rows(store.reports.read(spark), "batch_id", "success") == [
        (1, False),
        (2, False),
        (3, False),
    ]
    assert store.lineage.read(spark).count() == 3 * 4


def test_new_checkpoint_and_backfill_preserve_scores_without_duplicate_alerts(
    spark, inbox, tmp_path
):
    def open_alert_sink():
        return nullcontext(
            lambda alert: (tmp_path / f"{alert['alert_id']}.sent").touch()
        )

    store = inbox.store
    options = {"alert_sink": open_alert_sink}
    job = inbox.job(scoring.start_heuristic_scoring, spark, **options)
    inbox.deliver(raw_events(*[(0, 0, "a", 9_000.0)] * 3), job)
    inbox.replay_last_batch(job)

    (inbox.folder / "more").mkdir()
    new_inbox = FileStreamHarness(
        inbox.folder / "more", replace(store, locations={"checkpoints": str(tmp_path)})
    )
    job = new_inbox.job(scoring.start_heuristic_scoring, spark, **options)
    new_inbox.deliver(raw_events((1, 0, "b", 9_000.0), (1, 0, "a", 1.0)), job)
    assert store.scored.read(spark).filter("batch_id = 0").count() == 5
    assert (store.reports.read(spark).count(), store.alerts.read(spark).count()) == (
        2,
        4,
    )

    backfill(spark, str(inbox.folder), store, **options)
    alert_ids = [alert_id for (alert_id,) in rows(store.alerts.read(spark), "alert_id")]
    assert alert_ids == sorted(path.stem for path in tmp_path.glob("*.sent"))
    assert rows(read_scores(spark, store), "batch_id", "is_alert") == [(-1, True)] * 5


def test_forest_scoring_uses_custom_alert_threshold_and_monitor_deduplicates_scores(
    spark, inbox
):
    store = inbox.store
    job = inbox.job(
        scoring.start_scoring, spark, alert_threshold=0.6, environment="trial"
    )
    inbox.deliver(raw_events(*[(0, 0, "a", None)] * 50, (600, -600, "b", None)), job)
    scored_rows = rows(read_scores(spark, store), "ip", "anomaly_score", "is_alert")
    assert all(
        is_alert == (score > 0.6) == (ip == "b") for ip, score, is_alert in scored_rows
    )

    bundle = ModelRegistry(spark, store.location("models")).load_current()
    assert (
        bundle.manifest.environment
        == store.audit.read(spark).first().environment
        == "trial"
    )
    backfill(spark, str(inbox.folder), store, bundle=bundle)
    assert (
        store.scored.read(spark).count(),
        Evidence.of(spark, store).scored.count(),
    ) == (102, 51)


def test_monitoring_notifies_and_continues_after_failed_tick(spark, store, monkeypatch):
    calls = []

    def fail_once(*args):
        calls.append(args)
        if len(calls) == 1:
            raise OSError("connection lost")

    monkeypatch.setattr(status, "monitor_now", fail_once)
    environment = Environment("test", store, monitor_interval=timedelta(seconds=0.1))
    with live.run_monitoring(spark, environment) as query:
        while len(calls) < 2:
            assert not query.awaitTermination(0.1)
    message = "the checks did not finish: OSError: connection lost"
    assert rows(store.notifications.read(spark), "severity", "message") == [
        ("critical", message)
    ]


def test_scoring_samples_before_counting_requests(spark, inbox):
    job = inbox.job(scoring.start_heuristic_scoring, spark, sample_rate=0.25)
    inbox.deliver(raw_events(*[(0, 0, "a", 1.0)] * 200), job)
    sample_count = features.sample(spark.read.parquet(str(inbox.folder)), 0.25).count()
    assert (
        rows(inbox.store.scored.read(spark), "req_per_minute_per_ip")
        == [(sample_count,)] * sample_count
    )


def test_monitor_reports_on_live_job_outputs(spark, awkward_dir, inbox):
    interval = timedelta(seconds=1)
    environment = Environment(
        "test", inbox.store, batch_interval=interval, monitor_interval=interval
    )
    lines = [
        make_log_line(
            timestamp=at(minute).isoformat(), status_code=500, response_time_ms=None
        )
        for minute in range(6)
    ]
    lines += [lines[0], make_log_line(ip="nowhere")]
    ranges_path = input_path(awkward_dir, "geo_ranges")
    with live.run_live(spark, str(inbox.folder), ranges_path, environment) as jobs:
        inbox.put(
            make_arrow_table(
                LINE_SCHEMA,
                ((line_id, at(9), line) for line_id, line in enumerate(lines)),
            )
        )
        jobs.catch_up()
    assert not spark.streams.active

    status_rows = rows(
        get_current_status(spark, inbox.store), "kind", "name", "severity", "measured"
    )
    row_counts = {
        name: row_count for kind, name, _, row_count in status_rows if kind == "dataset"
    }
    assert row_counts == {
        "raw": 6,
        "dead_letters": 2,
        "quarantine": 1,
        "scored": 6,
        "alerts": 0,
        "reports": 1,
    }
    assert sum(kind == "check" for kind, *_ in status_rows) == 9
    assert {
        ("check", "contract_compliance", "critical", 1 - 1 / 7),
        ("check", "dq_report_presence", "healthy", 1.0),
        ("check", "model_decay", "degraded", None),
    } <= set(status_rows)
    ingestion_health_df = inbox.store.health_report.read(spark).filter(
        "check_name = 'ingestion_health'"
    )
    assert rows(ingestion_health_df.agg(F.sum("measured"))) == [(6,)]
    notified_checks = set(rows(inbox.store.notifications.read(spark), "check_name"))
    assert ("contract_compliance",) in notified_checks
    assert ("schema_drift",) not in notified_checks
