import json
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import inline, unix_seconds

from logsieve.operators.contract import EVENT_CONTRACT, Contract, FieldRule
from logsieve.plans import ingest, quarantine, scoring
from logsieve.plans.publishing import Publisher
from logsieve.queries import lines_sql, records_sql, scores, scores_sql
from logsieve.queries.records import REVISED_CONTRACT
from logsieve.schemas import RECORD_SCHEMA, SCORED_EVENT_SCHEMA
from logsieve.sources.inputs import input_path, read_input
from logsieve.sources.store import Store
from logsieve.sources.table import Table
from tests.awkward import write_inputs
from tests.support import (
    assert_same_rows,
    at,
    frame,
    make_log_line,
    rows,
    run_sql,
    snapshot_datasets,
)


def get_job_input_paths(input_dir: str) -> tuple[str, str]:
    return input_path(input_dir, "syslog_lines"), input_path(input_dir, "geo_ranges")


def test_ingest_and_score_accounts_for_each_line_once_and_is_idempotent(
    spark, awkward_dir, store
):
    datasets = (
        "raw",
        "quarantine",
        "dead_letters",
        "violations",
        "scored",
        "alerts",
        "reports",
        "lineage",
        "audit",
    )
    scoring.ingest_and_score(spark, *get_job_input_paths(awkward_dir), store)
    snapshot = snapshot_datasets(spark, store, *datasets)
    scoring.ingest_and_score(spark, *get_job_input_paths(awkward_dir), store)
    assert snapshot_datasets(spark, store, *datasets) == snapshot
    assert all(snapshot.values())

    dead_letters_df = store.dead_letters.read(spark)
    processed_ids = rows(store.raw.read(spark), "event_id") + rows(
        dead_letters_df, "line_id"
    )
    assert_same_rows(
        processed_ids, rows(run_sql(lines_sql.PAYLOADS, awkward_dir), "line_id")
    )

    quarantine_df = store.quarantine.read(spark)
    rejections = rows(
        dead_letters_df.filter("stage = 'contract'"), "line_id", "reason", "payload"
    )
    assert rows(quarantine_df, "record_id", "rejection_reason", "payload") == rejections
    counts_df = (
        quarantine_df.select(inline("violations")).groupBy("field", "reason").count()
    )
    assert rows(store.violations.read(spark), "field", "reason", "violations") == rows(
        counts_df
    )

    assert rows(
        store.lineage.read(spark), "job_name", "event_type", "dataset", "row_count"
    ) == [
        ("contract_validation", "COMPLETE", "quarantine", len(rejections)),
        ("contract_validation", "COMPLETE", "records", None),
        ("scoring", "COMPLETE", "alerts", len(snapshot["alerts"])),
        ("scoring", "COMPLETE", "raw", len(snapshot["raw"])),
        ("scoring", "COMPLETE", "scored", len(snapshot["raw"])),
        ("scoring", "START", "raw", None),
    ]
    (report,) = Path(
        store.reports.path, store.audit.read(spark).first().report_path
    ).glob("*.json")
    assert len(json.loads(report.read_text())["results"]) == 14


def test_alert_preserves_null_event_fields(spark, store, tmp_path):
    line = make_log_line(endpoint=None, user_id=None, response_time_ms=50_000)
    input_dir = write_inputs(tmp_path, syslog_lines=[(1, at(), line)])
    scoring.ingest_and_score(spark, *get_job_input_paths(input_dir), store)
    assert rows(store.alerts.read(spark), "endpoint", "user_id", "lane") == [
        (None, None, "slow")
    ]


def test_stores_events_with_extreme_timestamps(spark, store, tmp_path):
    timestamps = ["0001-01-01T00:00+18:00", "1582-10-10", "9999-12-31T23:59:59-18:00"]
    lines = [
        (line_id, at(), make_log_line(timestamp=ts))
        for line_id, ts in enumerate(timestamps)
    ]
    scoring.ingest_and_score(
        spark, *get_job_input_paths(write_inputs(tmp_path, syslog_lines=lines)), store
    )
    stored_df = store.scored.read(spark).select(unix_seconds("event_time"))
    assert rows(stored_df) == [(-62135661600,), (-12219724800,), (253402365599,)]


def test_same_hour_inputs_share_dedup_keys_and_overwrite_only_their_own_rows(
    spark, store, tmp_path_factory
):
    input_dirs = []
    for first_id in (10, 20):
        unique = make_log_line(timestamp=at(seconds=first_id).isoformat())
        resent = make_log_line()
        texts = enumerate((unique, make_log_line(ip="nowhere"), resent), first_id)
        lines = [(line_id, at(first_id), text) for line_id, text in texts]
        input_dirs.append(
            write_inputs(tmp_path_factory.mktemp("lines"), syslog_lines=lines)
        )
    for input_dir in (*input_dirs, input_dirs[0]):
        ingest.ingest(spark, *get_job_input_paths(input_dir), store)
    assert rows(store.raw.read(spark), "event_id") == [(10,), (12,), (20,)]
    assert rows(store.quarantine.read(spark), "record_id") == [(11,), (21,)]
    dead_letters = rows(store.dead_letters.read(spark), "line_id", "stage")
    assert dead_letters == [(11, "contract"), (21, "contract"), (22, "duplicate")]


@pytest.mark.parametrize("order", [1, -1], ids=["grown", "shrunk"])
def test_rerun_with_different_contract_matches_fresh_run(spark, store, tmp_path, order):
    lines = [
        (1, at(), make_log_line()),
        (2, at(90), make_log_line(response_time_ms=100_000)),
    ]
    inputs = get_job_input_paths(write_inputs(tmp_path, syslog_lines=lines))
    for contract in (EVENT_CONTRACT, REVISED_CONTRACT)[::order]:
        scoring.ingest_and_score(spark, *inputs, store, contract=contract)
    fresh_store = Store(str(tmp_path / "fresh"))
    scoring.ingest_and_score(spark, *inputs, fresh_store, contract=contract)
    datasets = (
        "raw",
        "quarantine",
        "dead_letters",
        "violations",
        "scored",
        "alerts",
        "reports",
    )
    assert snapshot_datasets(spark, store, *datasets) == snapshot_datasets(
        spark, fresh_store, *datasets
    )


def test_recovered_lines_are_ingested_and_removed_from_dead_letters(
    spark, store, tmp_path
):
    legacy = make_log_line(endpoint="/old-catalog")
    texts = [
        legacy,
        legacy,
        make_log_line(endpoint="/old-catalog", ip="nowhere"),
        make_log_line(),
    ]
    lines = [(line_id, at(line_id), text) for line_id, text in enumerate(texts, 1)]
    lines_path, geo_path = get_job_input_paths(
        write_inputs(tmp_path, syslog_lines=lines)
    )
    ingest.ingest(spark, lines_path, geo_path, store)
    for _ in range(2):
        ingest.replay_lines(spark, geo_path, store, REVISED_CONTRACT)
    snapshot = snapshot_datasets(spark, store, "raw", "dead_letters")
    assert rows(store.raw.read(spark), "event_id") == [(1,), (4,)]
    dead_letters = rows(store.dead_letters.read(spark), "line_id", "reason")
    assert dead_letters == [(2, "duplicate"), (3, "ip:invalid_ipv4")]

    ingest.ingest(spark, lines_path, geo_path, store, contract=REVISED_CONTRACT)
    assert snapshot_datasets(spark, store, "raw", "dead_letters") == snapshot


def test_ingest_period_deduplicates_across_periods_and_is_idempotent(
    spark, store, tmp_path
):
    unrouted = make_log_line(status_code=None)
    arrivals = [
        (50, unrouted),
        (60, make_log_line()),
        (80, make_log_line()),
        (85, make_log_line()),
    ]
    lines = [(minute, at(minute), text) for minute, text in arrivals]
    lines.append((61, at(61), make_log_line(ip="nowhere")))
    inputs = get_job_input_paths(write_inputs(tmp_path, syslog_lines=lines))
    for minute in (0, 60, 60, 0):
        ingest.ingest_period(spark, *inputs, store, at(minute), timedelta(hours=1))
    assert rows(store.raw.read(spark).select("event_id", ingest.period_start())) == [
        (80, at(60))
    ]
    assert rows(store.quarantine.read(spark), "record_id") == [(61,)]
    assert rows(store.dead_letters.read(spark), "line_id", "stage", "kept_line_id") == [
        (50, "unrouted", None),
        (60, "duplicate", 50),
        (61, "contract", None),
        (85, "duplicate", 80),
    ]


def test_ingest_period_requires_time_zone(spark, store):
    with pytest.raises(ValueError, match="time zone"):
        ingest.ingest_period(spark, "lines", "ranges", store, at().replace(tzinfo=None))


def test_recovery_dedups_against_earlier_and_later_events_and_scores_rest(
    spark, store, tmp_path
):
    slow = make_log_line(response_time_ms=100_000)
    legacy = make_log_line(endpoint="/old-catalog")
    arrivals = [
        (0, slow),
        (10, slow),
        (30, make_log_line()),
        (55, legacy),
        (59, slow),
        (65, legacy),
    ]
    lines = [(minute, at(minute), text) for minute, text in arrivals]
    lines_path, geo_path = get_job_input_paths(
        write_inputs(tmp_path, syslog_lines=lines)
    )
    for minute in (60, 0):
        ingest.ingest_period(
            spark, lines_path, geo_path, store, at(minute), timedelta(hours=1)
        )
    scoring.recover_and_score(spark, geo_path, store, REVISED_CONTRACT)
    dead_letters = rows(store.dead_letters.read(spark), "line_id", "kept_line_id")
    assert dead_letters == [(10, 30), (59, 30), (65, 55)]
    for table in (store.raw, store.scored, store.alerts):
        assert rows(table.read(spark), "event_id") == [(0,), (30,), (55,)]

    snapshot = snapshot_datasets(
        spark, store, "raw", "quarantine", "dead_letters", "scored", "alerts"
    )
    scoring.recover_and_score(spark, geo_path, store, REVISED_CONTRACT)
    assert snapshot_datasets(spark, store, *snapshot) == snapshot
    assert snapshot["quarantine"] == []


def test_batch_retried_in_next_hour_partition_is_stored_and_reported_once(spark, store):
    for batches in ([(1, 1, at(59)), (2, 10, at(59))], [(1, 1, at(61))]):
        Publisher(store).write_batches(frame(spark, SCORED_EVENT_SCHEMA, batches))
        Publisher(store).write_reports(frame(spark, SCORED_EVENT_SCHEMA, batches))
    for table in (store.scored, store.reports):
        assert rows(table.read(spark), "batch_id", "hour") == [(1, "15"), (10, "14")]


def test_contract_can_require_field_outside_stored_schema(spark, store, tmp_path):
    lines = [
        (1, at(), make_log_line(tenant="north")),
        (2, at(), make_log_line(tenant="south", endpoint="/login")),
        (3, at(), make_log_line(endpoint="/admin")),
    ]
    contract = Contract(
        (*EVENT_CONTRACT.rules, FieldRule("tenant", required=True, enum=("north",)))
    )
    input_dir = write_inputs(tmp_path, syslog_lines=lines)
    ingest.ingest(spark, *get_job_input_paths(input_dir), store, contract=contract)
    quarantine.replay_quarantine(
        spark, store, contract.amend("tenant", enum=("north", "south"))
    )
    assert rows(store.raw.read(spark), "event_id") == [(1,)]
    assert rows(store.accepted.read(spark), "record_id", "response_time_ms") == [
        (2, "12.5")
    ]
    quarantined = rows(store.quarantine.read(spark), "record_id", "rejection_reason")
    assert quarantined == [(3, "tenant:required")]


def test_valid_records_are_accepted_unchanged_without_duplicates(
    spark, awkward_dir, store
):
    quarantine.split_by_contract(
        read_input(spark, awkward_dir, "intake_records"), store, "a"
    )
    snapshot = snapshot_datasets(
        spark, store, "accepted", "quarantine", "violations", "lineage"
    )
    quarantine.split_by_contract(
        read_input(spark, awkward_dir, "intake_records"), store, "a"
    )
    assert snapshot_datasets(spark, store, *snapshot) == snapshot
    valid_df = store.accepted.read(spark).select(*RECORD_SCHEMA)
    assert rows(valid_df) == rows(run_sql(records_sql.VALID_RECORDS, awkward_dir))


def test_quarantine_replay_recovers_from_failure_and_is_idempotent(
    spark, awkward_dir, store, monkeypatch
):
    def fail(*args):
        raise OSError("connection lost")

    records_df = read_input(spark, awkward_dir, "intake_records")
    quarantine.split_by_contract(records_df, store, "first")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "replace_keeping", fail)
        quarantine.replay_quarantine(spark, store, REVISED_CONTRACT)

    quarantine.replay_quarantine(spark, store, REVISED_CONTRACT)
    files = set(Path(store.root).rglob("*"))
    quarantine.replay_quarantine(spark, store, REVISED_CONTRACT)
    assert set(Path(store.root).rglob("*")) == files
    stored_ids = rows(store.accepted.read(spark), "record_id") + rows(
        store.quarantine.read(spark), "record_id"
    )
    assert_same_rows(stored_ids, rows(records_df, "record_id"))


def test_rewriting_batch_overwrites_only_that_batch(spark, store):
    publisher = Publisher(store)
    publisher.write_batches(
        frame(spark, SCORED_EVENT_SCHEMA, [(1, 1, at()), (2, 2, at()), (3, 2, at())])
    )
    publisher.write_batches(
        frame(spark, SCORED_EVENT_SCHEMA, [(4, 2, at(1)), (4, 2, at(1))])
    )
    assert rows(store.scored.read(spark), "batch_id", "event_id") == [(1, 1), (2, 4)]


def test_backfill_overwrites_prior_backfill_and_keeps_streamed_batches(
    spark, awkward_dir, store
):
    raw_path = input_path(awkward_dir, "raw_events")
    Publisher(store).write_batches(frame(spark, SCORED_EVENT_SCHEMA, [(7, 0, at())]))
    scoring.backfill(spark, raw_path, store)
    snapshot = snapshot_datasets(spark, store, "scored", "alerts")
    scoring.backfill(spark, raw_path, store, alert_threshold=1.0)
    assert snapshot["alerts"]
    assert snapshot_datasets(spark, store, "scored", "alerts") == snapshot | {
        "alerts": []
    }
    assert rows(store.scored.read(spark).filter("batch_id = 0"), "event_id") == [(7,)]


def test_merge_alerts_upserts_without_duplicating_or_deleting(spark, store):
    def merge_and_read(*scored_rows: tuple) -> list[tuple]:
        schema = {
            "event_id": "bigint",
            "batch_id": "bigint",
            "anomaly_score": "double",
            "user_id": "string",
        }
        Publisher(store).merge_alerts(frame(spark, schema, scored_rows))
        return rows(
            store.standing_alerts.read(spark), "alert_id", "batch_id", "anomaly_score"
        )

    first_batch = [
        (1, 1, 9.0, "u"),
        (1, 1, 10.0, "u"),
        (-1, 1, 0.95, None),
        (3, 1, 0.8, "u"),
    ]
    retained_alert = ("u-0000000000000001", 1, "10.0")
    assert merge_and_read(*first_batch) == [
        retained_alert,
        ("unknown-FFFFFFFFFFFFFFFF", 1, "0.95"),
    ]
    updated_alerts = [retained_alert, ("v-FFFFFFFFFFFFFFFF", 2, "0.81")]
    assert merge_and_read((1, 2, 0.1, "u"), (-1, 2, 0.81, "v")) == updated_alerts
    assert merge_and_read(*first_batch) == updated_alerts


def test_upsert_alerts_keeps_one_top_ranked_row_per_event(spark, any_dir):
    allowed_rows = set(rows(run_sql(scores_sql.UPSERTED_ALERTS, any_dir)))
    alerts_df = scores.upsert_alerts(spark, any_dir)
    stored_rows = rows(alerts_df.drop("alert_id"))
    assert set(stored_rows) <= allowed_rows
    assert [row[0] for row in stored_rows] == sorted({row[0] for row in allowed_rows})
    assert len(set(rows(alerts_df, "alert_id"))) == len(stored_rows)


def test_lineage_has_four_records_and_one_id_per_run(spark, any_dir):
    expected = []
    for batch_id, size, null_rows, alert_count in rows(
        run_sql(scores_sql.RUN_METRICS, any_dir)
    ):
        expected += [
            (batch_id, "START", "raw", "input", None, None, None),
            (batch_id, "COMPLETE", "raw", "input", size, None, None),
            (
                batch_id,
                "COMPLETE",
                "scored",
                "output",
                size,
                null_rows / size,
                alert_count / size,
            ),
            (batch_id, "COMPLETE", "alerts", "output", alert_count, None, None),
        ]
    lineage_df = scores.run_lineage(spark, any_dir)
    assert_same_rows(rows(lineage_df.drop("run_id")), expected)
    runs = set(rows(lineage_df, "run_id", "batch_id"))
    assert len(runs) == len(dict(runs)) == len(expected) / 4
