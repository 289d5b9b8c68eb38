import json
from datetime import timedelta
from pathlib import Path

import pytest

from logsieve.cli import main
from logsieve.operators.contract import EVENT_CONTRACT
from logsieve.operators.quality import SCORED_SUITE
from logsieve.settings import Environment
from logsieve.sources.inputs import input_path
from tests.awkward import write_inputs
from tests.support import at, make_log_line, rows

EXAMPLE_SETTINGS = Path(__file__).parent.parent / "conf" / "environments.yml"


def test_example_config_matches_built_in_rules():
    pytest.importorskip("yaml")
    dev_env = Environment.load(EXAMPLE_SETTINGS, "dev")
    assert (dev_env.sample_rate, dev_env.notify) == (0.1, False)
    assert (dev_env.contract, dev_env.suite) == (EVENT_CONTRACT, SCORED_SUITE)

    prod_env = Environment.load(EXAMPLE_SETTINGS, "prod")
    assert prod_env.batch_interval == timedelta(seconds=30)
    assert prod_env.store.raw.path == "s3a://example-bucket/prod/raw"
    assert prod_env.store.location("models") == "s3a://example-models/prod"
    with pytest.raises(ValueError, match="no environment"):
        Environment.load(EXAMPLE_SETTINGS, "qa")


def test_ingest_backfill_and_monitor(spark, store, tmp_path, capsys):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(
        json.dumps({"dev": {"store": {"root": store.root}, "notify": False}})
    )
    lines = [
        (1, at(), make_log_line(response_time_ms=50_000)),
        (2, at(), make_log_line(endpoint="/nowhere")),
    ]
    input_dir = write_inputs(tmp_path, syslog_lines=lines)

    def run_cli(*args: str) -> None:
        main(["--settings", str(settings_path), "--environment", "dev", *args])

    run_cli(
        "ingest",
        input_path(input_dir, "syslog_lines"),
        input_path(input_dir, "geo_ranges"),
    )
    with pytest.raises(SystemExit, match="no model"):
        run_cli("backfill", "--models")
    run_cli("replay", input_path(input_dir, "geo_ranges"))
    for command in ("backfill", "monitor"):
        run_cli(command)
    assert rows(store.alerts.read(spark), "event_id", "anomaly_score") == [(1, "1.0")]
    assert "contract_compliance" in capsys.readouterr().out
    assert not store.notifications.exists(spark)


def test_ingest_loads_only_requested_period(spark, store, tmp_path):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(json.dumps({"dev": {"store": {"root": store.root}}}))
    lines = [(minute, at(minute), make_log_line()) for minute in (-1, 0, 119, 120)]
    input_dir = write_inputs(tmp_path, syslog_lines=lines)
    inputs = input_path(input_dir, "syslog_lines"), input_path(input_dir, "geo_ranges")
    period = "--start", at().isoformat(), "--hours", "2"
    main(
        [
            "--settings",
            str(settings_path),
            "--environment",
            "dev",
            "ingest",
            *inputs,
            *period,
        ]
    )
    assert rows(store.raw.read(spark), "event_id") == [(0,), (119,)]
    assert rows(store.dead_letters.read(spark)) == []


def test_environment_argument_is_required(capsys):
    with pytest.raises(SystemExit):
        main(["--settings", str(EXAMPLE_SETTINGS), "monitor"])
    assert "required: --environment" in capsys.readouterr().err
