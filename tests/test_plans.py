"""Tests for physical plan properties that determine whether queries scale on a large cluster."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import (
    col,
    lit,
    md5,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)

from logsieve import execution
from logsieve.operators import features, intake
from logsieve.operators.dedup import EVENT_KEY
from logsieve.operators.model_health import filter_scored_rows
from logsieve.plans.keys import DedupKeyStore
from logsieve.plans.scoring import backfill
from logsieve.queries import monitoring, traffic
from logsieve.sources.inputs import input_path, read_input
from tests.support import at, configured, data_dir, get_executed_plan, rows


def test_line_validation_is_single_pass_without_shuffle_or_python_udfs(spark):
    validated_df = intake.validate_lines(
        read_input(spark, data_dir("sf0.001"), "syslog_lines")
    )
    plan = get_executed_plan(validated_df.filter("outcome IS NULL"))
    assert "Exchange" not in plan
    assert "Python" not in plan
    assert plan.count("split(") == 1


def test_window_aggregates_prune_columns_and_parse_once(spark):
    plan = get_executed_plan(traffic.requests_per_minute(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<timestamp:string,ip:string>" in plan
    assert plan.count("try_cast(") == 1
    assert "partial_count" in plan


def test_model_version_filter_is_pushed_down(spark):
    scored_df = read_input(spark, data_dir("sf0.001"), "scored_events")
    plan = get_executed_plan(filter_scored_rows(scored_df, 3).select("anomaly_score"))
    assert "EqualTo(model_version,3)" in plan
    assert "ReadSchema: struct<anomaly_score:double,model_version:int>" in plan


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (traffic.endpoint_traffic_hourly, 2),
        (traffic.late_arrival_profile, 2),
        (traffic.heavy_hitter_clients, 1),
        (traffic.session_profiles, 1),
        (traffic.batch_alert_gap, 1),
        (traffic.top_anomalous_clients, 1),
    ],
)
def test_reports_scan_events_once_or_twice_with_percentiles(
    spark, monkeypatch, query, scans
):
    plans = []
    original_checkpoint = type(spark.range(0)).checkpoint

    def checkpoint_spy(df):
        plans.append(get_executed_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(type(spark.range(0)), "checkpoint", checkpoint_spy)
    plans.append(get_executed_plan(query(spark, data_dir("sf0.001"))))
    assert "".join(plans).count("FileScan") == scans


@pytest.mark.parametrize(
    "query",
    [
        monitoring.recent_files,
        monitoring.model_decay,
        monitoring.anomaly_precision,
        monitoring.slo_error_budget,
    ],
)
def test_time_range_queries_use_equi_joins(spark, query):
    plan = get_executed_plan(query(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan
    assert "NestedLoopJoin" not in plan


@pytest.mark.parametrize(
    "query",
    [monitoring.slo_history, monitoring.drift_findings, traffic.heavy_hitter_clients],
)
def test_rank_limits_are_applied_before_shuffle(spark, query):
    plan = get_executed_plan(query(spark, data_dir("sf0.01")))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_hot_client_key_triggers_skew_join(spark):
    events_df = spark.range(200_000, numPartitions=8).select(
        md5(col("id").cast("string")).alias("session_id"),
        when(col("id") % 2 == 0, "gateway")
        .otherwise(col("id").cast("string"))
        .alias("ip"),
        timestamp_micros(unix_micros(lit(at())) + col("id")).alias("event_time"),
        lit(200).alias("status_code"),
        lit(1.0).alias("response_time_ms"),
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "512k",
    }
    with configured(spark, skew_join_conf):
        assert "skew=true" in get_executed_plan(
            features.with_window_features(events_df)
        )


def test_backfill_writes_one_file_per_hour_without_extra_shuffle(
    spark, store, monkeypatch
):
    rebalanced_schemas = []
    original_hint = type(spark.range(0)).hint

    def hint_spy(df, name, *columns):
        if name == "rebalance":
            rebalanced_schemas.append(df.columns)
        return original_hint(df, name, *columns)

    monkeypatch.setattr(type(spark.range(0)), "hint", hint_spy)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        backfill(spark, input_path(data_dir("sf0.001"), "raw_events"), store)
    assert rebalanced_schemas and list(store.scored.schema) not in rebalanced_schemas
    partition_dirs = [
        path.rpartition("/")[0] for path in store.scored.read(spark).inputFiles()
    ]
    assert len(partition_dirs) == len(set(partition_dirs)) > 1


def test_dedup_key_lookup_after_large_load_does_not_shuffle_records(spark, tmp_path):
    records_df = spark.range(2000).select(
        "id",
        timestamp_seconds(col("id") * 60).alias("received_at"),
        *((col("id") % 990).cast("string").alias(name) for name in EVENT_KEY),
    )
    key_store = DedupKeyStore(spark, str(tmp_path))
    key_store.remember(records_df.filter("id < 1000"), "id", "first")
    duplicate_df = records_df.filter("id = 995").withColumn("id", lit(-1))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        result_df = key_store.recall(
            records_df.filter("id >= 1000").union(duplicate_df), "second"
        )
        assert "Exchange hashpartitioning" not in get_executed_plan(result_df)
        assert rows(result_df.dropna(), "id", "kept_id") == [(-1, 995)]


def test_lookup_is_broadcast_only_within_size_limit(spark, monkeypatch):
    monkeypatch.setattr(execution, "BROADCAST_BYTE_LIMIT", 10 * execution.ROW_BYTES)
    cases = [
        (10, "", "BroadcastHashJoin"),
        (11, "", "SortMergeJoin"),
        (1, "x" * 999, "SortMergeJoin"),
    ]
    for row_count, text, expected_join in cases:
        lookup_df = execution.materialize_lookup(
            spark.range(row_count).withColumn("text", lit(text))
        )
        assert expected_join in get_executed_plan(spark.range(99).join(lookup_df, "id"))


def test_work_dir_is_under_configured_checkpoint_dir(spark):
    assert execution.new_work_dir(spark, "a").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_dir_does_not_fall_back_to_local_path_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        execution.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
