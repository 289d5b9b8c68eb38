import math

import pytest
from pyspark.sql.functions import col, lit, to_date

from logsieve.operators import features
from logsieve.queries import traffic
from logsieve.schemas import FEATURE_SCHEMA, RAW_EVENT_SCHEMA
from logsieve.sources.inputs import read_input
from tests.support import at, data_dir, frame, rows


def test_window_features_include_later_events_in_same_window(spark):
    events = [
        {"timestamp": at().isoformat(), "status_code": 200, "response_time_ms": 120.0},
        {
            "timestamp": at(seconds=20).isoformat(),
            "status_code": 500,
            "response_time_ms": 1500.0,
        },
    ]
    raw_df = frame(
        spark, RAW_EVENT_SCHEMA, (event | {"ip": "127.0.0.1"} for event in events)
    )
    scored_df = features.with_heuristic_score(features.featurize(raw_df))
    assert rows(scored_df, *FEATURE_SCHEMA) == [(14, 2, 0.0, 2, 0.5, 810.0)] * 2
    assert scored_df.first().anomaly_score == pytest.approx(0.302857, abs=1e-6)


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    events = (
        {
            "timestamp": at(seconds=second).isoformat(),
            "ip": "",
            "status_code": status,
            "response_time_ms": latency,
        }
        for second, status, latency in [
            (59, 500, 3.0),
            (60, None, None),
            (300, 499, 6.0),
            (900, 600, None),
        ]
    )
    features_df = features.featurize(frame(spark, RAW_EVENT_SCHEMA, events))
    assert [
        row[1:] for row in rows(features_df, "event_time", *features.WINDOW_FEATURES)
    ] == [
        (1, 0.5, 4.5),
        (1, 0.5, 4.5),
        (1, 0.0, 4.5),
        (1, 1.0, 0.0),
    ]


def test_window_features_are_zero_for_null_ip(spark):
    event = {
        "timestamp": at().isoformat(),
        "status_code": 500,
        "response_time_ms": 9000.0,
    }
    features_df = features.featurize(frame(spark, RAW_EVENT_SCHEMA, [event, event]))
    assert rows(features_df, *features.WINDOW_FEATURES) == [(0, 0.0, 0.0)] * 2


@pytest.mark.parametrize("scope", [[], ["method"]])
def test_featurize_by_hour_preserves_windows_spanning_hours_and_slices(spark, scope):
    events = [
        {
            "event_id": None if n % 50 == 0 else n * 1000,
            "landed_at": None if n % 41 == 0 else at(hours=n % 3),
            "timestamp": None if n % 37 == 0 else at(seconds=4 * n).isoformat(),
            "method": "GET" if n % 7 else "POST",
            "ip": ["a", "a", "b", "", None][n % 5],
            "status_code": [200, 500, None, 200][n % 4],
            "response_time_ms": float(n) if n % 11 else None,
        }
        for n in range(400)
    ]
    raw_df = frame(spark, RAW_EVENT_SCHEMA, events + events[:20])
    expected_df = features.featurize(raw_df, scope)
    actual_df = features.featurize_by_hour(raw_df, scope, slice_rows=20)
    assert dict(actual_df.dtypes) == dict(expected_df.dtypes)
    assert rows(actual_df, *expected_df.columns) == rows(expected_df)


def test_sample_keeps_about_ten_percent_of_each_day_and_busiest_ip(spark):
    raw_df = read_input(spark, data_dir("sf0.01"), "raw_events")
    sample_df = traffic.sample_events(spark, data_dir("sf0.01"))
    for group_key in (
        lit("all"),
        to_date("landed_at"),
        col("ip").eqNullSafe("203.0.113.77"),
    ):
        sample_counts = dict(sample_df.groupBy(group_key).count().collect())
        for group, size in raw_df.groupBy(group_key).count().collect():
            assert abs(sample_counts.get(group, 0) - size / 10) <= 3 + 1.5 * math.sqrt(
                size
            )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(2000).toDF("event_id")
    sampled_rows = rows(features.sample(df, 0.3))
    assert rows(features.sample(df.repartition(13), 0.3)) == sampled_rows
    assert rows(features.sample(df, 0.3, seed=1)) != sampled_rows
    assert [features.sample(df, rate).count() for rate in (-1, 0, 1, 2)] == [
        0,
        0,
        2000,
        2000,
    ]
