import pytest

from logsieve.operators import quality
from logsieve.schemas import SCORED_EVENT_SCHEMA
from tests.support import frame, rows

VALID_RECORD = {
    "batch_id": 1,
    "user_id": "usr_aaaaaaaa",
    "ip": "",
    "status_code": 200,
    "anomaly_score": 0.0,
}


def results(report_df) -> dict:
    result_rows = rows(
        quality.explode_results(report_df), "expectation", "failing_rows", "success"
    )
    return {
        name: (failing_rows, success) for name, failing_rows, success in result_rows
    }


def test_error_rules_differ_at_threshold_and_on_null(spark):
    events = [
        VALID_RECORD | {"event_id": 1, "status_code": 403, "anomaly_score": 0.3},
        VALID_RECORD | {"event_id": 2, "status_code": 403, "anomaly_score": None},
    ]
    assert rows(
        quality.count_failures(frame(spark, SCORED_EVENT_SCHEMA, events), ["event_id"])
    ) == [
        (1, "error_implies_anomaly", 1),
        (2, "score_reaches_threshold", 1),
    ]


def test_missing_column_fails_only_its_own_expectations(spark):
    scored_df = frame(spark, SCORED_EVENT_SCHEMA, [VALID_RECORD] * 50).drop("bot_score")
    failed = {
        name: count
        for name, (count, ok) in results(quality.validate(scored_df)).items()
        if not ok
    }
    assert failed == {"exists_bot_score": None, "range_bot_score": None}
    assert quality.count_failures(scored_df, ["event_id"]).isEmpty()


def test_empty_table_fails_only_table_size_expectation(spark):
    actual = results(quality.validate(frame(spark, SCORED_EVENT_SCHEMA, [])))
    assert [name for name, (_, success) in actual.items() if not success] == [
        "table_size"
    ]


def test_custom_expectation_suite(spark):
    base_suite = quality.suite_from_definition(
        {"expectations": [{"kind": "between", "column": "id", "min_value": 2}]}
    )
    suite = [
        *base_suite,
        quality.Expectation("small_on_average", ("id",), holds="avg(id) < 5"),
    ]
    report_df = quality.validate(spark.range(10), suite)
    assert results(report_df) == {
        "range_id": (2, False),
        "small_on_average": (None, True),
    }
    assert rows(
        quality.with_summary_metrics(report_df), "failed_share", "unflagged_errors"
    ) == [(0.5, None)]
    with pytest.raises(ValueError, match="unknown kind"):
        quality.suite_from_definition({"expectations": [{"kind": "unique"}]})


def test_parses_great_expectations_suite_and_rejects_unsupported_kwargs(spark):
    def build_suite(expectation_type: str, **kwargs):
        entry = {"expectation_type": expectation_type, "kwargs": kwargs, "meta": {}}
        return quality.suite_from_definition({"expectations": [entry]})

    pair_type = "expect_column_pair_values_a_to_be_greater_than_b"
    suite = build_suite(
        pair_type, column_A="id", column_B="floor", or_equal=True, ignore_row_if="never"
    )
    report_df = quality.validate(spark.range(5).selectExpr("id", "2 AS floor"), suite)
    assert results(report_df) == {"id_above_floor": (2, False)}
    with pytest.raises(TypeError, match="mostly"):
        build_suite("expect_column_values_to_not_be_null", column="id", mostly=0.9)


def test_row_limit_selects_first_rows_by_batch_and_event_id(spark):
    events = [
        VALID_RECORD
        | {
            "batch_id": batch_id,
            "event_id": event_id,
            "ip": None if (batch_id, event_id) > (5, 1) else "",
        }
        for batch_id in (9, 5, 2)
        for event_id in (3, 2, 1, 0)
    ]
    scored_df = frame(spark, SCORED_EVENT_SCHEMA, events)
    for limit, expected_failures in ((4, 0), (6, 0), (7, 1), (99, 6)):
        report_df = quality.validate_first_rows(scored_df, limit)
        assert results(report_df)["not_null_ip"][0] == expected_failures
        assert rows(report_df, "row_count", "skipped_rows") == [
            (min(limit, 12), max(12 - limit, 0))
        ]


def test_row_limit_selects_first_rows_of_large_batch(spark):
    scored_df = spark.range(300_000).selectExpr(
        "if(id % 1000 = 999, 0, 1) AS batch_id",
        "id + 4611686018427387904 AS event_id",
        "if(batch_id = 0 OR id < 700, 'first', NULL) AS ip",
    )
    report_df = quality.validate_first_rows(scored_df, 1000, [quality.not_null("ip")])
    assert rows(report_df, "row_count", "skipped_rows", "success") == [
        (1000, 299_000, True)
    ]
