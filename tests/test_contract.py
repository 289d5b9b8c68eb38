import pytest

from logsieve.operators.contract import (
    EVENT_CONTRACT,
    Contract,
    FieldRule,
    with_violations,
)
from logsieve.schemas import RECORD_SCHEMA
from tests.support import frame, rows

CASES = [
    ({"timestamp": None}, "timestamp:required"),
    ({"timestamp": ""}, "timestamp:required"),
    ({"timestamp": "2026-02-30T00:00:00"}, "timestamp:invalid_datetime"),
    ({"status_code": "599.9", "response_time_ms": "-0.9"}, "valid"),
    ({"status_code": "100", "response_time_ms": "60000.9"}, "valid"),
    ({"status_code": "", "ip": "", "endpoint": "", "user_id": ""}, "valid"),
    ({"status_code": "99.9"}, "status_code:below_min"),
    ({"status_code": "1e999"}, "status_code:above_max"),
    ({"status_code": "abc"}, "status_code:invalid_integer"),
    ({"response_time_ms": "-1"}, "response_time_ms:below_min"),
    ({"response_time_ms": "60001"}, "response_time_ms:above_max"),
    ({"user_id": "usr_AAAAAAAA"}, "user_id:pattern_mismatch"),
    ({"user_id": "usr_aaaaaaaa\n"}, "user_id:pattern_mismatch"),
    ({"ip": "01.2.3.4"}, "ip:invalid_ipv4"),
    (
        {"endpoint": "/Login", "status_code": "600"},
        "status_code:above_max;endpoint:enum_mismatch",
    ),
]


def test_event_contract_boundary_values(spark):
    records = (
        {"record_id": record_id, "timestamp": "2026-03-16"} | overrides
        for record_id, (overrides, _) in enumerate(CASES)
    )
    reasons = rows(
        with_violations(frame(spark, RECORD_SCHEMA, records)),
        "record_id",
        "rejection_reason",
    )
    assert [reason for _, reason in reasons] == [reason for _, reason in CASES]


def test_custom_contract_supports_arbitrary_fields_and_multiple_rules_per_field(spark):
    fields = {
        "code": {"type": "integer", "minimum": -5, "pattern": r"\d|x", "enum": [1, 2]},
        "tenant": {"required": True, "description": "is not a rule"},
    }
    contract = Contract.from_definition({"models": {"order": {"fields": fields}}})
    validated_df = with_violations(
        frame(spark, {"code": "int"}, [(1,), (-6,)]), contract
    )
    assert rows(validated_df, "code", "rejection_reason") == [
        (-6, "code:below_min;code:pattern_mismatch;code:enum_mismatch;tenant:required"),
        (1, "tenant:required"),
    ]


def test_empty_contract_accepts_all_records(spark):
    validated_df = with_violations(frame(spark, RECORD_SCHEMA, [{}]), Contract(()))
    assert rows(validated_df, "rejection_reason") == [("valid",)]


def test_amend_changes_only_the_named_rule():
    amended = EVENT_CONTRACT.amend("ip", required=True)
    assert set(amended.rules) - set(EVENT_CONTRACT.rules) == {
        FieldRule("ip", required=True, format="ipv4")
    }
    with pytest.raises(KeyError):
        EVENT_CONTRACT.amend("address", required=True)
