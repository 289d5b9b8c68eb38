import json
import random
from ipaddress import IPv4Address

import pytest

from logsieve import execution
from logsieve.operators import events, geo
from logsieve.queries import records, records_sql
from logsieve.schemas import GEO_RANGE_SCHEMA
from tests.support import at, frame, rows, run_sql


@pytest.mark.parametrize("broadcast_limit", [execution.BROADCAST_BYTE_LIMIT, 0])
def test_geo_lookup_uses_matching_range_with_highest_start(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(execution, "BROADCAST_BYTE_LIMIT", broadcast_limit)
    rng = random.Random(5)
    ranges = [
        (
            start,
            start + rng.choice([0, 3, 200, 9000]),
            rng.choice([f"c{start}", f"d{start}", None]),
        )
        for start in rng.sample(range(1, 200_000), 200)
    ]
    ips = {
        bound + offset
        for ip_range in ranges
        for bound in ip_range[:2]
        for offset in (-1, 0, 1)
    }
    expected = {}
    for ip in ips:
        matching_ranges = [
            ip_range for ip_range in ranges if ip_range[0] <= ip <= ip_range[1]
        ]
        expected[str(IPv4Address(ip))] = (
            max(matching_ranges)[2] if matching_ranges else None
        )

    geo_index = geo.build_geo_index(frame(spark, GEO_RANGE_SCHEMA, ranges))
    enriched_df = geo.with_geo(frame(spark, {"ip": "string"}, zip(expected)), geo_index)
    assert rows(enriched_df, "ip", "country") == sorted(expected.items())


def test_slow_error_is_routed_to_two_lanes_with_one_primary(spark):
    schema = {"status_code": "int", "response_time_ms": "double"}
    data = [
        (200, 1000.0),
        (200, 1000.5),
        (403, None),
        (500, 1500.0),
        (600, 5.0),
        (None, 5.0),
    ]
    assert rows(events.fan_out_lanes(frame(spark, schema, data))) == [
        (None, 5.0, "unrouted", True),
        (200, 1000.0, "normal", True),
        (200, 1000.5, "slow", True),
        (403, None, "error", True),
        (500, 1500.0, "error", True),
        (500, 1500.0, "slow", False),
        (600, 5.0, "unrouted", True),
    ]


def test_with_metadata_preserves_existing_bot_label(spark):
    labelled_df = frame(
        spark, {"received_at": "timestamp", "is_bot": "int"}, [(at(), 1), (at(), None)]
    )
    assert rows(events.with_metadata(labelled_df), "is_bot") == [(0,), (1,)]


def test_event_serialization_round_trips(spark, any_dir):
    statement = records_sql.SERIALIZED_VALUES
    expected = {
        row.pop("record_id"): row for row in run_sql(statement, any_dir).to_pylist()
    }
    serialized = records.serialize_events(spark, any_dir).collect()
    assert {row.record_id: json.loads(row.payload) for row in serialized} == expected
    assert not any("\n" in row.payload for row in serialized)
