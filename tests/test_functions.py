import json
import random
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, lit

from logsieve.functions import clock, scores, text
from logsieve.operators import syslog
from logsieve.schemas import LOGGED_FIELDS
from tests.support import at, frame, rows


def apply_column_function(spark, function, values, data_type="string") -> list:
    df = frame(spark, {"place": "int", "value": data_type}, enumerate(values))
    return [result for _, result in rows(df.select("place", function(col("value"))))]


def assert_maps(spark, function, expected: dict, data_type="string") -> None:
    assert (
        dict(zip(expected, apply_column_function(spark, function, expected, data_type)))
        == expected
    )


def test_parse_iso_time_defaults_to_utc_and_midnight(spark):
    valid = {
        "2026-03-16": at(hours=-14),
        "2026-03-16T14:00": at(),
        "2026-03-16 14:00Z": at(),
        "2026-03-16T19:30+05:30": at(),
        "2026-03-16T14:00:07": at(seconds=7),
        "2026-03-16T14:00:00.123456789": at(microseconds=123456),
        "2026-03-15T20:00:00.5-18:00": at(seconds=0.5),
    }
    invalid = [
        *(
            None,
            "",
            "2026",
            "2026-3-6",
            "14:00:00",
            "2026-03-16Z",
            "2026-03-16T14",
            "٢٠٢٦-03-16",
        ),
        *(
            "2026-02-30",
            "0000-01-01",
            "2026-03-16T24:00",
            "2026-03-16T14:00:60Z",
            "2026-03-16\n",
        ),
        *(
            "2026-03-16T14:00+18:01",
            "2026-03-16T14:00+00:60",
            "2026-03-16T14:00:00.1234567890Z",
        ),
    ]
    assert_maps(spark, text.parse_iso_time, valid | dict.fromkeys(invalid))


def test_numeric_parsers_accept_only_decimal_notation(spark):
    invalid = dict.fromkeys(
        [None, "", ".", "200 ", "NaN", "inf", "250d", "0x10", "1_0", "1e999"]
    )
    assert_maps(
        spark, text.parse_double, {"12.": 12.0, "+.5e1": 5.0, "-1E-2": -0.01} | invalid
    )
    int_cases = {
        "599.9": 599,
        "4.04e2": 404,
        "-0.9": 0,
        "2147483647.9": 2**31 - 1,
        "2147483648": None,
    }
    assert_maps(spark, text.parse_int, int_cases | invalid)


def test_parse_ipv4_converts_addresses_to_integers(spark):
    invalid = dict.fromkeys(
        [None, "01.2.3.4", "256.1.1.1", "::1", "1.2.3", "1.2.3.4\n"]
    )
    valid = {"0.0.0.0": 0, "1.2.3.4": 0x01020304, "255.255.255.255": 2**32 - 1}
    assert_maps(spark, text.parse_ipv4, valid | invalid)


def test_iso_formatting_ignores_session_timezone_dst_gap(spark):
    dst_gap_time = datetime(2026, 10, 4, 2, 30, 5, 600, tzinfo=UTC)
    expected = {
        dst_gap_time: "2026-10-04T02:30:05.000600+00:00",
        at(): "2026-03-16T14:00:00+00:00",
    }
    assert_maps(spark, clock.iso_micros, expected, "timestamp")
    assert_maps(
        spark, clock.iso_seconds, {dst_gap_time: "2026-10-04T02:30:05Z"}, "timestamp"
    )


def test_pre_epoch_timestamps_round_down_to_window_start(spark):
    timestamp = datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC)
    expected = {timestamp: timestamp.replace(second=0)}
    assert_maps(
        spark,
        lambda value: clock.window_start(value, clock.MINUTE),
        expected,
        "timestamp",
    )
    assert_maps(
        spark,
        lambda value: clock.window_index(value, clock.DAY),
        {timestamp: -1},
        "timestamp",
    )


def test_score_bin_clamps_out_of_range_scores(spark):
    assert_maps(
        spark, scores.score_bin, {-0.2: 0, 0.1: 1, 0.95: 9, 1.0: 9, 7.0: 9}, "double"
    )


def test_jensen_shannon_distance(spark):
    def distance_from_baseline(counts):
        return scores.jensen_shannon_distance(
            lit([0.5, 0.5, 0.0]), scores.shares(counts)
        )

    counts = [[6, 4, 0], [3, 1, 0], [5, 5, 0], [0, 0, 2], [0, 0, 0]]
    distances = apply_column_function(
        spark, distance_from_baseline, counts, "array<bigint>"
    )
    assert distances == pytest.approx(
        [0.071129, 0.183908, 0.0, 0.832555, None], abs=1e-6
    )


def test_parsed_fields_preserve_literal_values(spark):
    expected = {
        '{"ip": 1.50}': "1.50",
        '{"ip":-0,"x":1}': "-0",
        '{"x": ":1,", "ip" : 1E+3}': "1E+3",
        '{"ip": {"b": 1.50, "a": [true, "2", 3e0]}}': '{"b":1.50,"a":[true,"2",3e0]}',
        '{"ip": "{\\"a\\": 1}"}': '{"a": 1}',
        '{"ip": "first", "ip": "\\u00e9"}': "é",
        '{"ip": "first", "ip": null}': None,
        '{"IP": "x", "more": {"ip": "y"}}': None,
        '{"ip": ""}': "",
        '{"ip": "a\ufdd0\ufdef\ufdd1b\ufdd01\ufdd1"}': "a\ufdd0\ufdef\ufdd1b\ufdd01\ufdd1",
        '{"ip": "\\ufdd0\\ufdef\\ufdd1", "x": 1}': "\ufdd0\ufdef\ufdd1",
    }
    payloads_df = frame(spark, {"payload": "string"}, zip(expected))
    assert (
        dict(rows(syslog.with_fields(payloads_df).filter("is_json"), "payload", "ip"))
        == expected
    )


def test_long_payloads_do_not_overflow_regex_stack(spark):
    user_agent = 'say "hi" \\ ' * 20_000
    extra_fields = {f"key{i}": "value" for i in range(20_000)}
    payload = json.dumps(extra_fields | {"user_agent": user_agent, "status_code": 200})
    parsed_df = syslog.with_fields(frame(spark, {"payload": "string"}, [(payload,)]))
    assert rows(parsed_df, "user_agent", "status_code") == [(user_agent, "200")]


def test_parsing_matches_strict_parser_on_fuzzed_payloads(spark):
    def parse_strict(payload: str) -> tuple:
        try:
            record = json.loads(
                payload, parse_int=str, parse_float=str, parse_constant=int
            )
        except ValueError:
            return payload, False, None, None
        return payload, True, record.get("response_time_ms"), record.get("user_id")

    # Generate synthetic inputs by splicing random fragments into a well-formed payload.
    fields = dict.fromkeys(LOGGED_FIELDS, "v") | {
        "status_code": 200,
        "response_time_ms": 1.5,
    }
    valid_payload = json.dumps(fields, separators=(",", ":"))
    fragments = [
        *"\",:\\ \n\t0.e-+'",
        "",
        "NaN",
        "1:2,",
        '"a":[1,-0.0],',
        "}{",
        "},{",
        "}]",
        "/**/",
        '},{"_seal":"1"}]',
    ]
    rng, fuzzed_payloads = random.Random(7), set()
    for _ in range(6000):
        payload = valid_payload
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(1, len(payload) - 1)
            payload = (
                payload[:offset]
                + rng.choice(fragments)
                + payload[offset + rng.randint(0, 1) :]
            )
        fuzzed_payloads.add(payload)
    parsed_df = syslog.with_fields(
        frame(spark, {"payload": "string"}, zip(fuzzed_payloads))
    )
    actual = rows(parsed_df, "payload", "is_json", "response_time_ms", "user_id")
    assert actual == sorted(map(parse_strict, fuzzed_payloads))
