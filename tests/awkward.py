"""Small input tables covering edge cases: tied timestamps, boundary values, nulls and hot keys.

All data, including the malformed log lines, is synthetic.
"""

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from logsieve.operators.drift import EVENT_BASELINE
from logsieve.operators.slo import DEFAULT_TARGETS
from logsieve.sources.inputs import INPUT_SCHEMAS, input_path
from tests.support import make_arrow_table, at

VALID_IP_ADDRESSES = [
    "10.0.0.2",
    "172.16.0.1",
    "172.17.0.1",
    "192.168.3.255",
    "255.255.255.255",
    "0.0.0.0",
]
INVALID_IP_ADDRESSES = [
    None,
    "",
    "::1",
    "10.0.0.02",
    "10.0.0.256",
    " 10.0.0.2",
    "10.0.0.2\n",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2026",
    "2026-02-30",
    "2026-03-16T24:00",
    "2026-03-16T14:00:00+18:01",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "abc",
    "-0.9",
    "599.9",
    "4.04e2",
    "1e999",
    "200 ",
    "NaN",
    "250d",
    "+.5",
    "3e9",
]


class EdgeCaseTables:
    """Seeded generator of edge-case data, with one method per input table."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def write(self, output_dir: Path) -> str:
        return write_inputs(
            output_dir, **{name: getattr(self, name)() for name in INPUT_SCHEMAS}
        )

    def mostly(
        self, common_values: list, edge_cases: list, edge_case_rate: float = 0.1
    ):
        return self.random.choice(
            edge_cases if self.random.random() < edge_case_rate else common_values
        )

    def instant(self, hours: int = 14) -> datetime:
        """Return a random timestamp on a five-minute boundary or one microsecond either side."""
        minutes = 5 * self.random.randrange(12 * hours)
        return at(minutes, microseconds=self.mostly([0], [-1, 1], 0.4))

    def spelling(self, timestamp: datetime) -> str | None:
        local_time = timestamp.astimezone(timezone(timedelta(hours=5, minutes=30)))
        edge_cases = [
            local_time.isoformat(timespec="minutes"),
            f"{timestamp:%Y-%m-%d %H:%M}",
            *INVALID_TIMESTAMPS,
        ]
        return self.mostly([timestamp.isoformat(), local_time.isoformat()], edge_cases)

    def fields(self) -> dict:
        fields = {
            "timestamp": self.spelling(self.instant(1)),
            "method": self.mostly(["GET", "POST"], [None, "", "get"]),
            "endpoint": self.mostly(
                ["/", "/login"], [None, "", "/old-catalog", "/søk", "/😀", "/ｚ"]
            ),
            "status_code": self.mostly(
                [200, 403, 500], [None, 99, 100, 399, 400, 599, 600], 0.2
            ),
            "response_time_ms": self.mostly(
                [12.5, 1000.0, 1000.25, 9000.0], [None, -1.0, 70000.0]
            ),
            "user_id": self.mostly(
                ["usr_aaaaaaaa", "usr_bbbbbbb1"], [None, "", "usr_aaaaaaaa\n"]
            ),
            "ip": self.mostly(VALID_IP_ADDRESSES, INVALID_IP_ADDRESSES),
            "session_id": self.mostly(
                [f"s{self.random.randrange(9999)}"], [None, "", "anonymous-session"]
            ),
            "user_agent": self.mostly(
                ["agent"], [None, "", 'a "quoted\\" :1, {x}', "two\nlines", "[é]"]
            ),
        }
        hot_key = {
            "timestamp": at().isoformat(),
            "endpoint": "/",
            "user_id": "usr_retrying",
        }
        return fields | self.mostly([{}], [hot_key], 0.5)

    def http_requests(self) -> list[dict]:
        def make_entries(names: list) -> list | None:
            values = [None, "", " 10.0.0.1\t, 10.0.0.2", ",x", 'é"\\\n', "plain"]
            entries = [
                self.mostly(
                    [{"name": self.random.choice(names), "value": value}], [None]
                )
                for value in self.random.choices(values, k=self.random.randrange(7))
            ]
            return self.mostly([entries], [None])

        header_names = [
            "X-Forwarded-For",
            "x-session-id",
            "X-USER-ID",
            "user-agent",
            "x-user-id\n",
            None,
        ]
        return [
            {
                "request_id": request_id,
                "finished_at": self.instant(),
                "method": "GET",
                "url_path": self.random.choice(["/", "", '/a"b\u2028']),
                "status_code": self.mostly([200], [None]),
                "elapsed_ns": 5000 * self.random.randrange(9999)
                + self.mostly([0], [1]),
                "peer_ip": self.mostly(["10.9.9.9"], [None, ""], 0.4),
                "headers": make_entries(header_names),
                "cookies": make_entries(["session_id", "Session_Id", None]),
            }
            for request_id in range(300)
        ]

    def syslog_lines(self) -> list[tuple]:
        def make_line() -> str:
            fields = self.fields()
            fields.pop(self.mostly([None], list(fields)), None)
            payload = json.dumps(
                fields, separators=self.mostly([(",", ":")], [(" , ", " :\n")], 0.3)
            )
            duplicate_fields = [
                '"status_code":4.040e2',
                '"ip":null',
                '"user_agent":{"a": [1, {"b": 2}]}',
            ]
            invalid_payloads = [
                payload[:-9],
                payload + payload,
                payload[:-1] + ",}",
                payload.replace('"', "'"),
                "{}",
                "idle",
            ]
            payload = self.mostly(
                [payload],
                [
                    *invalid_payloads,
                    *(f"{payload[:-1]},{field}}}" for field in duplicate_fields),
                ],
            )
            program = self.mostly(
                ["webapp"], ["WebApp", "webapp2", " webapp", "webapp {x}"], 0.05
            )
            line_ending = self.mostly([""], ["\n", "\r\n", "\r", " ", "\n\n"])
            return self.mostly(
                [f"<134>1 - hôte {program} - - - {payload}{line_ending}"],
                ["", "a b c webapp"],
                0.02,
            )

        return [(line_id, self.instant(), make_line()) for line_id in range(-5, 1500)]

    def intake_records(self) -> list[dict]:
        def make_record(record_id: int) -> dict:
            fields = self.fields()
            for name in ("status_code", "response_time_ms"):
                fields[name] = self.mostly(
                    [fields[name] and str(fields[name])], EDGE_CASE_NUMBERS
                )
            return {"record_id": record_id, "received_at": self.instant()} | fields

        return [make_record(i << self.mostly([0], [30], 0.01)) for i in range(1, 1200)]

    def raw_events(self) -> list[dict]:
        def make_event(event_id: int) -> dict:
            event_time = self.instant(self.mostly([1], [14], 0.3))
            delay = timedelta(
                seconds=self.random.choice([-1, 0, 29, 30, 600, 600.000001, 4000])
            )
            label = self.mostly([0, 0, 1], [None])
            metadata = {
                "event_id": event_id,
                "landed_at": event_time + delay,
                "is_bot": label,
            }
            return self.fields() | metadata | {"timestamp": self.spelling(event_time)}

        return [make_event(event_id) for event_id in range(-5, 1500)]

    def scored_events(self) -> list[dict]:
        scores = [
            None,
            -0.2,
            0.0,
            0.1,
            0.3,
            0.5,
            0.6,
            0.7,
            0.8,
            0.81,
            0.9,
            0.95,
            1.0,
            1.5,
        ]
        events = [
            self.fields()
            | {
                "event_id": self.random.randrange(150),
                "batch_id": self.mostly([7], list(range(9)), 0.6),
                "scored_at": self.instant(),
                "timestamp": self.spelling(self.instant(6)),
                "is_bot": self.mostly([0, 1], [None, 2]),
                "anomaly_score": self.random.choice(scores),
                "bot_score": self.random.choice(scores),
                "predicted_latency": self.mostly([1e-5, 250.0, 1.5e7], [None]),
                "model_version": self.mostly([1, 2, 3, 9, 10], [None, 4]),
            }
            for _ in range(600)
        ]
        return events + events[:40]

    def alert_reviews(self) -> list[tuple]:
        reviews = [
            (
                review_id,
                self.mostly([self.random.randrange(170)], [None, 3, 3, 3], 0.4),
                self.instant(),
                self.random.choice([True, True, False, None]),
            )
            for review_id in range(300)
        ]
        return reviews + reviews[:20]

    def stored_objects(self) -> list[dict]:
        baseline = [
            {"name": name, "type_name": type_name}
            for name, type_name in EVENT_BASELINE.items()
        ]
        extra_fields = [
            None,
            {"name": None},
            {"name": "IP"},
            {"name": ""},
            {"name": "ip"},
            baseline[0],
        ]
        footers = [
            None,
            [],
            baseline[::-1],
            baseline[2:],
            *([*baseline, field, field] for field in extra_fields),
        ]

        def make_object(index: int) -> dict:
            dataset = self.mostly(
                ["raw", "raw", "scored"], ["quarantine", "reports", "Raw"], 0.05
            )
            modified_at = self.instant(self.mostly([1], [14], 0.4))
            partition_hour = modified_at + timedelta(hours=self.mostly([0], [-1, 1]))
            prefix = f"{dataset}/{partition_hour:year=%Y/month=%m/day=%d/hour=%H}/"
            malformed_prefixes = [
                prefix[:-1],
                "x/" + prefix,
                prefix.replace("=03", "=3"),
                f"{dataset}/",
            ]
            suffix = self.mostly([".parquet"], ["", ".PARQUET", ".parquet.tmp"])
            return {
                "object_path": f"{self.mostly([prefix], malformed_prefixes)}{index}{suffix}",
                "dataset": dataset,
                "size_bytes": self.mostly([0], [1, 250 * 2**20], 0.2),
                "modified_at": modified_at,
                "footer": self.mostly([baseline], footers, 0.5),
            }

        return [make_object(index) for index in range(900)]

    def model_objects(self) -> list[tuple]:
        manifests = [
            '{"anomaly_mode": "a", "rows_since_retrain": 5, "batch_training_rows": 9}',
            '{"anomaly_mode": 5, "rows_since_retrain": "5", "batch_training_rows": 1.0}',
            '{"anomaly_mode": "x", "anomaly_mode": "true", "more": {"rows_since_retrain": 3}}',
            '{"anomaly_mode": true, "rows_since_retrain": -2}\n',
        ]
        malformed_manifests = [
            None,
            "",
            "[{}]",
            "null",
            "{}{}",
            '{"anomaly_mode": "cut',
        ]
        version_dirs = [
            "v1",
            "v2",
            "v3",
            "v03",
            "v9",
            "v10",
            "v11",
            "v0",
            "V12",
            "v1234567890",
            "x/v13",
        ]
        return [
            (
                f"{version_dir}/{name}",
                10,
                self.instant(),
                self.mostly(manifests, malformed_manifests, 0.4),
            )
            for version_dir in version_dirs
            for name in ("manifest.json", "old/manifest.json")
        ]

    def slo_observations(self) -> list[tuple]:
        slo_names = [*DEFAULT_TARGETS, "never_fails", "Pipeline_Freshness"]
        return [
            (
                self.mostly(["pipeline_freshness"], slo_names, 0.6),
                self.instant() + timedelta(days=self.random.choice([0, 7])),
                self.mostly([True], [False]),
            )
            for _ in range(1200)
        ]

    def slo_targets(self) -> list[tuple]:
        return [*DEFAULT_TARGETS.items(), ("never_fails", 100.0), ("unobserved", 1.0)]

    def monitor_ticks(self) -> list[tuple]:
        ticks = {self.instant(13) for _ in range(150)} | {at(60, days=7), at(days=9)}
        return [(tick,) for tick in sorted(ticks)]

    def geo_ranges(self) -> list[tuple]:
        base_ip = 10 << 24
        return [
            (-5, 0, "first"),
            (base_ip - 9000, base_ip + 9000, "outer"),
            (base_ip, base_ip + 1, "ends early"),
            (base_ip + 2, base_ip + 1, "reversed"),
            (172 << 24, 173 << 24, "wide"),
            ((172 << 24) + (17 << 16), 173 << 24, None),
            (2**32 - 1, 2**32 - 1, "last"),
        ]


def write_inputs(output_dir: Path, **tables: list) -> str:
    """Write every input table as Parquet. Tables that are not provided are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            input_path(str(output_dir), name),
        )
    return str(output_dir)
