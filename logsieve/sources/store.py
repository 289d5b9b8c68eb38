"""Locations, schemas and partition layouts of the datasets that the jobs write.

A ``load`` identifies one job run or micro-batch. In tables partitioned by it, rewriting a load
replaces its rows without affecting other loads, even within the same hour.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import SparkSession
from pyspark.sql.functions import pmod, shiftright, xxhash64

from logsieve import schemas
from logsieve.execution import new_work_dir
from logsieve.functions.clock import HOUR_PARTS, hour_partition_columns, format_utc_date
from logsieve.schemas import Schema
from logsieve.sources.table import Table, as_they_are, dealt_to_all_cores

# Alerts store these columns as decimal strings, for key-value stores that do not accept floats.
ALERT_NUMERIC_COLUMNS = (
    "response_time_ms",
    "anomaly_score",
    "bot_score",
    "predicted_latency",
)

_LOAD_SCHEMA = {"load": "string"}
_SCORED_SCHEMA = (
    schemas.SCORED_EVENT_SCHEMA
    | schemas.RAW_EVENT_SCHEMA
    | schemas.FEATURE_SCHEMA
    | {"event_time": "timestamp", "batch_start": "timestamp"}
    | {"is_bot_prediction": "int", "is_outlier": "boolean", "anomaly_mode": "string"}
)
_ALERT_SCHEMA = (
    {"alert_id": "string"}
    | _SCORED_SCHEMA
    | dict.fromkeys(ALERT_NUMERIC_COLUMNS, "string")
)
_CHECK_RESULT_SCHEMA = {
    "as_of": "timestamp",
    "check_name": "string",
    "severity": "string",
}
_SLO_STATUS_SCHEMA = {
    "as_of": "timestamp",
    "slo_name": "string",
    "observations": "bigint",
    "successes": "bigint",
    "budget_remaining": "double",
    "budget_consumed": "double",
    "fast_burn": "double",
    "slow_burn": "double",
    "severity": "string",
}


@dataclass(frozen=True)
class Store:
    """Catalog of datasets, each stored at ``<root>/<name>`` unless overridden in ``locations``.

    Tables keyed by an ID are hashed into ``buckets`` partitions. Do not change the bucket count
    once the store contains data.
    """

    root: str
    locations: Mapping[str, str] = field(default_factory=dict)
    buckets: int = 256

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the cluster's shared work directory."""
        return cls(new_work_dir(spark, "store"))

    def location(self, dataset: str) -> str:
        """Return the directory of ``dataset``."""
        return self.locations.get(dataset, f"{self.root.rstrip('/')}/{dataset}").rstrip(
            "/"
        )

    def checkpoint(self, job: str) -> str:
        """Return the checkpoint directory of a streaming job."""
        return f"{self.location('checkpoints')}/{job}"

    @property
    def request_log(self) -> Table:
        """Served requests in JSON Lines format."""
        schema = {"request_id": "bigint"} | schemas.LOG_SCHEMA
        return Table(
            self.location("request_log"), schema, format="json", arrange=as_they_are
        )

    @property
    def lines(self) -> Table:
        """Unparsed log lines awaiting ingestion."""
        return Table(self.location("lines"), schemas.LINE_SCHEMA, arrange=as_they_are)

    @property
    def raw(self) -> Table:
        """Accepted events, partitioned by landing hour and load."""
        return self._hourly("raw", schemas.RAW_EVENT_SCHEMA, "landed_at")

    @property
    def accepted(self) -> Table:
        """Text records that passed contract validation, keyed by ``record_id``."""
        schema = schemas.RECORD_SCHEMA | {"first_reason": "string"}
        return self._bucketed("accepted", schema, "record_id")

    @property
    def quarantine(self) -> Table:
        """Records that failed contract validation, stored as received with their violations."""
        schema = schemas.RECORD_SCHEMA | {
            "payload": "string",
            "first_reason": "string",
            "rejection_reason": "string",
            "violations": schemas.VIOLATIONS_TYPE,
        }
        return self._hourly("quarantine", schema, "received_at", format="json")

    @property
    def dead_letters(self) -> Table:
        """Lines rejected during ingestion, partitioned by rejecting stage and load."""
        schema = {
            "line_id": "bigint",
            "received_at": "timestamp",
            "kept_line_id": "bigint",
        }
        schema |= dict.fromkeys(("reason", "payload", "stage", "load"), "string")
        return Table(
            self.location("dead_letters"), schema, ("stage", "load"), format="json"
        )

    @property
    def violations(self) -> Table:
        """Contract violation counts by load, field and reason."""
        schema = {"field": "string", "reason": "string", "violations": "bigint"}
        schema |= {"first_seen_at": "timestamp", "last_seen_at": "timestamp"}
        return self._by_load("violations", schema)

    @property
    def violation_counters(self) -> Table:
        """Running violation counts by hour, field and reason."""
        schema = {"hour_start": "timestamp", "field": "string", "reason": "string"}
        return self._daily(
            "violation_counters", schema | {"violations": "bigint"}, "hour_start"
        )

    @property
    def kept_records(self) -> Table:
        """Deduplicated text records."""
        return self._by_load("kept_records", schemas.RECORD_SCHEMA, arrange=as_they_are)

    @property
    def duplicate_records(self) -> Table:
        """Duplicate text records, each with the ID of the record that was retained."""
        return self._by_load(
            "duplicate_records", schemas.RECORD_SCHEMA | {"kept_id": "bigint"}
        )

    @property
    def scored(self) -> Table:
        """Events with features and scores, partitioned by hour and load (one load per batch)."""
        return self._hourly("scored", _SCORED_SCHEMA, "scored_at", compression="zstd")

    @property
    def raised_alerts(self) -> Table:
        """All alerts raised by each scoring load, including superseded ones."""
        return self._hourly("raised_alerts", _ALERT_SCHEMA, "scored_at")

    @property
    def alerts(self) -> Table:
        """Scoring alerts by hour, deduplicated on ``alert_id``; backfills take precedence."""
        return replace(
            self._hourly("alerts", _ALERT_SCHEMA, "scored_at"), partitions=HOUR_PARTS
        )

    @property
    def standing_alerts(self) -> Table:
        """One alert per event from imported batches, which may rescore an event at any time."""
        return self._bucketed("standing_alerts", _ALERT_SCHEMA, "event_id")

    @property
    def client_windows(self) -> Table:
        """Final statistics per IP address and closed window."""
        schema = {"ip": "string", "window_minutes": "int", "window_start": "timestamp"}
        schema |= {
            "requests": "bigint",
            "error_rate": "double",
            "avg_latency": "double",
        }
        return Table(self.location("client_windows"), schema)

    @property
    def final_alerts(self) -> Table:
        """Alerts per IP address and minute, raised on closed windows."""
        schema = {
            "ip": "string",
            "minute_start": "timestamp",
            "req_per_minute_per_ip": "bigint",
        }
        schema |= dict.fromkeys(
            ("error_rate_5min", "avg_latency_15min", "anomaly_score"), "double"
        )
        return Table(self.location("final_alerts"), schema)

    @property
    def reviews(self) -> Table:
        """Analyst reviews of alerts. Read-only for the jobs."""
        return Table(self.location("reviews"), schemas.REVIEW_SCHEMA)

    @property
    def reports(self) -> Table:
        """One JSON data quality report per scoring batch."""
        schema = {
            "batch_id": "bigint",
            "validated_at": "timestamp",
            "row_count": "bigint",
            "success": "boolean",
            "results": schemas.RESULTS_TYPE,
        }
        return self._hourly(
            "reports", schema, "validated_at", format="json", arrange=dealt_to_all_cores
        )

    @property
    def lineage(self) -> Table:
        """Input and output datasets of each run."""
        schema = {
            "run_id": "string",
            "batch_id": "bigint",
            "recorded_at": "timestamp",
            "dataset": "string",
            "direction": "string",
            "columns": schemas.FOOTER_TYPE,
            "row_count": "bigint",
            "null_share": "double",
            "anomaly_rate": "double",
        }
        partition_cols = ("job_name", "load", "event_type")
        schema |= dict.fromkeys(partition_cols, "string")
        return Table(self.location("lineage"), schema, partition_cols)

    @property
    def audit(self) -> Table:
        """Model version and data quality report path for each scoring batch."""
        schema = {
            "batch_id": "bigint",
            "model_version": "int",
            "anomaly_mode": "string",
        }
        schema |= {
            "row_count": "bigint",
            "report_path": "string",
            "environment": "string",
        }
        return self._by_load("audit", schema)

    @property
    def health_report(self) -> Table:
        """Result of each health check at each monitor tick."""
        return self._daily(
            "health_report", _CHECK_RESULT_SCHEMA | {"measured": "double"}, "as_of"
        )

    @property
    def notifications(self) -> Table:
        """Messages for failed checks and SLO burn rate alerts, for a pager or chat relay."""
        return self._daily(
            "notifications", _CHECK_RESULT_SCHEMA | {"message": "string"}, "as_of"
        )

    @property
    def seen_files(self) -> Table:
        """Raw files that the monitor has already checked."""
        schema = {"object_path": "string", "first_seen_at": "timestamp"}
        return Table(self.location("seen_files"), schema)

    @property
    def slo_history(self) -> Table:
        """SLO observations derived from the monitor's health check results."""
        return self._daily("slo_history", schemas.OBSERVATION_SCHEMA, "observed_at")

    @property
    def slo_status(self) -> Table:
        """Error budget, burn rates and alert severity for each SLO at each monitor tick."""
        return self._daily("slo_status", _SLO_STATUS_SCHEMA, "as_of")

    @property
    def slo_probes(self) -> Table:
        """Streamed observation counts per SLO and timestamp."""
        schema = {"slo_name": "string", "observed_at": "timestamp"}
        schema |= {"observed": "bigint", "succeeded": "bigint"}
        return self._daily("slo_probes", schema | _LOAD_SCHEMA, "observed_at", "load")

    @property
    def slo_gauges(self) -> Table:
        """Current error budget and burn rates for each SLO, stored as a single load."""
        return self._by_load("slo_gauges", _SLO_STATUS_SCHEMA)

    def _by_load(self, dataset: str, schema: Schema, **options) -> Table:
        return Table(
            self.location(dataset), {**schema, **_LOAD_SCHEMA}, ("load",), **options
        )

    def _hourly(
        self, dataset: str, schema: Schema, timestamp_col: str, **options
    ) -> Table:
        return Table(
            self.location(dataset),
            {**schema, **dict.fromkeys(HOUR_PARTS, "string"), **_LOAD_SCHEMA},
            (*HOUR_PARTS, "load"),
            lambda: hour_partition_columns(timestamp_col),
            **options,
        )

    def _daily(
        self, dataset: str, schema: Schema, timestamp_col: str, *subpartition_cols: str
    ) -> Table:
        return Table(
            self.location(dataset),
            {**schema, "date": "string"},
            ("date", *subpartition_cols),
            lambda: {"date": format_utc_date(timestamp_col)},
        )

    def _bucketed(self, dataset: str, schema: Schema, id_col: str) -> Table:
        """Bucket by ranges of about a million IDs, so loading recent IDs rewrites few buckets."""
        return Table(
            self.location(dataset),
            {**schema, "bucket": "int"},
            ("bucket",),
            lambda: {"bucket": pmod(xxhash64(shiftright(id_col, 20)), self.buckets)},
        )
