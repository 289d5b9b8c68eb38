"""Publish scoring outputs: the scored table, alerts, quality reports and lineage."""

from collections.abc import Collection
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    get,
    lit,
    when,
)

from logsieve.execution import cached, run_in_parallel, materialize
from logsieve.functions.clock import hour_partition_path, hour_partition_columns
from logsieve.functions.scores import ALERT_THRESHOLD, is_alert
from logsieve.operators import lineage
from logsieve.operators.alerts import alert_precedence, select_alerts
from logsieve.operators.lineage import LineageDataset
from logsieve.operators.quality import SCORED_SUITE, Suite, validate_batches
from logsieve.plans import alerting
from logsieve.schemas import RAW_EVENT_SCHEMA, conform
from logsieve.sources.key_value import ConnectionFactory
from logsieve.sources.store import ALERT_NUMERIC_COLUMNS, Store
from logsieve.sources.table import Table, as_they_are

JOB_NAME = "scoring"


@dataclass(frozen=True)
class Publisher:
    """Writes scoring results to a store. All writes are idempotent.

    ``alert_sink`` opens a connection to a key-value store, which receives each new or changed
    alert at least once. ``environment`` is the name recorded in the audit table. ``by_hour`` means
    batches are already partitioned by landing hour and can be written without a shuffle.
    """

    store: Store
    suite: Suite = SCORED_SUITE
    alert_threshold: float = ALERT_THRESHOLD
    alert_sink: ConnectionFactory | None = None
    environment: str | None = None
    by_hour: bool = False

    def begin(self, spark: SparkSession, batch_id: int, load: str) -> None:
        """Record the START lineage event for a scoring batch."""
        run = spark.range(batch_id, batch_id + 1, numPartitions=1).toDF("batch_id")
        self.record_starts(run, load)

    def publish_micro_batch(self, scored: DataFrame, batch_id: int, load: str) -> None:
        """Publish a batch that is small enough to cache. Failed expectations are non-blocking."""
        with cached(self._as_batch(scored, batch_id)) as batch:
            _, summary = run_in_parallel(
                batch.sparkSession,
                partial(self._store_scores, batch, load),
                partial(self._follow_up, batch, load),
            )
        self._record_completions(summary, batch, load)

    def publish_large_batch(self, scored: DataFrame, batch_id: int, load: str) -> None:
        """Publish a batch of any size, overwriting all previous output of ``load``.

        Downstream steps read back only the rows and columns they need from the scored table.
        """
        spark, store = scored.sparkSession, self.store
        self._store_scores(self._as_batch(scored, batch_id), load)
        batch = store.scored.read(spark).filter(col("load") == load)
        summary = self._follow_up(
            batch, load, alerting.get_alert_partitions(spark, store, load)
        )
        self._record_completions(summary, batch, load)

    def write_batches(self, scored: DataFrame) -> None:
        """Write complete batches, overwriting earlier attempts and deduplicating replayed rows."""
        _replace_batches(self.store.scored, scored.distinct(), scored)

    def write_reports(self, scored: DataFrame) -> None:
        """Write one quality report per batch in ``scored``, overwriting earlier reports."""
        _replace_batches(
            self.store.reports, validate_batches(scored, self.suite), scored
        )

    def merge_alerts(self, scored: DataFrame) -> None:
        """Upsert each event's active alert. A later, lower score never retracts an alert."""
        alerts = select_alerts(scored, self.alert_threshold)
        self.store.standing_alerts.upsert(alerts, ["event_id"], alert_precedence())

    def record_starts(self, runs: DataFrame, load: str) -> None:
        """Record a START lineage event for each ``batch_id`` in ``runs``."""
        self._record(
            runs, load, lineage.START, LineageDataset("raw", "input", RAW_EVENT_SCHEMA)
        )

    def record_completions(self, scored: DataFrame, load: str) -> None:
        """Record a COMPLETE lineage event with inputs and outputs for each batch in ``scored``."""
        metrics = lineage.batch_metrics(scored, self.alert_threshold)
        runs = scored.groupBy("batch_id").agg(
            *(metrics[name].alias(name) for name in metrics)
        )
        self._record_completions(runs, scored, load)

    def _as_batch(self, scored: DataFrame, batch_id: int) -> DataFrame:
        """Add batch metadata and conform to the scored table's schema.

        Timestamps come from ``landed_at`` so that replays are deterministic.
        """
        metadata_columns = {"batch_id": lit(batch_id), "scored_at": col("landed_at")}
        batch = scored.withColumns(
            metadata_columns | hour_partition_columns("landed_at")
        )
        return conform(batch, self.store.scored.schema)

    def _store_scores(self, batch: DataFrame, load: str) -> None:
        table = self.store.scored
        (replace(table, arrange=as_they_are) if self.by_hour else table).replace_load(
            batch, load
        )

    def _follow_up(
        self, batch: DataFrame, load: str, stale_partitions: Collection[str] = ()
    ) -> DataFrame:
        """Write the report, audit entry and alerts using one batch summary, and return the summary.

        ``stale_partitions`` are the hourly partitions with alerts from an earlier run of ``load``.
        """
        metrics = lineage.batch_metrics(batch, self.alert_threshold) | {
            "model_version": F.max("model_version"),
            "anomaly_mode": get(collect_set("anomaly_mode"), 0),
            "alert_hours": collect_set(
                when(is_alert(self.alert_threshold), hour_partition_path())
            ),
        }
        summary = materialize(validate_batches(batch, self.suite, **metrics))
        audit_entry = summary.withColumns(
            hour_partition_columns("validated_at")
        ).withColumns(
            {
                "report_path": concat(hour_partition_path(), lit(f"/load={load}")),
                "environment": lit(self.environment),
            }
        )
        alerts = select_alerts(batch, self.alert_threshold)
        partitions = {
            *stale_partitions,
            *(path for (path,) in summary.select(explode("alert_hours")).collect()),
        }
        run_in_parallel(
            batch.sparkSession,
            partial(
                alerting.raise_alerts,
                alerts,
                partitions,
                self.store,
                load,
                self.alert_sink,
            ),
            partial(self.store.reports.replace_load, summary, load),
            partial(self.store.audit.replace_load, audit_entry, load),
        )
        return summary

    def _record_completions(
        self, runs: DataFrame, scored: DataFrame, load: str
    ) -> None:
        metric_columns = ("rows", "null_share", "anomaly_rate")
        self._record(
            runs,
            load,
            lineage.COMPLETE,
            LineageDataset("raw", "input", RAW_EVENT_SCHEMA, "rows"),
            LineageDataset("scored", "output", dict(scored.dtypes), *metric_columns),
            LineageDataset("alerts", "output", self.store.alerts.schema, "alerts"),
        )

    def _record(
        self, runs: DataFrame, load: str, event_type: str, *datasets: LineageDataset
    ) -> None:
        self.store.lineage.replace(
            lineage.build_lineage_records(runs, JOB_NAME, load, event_type, datasets)
        )


def cast_alert_numeric_columns(alerts: DataFrame) -> DataFrame:
    """Cast the numeric alert columns, which are stored as strings, back to doubles."""
    return alerts.withColumns(
        {name: col(name).cast("double") for name in ALERT_NUMERIC_COLUMNS}
    )


def read_scores(spark: SparkSession, store: Store) -> DataFrame:
    """Return the current score for each event.

    Backfill scores use complete windows, so they take precedence over streaming scores.
    ``is_alert`` indicates whether the event is in the alert table.
    """
    priority_order = alerting.score_priority_order()
    rank = F.rank().over(Window.partitionBy("event_id").orderBy(*priority_order))
    ranked = store.scored.read(spark).withColumn("standing", rank)
    current = ranked.filter(col("standing") == 1).drop("standing")
    alert_flags = store.alerts.read(spark).select(
        "event_id", lit(True).alias("is_alert")
    )
    return current.join(alert_flags, "event_id", "left").fillna({"is_alert": False})


def _batch_load_id() -> Column:
    return concat_ws("_", lit("batch"), "batch_id")


def _replace_batches(table: Table, df: DataFrame, scored: DataFrame) -> None:
    """Write rows derived from externally scored batches, overwriting one load per batch."""
    loads = {load for (load,) in scored.select(_batch_load_id()).distinct().collect()}
    with table.superseding(df.sparkSession, loads):
        table.replace(df.withColumn("load", _batch_load_id()))
