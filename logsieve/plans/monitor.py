"""Run all health checks at one or more ticks, resuming from the last checkpoint."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    min_by,
    substring_index,
)

from logsieve.execution import run_in_parallel
from logsieve.functions.clock import HOUR_PARTS, from_micros, format_utc_date
from logsieve.functions.scores import is_alert
from logsieve.operators import health, lineage
from logsieve.operators.model_health import drift_at_ticks
from logsieve.operators.precision import precision_at_ticks
from logsieve.operators.ticks import Ticks
from logsieve.operators.versions import compute_role_intervals
from logsieve.plans.inventory import build_inventory
from logsieve.sources.filesystem import FileSystem
from logsieve.sources.store import Store

JOB_NAME = "monitor"


@dataclass(frozen=True)
class Evidence:
    """Health check inputs: data and model file listings, scored events and analyst reviews.

    ``objects`` includes each raw file's ``footer``. If it has no ``first_seen_at`` column, the
    monitor tracks seen files itself. If ``alerts`` is omitted, alerts are derived from the scores.
    """

    objects: DataFrame
    model_objects: DataFrame
    scored: DataFrame
    reviews: DataFrame
    alerts: DataFrame | None = None

    @classmethod
    def of(cls, spark: SparkSession, store: Store) -> "Evidence":
        """Load the health check inputs from the store's current state.

        Scores are read only from the hourly partitions served by the two latest models, and are
        deduplicated by event and model version. Alerts are read only if reviews exist. They come
        from the per-load alert files, which the next micro-batch does not rewrite.
        """
        inventory = build_inventory(spark, store)
        dataset = col("dataset")
        models = inventory.filter(dataset == "models").withColumn(
            "object_path", col("relative_path")
        )
        min_version = (
            compute_role_intervals(models)
            .filter(col("until").isNull())
            .agg(F.min("model_version"))
        )
        scored_files = inventory.filter(
            (dataset == "scored") & (col("newest_version") >= min_version.scalar())
        )
        partitions = scored_files.select(
            substring_index("relative_path", "/", len(HOUR_PARTS))
        ).distinct()
        scored = store.scored.read(spark, [path for (path,) in partitions.collect()])
        # The backfill has the lowest batch ID, and its score takes precedence.
        scores = scored.groupBy("event_id", "model_version").agg(
            min_by("anomaly_score", "batch_id").alias("anomaly_score"),
            F.min("scored_at").alias("scored_at"),
        )
        alerts = store.raised_alerts.read(
            spark, [""] if store.reviews.exists(spark) else []
        )
        objects = inventory.filter(dataset != "models")
        return cls(objects, models, scores, store.reviews.read(spark), alerts)


def run_monitor(
    ticks: Ticks,
    evidence: Evidence,
    store: Store,
    checks: Sequence[health.HealthCheck] | None = None,
) -> DataFrame:
    """Add check results to the health report for all ticks after the last checkpoint.

    The checkpoint is written last. If a run fails before then, the next run ignores its partial
    state and overwrites its report rows. Returns the objects that no earlier run has checked.
    """
    spark = ticks.frame.sparkSession
    state_path = f"{store.location('monitor')}/state.json"
    fs = FileSystem(spark, state_path)
    last_tick_micros = (fs.read_json(state_path) or {}).get("last_tick_micros")
    pending_ticks = ticks.after(last_tick_micros)
    if not pending_ticks.count:
        return evidence.objects.limit(0)

    objects = evidence.objects
    writers = [partial(_record_lineage, evidence, store)]
    if "first_seen_at" not in objects.columns:
        raw_files = objects.filter(col("dataset") == "raw")
        writers.append(partial(remember_files, raw_files, store, pending_ticks.last))
        seen_files = _read_inventory_as_of(
            spark, store, last_tick_micros
        ).dropDuplicates(["object_path"])
        objects = objects.join(seen_files, "object_path", "left")
    # Detect new files by path, not modification time: a file can appear long after it was written.
    is_new = coalesce(col("first_seen_at") > from_micros(last_tick_micros), lit(True))
    objects = objects.withColumn("is_new", is_new)

    alerts = (
        evidence.scored.filter(is_alert())
        if evidence.alerts is None
        else evidence.alerts
    )
    model_drift = drift_at_ticks(pending_ticks, evidence.model_objects, evidence.scored)
    report = (
        health.evaluate_checks(
            pending_ticks, objects, checks or health.default_checks()
        )
        .union(to_check_results(model_drift, "model_decay", "distance"))
        .union(evaluate_precision_check(pending_ticks, alerts, evidence.reviews))
    )
    run_in_parallel(
        spark, partial(_extend_report, report, store, last_tick_micros), *writers
    )
    fs.write_json(state_path, {"last_tick_micros": pending_ticks.last})
    return objects.filter("is_new")


def remember_files(objects: DataFrame, store: Store, tick_micros: int) -> None:
    """Append previously unseen objects that exist at the given tick to the seen-files table."""
    tick = from_micros(tick_micros)
    seen_files = _read_inventory_as_of(objects.sparkSession, store, tick_micros)
    new_files = objects.filter(col("modified_at") <= tick).join(
        seen_files, "object_path", "left_anti"
    )
    store.seen_files.append(new_files.withColumn("first_seen_at", tick))


def to_check_results(
    metrics: DataFrame, check_name: str, metric_column: str
) -> DataFrame:
    """Convert a check's metrics to health report rows."""
    result = health.check_result_struct(check_name, col("severity"), col(metric_column))
    return metrics.select("as_of", inline(array(result)))


def evaluate_precision_check(
    ticks: Ticks, alerts: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Evaluate the precision of reviewed alerts and return health report rows."""
    metrics = precision_at_ticks(ticks, alerts, reviews)
    return to_check_results(metrics, "anomaly_precision", "precision_ratio")


def _extend_report(verdicts: DataFrame, store: Store, done: int | None) -> None:
    """Add check results to the health report after the checkpointed tick ``done``.

    Rewriting the current day's partition keeps it in one file and drops rows from incomplete runs.
    """
    last_tick = from_micros(done)
    is_committed = (col("date") == format_utc_date(last_tick)) & (
        col("as_of") <= last_tick
    )
    committed_rows = store.health_report.read(verdicts.sparkSession).filter(
        is_committed
    )
    store.health_report.replace(
        committed_rows.select(*verdicts.columns).union(verdicts)
    )


def _record_lineage(evidence: Evidence, store: Store) -> None:
    """Record lineage for the latest run only, since every run reads the same datasets."""
    datasets = [
        lineage.LineageDataset(name, "input", dict(df.dtypes))
        for name, df in vars(evidence).items()
        if df is not None
    ]
    run = evidence.scored.sparkSession.range(1).select(lit(None).alias("batch_id"))
    store.lineage.replace(
        lineage.build_lineage_records(run, JOB_NAME, "latest", lineage.START, datasets)
    )


def _read_inventory_as_of(
    spark: SparkSession, store: Store, tick_micros: int | None
) -> DataFrame:
    """Read the files seen as of a tick. Later entries may come from an incomplete run."""
    return store.seen_files.read(spark).filter(
        col("first_seen_at") <= from_micros(tick_micros)
    )
