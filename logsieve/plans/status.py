"""Monitor and report the current state of an environment's store."""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_micros

from logsieve.functions.clock import from_micros, now, format_utc_date
from logsieve.functions.scores import CRITICAL
from logsieve.operators.drift import first_drifted_files
from logsieve.operators.health import default_checks
from logsieve.operators.notifications import notifications
from logsieve.operators.ticks import Ticks
from logsieve.plans.monitor import Evidence, run_monitor
from logsieve.plans.objectives import build_targets_table, track_slos
from logsieve.schemas import conform
from logsieve.settings import Environment
from logsieve.sources.store import Store

_LOG = logging.getLogger(__name__)

_STATUS_SCHEMA = {
    "as_of": "timestamp",
    "kind": "string",
    "name": "string",
    "severity": "string",
    "measured": "double",
}
_COUNTED_DATASETS = ("raw", "dead_letters", "quarantine", "scored", "alerts", "reports")


def monitor_now(spark: SparkSession, environment: Environment) -> None:
    """Run one monitoring tick: check the store, update SLOs and send notifications if enabled."""
    store = environment.store
    evidence = Evidence.of(spark, store)
    as_of = now()
    tick = Ticks(spark.range(1, numPartitions=1).select(as_of.alias("as_of")))

    new_files = run_monitor(tick, evidence, store, default_checks(environment.baseline))
    check_results = store.health_report.read(spark).filter(_at_tick(as_of))
    track_slos(
        tick, check_results, build_targets_table(spark, environment.slo_targets), store
    )
    if environment.notify:
        slo_status = store.slo_status.read(spark).filter(_at_tick(as_of))
        drifted_files = first_drifted_files(tick, new_files, environment.baseline)
        store.notifications.append(
            notifications(check_results, slo_status, drifted_files)
        )


def monitor_or_report_failure(spark: SparkSession, environment: Environment) -> None:
    """Run :func:`monitor_now`, reporting failures as critical notifications instead of raising."""
    try:
        monitor_now(spark, environment)
    except Exception as exc:
        _LOG.exception("The monitor's tick failed")
        reason = f"{type(exc).__name__}: {exc}".splitlines()[0]
        columns = (
            lit("monitor"),
            lit(CRITICAL),
            lit(f"the checks did not finish: {reason}"),
        )
        notification = spark.range(1, numPartitions=1).select(now(), *columns)
        try:
            if environment.notify:
                table = environment.store.notifications
                table.append(
                    notification.toDF("as_of", "check_name", "severity", "message")
                )
        except Exception:
            _LOG.exception("The failure could not be notified either")


def get_current_status(spark: SparkSession, store: Store) -> DataFrame:
    """Return the status as of the last completed tick, with one row per check, SLO and dataset.

    ``measured`` is the check's value, the SLO's remaining error budget or the dataset's row count.
    """
    check_results = store.health_report.read(spark)
    slo_status = store.slo_status.read(spark)
    last_tick = F.max(unix_micros("as_of"))
    as_of = from_micros(
        slo_status.agg(last_tick).first()[0] or check_results.agg(last_tick).first()[0]
    )
    sections = [
        check_results.filter(_at_tick(as_of)).selectExpr(
            "'check' AS kind", "check_name AS name", "severity", "measured"
        ),
        slo_status.filter(_at_tick(as_of)).selectExpr(
            "'objective' AS kind",
            "slo_name AS name",
            "severity",
            "budget_remaining AS measured",
        ),
    ]
    for name in _COUNTED_DATASETS:
        row_count = getattr(store, name).read(spark).agg(count("*").alias("measured"))
        sections.append(
            row_count.withColumns({"kind": lit("dataset"), "name": lit(name)})
        )
    conformed = (
        conform(section.withColumn("as_of", as_of), _STATUS_SCHEMA)
        for section in sections
    )
    return reduce(DataFrame.union, conformed)


def _at_tick(as_of: Column) -> Column:
    return (col("date") == format_utc_date(as_of)) & (col("as_of") == as_of)
