"""Deduplicate alerts to one per event across streams, backfills and replays run in any order.

Each load records its own alerts without modifying those of other loads. The alert table's hourly
partitions are rebuilt from these records, so a partially failed run can be recovered by rerunning.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number

from logsieve.functions.clock import hour_partition_path
from logsieve.schemas import conform
from logsieve.sources.key_value import ConnectionFactory, put_items
from logsieve.sources.store import Store

# Streaming batch IDs start at 0, so the backfill ID never collides with them.
BACKFILL_BATCH_ID = -1


def score_priority_order() -> list[Column]:
    """Return sort keys for an event's scores. Backfills see complete windows, so they go first."""
    return [col("batch_id") != BACKFILL_BATCH_ID, desc("batch_id"), col("load")]


def raise_alerts(
    alerts: DataFrame,
    hours: Collection[str],
    store: Store,
    load: str,
    sink: ConnectionFactory | None = None,
) -> None:
    """Overwrite the alerts recorded for ``load`` and rebuild the affected hourly partitions.

    If this load does not alert on an event, another load's alert is preserved. New and changed
    alerts are sent to ``sink`` before they are stored, giving at-least-once delivery.
    """
    if not hours:
        return
    spark, table = alerts.sparkSession, store.alerts
    store.raised_alerts.replace_load(alerts, load)
    priority_rank = row_number().over(
        Window.partitionBy("alert_id").orderBy(*score_priority_order())
    )
    ranked = store.raised_alerts.read(spark, hours).withColumn("place", priority_rank)
    deduplicated = conform(ranked.filter(col("place") == 1), table.schema)
    if sink:
        put_items(
            deduplicated.subtract(conform(table.read(spark, hours), table.schema)), sink
        )
    table.replace_folders(deduplicated, hours)


def get_alert_partitions(spark: SparkSession, store: Store, load: str) -> set[str]:
    """Return the hourly partitions with alerts from earlier runs of ``load``, even partial ones."""
    raised_partitions, alert_partitions = (
        table.read(spark).filter(col("load") == load).select(hour_partition_path())
        for table in (store.raised_alerts, store.alerts)
    )
    return {
        hour
        for (hour,) in raised_partitions.union(alert_partitions).distinct().collect()
    }
