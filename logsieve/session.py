"""Spark session defaults tuned for these jobs. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Small writes to hundreds of hourly partitions are bound by file count, not data size.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Allow AQE to coalesce the partitions of a cached micro-batch.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Streams run for weeks and must not accumulate checkpoints from completed batches.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The default codegen cache is too small to reuse generated classes across micro-batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "logsieve",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, defer to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map=DEFAULT_SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
