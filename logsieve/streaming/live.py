"""Run ingestion, scoring and monitoring concurrently with one environment's settings."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from threading import Event, Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logsieve.execution import new_work_dir
from logsieve.plans.status import monitor_or_report_failure
from logsieve.settings import Environment
from logsieve.sources.filesystem import FileSystem
from logsieve.streaming.batches import start_foreach_batch
from logsieve.streaming.ingest import start_ingestion
from logsieve.streaming.scoring import start_scoring


@dataclass(frozen=True)
class LiveJobs:
    """Handles to the running ingestion, scoring and monitoring queries."""

    ingestion: StreamingQuery
    scoring: StreamingQuery
    monitor: StreamingQuery

    def await_scores(self) -> None:
        """Block until all lines delivered so far are scored."""
        self.ingestion.processAllAvailable()
        self.scoring.processAllAvailable()

    def catch_up(self) -> None:
        """Block until all lines delivered so far are scored and the monitor has run afterwards."""
        self.await_scores()
        scoring_finished_at = datetime.now(UTC)
        while (
            self._last_tick_start() < scoring_finished_at
            and not self.monitor.awaitTermination(0.1)
        ):
            pass

    def _last_tick_start(self) -> datetime:
        completed_batches = (
            progress
            for progress in self.monitor.recentProgress
            if "addBatch" in progress.durationMs
        )
        start_times = (
            datetime.fromisoformat(progress.timestamp) for progress in completed_batches
        )
        return max(start_times, default=datetime.min.replace(tzinfo=UTC))


@contextmanager
def run_monitoring(
    spark: SparkSession, environment: Environment
) -> Iterator[StreamingQuery]:
    """Monitor the store for the duration of the ``with`` block, triggered by a rate source.

    Unlike data batches, monitor ticks are never replayed, so shutdown waits for an in-flight tick
    to finish.
    """
    tick_lock, stop_event = Lock(), Event()

    def run_monitor_tick(batch_df: DataFrame, batch_id: int) -> None:
        with tick_lock:
            if not stop_event.is_set():
                monitor_or_report_failure(batch_df.sparkSession, environment)

    rate_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    query = start_foreach_batch(
        rate_df,
        run_monitor_tick,
        new_work_dir(spark, "clock"),
        environment.monitor_interval,
    )
    try:
        yield query
    finally:
        stop_event.set()
        tick_lock.acquire()
        tick_lock.release()
        query.stop()


@contextmanager
def run_live(
    spark: SparkSession, lines_path: str, geo_path: str, environment: Environment
) -> Iterator[LiveJobs]:
    """Run ingestion, scoring and monitoring for the duration of the ``with`` block.

    The jobs communicate only through the store.
    """
    store = environment.store
    for source_path in (lines_path, store.raw.path):
        FileSystem(spark, source_path).make_folder(source_path)
    with ExitStack() as stack:
        ingestion = start_ingestion(
            spark,
            lines_path,
            geo_path,
            store,
            contract=environment.contract,
            program=environment.program,
            interval=environment.batch_interval,
        )
        stack.callback(ingestion.stop)
        scoring = start_scoring(
            spark,
            store.raw.path,
            store,
            sample_rate=environment.sample_rate,
            anomaly_mode=environment.anomaly_mode,
            retrain_after_rows=environment.retrain_after_rows,
            suite=environment.suite,
            alert_threshold=environment.alert_threshold,
            alert_sink=environment.alert_sink,
            environment=environment.name,
            interval=environment.batch_interval,
        )
        stack.callback(scoring.stop)
        monitor = stack.enter_context(run_monitoring(spark, environment))
        yield LiveJobs(ingestion, scoring, monitor)
