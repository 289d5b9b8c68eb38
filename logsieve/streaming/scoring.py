"""Streaming scoring. Events are scored on arrival, using windows limited to their micro-batch.

Complete windows take up to 25 minutes to close; :mod:`logsieve.streaming.windows` waits for them.
The two jobs here share a checkpoint: only one can run against a store at a time, and either can
resume where the other stopped. Both skip micro-batches with no valid events.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logsieve.execution import materialize
from logsieve.functions.scores import ALERT_THRESHOLD, FOREST_MODE
from logsieve.models.registry import ModelRegistry
from logsieve.operators import features
from logsieve.operators.quality import SCORED_SUITE, Suite
from logsieve.operators.retraining import RETRAIN_AFTER_ROWS
from logsieve.plans.publishing import Publisher
from logsieve.sources.key_value import ConnectionFactory
from logsieve.sources.store import Store
from logsieve.streaming.batches import (
    TriggerInterval,
    read_raw_event_stream,
    build_load_name,
    start_foreach_batch,
)

_JOB_NAME = "scoring"


def start_scoring(
    spark: SparkSession,
    raw_path: str,
    store: Store,
    *,
    sample_rate: float = 1.0,
    interval: TriggerInterval = features.BATCH_INTERVAL,
    anomaly_mode: str = FOREST_MODE,
    retrain_after_rows: int = RETRAIN_AFTER_ROWS,
    suite: Suite = SCORED_SUITE,
    alert_threshold: float = ALERT_THRESHOLD,
    alert_sink: ConnectionFactory | None = None,
    environment: str | None = None,
) -> StreamingQuery:
    """Score incoming raw events with the store's latest models, retraining based on row count."""
    checkpoint = store.checkpoint(_JOB_NAME)
    registry = ModelRegistry(spark, store.location("models"), environment)
    publisher = Publisher(
        store, suite, alert_threshold, alert_sink, environment, by_hour=True
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        if features.normalize(batch_df).isEmpty():
            return
        load_name = build_load_name(batch_df, batch_id)
        publisher.begin(batch_df.sparkSession, batch_id, load_name)
        features_df = materialize(features.featurize_by_hour(batch_df))
        bundle = registry.bundle_for(
            features_df, load_name, retrain_after_rows, anomaly_mode
        )
        publisher.publish_micro_batch(bundle.score(features_df), batch_id, load_name)

    events_df = read_raw_event_stream(spark, raw_path)
    return start_foreach_batch(
        features.sample(events_df, sample_rate), score_batch, checkpoint, interval
    )


def start_heuristic_scoring(
    spark: SparkSession,
    raw_path: str,
    store: Store,
    *,
    sample_rate: float = 1.0,
    interval: TriggerInterval = features.BATCH_INTERVAL,
    landing_window: timedelta = features.BATCH_INTERVAL,
    suite: Suite = SCORED_SUITE,
    alert_threshold: float = ALERT_THRESHOLD,
    alert_sink: ConnectionFactory | None = None,
    environment: str | None = None,
) -> StreamingQuery:
    """Score incoming raw events with the heuristic only, without a model.

    Features are computed per ``landing_window``, so processing a backlog gives the same scores as
    processing the events on arrival.
    """
    checkpoint = store.checkpoint(_JOB_NAME)
    publisher = Publisher(
        store, suite, alert_threshold, alert_sink, environment, by_hour=True
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        if features.normalize(batch_df).isEmpty():
            return
        load_name = build_load_name(batch_df, batch_id)
        publisher.begin(batch_df.sparkSession, batch_id, load_name)
        windowed_df = batch_df.withColumn(
            "batch_start", features.arrival_batch_start(landing_window)
        )
        features_df = features.featurize_by_hour(windowed_df, ["batch_start"])
        publisher.publish_micro_batch(
            features.with_heuristic_score(features_df), batch_id, load_name
        )

    events_df = read_raw_event_stream(spark, raw_path)
    return start_foreach_batch(
        features.sample(events_df, sample_rate), score_batch, checkpoint, interval
    )
