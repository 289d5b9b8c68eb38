"""Batch scoring of an entire raw table."""

from pyspark.sql import SparkSession

from logsieve.functions.scores import ALERT_THRESHOLD
from logsieve.models.bundle import Bundle
from logsieve.operators.contract import EVENT_CONTRACT, Contract
from logsieve.operators.features import featurize_by_hour, with_heuristic_score
from logsieve.operators.quality import SCORED_SUITE, Suite
from logsieve.plans.alerting import BACKFILL_BATCH_ID
from logsieve.plans.ingest import ingest, replay_lines
from logsieve.plans.publishing import Publisher
from logsieve.sources.inputs import read_raw_events
from logsieve.sources.key_value import ConnectionFactory
from logsieve.sources.store import Store
from logsieve.sources.table import is_current

_BACKFILL_LOAD_ID = "backfill"


def backfill(
    spark: SparkSession,
    raw_path: str,
    store: Store,
    *,
    bundle: Bundle | None = None,
    suite: Suite = SCORED_SUITE,
    alert_threshold: float = ALERT_THRESHOLD,
    alert_sink: ConnectionFactory | None = None,
    environment: str | None = None,
) -> None:
    """Score all raw events over complete windows, using ``bundle`` or the fallback heuristic.

    The result is published as one batch that overwrites the previous backfill. Events are
    partitioned by landing hour, as if they had been scored on arrival.
    """
    publisher = Publisher(
        store, suite, alert_threshold, alert_sink, environment, by_hour=True
    )
    publisher.begin(spark, BACKFILL_BATCH_ID, _BACKFILL_LOAD_ID)
    featurized = featurize_by_hour(
        read_raw_events(spark.read, raw_path, is_current(spark, raw_path))
    )
    scored = bundle.score(featurized) if bundle else with_heuristic_score(featurized)
    publisher.publish_large_batch(scored, BACKFILL_BATCH_ID, _BACKFILL_LOAD_ID)


def ingest_and_score(
    spark: SparkSession,
    lines_path: str,
    geo_path: str,
    store: Store,
    *,
    contract: Contract = EVENT_CONTRACT,
    suite: Suite = SCORED_SUITE,
) -> None:
    """Ingest log lines, then backfill scores and alerts from the updated raw table."""
    ingest(spark, lines_path, geo_path, store, contract=contract)
    backfill(spark, store.raw.path, store, suite=suite)


def recover_and_score(
    spark: SparkSession,
    geo_path: str,
    store: Store,
    contract: Contract,
    **scoring_options,
) -> None:
    """Reingest and score the quarantined lines that pass a revised ``contract``.

    Lines are read from the store, not the original log. A recovered event changes the window
    features of the same client's other events, so all events are rescored by :func:`backfill`
    with ``scoring_options``.
    """
    replay_lines(spark, geo_path, store, contract)
    backfill(spark, store.raw.path, store, **scoring_options)
