import json
import uuid
from contextlib import nullcontext
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from logsieve.plans.alerting import BACKFILL_BATCH_ID
from logsieve.plans.publishing import Publisher, read_scores
from logsieve.sources.store import Store
from logsieve.sources.table import Table
from tests.support import at, frame, rows

SCORES_SCHEMA = {
    "event_id": "bigint",
    "landed_at": "timestamp",
    "anomaly_score": "double",
}


@dataclass
class AlertJobRunner:
    """Publishes scores as hourly events and returns the items written to the key-value sink."""

    spark: SparkSession
    store: Store
    folder: Path

    def stream(self, *scores: float) -> dict[int, str]:
        return self._publish(Publisher.publish_micro_batch, scores, 0, "stream-a-0")

    def backfill(self, *scores: float) -> dict[int, str]:
        return self._publish(
            Publisher.publish_large_batch, scores, BACKFILL_BATCH_ID, "backfill"
        )

    def standing(self) -> list[tuple]:
        return rows(self.store.alerts.read(self.spark), "event_id", "anomaly_score")

    def _publish(
        self, publish_fn, scores, batch_id: int, load_id: str
    ) -> dict[int, str]:
        sink_dir = self.folder / uuid.uuid4().hex
        sink_dir.mkdir()

        def open_sink():
            return nullcontext(
                lambda item: (sink_dir / item["alert_id"]).write_text(to_json(item))
            )

        def to_json(item: dict) -> str:
            return json.dumps([item["event_id"], item["anomaly_score"]])

        events = [
            (event_id, at(hours=event_id), score)
            for event_id, score in enumerate(scores)
        ]
        scored_df = frame(self.spark, SCORES_SCHEMA, events)
        publish_fn(
            Publisher(self.store, alert_sink=open_sink), scored_df, batch_id, load_id
        )
        return dict(json.loads(path.read_text()) for path in sink_dir.iterdir())


@pytest.fixture
def runs(spark, store, tmp_path) -> AlertJobRunner:
    return AlertJobRunner(spark, store, tmp_path)


def test_backfill_alerts_override_streamed_alerts_and_survive_replay(
    spark, store, runs
):
    assert runs.stream(0.99, 0.9, 0.1) == {0: "0.99", 1: "0.9"}
    assert runs.backfill(0.85, 0.8, 0.95) == {0: "0.85", 2: "0.95"}
    assert runs.stream(0.99, 0.9, 0.1) == {}
    assert runs.standing() == [(0, "0.85"), (1, "0.9"), (2, "0.95")]
    assert spark.read.parquet(store.alerts.path).count() == 3
    current_scores = rows(read_scores(spark, store), "event_id", "anomaly_score")
    assert current_scores == [(0, 0.85), (1, 0.8), (2, 0.95)]

    # A second backfill overwrites the first, so the streamed alert becomes active again.
    assert runs.backfill(0.1, 0.1, 0.1) == {0: "0.99"}
    assert runs.standing() == [(0, "0.99"), (1, "0.9")]


def test_retry_reconciles_alerts_after_failed_run(runs, monkeypatch):
    def fail(*args):
        raise OSError("connection lost")

    runs.backfill(0.9, 0.1)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "replace_folders", fail)
        runs.backfill(0.1, 0.9)
    assert runs.backfill(0.1, 0.9) == {1: "0.9"}
    assert runs.standing() == [(1, "0.9")]
