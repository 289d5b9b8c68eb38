import random

import pytest

from logsieve.operators.retraining import build_retrain_schedule
from logsieve.queries import learning, learning_sql
from tests.support import at, frame, rows, run_sql

BATCH_SCHEMA = {"batch_start": "timestamp", "row_count": "bigint"}


def reference_retraining_history(batches: list[tuple], threshold: int) -> list[tuple]:
    version, rows_since_retrain, history = 0, 0, []
    for batch_start, row_count in sorted(batches):
        rows_since_retrain += row_count
        should_train = version == 0 or rows_since_retrain >= threshold
        if should_train:
            version, rows_since_retrain = version + 1, 0
        history.append(
            (batch_start, row_count, should_train, version, rows_since_retrain)
        )
    return history


def test_row_counter_resets_after_training(spark):
    batches = [
        (at(minute), size) for minute, size in enumerate([100, 300, 199, 1, 499])
    ]
    schedule = [
        row[3:]
        for row in rows(build_retrain_schedule(frame(spark, BATCH_SCHEMA, batches)))
    ]
    assert schedule == [(1, 0), (1, 300), (1, 499), (2, 0), (2, 499)]


@pytest.mark.parametrize("threshold", [1, 20, 500, 10**12])
def test_row_counter_carries_across_days_of_varying_volume(spark, threshold):
    rng = random.Random(threshold)
    batches = [
        (at(minute, days=day), rng.choice([1, 1, 2, 5, 19, 20, 130]))
        for day in range(60)
        for minute in range(rng.choice([0, 1, 3, 80]))
    ]
    assert rows(
        build_retrain_schedule(frame(spark, BATCH_SCHEMA, batches), threshold)
    ) == reference_retraining_history(batches, threshold)


def test_retrain_schedule_matches_reference_on_raw_events(spark, any_dir):
    expected = reference_retraining_history(
        rows(run_sql(learning_sql.BATCH_SIZES, any_dir)), 500
    )
    assert rows(learning.retrain_schedule(spark, any_dir)) == expected
