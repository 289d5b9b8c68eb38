import random
from datetime import timedelta

import pytest

from logsieve import execution
from logsieve.operators.dedup import DEDUP_TTL, mark_duplicates, drop_duplicates
from logsieve.schemas import RECORD_SCHEMA
from tests.support import at, frame, rows

EVERY_KEY_CROWDED, NO_KEY_CROWDED = 0, 10**9


def make_record(
    record_id: int, received_at, user_id: str | None = "usr_aaaaaaaa"
) -> dict:
    return {"record_id": record_id, "received_at": received_at, "user_id": user_id}


def reference_dedup(records: list[dict], ttl: timedelta = DEDUP_TTL) -> list[tuple]:
    retained_by_user, id_pairs = {}, []
    for row in sorted(records, key=lambda row: (row["received_at"], row["record_id"])):
        last_retained = retained_by_user.get(row["user_id"])
        if (
            last_retained is None
            or row["received_at"] - last_retained["received_at"] >= ttl
        ):
            last_retained = retained_by_user[row["user_id"]] = row
        id_pairs.append((row["record_id"], last_retained["record_id"]))
    return sorted(id_pairs)


@pytest.mark.parametrize("crowded_above", [EVERY_KEY_CROWDED, NO_KEY_CROWDED])
def test_ttl_starts_at_last_retained_record(spark, crowded_above):
    records_df = frame(
        spark,
        RECORD_SCHEMA,
        (make_record(minute, at(minute)) for minute in (0, 10, 29, 30, 50, 61)),
    )
    marked_df = mark_duplicates(records_df, "record_id", crowded_above=crowded_above)
    assert dict(rows(marked_df, "record_id", "kept_id")) == {
        0: 0,
        10: 0,
        29: 0,
        30: 30,
        50: 30,
        61: 61,
    }


@pytest.mark.parametrize("broadcast_limit", [execution.BROADCAST_BYTE_LIMIT, 0])
def test_hot_and_regular_keys_match_reference_dedup(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(execution, "BROADCAST_BYTE_LIMIT", broadcast_limit)
    rng = random.Random(3)
    time_samplers = {
        "steady": lambda: at(rng.uniform(0, 200)),
        "in step with the expiry": lambda: at(
            30 * rng.randrange(12), seconds=rng.uniform(-3, 3)
        ),
        "microseconds apart": lambda: at(
            30 * rng.randrange(40), microseconds=rng.randint(-9, 9)
        ),
        None: lambda: at(rng.choice([0, 30, 45, 75])),
        "": lambda: at(days=-30_000, seconds=rng.randrange(9000)),
    }
    arrivals = [
        (sampler(), user)
        for user, sampler in time_samplers.items()
        for _ in range(1500)
    ]
    arrivals += [
        (at(rng.randrange(120)), f"user {rng.randrange(500)}") for _ in range(2000)
    ]
    rng.shuffle(arrivals)
    records = [
        make_record(record_id, *arrival) for record_id, arrival in enumerate(arrivals)
    ]
    marked_df = mark_duplicates(frame(spark, RECORD_SCHEMA, records), "record_id")
    assert rows(marked_df, "record_id", "kept_id") == reference_dedup(records)


def test_hot_key_spanning_all_buckets_matches_reference_dedup(spark):
    rng = random.Random(4)
    ttl = timedelta(milliseconds=10)
    records = [
        make_record(record_id, at(microseconds=rng.randrange(90_000)))
        for record_id in range(40_000)
    ]
    marked_df = mark_duplicates(
        frame(spark, RECORD_SCHEMA, records), "record_id", ttl=ttl
    )
    assert rows(marked_df, "record_id", "kept_id") == reference_dedup(records, ttl)


def test_drop_duplicates_is_idempotent(spark):
    records_df = frame(
        spark,
        RECORD_SCHEMA,
        (make_record(minute, at(minute)) for minute in range(0, 300, 7)),
    )
    deduped_df = drop_duplicates(records_df, "record_id")
    assert rows(drop_duplicates(deduped_df, "record_id")) == rows(deduped_df)


def test_hash_collision_does_not_merge_distinct_keys(spark):
    # Spark's hash functions skip nulls, so these two keys collide.
    keys = [{"user_id": "same"}, {"endpoint": "same"}] * 2
    records = (
        {"record_id": i, "received_at": at()} | key for i, key in enumerate(keys)
    )
    marked_df = mark_duplicates(
        frame(spark, RECORD_SCHEMA, records), "record_id", crowded_above=3
    )
    assert rows(marked_df, "record_id", "kept_id") == [(0, 0), (1, 1), (2, 0), (3, 1)]
