"""Feature engineering for events: calendar features and windowed per-client traffic features.

Traffic is skewed: one gateway IP can send a third of it, so events are never partitioned by client
alone. They are pre-aggregated per client and minute, and wider windows roll up those rows.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    dayofweek,
    hour,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from logsieve.execution import compute_once, add_optimizer_barrier, materialize_lookup
from logsieve.functions.clock import HOUR, MINUTE, to_utc_ntz, window_start
from logsieve.functions.scores import HEURISTIC_MODE, heuristic_score
from logsieve.functions.text import parse_iso_time

RATE_WINDOW = MINUTE
ERROR_WINDOW = 5 * MINUTE
LATENCY_WINDOW = 15 * MINUTE
ALLOWED_LATENESS = 10 * MINUTE
BATCH_INTERVAL = timedelta(seconds=30)

WINDOW_FEATURES = ("req_per_minute_per_ip", "error_rate_5min", "avg_latency_15min")

UNKNOWN_METHOD = "UNKNOWN"
UNKNOWN_ENDPOINT = "/unknown"
SEED = 42

# Target rows per slice of an hour. IDs that differ only in the low _RUN_BITS bits share a slice.
SLICE_ROWS = 200_000
_RUN_BITS = 12


def deterministic_uniform(*key_cols: Column | str, seed: int = SEED) -> Column:
    """Hash ``key_cols`` to a uniform value in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *key_cols), 11) / float(2**53)


def sample(events: DataFrame, rate: float, seed: int = SEED) -> DataFrame:
    """Sample events with probability ``rate``, deterministically and regardless of partitioning."""
    return (
        events
        if rate >= 1
        else events.filter(deterministic_uniform("event_id", seed=seed) < rate)
    )


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_time``, which is null where ``timestamp`` cannot be parsed."""
    return compute_once(events, event_time=parse_iso_time(col("timestamp")))


def is_server_error() -> Column:
    """Return whether the status is a server error (500 or above); client errors are excluded."""
    return col("status_code") >= 500


def arrival_batch_start(interval: timedelta = BATCH_INTERVAL) -> Column:
    """Return the start of the scoring interval in which an event landed."""
    return window_start("landed_at", interval)


def categorical_features() -> dict[str, Column]:
    """Return the endpoint and HTTP method features, with nulls replaced by defaults."""
    return {
        "endpoint": coalesce("endpoint", lit(UNKNOWN_ENDPOINT)),
        "http_method": coalesce("method", lit(UNKNOWN_METHOD)),
    }


def with_row_features(raw_events: DataFrame) -> DataFrame:
    """Drop events without a valid timestamp, then add calendar and error features."""
    utc_time = to_utc_ntz("event_time")
    weekday = dayofweek(utc_time)
    valid_events = with_event_time(raw_events).filter(col("event_time").isNotNull())
    return valid_events.withColumns(
        {
            "hour_of_day": hour(utc_time),
            "day_of_week": weekday,
            "is_weekend": weekday.isin(1, 7).cast("double"),
            "is_server_error": zeroifnull(is_server_error().cast("double")),
        }
    )


def normalize(raw_events: DataFrame) -> DataFrame:
    """Apply :func:`with_row_features`, add :func:`categorical_features` and fill null labels."""
    label = zeroifnull("is_bot").cast("double")
    return with_row_features(raw_events).withColumns(
        categorical_features() | {"is_bot": label}
    )


def traffic_aggregates() -> list[Column]:
    """Return the additive aggregates from which all window features are derived."""
    return [
        count("*").alias("requests"),
        count_if(is_server_error()).alias("server_errors"),
        count("response_time_ms").alias("measured"),
        F.sum("response_time_ms").alias("latency_sum"),
    ]


def with_rates(traffic_totals: DataFrame) -> DataFrame:
    """Add ``error_rate`` and ``avg_latency`` to rows of :func:`traffic_aggregates`."""
    return traffic_totals.withColumns(
        {
            "error_rate": col("server_errors") / col("requests"),
            "avg_latency": try_divide("latency_sum", "measured"),
        }
    )


def client_windows(events: DataFrame, window_duration: timedelta) -> DataFrame:
    """Aggregate traffic per IP and tumbling event-time window; null IPs form their own group."""
    start = window_start("event_time", window_duration).alias("window_start")
    return with_rates(events.groupBy("ip", start).agg(*traffic_aggregates()))


def aggregate_client_minutes(
    events: DataFrame, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`traffic_aggregates` per IP, ``minute_start`` and ``scope_cols``."""
    minute = window_start("event_time", RATE_WINDOW).alias("minute_start")
    return events.groupBy(*scope_cols, "ip", minute).agg(*traffic_aggregates())


def with_minute_features(
    minute_totals: DataFrame, scope_cols: Sequence[str] = (), in_pieces: bool = False
) -> DataFrame:
    """Add window features to the output of :func:`aggregate_client_minutes`; null IPs get zeros.

    Set ``in_pieces`` when a minute may be split across several rows of partial aggregates.
    """
    # The windows nest, so one sort serves both: rows tied in this order form a 5-minute window.
    base_window = Window.partitionBy(*scope_cols, "ip", "_quarter").orderBy("_part")
    latency_frame = base_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    error_frame = base_window.rangeBetween(Window.currentRow, Window.currentRow)
    rate_frame = error_frame.orderBy("_part", "minute_start")
    values = (
        F.sum("requests").over(rate_frame) if in_pieces else col("requests"),
        F.sum("server_errors").over(error_frame) / F.sum("requests").over(error_frame),
        try_divide(
            F.sum("latency_sum").over(latency_frame),
            F.sum("measured").over(latency_frame),
        ),
    )
    window_starts = {
        "_quarter": window_start("minute_start", LATENCY_WINDOW),
        "_part": window_start("minute_start", ERROR_WINDOW),
    }
    features = {
        name: zeroifnull(when(col("ip").isNotNull(), value))
        for name, value in zip(WINDOW_FEATURES, values)
    }
    return (
        minute_totals.withColumns(window_starts)
        .withColumns(features)
        .drop(*window_starts)
    )


def with_window_features(
    events: DataFrame, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Add per-client request rate, error rate and mean latency to events with an ``event_time``.

    Features cover each full window, including later events, but only events with the same values in
    the non-null ``scope_cols``. Joining on the minute spreads a skewed client across partitions,
    and adaptive query execution splits any minute that is still too large.
    """
    join_keys = [*scope_cols, "ip", "minute_start"]
    events_with_ip = events.filter(col("ip").isNotNull())
    minute_features = with_minute_features(
        aggregate_client_minutes(events_with_ip, scope_cols), scope_cols
    )
    # Force a sort-merge join: this side grows with the events, and Spark underestimates its size
    # from compressed files.
    features = add_optimizer_barrier(
        minute_features.select(*join_keys, *WINDOW_FEATURES)
    ).hint("merge")
    return (
        events.withColumn("minute_start", window_start("event_time", RATE_WINDOW))
        .join(features, join_keys, "left")
        .fillna(0, list(WINDOW_FEATURES))
        .drop("minute_start")
    )


def featurize(raw_events: DataFrame, scope_cols: Sequence[str] = ()) -> DataFrame:
    """Return events with a valid timestamp, adding all features without changing stored values."""
    return with_window_features(with_row_features(raw_events), scope_cols)


def featurize_by_hour(
    raw_events: DataFrame, scope_cols: Sequence[str] = (), slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Return the same rows as :func:`featurize`, partitioned by landing hour for writing.

    A join would shuffle every event by client, and the write would shuffle it again. Instead, the
    features are shuffled to each slice of an hour that needs them. Slices are salted by event ID,
    so a skewed hour or client is spread across tasks. The hourly row counts are computed eagerly.
    """
    events_with_hour = raw_events.withColumn("_hour", window_start("landed_at", HOUR))
    slice_counts = materialize_lookup(
        events_with_hour.groupBy("_hour").agg(
            ceil(count("*") / slice_rows).alias("_slices")
        )
    )
    salt = xxhash64(shiftright("event_id", _RUN_BITS))
    helper_cols = {
        "_slice": pmod(salt, col("_slices")),
        "minute_start": window_start("event_time", RATE_WINDOW),
        "_is_event": lit(True),
    }
    events = (
        with_row_features(events_with_hour)
        .join(slice_counts, "_hour", "left")
        .withColumns(helper_cols)
    )
    keys = ["_hour", "_slice", *scope_cols, "ip", "minute_start"]
    minute_totals = (
        events.filter(col("ip").isNotNull()).groupBy(*keys).agg(*traffic_aggregates())
    )
    features = with_minute_features(minute_totals, scope_cols, in_pieces=True).select(
        *keys, *WINDOW_FEATURES
    )
    combined = events.unionByName(features, allowMissingColumns=True).repartition(
        "_hour", "_slice"
    )
    key_window = Window.partitionBy(*keys)
    feature_cols = {
        name: zeroifnull(F.max(name).over(key_window)) for name in WINDOW_FEATURES
    }
    featurized = combined.withColumns(feature_cols).filter("_is_event")
    return featurized.select(*with_row_features(raw_events).columns, *WINDOW_FEATURES)


def with_heuristic_score(featurized: DataFrame) -> DataFrame:
    """Add the heuristic ``anomaly_score``, which needs no model, and its ``anomaly_mode``."""
    return featurized.withColumns(
        {"anomaly_score": heuristic_score(), "anomaly_mode": lit(HEURISTIC_MODE)}
    )
