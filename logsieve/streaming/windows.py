"""Per-client window aggregations across micro-batches, emitted once the watermark closes them."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    floor,
    get,
    lit,
    pmod,
    posexplode,
    timestamp_micros,
    try_divide,
    unix_micros,
    window,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from logsieve.functions.clock import MINUTE, to_micros, shift, window_index
from logsieve.functions.scores import heuristic_score, is_alert
from logsieve.operators import features
from logsieve.operators.features import (
    ALLOWED_LATENESS,
    BATCH_INTERVAL,
    ERROR_WINDOW,
    LATENCY_WINDOW,
    RATE_WINDOW,
)
from logsieve.sources.store import Store
from logsieve.streaming.batches import (
    TriggerInterval,
    read_raw_event_stream,
    start_parquet_append,
)


def drop_late_events(
    raw_events_df: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Keep events that arrived within ``lateness`` after their event time, and set the watermark.

    Filtering on each event's own delay makes the result independent of micro-batch boundaries, and
    prevents a future-dated event from advancing the watermark and closing every client's windows.
    """
    is_on_time = col("landed_at").between(
        col("event_time"), shift("event_time", lateness)
    )
    on_time_df = features.with_event_time(raw_events_df).filter(is_on_time)
    on_time_df = on_time_df.select(
        "ip", "event_time", "status_code", "response_time_ms"
    )
    return on_time_df.withWatermark("event_time", f"{lateness.total_seconds()} seconds")


def aggregate_window_metrics(events_df: DataFrame) -> DataFrame:
    """Compute request count, error rate and mean latency per IP in 1, 5 and 15 minute windows."""

    def aggregate_window(duration: timedelta) -> DataFrame:
        window_minutes = duration // MINUTE
        grouped = events_df.groupBy(
            "ip", window("event_time", f"{window_minutes} minutes")
        )
        return features.with_rates(grouped.agg(*features.traffic_aggregates())).select(
            "ip",
            lit(window_minutes).alias("window_minutes"),
            col("window.start").alias("window_start"),
            "requests",
            "error_rate",
            "avg_latency",
        )

    return reduce(
        DataFrame.union,
        map(aggregate_window, (RATE_WINDOW, ERROR_WINDOW, LATENCY_WINDOW)),
    )


def final_alerts(events_df: DataFrame) -> DataFrame:
    """Return each client and minute whose heuristic score over complete windows triggers an alert.

    The streaming state is one row of counters per client and 15-minute window, from which the
    shorter windows are derived.
    """
    window_minutes = LATENCY_WINDOW // MINUTE
    error_window_minutes = ERROR_WINDOW // MINUTE
    minute_offset = pmod(window_index("event_time", MINUTE), window_minutes)
    with_minute_df = events_df.withColumn("minute", minute_offset)
    request_counts = (
        count_if(col("minute") == minute) for minute in range(window_minutes)
    )
    error_counts = (
        count_if(
            features.is_server_error()
            & col("minute").between(start, start + error_window_minutes - 1)
        )
        for start in range(0, window_minutes, error_window_minutes)
    )
    windows_df = with_minute_df.groupBy(
        "ip", window("event_time", f"{window_minutes} minutes")
    ).agg(
        array(*request_counts).alias("requests"),
        array(*error_counts).alias("errors"),
        zeroifnull(avg("response_time_ms")).alias("avg_latency_15min"),
    )

    error_window_index = floor(col("minute") / error_window_minutes).cast("int")
    error_window_requests = sum(
        get("requests", error_window_index * error_window_minutes + i)
        for i in range(error_window_minutes)
    )
    minute_start_micros = unix_micros("window.start") + col("minute") * to_micros(
        MINUTE
    )
    return (
        windows_df.select(
            "*", posexplode("requests").alias("minute", "req_per_minute_per_ip")
        )
        .filter(col("req_per_minute_per_ip") > 0)
        .select(
            "ip",
            timestamp_micros(minute_start_micros).alias("minute_start"),
            "req_per_minute_per_ip",
            try_divide(get("errors", error_window_index), error_window_requests).alias(
                "error_rate_5min"
            ),
            "avg_latency_15min",
        )
        .withColumn("anomaly_score", heuristic_score())
        .filter(is_alert())
    )


def start_window_statistics(
    spark: SparkSession,
    raw_path: str,
    store: Store,
    *,
    interval: TriggerInterval = BATCH_INTERVAL,
) -> StreamingQuery:
    """Aggregate incoming raw events and append each closed window to ``store.client_windows``."""
    metrics_df = aggregate_window_metrics(
        drop_late_events(read_raw_event_stream(spark, raw_path))
    )
    checkpoint = store.checkpoint("client_windows")
    return start_parquet_append(
        metrics_df, store.client_windows.path, checkpoint, interval
    )


def start_final_alerts(
    spark: SparkSession,
    raw_path: str,
    store: Store,
    *,
    interval: TriggerInterval = BATCH_INTERVAL,
) -> StreamingQuery:
    """Append alerts for closed windows to ``store.final_alerts``. Alerts are never retracted."""
    events_with_ip_df = read_raw_event_stream(spark, raw_path).filter(
        col("ip").isNotNull()
    )
    alerts_df = final_alerts(drop_late_events(events_with_ip_df))
    checkpoint = store.checkpoint("final_alerts")
    return start_parquet_append(
        alerts_df, store.final_alerts.path, checkpoint, interval
    )
