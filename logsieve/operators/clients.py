"""Client reports: heavy hitters, anomalous windows, session profiles and IPs linked by session."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, row_number, when

from logsieve.execution import add_optimizer_barrier, materialize
from logsieve.functions.clock import DAY, MINUTE, window_start
from logsieve.functions.scores import heuristic_score
from logsieve.functions.text import is_ipv4
from logsieve.operators.components import find_connected_components
from logsieve.operators.features import (
    LATENCY_WINDOW,
    aggregate_client_minutes,
    with_minute_features,
)
from logsieve.operators.identity import ANONYMOUS_SESSION


def _has_identified_session() -> Column:
    return ~col("session_id").isin("", ANONYMOUS_SESSION)


def top_anomalous_windows(events_df: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the top per-IP 15-minute windows by heuristic score, with their rank in ``place``."""
    minutes_df = with_minute_features(
        aggregate_client_minutes(events_df.filter(col("ip").isNotNull()))
    )
    window_col = window_start("minute_start", LATENCY_WINDOW).alias("window_start")
    windows_df = minutes_df.groupBy("ip", window_col).agg(
        F.sum("requests").alias("requests"),
        F.sum("server_errors").alias("server_errors"),
        F.max(heuristic_score()).alias("peak_score"),
    )
    # Round the score so floating-point error from summation order does not affect the ranking.
    sort_cols = [
        F.round("peak_score", 9).desc(),
        desc("requests"),
        "ip",
        "window_start",
    ]
    top_df = windows_df.orderBy(*sort_cols).limit(top_n)
    return top_df.select(
        row_number().over(Window.orderBy(*sort_cols)).alias("place"), "*"
    )


def find_heavy_hitters(events_df: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the IPs that sent at least ``min_percent`` of a day's requests, with exact counts."""
    counts_df = add_optimizer_barrier(
        events_df.filter(col("ip").isNotNull())
        .groupBy(window_start("event_time", DAY).alias("day_start"), "ip")
        .agg(count("*").alias("requests"))
    )
    daily_totals_df = counts_df.groupBy("day_start").agg(
        F.sum("requests").alias("day_requests")
    )
    # At most 100 / min_percent IPs can qualify per day; Spark applies this limit before the shuffle.
    rank = row_number().over(
        Window.partitionBy("day_start").orderBy(desc("requests"), "ip")
    )
    top_df = counts_df.withColumn("place", rank).filter(
        col("place") <= math.ceil(100 / min_percent)
    )
    return (
        top_df.join(daily_totals_df, "day_start")
        .filter(col("requests") * 100 >= col("day_requests") * min_percent)
        .select("day_start", "ip", "day_requests", "requests")
    )


def profile_sessions(events_df: DataFrame) -> DataFrame:
    """Return each session's request count, time range, peak rate and distinct user and IP counts."""
    dimensions = ("minute_start", "user_id", "ip")
    session_events_df = events_df.filter(_has_identified_session())
    grouped_df = (
        session_events_df.withColumn("minute_start", window_start("event_time", MINUTE))
        .groupingSets(
            [("session_id", dimension) for dimension in dimensions],
            "session_id",
            *dimensions
        )
        .agg(
            count("*").alias("rows"),
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
        )
    )
    requests_per_minute = when(col("minute_start").isNotNull(), col("rows"))
    return grouped_df.groupBy("session_id").agg(
        F.sum(requests_per_minute).alias("requests"),
        count("user_id").alias("users"),
        count("ip").alias("ips"),
        F.min("first").alias("first_event_at"),
        F.max("last").alias("last_event_at"),
        F.max(requests_per_minute).alias("peak_per_minute"),
    )


def link_by_session(raw_events_df: DataFrame) -> DataFrame:
    """Group IPs that are connected by shared sessions, directly or transitively.

    Each IP in a session is linked to that session's minimum IP, which connects them all without
    generating every pair. Each group is identified by its minimum IP.
    """
    session_col = when(_has_identified_session(), col("session_id")).alias("session_id")
    ip_sessions_df = raw_events_df.groupBy("ip", session_col).agg(
        count("*").alias("requests")
    )
    ip_sessions_df = materialize(ip_sessions_df.filter(is_ipv4(col("ip"))))

    identified_df = ip_sessions_df.filter(col("session_id").isNotNull())
    hubs_df = identified_df.groupBy("session_id").agg(
        F.min("ip").alias("hub"), count("*").alias("ips")
    )
    edges_df = identified_df.join(
        add_optimizer_barrier(hubs_df.filter(col("ips") > 1)), "session_id"
    ).select("ip", "hub")
    components_df = find_connected_components(edges_df).toDF("ip", "root")

    ip_totals_df = ip_sessions_df.groupBy("ip").agg(F.sum("requests").alias("requests"))
    members_df = ip_totals_df.join(components_df, "ip", "left").withColumn(
        "group_ip", coalesce("root", "ip")
    )
    members_df = add_optimizer_barrier(members_df)
    group_totals_df = members_df.groupBy("group_ip").agg(
        count("*").alias("group_size"), F.sum("requests").alias("group_requests")
    )
    joined_df = members_df.join(add_optimizer_barrier(group_totals_df), "group_ip")
    return joined_df.select("ip", "group_ip", "group_size", "group_requests")
