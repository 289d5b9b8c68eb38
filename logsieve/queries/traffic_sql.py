"""DuckDB SQL equivalents of the queries in :mod:`logsieve.queries.traffic`."""

from logsieve.queries.terms_sql import (
    hour_partition_path,
    is_ipv4,
    parse_iso_timestamp,
    window,
)


def with_event_time_sql(source_sql: str) -> str:
    """Build SQL that adds ``event_time`` and drops rows without a parseable timestamp."""
    event_time = parse_iso_timestamp('"timestamp"')
    return f"FROM (SELECT *, {event_time} AS event_time FROM ({source_sql})) WHERE event_time NOT NULL"


def rule_based_scores_sql(source_sql: str, extra_partition_keys: str = "") -> str:
    """Build SQL that adds the three window features and the rule-based ``anomaly_score``.

    ``source_sql`` must provide an ``event_time`` column.
    """

    def window_agg_sql(aggregate: str, seconds: int) -> str:
        window_spec = (
            f"PARTITION BY {extra_partition_keys} ip, {window('event_time', seconds)}"
        )
        return f"if(ip IS NULL, 0, coalesce({aggregate} OVER ({window_spec}), 0))"

    return f"""
    SELECT *, {window_agg_sql("count(*)", 60)} AS req_per_minute_per_ip,
        {window_agg_sql("avg(if(status_code >= 500, 1, 0)::double)", 300)} AS error_rate_5min,
        {window_agg_sql("avg(response_time_ms)", 900)} AS avg_latency_15min,
        least(
            1, (req_per_minute_per_ip / 50 + 1.5 * error_rate_5min + avg_latency_15min / 3000) / 3.5
        ) AS anomaly_score
    FROM ({source_sql})"""


def _percentile_sql(column: str, percentile: int) -> str:
    return f"list({column} ORDER BY {column} NULLS LAST)[(count({column}) * {percentile} + 99) // 100]"


EVENTS = with_event_time_sql("FROM raw_events")
SCORED_IN_FULL = rule_based_scores_sql(EVENTS)
SCORED_IN_BATCHES = rule_based_scores_sql(
    f"SELECT *, {window('landed_at', 30)} AS batch_start FROM ({EVENTS})",
    "batch_start,",
)

HOUR_PARTITION_TOTALS = f"""
SELECT {hour_partition_path("landed_at")} AS folder, count(*) AS row_count, min(event_id) AS min_event_id,
    max(event_id) AS max_event_id, sum(response_time_ms) AS latency_sum
FROM raw_events GROUP BY ALL"""

NORMALIZED_EVENTS = f"""
SELECT event_id, event_time, coalesce(method, 'UNKNOWN') AS http_method,
    coalesce(endpoint, '/unknown') AS endpoint, coalesce(is_bot, 0)::double AS is_bot,
    hour(make_timestamp(epoch_us(event_time)))::int AS hour_of_day,
    dayofweek(make_timestamp(epoch_us(event_time)))::int + 1 AS day_of_week,
    (day_of_week IN (1, 7))::double AS is_weekend,
    if(status_code >= 500, 1, 0)::double AS is_server_error
FROM ({EVENTS})"""

REQUESTS_PER_MINUTE = f"""
SELECT ip, {window("event_time", 60)} AS window_start, count(*) AS requests
FROM ({EVENTS}) GROUP BY ALL"""

ERROR_RATES = f"""
SELECT ip, {window("event_time", 300)} AS window_start, count(*) AS requests,
    count(*) FILTER (status_code >= 500) AS server_errors, server_errors / requests AS error_rate
FROM ({EVENTS}) GROUP BY 1, 2"""

MEAN_LATENCIES = f"""
SELECT ip, {window("event_time", 900)} AS window_start, count(*) AS requests,
    count(response_time_ms) AS measured, avg(response_time_ms) AS avg_latency
FROM ({EVENTS}) GROUP BY ALL"""

WINDOW_FEATURES = f"""
SELECT event_id, ip, event_time, req_per_minute_per_ip, error_rate_5min, avg_latency_15min
FROM ({SCORED_IN_FULL})"""

BACKFILLED_SCORES = f"""
SELECT event_id, event_time, req_per_minute_per_ip, error_rate_5min, avg_latency_15min,
    anomaly_score, anomaly_score > 0.8 AS is_alert, {hour_partition_path("landed_at")} AS folder
FROM ({SCORED_IN_FULL})"""

BATCH_ALERT_GAP = f"""
SELECT {window("whole.event_time", 86400)} AS day_start, count(*) AS requests,
    count(*) FILTER (whole.anomaly_score > 0.8 AND part.anomaly_score > 0.8) AS both_alert,
    count(*) FILTER (whole.anomaly_score > 0.8 AND part.anomaly_score <= 0.8) AS missed,
    count(*) FILTER (whole.anomaly_score <= 0.8 AND part.anomaly_score > 0.8) AS spurious
FROM ({SCORED_IN_FULL}) whole JOIN ({SCORED_IN_BATCHES}) part USING (event_id) GROUP BY ALL"""

MOST_ANOMALOUS_CLIENTS = f"""
SELECT row_number() OVER (
    ORDER BY round(peak_score, 9) DESC, requests DESC, ip, window_start
)::int AS place, *
FROM (
    SELECT ip, {window("event_time", 900)} AS window_start, count(*) AS requests,
        count(*) FILTER (status_code >= 500) AS server_errors, max(anomaly_score) AS peak_score
    FROM ({SCORED_IN_FULL}) WHERE ip IS NOT NULL GROUP BY ALL
)
QUALIFY place <= 20"""

HEAVY_HITTERS = f"""
SELECT day_start, ip, sum(requests) OVER (PARTITION BY day_start)::bigint AS day_requests, requests
FROM (
    SELECT {window("event_time", 86400)} AS day_start, ip, count(*) AS requests
    FROM ({EVENTS}) WHERE ip IS NOT NULL GROUP BY ALL
)
QUALIFY requests * 100 >= day_requests"""

SESSION_PROFILES = f"""
SELECT session_id, count(*) AS requests, count(DISTINCT user_id) AS users,
    count(DISTINCT ip) AS ips, min(event_time) AS first_event_at, max(event_time) AS last_event_at,
    max(pace) AS peak_per_minute
FROM (
    SELECT *, count(*) OVER (PARTITION BY session_id, {window("event_time", 60)}) AS pace
    FROM ({EVENTS}) WHERE session_id NOT IN ('', 'anonymous-session')
)
GROUP BY ALL"""

LINKED_GROUPS = f"""
WITH RECURSIVE visits AS (FROM raw_events WHERE {is_ipv4("ip")}),
sessions AS (
    SELECT DISTINCT ip, session_id FROM visits WHERE session_id NOT IN ('', 'anonymous-session')
),
links AS (
    SELECT one.ip AS source, other.ip FROM sessions one JOIN sessions other USING (session_id)
),
reached(ip, other) AS (
    SELECT DISTINCT ip, ip FROM visits
    UNION
    SELECT reached.ip, links.ip FROM reached JOIN links ON source = reached.other
)
SELECT ip, group_ip, count(*) OVER (PARTITION BY group_ip) AS group_size,
    sum(requests) OVER (PARTITION BY group_ip)::bigint AS group_requests
FROM (SELECT ip, min(other) AS group_ip FROM reached GROUP BY ip)
JOIN (SELECT ip, count(*) AS requests FROM visits GROUP BY ip) USING (ip)"""

HOURLY_ENDPOINT_STATS = f"""
SELECT {window("event_time", 3600)} AS hour_start, coalesce(endpoint, '/unknown') AS endpoint,
    count(*) AS requests, count(*) FILTER (status_code BETWEEN 400 AND 599) AS errors,
    count(*) FILTER (response_time_ms > 1000) AS slow, avg(response_time_ms) AS avg_latency,
    {_percentile_sql("response_time_ms", 50)} AS p50, {_percentile_sql("response_time_ms", 95)} AS p95
FROM ({EVENTS}) GROUP BY 1, 2"""

LANDING_DELAYS = f"""
SELECT {window("landed_at", 3600)} AS hour_start, count(*) AS landed,
    count(*) FILTER (delay IS NULL) AS unreadable, count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (delay > 600) AS late, {_percentile_sql("delay", 95)} AS p95_delay_seconds,
    max(delay) AS max_delay_seconds
FROM (
    SELECT landed_at, (epoch_us(landed_at) - epoch_us(event_time)) / 1e6 AS delay
    FROM raw_events LEFT JOIN (SELECT event_id, event_time FROM ({EVENTS})) USING (event_id)
)
GROUP BY 1"""

_DAY_AND_ENDPOINT = f"""
    {window("event_time", 86400)} AS day_start, coalesce(endpoint, '/unknown') AS endpoint"""

EXACT_DISTINCT_CLIENTS = f"""
SELECT {_DAY_AND_ENDPOINT}, count(*) AS requests, count(DISTINCT ip) AS ips,
    count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions
FROM ({EVENTS}) GROUP BY ALL"""

SORTED_LATENCIES = f"""
SELECT {_DAY_AND_ENDPOINT}, list(response_time_ms ORDER BY response_time_ms) AS latencies
FROM ({EVENTS}) WHERE response_time_ms IS NOT NULL GROUP BY ALL"""
