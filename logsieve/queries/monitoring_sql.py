"""DuckDB SQL equivalents of the queries in :mod:`logsieve.queries.monitoring`."""

from logsieve.queries.records_sql import VALIDATED_RECORDS
from logsieve.queries.scores_sql import (
    JENSEN_SHANNON_DISTANCE,
    FOLDER_VERSION,
    SCORE_BIN,
)
from logsieve.queries.terms_sql import hour_partition_path, window

_BASELINE_SCHEMA = """MAP {
    'timestamp': 'string', 'method': 'string', 'endpoint': 'string', 'status_code': 'int32',
    'response_time_ms': 'double', 'user_id': 'string', 'ip': 'string', 'session_id': 'string',
    'user_agent': 'string', 'country': 'string', 'is_vpn': 'bool', 'pipeline_version': 'string',
    'processed_at': 'string', 'lane': 'string', 'is_bot': 'int32', 'rejection_reason': 'string'
}"""
_RAW_FILES = (
    "FROM stored_objects WHERE dataset = 'raw' AND ends_with(object_path, '.parquet')"
)


def _lookback_join_sql(
    minutes: int,
    source_sql: str = "FROM stored_objects",
    time_column: str = "modified_at",
) -> str:
    """Build a left join from each tick to the rows in its lookback window."""
    return f"""monitor_ticks LEFT JOIN ({source_sql})
        ON {time_column} BETWEEN as_of - INTERVAL {minutes} MINUTE AND as_of"""


def _next_tick_join_sql(objects_sql: str, ticks_sql: str = "FROM monitor_ticks") -> str:
    return f"FROM ({objects_sql}) ASOF JOIN ({ticks_sql}) ON modified_at <= as_of"


def _current_partition_join_sql(dataset: str) -> str:
    """Build a left join from each tick to the objects in its hourly partition as of that tick."""
    prefix_length = len(f"{dataset}/year=2026/month=01/day=02/hour=03/")
    return f"""monitor_ticks LEFT JOIN (FROM stored_objects WHERE dataset = '{dataset}')
        ON left(object_path, {prefix_length}) = '{dataset}/' || {hour_partition_path("as_of")} || '/'
        AND modified_at <= as_of"""


def _format_names_sql(names_sql: str) -> str:
    return f"coalesce(array_to_string(list_sort(list_distinct({names_sql})), ','), '')"


def slo_status(evaluation_times_sql: str, observations_sql: str) -> str:
    """Build the SLO status query for each ``as_of`` and ``slo_name`` in ``evaluation_times_sql``."""

    def burn_rate_sql(hours: int) -> str:
        in_window = (
            f"epoch_us(observed_at) >= epoch_us(as_of) - {hours * 3_600_000_000}"
        )
        success_rate = f"count(*) FILTER ({in_window} AND success) / nullif(count(*) FILTER ({in_window}), 0)"
        return f"coalesce(1 - {success_rate}, 0)"

    return f"""
    SELECT as_of, slo_name, count(*) AS observations, count(*) FILTER (success) AS successes,
        100 * greatest(0, successes / observations - allowed) AS budget_remaining,
        if(allowed > 0, (1 - successes / observations) / allowed, NULL) AS budget_consumed,
        {burn_rate_sql(1)} AS fast_burn, {burn_rate_sql(6)} AS slow_burn,
        CASE WHEN fast_burn > 0.2 THEN 'critical' WHEN slow_burn > 0.05 THEN 'degraded'
            ELSE 'healthy' END AS severity
    FROM ({evaluation_times_sql}) JOIN ({observations_sql}) USING (slo_name)
    JOIN (SELECT *, (100 - target_percent) / 100 AS allowed FROM slo_targets) USING (slo_name)
    WHERE observed_at BETWEEN as_of - INTERVAL 168 HOUR AND as_of
    GROUP BY as_of, slo_name, allowed"""


INGESTION_HEALTH = f"""
SELECT as_of, count(*) FILTER (modified_at >= as_of - INTERVAL 5 MINUTE) AS new_files,
    if(new_files >= 10, 'healthy', 'critical') AS severity
FROM monitor_ticks
LEFT JOIN ({_next_tick_join_sql("FROM stored_objects WHERE dataset = 'raw'")}) USING (as_of)
GROUP BY as_of"""

PARTITION_FRESHNESS = f"""
SELECT as_of,
    count(*) FILTER (modified_at <= {window("as_of", 3600)} + INTERVAL 15 MINUTE) AS timely_files,
    if(timely_files > 0, 'healthy', 'degraded') AS severity
FROM {_current_partition_join_sql("scored")} GROUP BY as_of"""

RAW_FOLDER_SIZE = f"""
SELECT *, if(size_bytes > 524288000, 'critical', 'healthy') AS severity
FROM (
    SELECT as_of, count(object_path) AS files, coalesce(sum(size_bytes), 0)::bigint AS size_bytes
    FROM {_current_partition_join_sql("raw")} GROUP BY as_of
)"""

_COMPARED_FILES = f"""
SELECT object_path, modified_at, {_format_names_sql("gained")} AS added, {_format_names_sql("lost")} AS missing,
    {_format_names_sql("list_transform(changed, lambda c: c.name)")} AS retyped,
    len(gained) + len(lost) > 0 AS drifts
FROM (
    SELECT *, {_BASELINE_SCHEMA} AS baseline,
        coalesce(list_transform(footer, lambda c: c.name), []) AS names,
        list_filter(names, lambda n: NOT list_contains(map_keys(baseline), n)) AS gained,
        list_filter(map_keys(baseline), lambda n: NOT list_contains(names, n)) AS lost,
        list_filter(
            footer,
            lambda c: baseline[c.name] NOT NULL AND baseline[c.name] IS DISTINCT FROM c.type_name
        ) AS changed
    {_RAW_FILES}
)"""

COLUMN_CHANGES = f"SELECT * EXCLUDE (modified_at) FROM ({_COMPARED_FILES})"

SCHEMA_DRIFT = f"""
SELECT as_of, count(object_path) AS new_files, count(*) FILTER (drifts) AS drifting_files,
    if(drifting_files > 0, 'critical', 'healthy') AS severity
FROM monitor_ticks LEFT JOIN ({_next_tick_join_sql(_COMPARED_FILES)}) USING (as_of) GROUP BY as_of"""

DRIFT_FINDINGS = f"""
SELECT as_of, row_number() OVER (PARTITION BY as_of ORDER BY object_path)::int AS place,
    object_path, added, missing, count(*) OVER (PARTITION BY as_of) AS drifting_files
FROM ({_next_tick_join_sql(_COMPARED_FILES)}) WHERE drifts QUALIFY place <= 5"""

OBJECT_COMPLIANCE = f"""
SELECT as_of, count(*) FILTER (dataset = 'raw') AS raw_files,
    count(*) FILTER (dataset = 'quarantine') AS quarantined_files,
    1 - quarantined_files / greatest(raw_files + quarantined_files, 1) AS compliance,
    if(compliance >= 0.99, 'healthy', 'critical') AS severity
FROM {_lookback_join_sql(60)} GROUP BY as_of"""

RECORD_COMPLIANCE = f"""
SELECT as_of, count(record_id) AS records, count(*) FILTER (len(violations) > 0) AS rejected,
    1 - rejected / greatest(records, 1) AS compliance,
    if(compliance >= 0.99, 'healthy', 'critical') AS severity
FROM {_lookback_join_sql(60, VALIDATED_RECORDS, "received_at")} GROUP BY as_of"""

BATCH_LATENCY = f"""
SELECT as_of,
    (
        max(epoch_us(modified_at)) FILTER (dataset = 'scored')
        - max(epoch_us(modified_at)) FILTER (dataset = 'raw')
    ) / 1e6 AS latency_seconds,
    (abs(latency_seconds) - latency_seconds) / 2 AS backlog_seconds,
    CASE WHEN latency_seconds IS NULL THEN 'degraded' WHEN latency_seconds <= 180 THEN 'healthy'
        ELSE 'critical' END AS severity
FROM {_lookback_join_sql(180)} GROUP BY as_of"""

REPORT_PRESENCE = f"""
SELECT as_of, count(*) FILTER (dataset = 'reports') AS reports,
    if(reports > 0, 'healthy', 'degraded') AS severity
FROM {_lookback_join_sql(60)} GROUP BY as_of"""

RECENT_FILES = f"""
SELECT as_of, probe.dataset, count(object_path) AS files,
    coalesce(sum(size_bytes), 0)::bigint AS size_bytes,
    arg_max(object_path, (modified_at, object_path)) AS newest_path,
    max(modified_at) AS newest_modified_at
FROM (
    SELECT as_of, unnest((SELECT list(DISTINCT dataset) FROM stored_objects)) AS dataset
    FROM monitor_ticks
) probe
LEFT JOIN stored_objects ON stored_objects.dataset = probe.dataset
    AND modified_at BETWEEN as_of - INTERVAL 60 MINUTE AND as_of
GROUP BY ALL"""

MODEL_DECAY = f"""
WITH newest AS (
    SELECT as_of, list_reverse_sort(list_distinct(list(version))) AS versions,
        versions[1] AS latest_version, versions[2] AS previous_version
    FROM monitor_ticks
    LEFT JOIN (SELECT modified_at, {FOLDER_VERSION} AS version FROM model_objects)
        ON modified_at <= as_of
    GROUP BY as_of
),
bins AS (
    SELECT as_of, {SCORE_BIN} AS bin, count(*) FILTER (model_version = latest_version) AS latest,
        count(*) FILTER (model_version = previous_version) AS previous
    FROM (SELECT *, unnest([latest_version, previous_version]) AS model_version FROM newest)
    JOIN scored_events USING (model_version)
    WHERE scored_at <= as_of AND anomaly_score IS NOT NULL GROUP BY ALL
),
shares AS (
    SELECT as_of, latest / sum(latest) OVER tick AS p, previous / sum(previous) OVER tick AS q
    FROM bins WINDOW tick AS (PARTITION BY as_of)
    QUALIFY sum(latest) OVER tick > 0 AND sum(previous) OVER tick > 0
)
SELECT as_of, latest_version, previous_version, distance,
    CASE WHEN distance IS NULL THEN 'degraded' WHEN distance > 0.15 THEN 'critical'
        ELSE 'healthy' END AS severity
FROM newest
LEFT JOIN (SELECT as_of, {JENSEN_SHANNON_DISTANCE} AS distance FROM shares GROUP BY ALL) USING (as_of)"""

REVIEWED_PRECISION = """
WITH decided AS (
    SELECT *, greatest(reviewed_at, raised_at) AS known_at
    FROM alert_reviews JOIN (
        SELECT event_id, min(scored_at) AS raised_at FROM scored_events
        WHERE anomaly_score > 0.8 GROUP BY ALL
    ) USING (event_id)
    WHERE confirmed IS NOT NULL
),
verdicts AS (
    SELECT as_of, arg_max(confirmed, (reviewed_at, review_id)) AS upheld
    FROM monitor_ticks JOIN decided ON known_at <= as_of GROUP BY as_of, event_id
)
SELECT as_of, count(upheld) AS reviewed, count(*) FILTER (upheld) AS confirmed,
    confirmed / nullif(reviewed, 0) AS precision_ratio,
    CASE WHEN reviewed = 0 THEN 'degraded' WHEN precision_ratio >= 0.6 THEN 'healthy'
        ELSE 'critical' END AS severity
FROM monitor_ticks LEFT JOIN verdicts USING (as_of) GROUP BY as_of"""

STORAGE_OUTAGES = """
SELECT dataset, lag(modified_at) OVER (PARTITION BY dataset ORDER BY modified_at) AS last_before,
    modified_at AS first_after, (epoch_us(first_after) - epoch_us(last_before)) / 1e6 AS gap_seconds
FROM stored_objects QUALIFY gap_seconds > 300"""

_DAILY_RUNS = (
    f"SELECT max(as_of) AS as_of FROM monitor_ticks GROUP BY {window('as_of', 86400)}"
)

SEEN_FILES = f"""
SELECT object_path, as_of AS first_seen_at,
    rank() OVER (ORDER BY object_path DESC) <= 5000 AS within_cap
FROM ({_next_tick_join_sql(_RAW_FILES, _DAILY_RUNS)})"""

HEALTH_REPORT = " UNION ALL ".join(
    f"SELECT as_of, '{name}' AS check_name, severity, {metric_column}::double AS measured FROM ({check_sql})"
    for name, metric_column, check_sql in (
        ("ingestion_health", "new_files", INGESTION_HEALTH),
        ("partition_freshness", "timely_files", PARTITION_FRESHNESS),
        ("schema_drift", "drifting_files", SCHEMA_DRIFT),
        ("contract_compliance", "compliance", OBJECT_COMPLIANCE),
        ("model_decay", "distance", MODEL_DECAY),
        ("batch_latency", "latency_seconds", BATCH_LATENCY),
        ("anomaly_precision", "precision_ratio", REVIEWED_PRECISION),
        ("dq_report_presence", "reports", REPORT_PRESENCE),
        ("cost_sentinel", "size_bytes", RAW_FOLDER_SIZE),
    )
)

_MONITOR_OBSERVATIONS = " UNION ALL ".join(
    f"""SELECT '{name}' AS slo_name, as_of AS observed_at, severity = 'healthy' AS success
    FROM ({check_sql}) WHERE {predicate}"""
    for name, predicate, check_sql in (
        ("pipeline_freshness", "true", PARTITION_FRESHNESS),
        ("contract_compliance", "true", OBJECT_COMPLIANCE),
        ("spark_batch_latency", "severity <> 'degraded'", BATCH_LATENCY),
        ("ml_anomaly_precision", "severity <> 'degraded'", REVIEWED_PRECISION),
    )
)
_TICKS_AND_SLOS = """
SELECT as_of, unnest((SELECT list(slo_name) FROM slo_targets)) AS slo_name FROM monitor_ticks"""

SLO_STATUS_AT_TICKS = f"""
SELECT * EXCLUDE (budget_consumed) FROM ({slo_status(_TICKS_AND_SLOS, _MONITOR_OBSERVATIONS)})"""

UNHEALTHY_CHECK_RESULTS = f"""
FROM (
    SELECT as_of, check_name, severity FROM ({HEALTH_REPORT})
    UNION ALL
    SELECT as_of, 'slo:' || slo_name, severity FROM ({SLO_STATUS_AT_TICKS})
)
WHERE severity <> 'healthy'"""

NEWEST_OBSERVATIONS = """
SELECT slo_name,
    row_number() OVER (PARTITION BY slo_name ORDER BY observed_at DESC, success)::int
        AS recency_rank,
    observed_at, success
FROM slo_observations QUALIFY recency_rank <= 1000"""

_OBSERVED_STATUS = slo_status(
    "SELECT DISTINCT slo_name, observed_at AS as_of FROM slo_observations",
    "FROM slo_observations",
)

ERROR_BUDGETS = f"""
SELECT slo_name, as_of AS observed_at, observations, successes, budget_remaining, budget_consumed
FROM ({_OBSERVED_STATUS})"""

BURN_ALERTS = f"""
SELECT slo_name, as_of AS observed_at, fast_burn, slow_burn, severity FROM ({_OBSERVED_STATUS})"""
