"""DuckDB SQL equivalents of the queries in :mod:`logsieve.queries.scores`."""

from logsieve.queries.terms_sql import (
    hour_partition_path,
    is_strict_json_object,
    last_json_value,
    format_utc,
)
from logsieve.queries.traffic_sql import with_event_time_sql
from logsieve.schemas import SCORED_EVENT_SCHEMA

SCORE_BIN = "least(floor(10 * least(greatest(anomaly_score, 0), 1)), 9)::int"
FOLDER_VERSION = r"try_cast(regexp_extract(object_path, '^v(\d{1,9})/', 1) AS int)"
JENSEN_SHANNON_DISTANCE = """sqrt(greatest(0, sum(
    if(p > 0, p * ln(2 * p / (p + q)), 0) + if(q > 0, q * ln(2 * q / (p + q)), 0)
)) / 2)"""

_ROW_FAILURE_CONDITIONS = {
    "not_null_user_id": "user_id IS NULL",
    "not_null_ip": "ip IS NULL",
    "not_null_status_code": "status_code IS NULL",
    "range_anomaly_score": "anomaly_score NOT BETWEEN 0 AND 1",
    "range_bot_score": "bot_score NOT BETWEEN 0 AND 1",
    "range_status_code": "status_code NOT BETWEEN 100 AND 599",
    "length_user_id": "length(user_id) NOT BETWEEN 8 AND 20",
    "score_reaches_threshold": "coalesce(anomaly_score < if(status_code >= 400, 0.3, 0), true)",
    "error_implies_anomaly": "status_code >= 400 AND anomaly_score <= 0.3",
}


def _suite_results_sql(source_sql: str, group_by: str = "") -> str:
    """Build SQL for one row per group and expectation. ``group_by`` is empty or ends in a comma."""
    result_exprs = {
        name: (f"count(*) FILTER ({condition})", "failing_rows = 0")
        for name, condition in _ROW_FAILURE_CONDITIONS.items()
    }
    for column in ("timestamp", "anomaly_score", "bot_score", "country"):
        result_exprs[f"exists_{column}"] = ("NULL::bigint", f'count("{column}") >= 0')
    result_exprs["table_size"] = ("NULL::bigint", "count(*) BETWEEN 50 AND 50000")
    selects = (
        f"""SELECT {group_by} '{name}' AS expectation, count(*) AS row_count, {failure_count} AS failing_rows,
            {success} AS success FROM validated GROUP BY {group_by} ()"""
        for name, (failure_count, success) in result_exprs.items()
    )
    return f"WITH validated AS MATERIALIZED ({source_sql}) " + " UNION ALL ".join(
        selects
    )


def _manifest_value_sql(key: str, json_types: str) -> str:
    value = last_json_value("document", key, "json_extract")
    return f"if(json_type({value}) IN ({json_types}), {value} ->> '$', NULL)"


_BATCH_RESULTS = _suite_results_sql("FROM scored_events", "batch_id,")
_BATCH_FINISH_TIMES = (
    "SELECT batch_id, max(scored_at) AS finished_at FROM scored_events GROUP BY ALL"
)
_MANIFESTS = f"""
SELECT model_version, true AS has_manifest,
    {_manifest_value_sql("anomaly_mode", "'VARCHAR'")} AS anomaly_mode,
    coalesce({_manifest_value_sql("rows_since_retrain", "'BIGINT', 'UBIGINT'")}::bigint, 0)
        AS rows_since_retrain,
    {_manifest_value_sql("batch_training_rows", "'BIGINT', 'UBIGINT'")}::bigint AS batch_training_rows
FROM (
    SELECT {FOLDER_VERSION} AS model_version, if({is_strict_json_object("body")}, body, NULL) AS document
    FROM model_objects WHERE object_path = 'v' || model_version || '/manifest.json'
)
WHERE document IS NOT NULL"""

STORED_BATCH_TOTALS = f"""
SELECT {hour_partition_path("scored_at")} AS folder, batch_id, count(*) AS row_count,
    count(DISTINCT event_id) AS event_count, sum(anomaly_score) AS score_sum
FROM (SELECT DISTINCT * FROM scored_events) GROUP BY ALL"""

UPSERTED_ALERTS = """
SELECT event_id, batch_id, user_id, ip, response_time_ms, anomaly_score, bot_score,
    predicted_latency, model_version
FROM scored_events WHERE anomaly_score > 0.8
QUALIFY rank() OVER (PARTITION BY event_id ORDER BY batch_id DESC, anomaly_score DESC) = 1"""

RUN_METRICS = f"""
SELECT batch_id, count(*) AS row_count,
    count(*) FILTER ({" OR ".join(f'"{name}" IS NULL' for name in SCORED_EVENT_SCHEMA)}) AS with_null,
    count(*) FILTER (anomaly_score > 0.8) AS alerts
FROM scored_events GROUP BY ALL"""

ALERT_EPISODES = f"""
SELECT ip, min(event_time) AS started_at, max(event_time) AS ended_at,
    count(DISTINCT event_id) AS alerts, max(anomaly_score) AS peak_score
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ip ORDER BY event_time) AS episode
    FROM (
        SELECT *, event_time - INTERVAL 15 MINUTE
            > lag(event_time) OVER (PARTITION BY ip ORDER BY event_time) AS opens
        FROM ({with_event_time_sql("FROM scored_events WHERE anomaly_score > 0.8 AND ip IS NOT NULL")})
    )
)
GROUP BY ip, episode"""

PRECISION_BY_THRESHOLD = """
WITH peaks AS (SELECT event_id, max(anomaly_score) AS peak FROM scored_events GROUP BY ALL),
verdicts AS (
    SELECT event_id, last(confirmed ORDER BY reviewed_at, review_id) AS upheld
    FROM alert_reviews WHERE confirmed IS NOT NULL GROUP BY ALL
)
SELECT threshold_percent, count(peak) AS flagged, count(upheld) AS reviewed,
    count(*) FILTER (upheld) AS confirmed, confirmed / nullif(reviewed, 0) AS precision_ratio
FROM (SELECT unnest([50, 60, 70, 80, 90]) AS threshold_percent)
LEFT JOIN peaks ON peak > threshold_percent / 100
LEFT JOIN verdicts USING (event_id)
GROUP BY threshold_percent"""

SUITE_RESULTS = _suite_results_sql("FROM scored_events")

_FIRST_ROWS = """
SELECT batch_id, * EXCLUDE (batch_id) FROM scored_events ORDER BY ALL NULLS FIRST LIMIT 50000"""

CAPPED_SUITE_RESULTS = f"""
SELECT expectation, row_count, (SELECT count(*) FROM scored_events) - row_count AS skipped_rows,
    failing_rows, success
FROM ({_suite_results_sql(_FIRST_ROWS)})"""

BATCH_QUALITY = f"""
SELECT batch_id, row_count, count(*)::int AS evaluated,
    count(*) FILTER (NOT success)::int AS failed,
    failed / evaluated AS failed_share,
    max(failing_rows) FILTER (expectation = 'error_implies_anomaly') AS unflagged_errors,
    bool_and(success) AS success
FROM ({_BATCH_RESULTS}) GROUP BY batch_id, row_count"""

FAILING_EVENTS = " UNION ALL ".join(
    f"""SELECT batch_id, event_id, '{name}' AS expectation, count(*) AS failing_rows
    FROM scored_events WHERE {condition} GROUP BY batch_id, event_id"""
    for name, condition in _ROW_FAILURE_CONDITIONS.items()
)

QUALITY_REPORTS = f"""
SELECT batch_id, expectation, row_count, failing_rows, success,
    {format_utc("finished_at", "%Y/%m/%d/%H")} AS folder
FROM ({_BATCH_RESULTS}) JOIN ({_BATCH_FINISH_TIMES}) USING (batch_id)"""

BATCH_AUDIT = f"""
SELECT batch_id, model_version, count(*) AS row_count, anomaly_mode, batch_training_rows,
    {format_utc("finished_at", "%Y/%m/%d/%H/validation-%Y%m%dT%H%M%S.json")} AS report_path
FROM scored_events JOIN ({_BATCH_FINISH_TIMES}) USING (batch_id)
LEFT JOIN ({_MANIFESTS}) USING (model_version)
GROUP BY ALL"""

MODEL_CATALOG = f"""
SELECT model_version, files, size_bytes,
    rank() OVER (ORDER BY model_version DESC)::int AS recency_rank,
    manifest.has_manifest IS NOT NULL AS has_manifest, anomaly_mode, rows_since_retrain,
    model_version IS NOT DISTINCT FROM max(manifest.model_version) OVER () AS is_current
FROM (
    SELECT {FOLDER_VERSION} AS model_version, count(*) AS files,
        sum(size_bytes)::bigint AS size_bytes
    FROM model_objects WHERE model_version IS NOT NULL GROUP BY ALL
)
LEFT JOIN ({_MANIFESTS}) manifest USING (model_version)"""

SCORE_HISTOGRAMS = f"""
WITH scores AS (
    SELECT model_version, {SCORE_BIN} AS bin, anomaly_score FROM scored_events
    WHERE model_version IS NOT NULL AND anomaly_score IS NOT NULL
),
versions AS (SELECT model_version, count(*) AS total FROM scores GROUP BY ALL)
SELECT model_version, bin, count(anomaly_score) AS row_count, row_count / total AS share
FROM (SELECT *, unnest(range(10))::int AS bin FROM versions)
LEFT JOIN scores USING (model_version, bin)
GROUP BY model_version, bin, total"""

DECAY_BY_VERSION = f"""
SELECT model_version, previous_version, {JENSEN_SHANNON_DISTANCE} AS distance,
    if(distance > 0.15, 'critical', 'healthy') AS severity
FROM (
    SELECT model_version, lag(model_version) OVER same_bin AS previous_version,
        share AS p, lag(share) OVER same_bin AS q
    FROM ({SCORE_HISTOGRAMS}) WINDOW same_bin AS (PARTITION BY bin ORDER BY model_version)
)
WHERE previous_version IS NOT NULL GROUP BY model_version, previous_version"""

ACCURACY_BY_VERSION = """
WITH pairs AS (
    SELECT model_version, avg((sign(robot.bot_score - person.bot_score) + 1) / 2) AS bot_auc
    FROM scored_events robot JOIN scored_events person USING (model_version)
    WHERE robot.is_bot = 1 AND person.is_bot = 0 GROUP BY ALL
)
SELECT model_version,
    count(*) FILTER (is_bot = 1 AND bot_score >= 0.7) AS true_positives,
    count(*) FILTER (is_bot = 0 AND bot_score >= 0.7) AS false_positives,
    count(*) FILTER (is_bot = 1 AND bot_score < 0.7) AS false_negatives,
    count(*) FILTER (is_bot = 0 AND bot_score < 0.7) AS true_negatives,
    bot_auc, avg(abs(predicted_latency - response_time_ms)) AS latency_mae,
    sqrt(avg((predicted_latency - response_time_ms) ** 2)) AS latency_rmse
FROM scored_events LEFT JOIN pairs USING (model_version)
WHERE model_version IS NOT NULL GROUP BY ALL"""
