"""DuckDB SQL equivalents of the queries in :mod:`logsieve.queries.lines`."""

from logsieve.queries.records_sql import (
    FIELDS,
    PROCESSED_AT,
    validate_sql,
    deduplicate_sql,
    geo_lookup_sql,
    revalidate_sql,
    cast_and_route_sql,
)
from logsieve.queries.terms_sql import (
    JSON_STRING,
    hour_partition_path,
    is_strict_json_object,
    last_json_value,
    window,
)
from logsieve.queries.traffic_sql import rule_based_scores_sql, with_event_time_sql
from logsieve.schemas import LOGGED_FIELDS


def _field_sql(name: str) -> str:
    json_value = last_json_value("document", name)
    text_value = last_json_value("spelled", name)
    return f"""if({json_value}[1] IN ('{{', '['), {json_value}, {text_value}) AS "{name}" """


def _assign_outcomes_sql(source_sql: str) -> str:
    """Build SQL that adds ``outcome`` to lines whose failing stage, if any, is in ``failed``."""
    return f"""
    WITH screened AS MATERIALIZED ({source_sql})
    SELECT screened.*, CASE WHEN screened.failed IS NOT NULL THEN screened.failed
        WHEN kept_id <> line_id THEN 'duplicate'
        WHEN screened.lane = 'unrouted' THEN 'unrouted' ELSE 'stored' END AS outcome,
        nullif(kept_id, line_id) AS kept_line_id
    FROM screened
    LEFT JOIN ({deduplicate_sql("FROM screened WHERE failed IS NULL", "line_id")}) USING (line_id)"""


PAYLOADS = r"""
SELECT line_id, nullif(regexp_extract(line, '(?s)(\{.*\})(?:\r?\n)?\z', 1), '') AS payload
FROM syslog_lines WHERE split_part(line, ' ', 4) = 'webapp'"""

_PARSED = rf"""
SELECT line_id, received_at, line, payload, document IS NOT NULL AS is_json,
    {", ".join(map(_field_sql, LOGGED_FIELDS))},
    coalesce(array_to_string(list_filter(
        ['timestamp', 'method', 'endpoint', 'status_code', 'response_time_ms', 'user_id', 'ip'],
        lambda k: NOT list_contains(json_keys(document), k)
    ), ','), '') AS missing_keys
FROM (
    SELECT *, if({is_strict_json_object("payload")}, payload, NULL) AS document,
        regexp_replace(document, '({JSON_STRING}\s*:\s*)(-?\d[\d.eE+-]*)', '\1"\2"', 'g') AS spelled
    FROM syslog_lines JOIN ({PAYLOADS}) USING (line_id)
)"""

PAYLOAD_FIELDS = (
    f"SELECT line_id, is_json, {FIELDS} FROM ({_PARSED}) WHERE payload IS NOT NULL"
)

MISSING_KEYS = f"""
SELECT line_id, missing_keys = '' AS has_keys, missing_keys FROM ({_PARSED}) WHERE is_json"""

LINE_OUTCOMES = _assign_outcomes_sql(f"""
SELECT *, CASE WHEN payload IS NULL THEN 'no_payload' WHEN NOT is_json THEN 'malformed_json'
    WHEN len(violations) > 0 THEN 'contract' WHEN missing_keys <> '' THEN 'missing_keys'
END AS failed
FROM ({cast_and_route_sql(validate_sql(_PARSED))})""")

LINES_BY_DAILY_LOAD = f"""
SELECT line_id,
    {window("(received_at - INTERVAL 12 HOUR)", 86400)} + INTERVAL 12 HOUR AS load_start,
    outcome, kept_line_id
FROM ({LINE_OUTCOMES})"""

_REPLAY_OUTCOMES = _assign_outcomes_sql(f"""
SELECT *, CASE WHEN len(violations) > 0 THEN 'contract' WHEN missing_keys <> '' THEN 'missing_keys'
    WHEN EXISTS (
        FROM first_run claim
        WHERE claim.outcome IN ('stored', 'unrouted')
            AND claim.user_id IS NOT DISTINCT FROM held.user_id
            AND claim."timestamp" IS NOT DISTINCT FROM held."timestamp"
            AND claim.endpoint IS NOT DISTINCT FROM held.endpoint
            AND abs(epoch_us(claim.received_at) - epoch_us(held.received_at)) < 1800000000
    ) THEN 'duplicate'
END AS failed
FROM ({cast_and_route_sql(revalidate_sql(_PARSED))}) held
WHERE line_id IN (SELECT line_id FROM first_run WHERE outcome = 'contract')""")

RECOVERED_LINES = f"""
WITH first_run AS MATERIALIZED ({LINE_OUTCOMES}), both_runs AS MATERIALIZED (
    SELECT *, false AS was_quarantined FROM first_run WHERE outcome <> 'contract'
    UNION ALL
    SELECT *, true FROM ({_REPLAY_OUTCOMES})
), events AS (
    SELECT line_id, lane, country, {hour_partition_path("received_at")} AS folder, anomaly_score
    FROM ({rule_based_scores_sql(with_event_time_sql(geo_lookup_sql("FROM both_runs WHERE outcome = 'stored'")))})
)
SELECT line_id, was_quarantined, outcome, events.lane, country,
    if(outcome = 'contract', rejection_reason, NULL) AS rejection_reason, folder, anomaly_score
FROM both_runs LEFT JOIN events USING (line_id)"""

INGESTED_EVENTS = f"""
SELECT line_id, {FIELDS}, country, is_vpn, '1.0' AS pipeline_version,
    {PROCESSED_AT} AS processed_at, lane, 0 AS is_bot, {hour_partition_path("received_at")} AS folder
FROM ({geo_lookup_sql(LINE_OUTCOMES)}) WHERE outcome = 'stored'"""

_ROUTABLE = f"FROM ({cast_and_route_sql(_PARSED)}) WHERE is_json AND lane <> 'unrouted'"

LENIENTLY_INGESTED_EVENTS = f"""
SELECT line_id, {FIELDS}, country, is_vpn, lane, {hour_partition_path("received_at")} AS folder
FROM ({geo_lookup_sql(deduplicate_sql(_ROUTABLE, "line_id"))}) WHERE kept_id = line_id"""

DEAD_LETTERS = f"""
SELECT line_id, outcome AS stage,
    CASE outcome WHEN 'contract' THEN rejection_reason WHEN 'missing_keys' THEN missing_keys
        ELSE outcome END AS reason,
    coalesce(payload, line) AS payload
FROM ({LINE_OUTCOMES}) WHERE outcome <> 'stored'"""

HOURLY_OUTCOME_COUNTS = f"""
SELECT {window("received_at", 3600)} AS hour_start, count(*) AS received,
    count(*) FILTER (outcome IS NULL) AS other_program,
    count(*) FILTER (outcome = 'no_payload') AS no_payload,
    count(*) FILTER (outcome = 'malformed_json') AS malformed_json,
    count(*) FILTER (outcome = 'contract') AS contract,
    count(*) FILTER (outcome = 'missing_keys') AS missing_keys,
    count(*) FILTER (outcome = 'duplicate') AS duplicate,
    count(*) FILTER (outcome = 'unrouted') AS unrouted,
    count(*) FILTER (outcome = 'stored') AS stored
FROM syslog_lines LEFT JOIN (SELECT line_id, outcome FROM ({LINE_OUTCOMES})) USING (line_id)
GROUP BY ALL"""

INGESTED_ALERTS = f"""
SELECT line_id, event_time, user_id, ip, endpoint, country, lane, anomaly_score
FROM ({rule_based_scores_sql(with_event_time_sql(INGESTED_EVENTS))}) WHERE anomaly_score > 0.8"""
