"""DuckDB SQL equivalents of the queries in :mod:`logsieve.queries.records`."""

from logsieve.queries.terms_sql import is_ipv4, parse_iso_timestamp, number, format_utc

FIELDS = (
    '"timestamp", method, endpoint, status_code, response_time_ms, '
    "user_id, ip, session_id, user_agent"
)
PROCESSED_AT = format_utc("received_at", "%Y-%m-%dT%H:%M:%SZ")


def validate_sql(
    source_sql: str, max_latency: int = 60000, extra_endpoints: str = ""
) -> str:
    """Build SQL that adds a ``violations`` list and a ``rejection_reason`` string to each row."""

    def integer_check_sql(field: str, min_value: int, max_value: int) -> str:
        return f"""CASE WHEN {field} <> '' AND {number(field)} IS NULL
                THEN '{field}:invalid_integer'
            WHEN trunc({number(field)}) < {min_value} THEN '{field}:below_min'
            WHEN trunc({number(field)}) > {max_value} THEN '{field}:above_max' END"""

    return f"""
    SELECT *, list_filter([
        CASE WHEN coalesce("timestamp", '') = '' THEN 'timestamp:required'
            WHEN {parse_iso_timestamp('"timestamp"')} IS NULL THEN 'timestamp:invalid_datetime' END,
        {integer_check_sql("status_code", 100, 599)},
        {integer_check_sql("response_time_ms", 0, max_latency)},
        CASE WHEN user_id <> '' AND NOT regexp_full_match(user_id, 'usr_[a-z0-9]{{8}}')
            THEN 'user_id:pattern_mismatch' END,
        CASE WHEN ip <> '' AND NOT {is_ipv4("ip")} THEN 'ip:invalid_ipv4' END,
        CASE WHEN endpoint NOT IN
            ('', '/', '/login', '/checkout', '/api/data', '/admin' {extra_endpoints})
            THEN 'endpoint:enum_mismatch' END
    ], lambda v: v IS NOT NULL) AS violations,
    if(len(violations) = 0, 'valid', array_to_string(violations, ';')) AS rejection_reason
    FROM ({source_sql})"""


def revalidate_sql(source_sql: str) -> str:
    """Build the same SQL as :func:`validate_sql`, using the revised contract."""
    return validate_sql(source_sql, 200000, ", '/old-catalog'")


def deduplicate_sql(source_sql: str, id_column: str) -> str:
    """Build SQL that adds ``kept_id`` and ``kept_at`` by scanning each key in arrival order."""
    return f"""
    WITH RECURSIVE arrivals AS MATERIALIZED (
        SELECT *, dense_rank() OVER (ORDER BY user_id, "timestamp", endpoint) AS key_number,
            row_number() OVER (
                PARTITION BY user_id, "timestamp", endpoint ORDER BY received_at, {id_column}
            ) AS turn
        FROM ({source_sql})
    ), walk AS (
        SELECT key_number, turn, {id_column} AS kept_id, received_at AS kept_at
        FROM arrivals WHERE turn = 1
        UNION ALL
        SELECT a.key_number, a.turn,
            if(a.received_at >= kept_at + INTERVAL 30 MINUTE, a.{id_column}, kept_id),
            if(a.received_at >= kept_at + INTERVAL 30 MINUTE, a.received_at, kept_at)
        FROM walk JOIN arrivals a ON a.key_number = walk.key_number AND a.turn = walk.turn + 1
    )
    SELECT * EXCLUDE (key_number, turn) FROM arrivals JOIN walk USING (key_number, turn)"""


def geo_lookup_sql(source_sql: str) -> str:
    """Build SQL that enriches each row with ``country`` and ``is_vpn``."""
    octets = (
        f"try_cast(split_part(ip, '.', {n + 1}) AS int) * {256 ** (3 - n)}::bigint"
        for n in range(4)
    )
    return f"""
    SELECT *, (
        SELECT arg_max_null(g.country, ip_start) FROM geo_ranges g
        WHERE address BETWEEN ip_start AND ip_end
    ) AS country,
    coalesce(ip LIKE '10.%' OR ip LIKE '172.16.%' OR ip LIKE '192.168.%', false) AS is_vpn
    FROM (SELECT *, if({is_ipv4("ip")}, {" + ".join(octets)}, NULL) AS address FROM ({source_sql}))"""


def cast_and_route_sql(source_sql: str) -> str:
    """Build SQL that casts status and latency to numbers and adds the first matching ``lane``."""
    latency = number("response_time_ms")
    return f"""
    SELECT *, CASE WHEN status_code BETWEEN 400 AND 599 THEN 'error'
        WHEN response_time_ms > 1000 THEN 'slow'
        WHEN status_code < 400 AND response_time_ms <= 1000 THEN 'normal'
        ELSE 'unrouted' END AS lane
    FROM (
        SELECT * REPLACE (
            try_cast(trunc({number("status_code")}) AS int) AS status_code,
            if(isfinite({latency}), {latency}, NULL) AS response_time_ms
        ) FROM ({source_sql})
    )"""


def _header_sql(name: str) -> str:
    return f"list_filter(headers, lambda h: lower(h.name) = '{name}' AND h.value NOT NULL)[1].value"


_RECORDS = "FROM intake_records"
VALIDATED_RECORDS = validate_sql(_RECORDS)
DEDUP_RESULTS = deduplicate_sql(_RECORDS, "record_id")
VIOLATION_PAIRS = f"""
SELECT received_at, split_part(pair, ':', 1) AS field, split_part(pair, ':', 2) AS reason
FROM (SELECT received_at, unnest(violations) AS pair FROM ({VALIDATED_RECORDS}))"""

CLIENT_IDENTITIES = f"""
SELECT request_id,
    CASE WHEN {_header_sql("x-forwarded-for")} <> ''
        THEN trim(split_part({_header_sql("x-forwarded-for")}, ',', 1), ' ' || chr(9))
        ELSE coalesce(peer_ip, 'unknown') END AS ip,
    coalesce(
        nullif(
            list_filter(cookies, lambda c: c.name = 'session_id' AND c.value NOT NULL)[-1].value, ''
        ),
        nullif({_header_sql("x-session-id")}, ''),
        'anonymous-session'
    ) AS session_id,
    coalesce({_header_sql("x-user-id")}, 'usr_guest001') AS user_id,
    coalesce({_header_sql("user-agent")}, 'unknown') AS user_agent
FROM http_requests"""

REQUEST_LOG = f"""
SELECT request_id,
    replace({format_utc("finished_at", "%Y-%m-%dT%H:%M:%S.%f+00:00")}, '.000000', '') AS "timestamp",
    method, url_path AS endpoint, coalesce(status_code, 500) AS status_code,
    round_even(elapsed_ns / 10000, 0) / 100 AS response_time_ms,
    user_id, ip, session_id, user_agent
FROM http_requests JOIN ({CLIENT_IDENTITIES}) USING (request_id)"""

CONTRACT_RESULTS = f"""
SELECT record_id, rejection_reason, len(violations)::int AS violation_count
FROM ({VALIDATED_RECORDS})"""

VIOLATION_COUNTS = f"""
SELECT field, reason, count(*) AS violations,
    min(received_at) AS first_seen_at, max(received_at) AS last_seen_at
FROM ({VIOLATION_PAIRS}) GROUP BY ALL"""

QUARANTINED_RECORDS = f"""
SELECT record_id, {FIELDS}, rejection_reason, len(violations)::int AS violation_count,
    {format_utc("received_at", "%Y/%m/%d/%H")} AS folder
FROM ({VALIDATED_RECORDS}) WHERE len(violations) > 0"""

REPLAYED_RECORDS = f"""
SELECT record_id,
    CASE WHEN original.rejection_reason = 'valid' THEN 'accepted'
        WHEN revised.rejection_reason = 'valid' THEN 'recovered' ELSE 'quarantined' END AS state,
    original.rejection_reason AS first_reason, revised.rejection_reason AS current_reason
FROM ({VALIDATED_RECORDS}) original
JOIN ({revalidate_sql(_RECORDS)}) revised USING (record_id)"""

DEDUPLICATED_RECORDS = f"""
SELECT record_id, received_at, {FIELDS} FROM ({DEDUP_RESULTS}) WHERE kept_id = record_id"""

DUPLICATE_RECORDS = f"""
SELECT record_id, kept_id AS kept_record_id,
    (epoch_us(received_at) - epoch_us(kept_at)) / 1e6 AS gap_seconds,
    [{FIELDS}] IS DISTINCT FROM original AS differs
FROM ({DEDUP_RESULTS})
JOIN (SELECT record_id AS kept_id, [{FIELDS}] AS original {_RECORDS}) USING (kept_id)
WHERE kept_id <> record_id"""

GEO_ENRICHED_RECORDS = (
    f"SELECT record_id, ip, country, is_vpn FROM ({geo_lookup_sql(_RECORDS)})"
)

SERIALIZED_VALUES = f"""
SELECT record_id, {FIELDS}, country, is_vpn, '1.0' AS pipeline_version,
    {PROCESSED_AT} AS processed_at, 0 AS is_bot
FROM ({geo_lookup_sql(_RECORDS)})"""

CONFORMED_RECORDS = f"""
SELECT record_id, {FIELDS}, NULL::text AS country, NULL::boolean AS is_vpn,
    NULL::text AS pipeline_version, NULL::text AS processed_at, NULL::text AS lane,
    NULL::int AS is_bot, NULL::text AS rejection_reason
FROM ({cast_and_route_sql(_RECORDS)})"""

RECORD_LANES = f"""
WITH events AS ({cast_and_route_sql(_RECORDS)})
SELECT record_id, lane, true AS is_primary FROM events
UNION ALL
SELECT record_id, 'slow', false FROM events WHERE lane = 'error' AND response_time_ms > 1000"""

VALID_RECORDS = f"""
SELECT record_id, received_at, {FIELDS} FROM ({VALIDATED_RECORDS}) WHERE len(violations) = 0"""

_CLEAN_RECORDS = (
    f"FROM ({deduplicate_sql(VALID_RECORDS, 'record_id')}) WHERE kept_id = record_id"
)

COUNTRY_TRAFFIC = f"""
SELECT country, is_vpn, count(*) AS requests, count(DISTINCT nullif(ip, '')) AS clients,
    count(*) FILTER (status_code BETWEEN 400 AND 599) AS errors,
    count(*) FILTER (response_time_ms > 1000) AS slow, avg(response_time_ms) AS avg_latency
FROM ({geo_lookup_sql(cast_and_route_sql(_CLEAN_RECORDS))}) GROUP BY ALL"""
