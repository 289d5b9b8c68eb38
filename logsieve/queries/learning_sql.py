"""DuckDB SQL equivalents of the exact queries in :mod:`logsieve.queries.learning`."""

from logsieve.queries.terms_sql import window
from logsieve.queries.traffic_sql import EVENTS, NORMALIZED_EVENTS, WINDOW_FEATURES


def _vocabulary_sql(source_sql: str) -> str:
    return f"""
    SELECT feature, category,
        row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category)::int - 1
            AS category_index,
        count(*) AS row_count
    FROM (
        SELECT unnest(['endpoint', 'http_method']) AS feature,
            unnest([coalesce(endpoint, '/unknown'), coalesce(method, 'UNKNOWN')]) AS category
        FROM ({source_sql})
    )
    GROUP BY feature, category"""


CATEGORY_INDEXES = _vocabulary_sql(EVENTS)

_BEFORE_LAST_DAY = f"""
FROM ({EVENTS}) WHERE landed_at < (SELECT {window("max(landed_at)", 86400)} FROM raw_events)"""

MODEL_INPUTS = f"""
WITH known AS ({_vocabulary_sql(_BEFORE_LAST_DAY)}),
endpoints AS (FROM known WHERE feature = 'endpoint'),
methods AS (FROM known WHERE feature = 'http_method'),
indexed AS (
    SELECT events.*,
        (SELECT count(*) FROM endpoints) AS n_endpoints,
        (SELECT count(*) FROM methods) AS n_methods,
        endpoints.category_index AS known_endpoint, methods.category_index AS known_method
    FROM ({NORMALIZED_EVENTS}) events
    LEFT JOIN endpoints ON endpoints.category = endpoint
    LEFT JOIN methods ON methods.category = http_method
)
SELECT event_id, coalesce(known_endpoint, n_endpoints)::int AS endpoint_index,
    coalesce(known_method, n_methods)::int AS method_index,
    [hour_of_day, day_of_week, is_weekend]
    || [req_per_minute_per_ip, error_rate_5min, avg_latency_15min]
    || list_transform(range(n_endpoints + 1), lambda i: (i = endpoint_index)::double)
    || list_transform(range(n_methods + 1), lambda i: (i = method_index)::double) AS features
FROM indexed JOIN ({WINDOW_FEATURES}) USING (event_id)"""

BATCH_SIZES = f"""
SELECT {window("landed_at", 30)} AS batch_start, count(*) AS row_count
FROM ({EVENTS}) GROUP BY ALL"""
