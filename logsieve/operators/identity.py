"""Derive client identity and log record fields from HTTP requests."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    btrim,
    coalesce,
    col,
    get,
    lit,
    substring_index,
    try_element_at,
)

from logsieve.functions.clock import iso_micros
from logsieve.functions.text import is_full_match, null_if_empty

# Default values logged for unidentified clients.
ANONYMOUS_SESSION = "anonymous-session"
GUEST_USER = "usr_guest001"
UNKNOWN = "unknown"


def _get_header(name: str) -> Column:
    """Return a header's first non-null value, matching its name case-insensitively (ASCII only)."""
    matches = F.filter(
        "headers",
        lambda entry: is_full_match(entry["name"], f"(?i){re.escape(name)}")
        & entry["value"].isNotNull(),
    )
    return get(matches, 0)["value"]


def _get_cookie(name: str) -> Column:
    """Return a cookie's last non-null value."""
    matches = F.filter(
        "cookies", lambda entry: (entry["name"] == name) & entry["value"].isNotNull()
    )
    return try_element_at(matches, lit(-1))["value"]


def with_client_identity(requests: DataFrame) -> DataFrame:
    """Add non-null ``ip``, ``session_id``, ``user_id`` and ``user_agent`` columns.

    The peer is usually a proxy, so the first ``X-Forwarded-For`` hop takes precedence.
    """
    forwarded = null_if_empty(_get_header("x-forwarded-for"))
    first_hop = btrim(substring_index(forwarded, ",", 1), lit(" \t"))
    session_ids = null_if_empty(_get_cookie("session_id")), null_if_empty(
        _get_header("x-session-id")
    )
    return requests.withColumns(
        {
            "ip": coalesce(first_hop, "peer_ip", lit(UNKNOWN)),
            "session_id": coalesce(*session_ids, lit(ANONYMOUS_SESSION)),
            "user_id": coalesce(_get_header("x-user-id"), lit(GUEST_USER)),
            "user_agent": coalesce(_get_header("user-agent"), lit(UNKNOWN)),
        }
    )


def with_logged_fields(requests: DataFrame) -> DataFrame:
    """Add the nine logged fields. A request whose handler crashed is logged with status 500."""
    # Use decimal arithmetic so that ties are exact and round half to even.
    elapsed_ms = col("elapsed_ns").cast("decimal(19,0)") / 1_000_000
    return with_client_identity(requests).withColumns(
        {
            "timestamp": iso_micros("finished_at"),
            "endpoint": col("url_path"),
            "status_code": coalesce("status_code", lit(500)),
            "response_time_ms": bround(elapsed_ms, 2).cast("double"),
        }
    )
