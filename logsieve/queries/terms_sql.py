"""Shared DuckDB SQL expression builders for string parsing and timestamp handling."""

_DATE = r"\d{4}-\d\d-\d\d"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_OFFSET = r"Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
_ISO_TIME = rf"({_DATE})(?:[T ]({_HOUR_MINUTE})(?:(:[0-5]\d)(?:(\.\d{{1,6}})\d{{0,3}})?)?({_OFFSET})?)?"
_NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_OCTET = r"(0|[1-9]\d?|1\d\d|2[0-4]\d|25[0-5])"
JSON_STRING = r'"(?:[^"\\]|\\.)*"'


def parse_iso_timestamp(text: str) -> str:
    """Parse an ISO 8601 string as a timestamp, or null if invalid."""

    def extract(group: int, default: str) -> str:
        return f"coalesce(nullif(regexp_extract({text}, '{_ISO_TIME}', {group}), ''), '{default}')"

    normalized = f"{extract(1, '')} || ' ' || {extract(2, '00:00')} || {extract(3, ':00')} || {extract(4, '')}"
    return f"""CASE WHEN regexp_full_match({text}, '{_ISO_TIME}') AND {text} NOT LIKE '0000%'
        THEN try_cast({normalized} || {extract(5, "Z")} AS timestamptz) END"""


def number(text: str) -> str:
    """Parse a decimal string as a double, or null if invalid. The result may be infinite."""
    return f"CASE WHEN regexp_full_match({text}, '{_NUMBER}') THEN try_cast({text} AS double) END"


def is_ipv4(text: str) -> str:
    """Check whether a string is a valid IPv4 address."""
    return rf"regexp_full_match({text}, '{_OCTET}(\.{_OCTET}){{3}}')"


def is_strict_json_object(text: str) -> str:
    """Check for a single JSON object, rejecting the trailing commas and NaN that DuckDB allows."""
    masked_json = f"regexp_replace({text}, '{JSON_STRING}|true|false|null', '0', 'g')"
    return rf"""coalesce(json_valid({text}) AND regexp_matches({text}, '^\s*\{{')
        AND NOT regexp_matches({masked_json}, ',\s*[\]}}]|[a-df-zA-DF-Z]'), false)"""


def last_json_value(
    document: str, key: str, extract_fn: str = "json_extract_string"
) -> str:
    """Extract the value of a top-level key, using the last occurrence if it is duplicated."""
    position = f"list_position(list_reverse(json_keys({document})), '{key}')"
    return f"list_reverse({extract_fn}({document}, '$.*'))[{position}]"


def window(timestamp: str, seconds: int) -> str:
    """Return the start of the epoch-aligned tumbling window that contains a timestamp."""
    return f"to_timestamp(floor(epoch({timestamp}) / {seconds}) * {seconds})"


def format_utc(timestamp: str, pattern: str) -> str:
    """Format a timestamp in UTC."""
    return f"strftime(make_timestamp(epoch_us({timestamp})), '{pattern}')"


def hour_partition_path(timestamp: str) -> str:
    """Return the hourly partition path for a timestamp."""
    return format_utc(timestamp, "year=%Y/month=%m/day=%d/hour=%H")
