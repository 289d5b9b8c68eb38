"""Extract JSON payloads from syslog frames and parse them into string fields."""

import operator
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    json_object_keys,
    lit,
    octet_length,
    substr,
    substring_index,
    when,
)

from logsieve.execution import compute_once
from logsieve.functions.strict_json import (
    extract_compact_members,
    parse_object,
    quote_numbers,
    split_compact,
    unquote_numbers,
)
from logsieve.schemas import LOG_SCHEMA, LOGGED_FIELDS

PROGRAM = "webapp"

# Keys that must be present in every payload; their values may be null.
REQUIRED_KEYS = (
    "timestamp",
    "method",
    "endpoint",
    "status_code",
    "response_time_ms",
    "user_id",
    "ip",
)


def matches_program(program: str | None = PROGRAM) -> Column:
    """Check whether the RFC 5424 APP-NAME of ``line`` is ``program``. ``None`` matches any line."""
    if program is None:
        return lit(True)
    return col("line").rlike(rf"\A(?:[^ ]*+ ){{3}}{re.escape(program)}(?: |\z)")


def with_payload(lines: DataFrame) -> DataFrame:
    """Add ``payload``: the text from the first ``{`` to a line-ending ``}``, or null if absent."""
    line = col("line")
    header_length = octet_length(substring_index(line, "{", 1))
    newline_length = (
        when(line.endswith("}"), 0)
        .when(line.endswith("}\n"), 1)
        .when(line.endswith("}\r\n"), 2)
    )
    # Use byte offsets, because finding a character position requires decoding the whole line.
    payload_length = octet_length(line) - header_length - newline_length
    payload = when(
        payload_length > 0,
        substr(line.cast("binary"), header_length + 1, payload_length).cast("string"),
    )
    return compute_once(lines, payload=payload)


def with_fields(
    payloads: DataFrame, fields: Sequence[str] = LOGGED_FIELDS
) -> DataFrame:
    """Add ``is_json`` and the top-level ``fields`` as strings, preserving their original text.

    The fields are null unless the payload is exactly one strict JSON object.
    """
    payload, compact_parts, members = map(col, ("payload", "_pieces", "_members"))
    fallback_members = when(
        compact_parts.isNull(), parse_object(payload, fields, quote_numbers)
    )
    parsed = compute_once(payloads, _pieces=split_compact(payload, LOG_SCHEMA))
    parsed = compute_once(parsed, _members=fallback_members)

    compact_members = extract_compact_members(compact_parts, LOG_SCHEMA)
    columns = {"is_json": compact_parts.isNotNull() | members.isNotNull()}
    for name in fields:
        fallback_value = unquote_numbers(members[name], payload)
        columns[name] = coalesce(compact_members.get(name, lit(None)), fallback_value)
    return compute_once(parsed, **columns).drop("_pieces", "_members")


def missing_keys(required: Sequence[str] = REQUIRED_KEYS) -> Column:
    """Return the ``required`` parsed fields whose keys are not in the payload, comma-separated."""
    # Only a null field can indicate a missing key, so few payloads are parsed a second time.
    any_null = reduce(operator.or_, (col(name).isNull() for name in required))
    missing = array_except(lit(list(required)), json_object_keys("payload"))
    return when(any_null, array_join(missing, ",")).otherwise("")
