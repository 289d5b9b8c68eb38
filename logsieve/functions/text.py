"""Strict parsers for timestamps, numbers and IP addresses that return null on invalid input.

Spark's casts trim whitespace and accept values such as ``2026``, ``250d`` or ``NaN``, so each
parser validates the format of the entire string first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    floor,
    lit,
    nullif,
    overlay,
    regexp_extract,
    signum,
    substring_index,
    when,
)

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_SECONDS = r":\d\d(?:\.\d{1,9})?"
_OFFSET = r"Z|[+-]\d\d:\d\d"
_ISO_TIME = rf"\A{_DATE}(?:[T ](\d\d:\d\d(?:{_SECONDS})?)({_OFFSET})?)?\z"
_COMPLETE_ISO_TIME = rf"\A{_DATE}[T ]\d\d:\d\d{_SECONDS}(?:{_OFFSET})\z"

_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether all of ``text`` matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp. The time defaults to midnight and the offset to UTC."""
    time_part = regexp_extract(text, _ISO_TIME, 1)
    offset = regexp_extract(text, _ISO_TIME, 2)
    with_defaults = concat(
        text.substr(1, 10),
        lit("T"),
        overlay(lit("00:00:00"), time_part, 1),
        overlay(lit("Z"), offset, 1),
    )
    normalized = when(text.rlike(_COMPLETE_ISO_TIME), text).when(
        text.rlike(_ISO_TIME), with_defaults
    )
    return normalized.try_cast("timestamp")


def is_number(text: Column) -> Column:
    """Return whether ``text`` is a number, with optional sign, decimal point and exponent."""
    return is_full_match(text, _NUMBER)


def parse_double(text: Column) -> Column:
    """Parse ``text`` as a finite double."""
    number = text.try_cast("double")
    return when(is_number(text) & (F.abs(number) < float("inf")), number)


def parse_int(text: Column) -> Column:
    """Parse ``text`` as a 32-bit integer, truncating toward zero. Return null on overflow."""
    return when(is_number(text), text.try_cast("double").try_cast("int"))


def truncate(number: Column) -> Column:
    """Truncate ``number`` toward zero. Values beyond 64 bits saturate instead of failing."""
    return signum(number) * floor(F.abs(number))


def is_ipv4(text: Column) -> Column:
    """Return whether ``text`` is a dotted-decimal IPv4 address without leading zeros."""
    return is_full_match(text, rf"{_OCTET}(?:\.{_OCTET}){{3}}")


def parse_ipv4(text: Column) -> Column:
    """Convert an IPv4 address to its integer value."""
    ip_int = lit(0)
    for position in range(1, 5):
        octet = substring_index(substring_index(text, ".", position), ".", -1)
        ip_int = ip_int * 256 + octet.try_cast("smallint").cast("bigint")
    return when(is_ipv4(text), ip_int)


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))
