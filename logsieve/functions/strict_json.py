"""Strict parsing of a single JSON object with ``from_json``.

By default, ``from_json`` tolerates some syntax errors, ignores trailing content and reformats
numbers. It would accept two concatenated log lines and turn ``1.50`` into ``1.5``.
"""

import re
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    format_string,
    from_json,
    get,
    lit,
    regexp_replace,
    replace,
    split,
    transform,
    when,
    xxhash64,
)

from logsieve.functions.text import is_full_match
from logsieve.schemas import Schema, to_ddl

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}

_REST_OF_STRING = r'[^"\\]*+(?:\\.[^"\\]*+)*+"'
_STRING = f'"{_REST_OF_STRING}'
_UNESCAPED_STRING = r'"[^"\\\x00-\x1f]*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"


def parse_object(
    text: Column, keys: Sequence[str], preprocess: Callable[[Column], Column]
) -> Column:
    """Parse ``keys`` into a struct of strings, or return null if ``text`` is not strict JSON.

    Duplicate keys resolve to the last value. ``preprocess`` is :func:`quote_numbers` or
    :func:`mark_strings`. Its output is wrapped in an array, followed by a checksum of the input.
    The checksum is parsed as the second element only if the input is exactly one JSON value.
    """
    checksum = xxhash64(text).cast("string")
    prefix = lit('{"values":[')
    suffix = concat(lit(',{"_seal":"'), checksum, lit('"}]}'))
    wrapped = concat(prefix, preprocess(text), suffix)
    fields_ddl = to_ddl(dict.fromkeys((*keys, "_seal"), "string"))
    parsed = from_json(
        wrapped,
        f"values array<struct<{fields_ddl}>>, damaged string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(document: Column) -> Column:
        values = document["values"]
        is_valid = document["damaged"].isNull() & (get(values, 1)["_seal"] == checksum)
        return when(is_valid, get(values, 0))

    # Bind the parsed document to a lambda variable so it is evaluated only once.
    return transform(array(parsed), unwrap)[0]


def quote_numbers(text: Column) -> Column:
    """Convert JSON numbers to sentinel-wrapped strings to preserve their original formatting."""
    number_pattern = rf"{_NUMBER}(?!\s*+:)"
    pattern = rf'\G((?:{_STRING}|(?!{number_pattern})[^"])*+)({number_pattern})'
    return regexp_replace(
        text, pattern, format_string('$1"%1$s$2%1$s"', _sentinel(text))
    )


def unquote_numbers(field: Column, text: Column) -> Column:
    """Undo :func:`quote_numbers` in a field parsed from ``text``, restoring the original numbers."""
    sentinel, quote = _sentinel(text), lit('"')
    return reduce(
        replace, (concat(quote, sentinel), concat(sentinel, quote), sentinel), field
    )


def mark_strings(text: Column) -> Column:
    """Prefix JSON string fields with a sentinel to distinguish ``"5"`` from ``5`` after parsing."""
    pattern = rf'\G((?:{_STRING}|[^":]++|:(?!\s*+"))*+:\s*+")({_REST_OF_STRING})'
    return regexp_replace(text, pattern, format_string("$1%s$2", _sentinel(text)))


def extract_marked_string(field: Column, text: Column) -> Column:
    """Strip the :func:`mark_strings` sentinel from a field, or return null for a non-string."""
    return when(field.startswith(_sentinel(text)), replace(field, _sentinel(text)))


def extract_marked_integer(field: Column) -> Column:
    """Cast a field parsed with :func:`mark_strings` to bigint, or return null for a non-integer."""
    return field.try_cast("bigint")


def split_compact(text: Column, schema: Schema) -> Column:
    """Split ``text`` on quotes if it is compact, escape-free JSON that exactly matches ``schema``.

    This fast path covers nearly all logger output at a third of the cost of full parsing.
    """
    field_patterns = (
        f'"{re.escape(key)}":{_UNESCAPED_STRING if dtype == "string" else _NUMBER}'
        for key, dtype in schema.items()
    )
    return when(
        is_full_match(text, r"\{" + ",".join(field_patterns) + r"\}"), split(text, '"')
    )


def extract_compact_members(tokens: Column, schema: Schema) -> dict[str, Column]:
    """Extract each field as a string from the output of :func:`split_compact`."""
    fields, key_index = {}, 1
    for key, dtype in schema.items():
        if dtype == "string":
            fields[key] = get(tokens, key_index + 2)
            key_index += 4
        else:
            fields[key] = btrim(get(tokens, key_index + 1), lit(":,}"))
            key_index += 2
    return fields


def _sentinel(text: Column) -> Column:
    """Build a sentinel from the hash of ``text`` wrapped in Unicode noncharacters.

    Including the hash prevents collisions with raw or escaped content in ``text``.
    """
    return concat(lit(chr(0xFDD0)), xxhash64(text).cast("string"), lit(chr(0xFDD1)))
