"""Convert text records to events: type casting, metadata, lane routing and canonical JSON."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    posexplode,
    struct,
    to_json,
    when,
)

from logsieve.functions.clock import iso_seconds
from logsieve.functions.text import parse_double, parse_int
from logsieve.schemas import EVENT_SCHEMA, LOGGED_FIELDS, Schema

PIPELINE_VERSION = "1.0"
SLOW_THRESHOLD_MS = 1000
UNROUTED = "unrouted"

_CANONICAL_KEYS = (
    *LOGGED_FIELDS,
    "country",
    "is_vpn",
    "pipeline_version",
    "processed_at",
    "is_bot",
)
_NUMERIC_PARSERS = {"int": parse_int, "double": parse_double}


def cast_numeric_columns(
    records: DataFrame, schema: Schema = EVENT_SCHEMA
) -> DataFrame:
    """Cast string columns that ``schema`` declares as numeric; invalid values become null."""
    return records.withColumns(
        {
            name: _NUMERIC_PARSERS[schema[name]](col(name))
            for name, dtype in records.dtypes
            if dtype == "string" and schema.get(name) in _NUMERIC_PARSERS
        }
    )


def with_metadata(records: DataFrame, version: str = PIPELINE_VERSION) -> DataFrame:
    """Add the pipeline version and processing time, and default ``is_bot`` to 0.

    The processing time is ``received_at`` rather than the current time, so reruns are reproducible.
    """
    label = col("is_bot") if "is_bot" in records.columns else lit(None)
    return records.withColumns(
        {
            "pipeline_version": lit(version),
            "processed_at": iso_seconds("received_at"),
            "is_bot": coalesce(label.try_cast("int"), lit(0)),
        }
    )


def canonical_json() -> Column:
    """Serialize an enriched record and its metadata as one JSON line, preserving null fields."""
    return to_json(struct(*_CANONICAL_KEYS), {"ignoreNullFields": "false"})


def is_error_event() -> Column:
    """Return whether a typed event has a client (4xx) or server (5xx) error status."""
    return col("status_code").between(400, 599)


def is_slow_event() -> Column:
    """Return whether a typed event's response time exceeds ``SLOW_THRESHOLD_MS``."""
    return col("response_time_ms") > SLOW_THRESHOLD_MS


def primary_lane() -> Column:
    """Return a typed event's first matching lane (error, slow, normal), or ``unrouted``."""
    return (
        when(is_error_event(), "error")
        .when(is_slow_event(), "slow")
        .when((col("status_code") < 400) & ~is_slow_event(), "normal")
        .otherwise(UNROUTED)
    )


def fan_out_lanes(events: DataFrame) -> DataFrame:
    """Return one row per event and matching ``lane``, flagging the first as ``is_primary``.

    Only the error and slow lanes can overlap.
    """
    lanes = when(is_error_event() & is_slow_event(), lit(["error", "slow"]))
    lanes = lanes.otherwise(array(primary_lane()))
    routed = events.drop("lane").select("*", posexplode(lanes).alias("_place", "lane"))
    return routed.withColumn("is_primary", col("_place") == 0).drop("_place")
