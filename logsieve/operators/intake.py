"""Assign each log line an outcome: stored as an event, or rejected by the first stage it fails.

Lines are labelled rather than filtered, so all outputs come from one table and counts reconcile.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from logsieve.execution import materialize_lookup
from logsieve.functions.clock import HOUR, window_start
from logsieve.operators import syslog
from logsieve.operators.contract import (
    EVENT_CONTRACT,
    Contract,
    is_rejected,
    with_violations,
)
from logsieve.operators.dedup import mark_duplicates
from logsieve.operators.events import (
    UNROUTED,
    primary_lane,
    with_metadata,
    cast_numeric_columns,
)
from logsieve.operators.geo import with_geo
from logsieve.schemas import LOGGED_FIELDS

OTHER_PROGRAM = "other_program"
NO_PAYLOAD = "no_payload"
MALFORMED_JSON = "malformed_json"
CONTRACT = "contract"
MISSING_KEYS = "missing_keys"
DUPLICATE = "duplicate"
STORED = "stored"

OUTCOMES = (
    OTHER_PROGRAM,
    NO_PAYLOAD,
    MALFORMED_JSON,
    CONTRACT,
    MISSING_KEYS,
    DUPLICATE,
    UNROUTED,
    STORED,
)

_NUMERIC_FIELDS = ("status_code", "response_time_ms")


def validate_lines(
    lines: DataFrame,
    contract: Contract = EVENT_CONTRACT,
    program: str | None = syslog.PROGRAM,
) -> DataFrame:
    """Parse and validate each line independently. ``outcome`` stays null for valid lines."""
    fields = tuple(dict.fromkeys((*LOGGED_FIELDS, *contract.fields)))
    validated = with_violations(
        syslog.with_fields(syslog.with_payload(lines), fields), contract
    )
    outcome = (
        _parse_failure_reason(program)
        .when(is_rejected(), CONTRACT)
        .when(syslog.missing_keys() != "", MISSING_KEYS)
    )
    labelled = validated.withColumn("outcome", outcome).withColumns(
        {
            "reason": when(has_outcome(CONTRACT), col("rejection_reason")).when(
                has_outcome(MISSING_KEYS), syslog.missing_keys()
            ),
            "numbers_as_sent": when(has_outcome(CONTRACT), struct(*_NUMERIC_FIELDS)),
        }
    )
    return _route_lines(labelled, "reason", "violations", "numbers_as_sent")


def validate_lines_leniently(
    lines: DataFrame, program: str | None = syslog.PROGRAM
) -> DataFrame:
    """Validate like :func:`validate_lines`, but skip the contract and missing-key checks.

    Unrouted lines are rejected here, which excludes them from deduplication.
    """
    parsed = syslog.with_fields(syslog.with_payload(lines))
    routed = _route_lines(parsed.withColumn("outcome", _parse_failure_reason(program)))
    unrouted = when(col("lane") == UNROUTED, UNROUTED)
    return routed.withColumn("outcome", coalesce("outcome", unrouted))


def assign_outcomes(validated: DataFrame) -> DataFrame:
    """Assign a final outcome to valid lines. Rejected lines are excluded from deduplication.

    ``validated`` is read several times and should be cached. Deduplication runs eagerly on the keys
    only, and the duplicate IDs are then joined back to the lines. A duplicate's ``kept_line_id``
    identifies the retained line.
    """
    marked = mark_duplicates(validated.filter(col("outcome").isNull()), "line_id")
    duplicates = materialize_lookup(
        marked.filter("is_duplicate").select("line_id", "kept_id")
    )
    is_duplicate = col("kept_id").isNotNull()
    outcome = when(is_duplicate, DUPLICATE).when(col("lane") == UNROUTED, UNROUTED)
    return (
        validated.join(duplicates, "line_id", "left")
        .withColumn("outcome", coalesce("outcome", outcome, lit(STORED)))
        .withColumn("kept_line_id", coalesce("kept_line_id", "kept_id"))
        .drop("kept_id")
    )


def has_outcome(*outcomes: str) -> Column:
    """Return whether a line's outcome is one of ``outcomes``."""
    return col("outcome").isin(*outcomes)


def build_enriched_events(classified: DataFrame, geo_index: DataFrame) -> DataFrame:
    """Convert accepted lines to enriched events, using the line ID as the event ID."""
    events = with_metadata(with_geo(classified.filter(has_outcome(STORED)), geo_index))
    return events.withColumnsRenamed(
        {"line_id": "event_id", "received_at": "landed_at"}
    )


def get_contract_rejects(validated: DataFrame) -> DataFrame:
    """Return lines rejected by the contract, as text records with their violations."""
    raw_values = {name: col("numbers_as_sent")[name] for name in _NUMERIC_FIELDS}
    rejects = validated.filter(has_outcome(CONTRACT)).withColumns(raw_values)
    return rejects.withColumnsRenamed(
        {"line_id": "record_id", "reason": "rejection_reason"}
    )


def dead_letters(classified: DataFrame) -> DataFrame:
    """Return the program's rejects with stage, reason and, for duplicates, the retained line ID."""
    return classified.filter(~has_outcome(STORED, OTHER_PROGRAM)).select(
        "line_id",
        "received_at",
        col("outcome").alias("stage"),
        coalesce("reason", "outcome").alias("reason"),
        "kept_line_id",
        "payload",
    )


def count_outcomes_by_hour(classified: DataFrame) -> DataFrame:
    """Count lines per arrival hour, in total and by outcome."""
    return classified.groupBy(
        window_start("received_at", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("received"),
        *(count_if(has_outcome(outcome)).alias(outcome) for outcome in OUTCOMES),
    )


def _parse_failure_reason(program: str | None) -> Column:
    return (
        when(~syslog.matches_program(program), OTHER_PROGRAM)
        .when(col("payload").isNull(), NO_PAYLOAD)
        .when(~col("is_json"), MALFORMED_JSON)
    )


def _route_lines(labelled: DataFrame, *extra_cols: str) -> DataFrame:
    return cast_numeric_columns(labelled).select(
        "line_id",
        "received_at",
        coalesce("payload", "line").alias("payload"),
        *LOGGED_FIELDS,
        primary_lane().alias("lane"),
        "outcome",
        lit(None).cast("bigint").alias("kept_line_id"),
        *extra_cols,
    )
