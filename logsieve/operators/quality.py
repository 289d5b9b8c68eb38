"""Data-quality suites. Each suite runs as a single aggregation, per table or per batch.

Validation reports failures instead of raising: an expectation on a missing column simply fails.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    size,
    struct,
    try_divide,
    when,
)

from logsieve.operators.percentiles import ACCURACY, RANK_MARGIN
from logsieve.schemas import RESULTS_TYPE, quoted

MAX_VALIDATION_ROWS = 50_000


@dataclass(frozen=True)
class Expectation:
    """A check that ``columns`` exist, no row matches ``fails_when``, and ``holds`` is true.

    Both conditions are Spark SQL; ``holds`` is an aggregate expression. A row passes when
    ``fails_when`` is null, so null values pass unless the condition explicitly tests for them.
    """

    name: str
    columns: tuple[str, ...] = ()
    fails_when: str | None = None
    holds: str = "true"


Suite = Sequence[Expectation]


def _out_of_range_sql(
    expr: str, min_value: float | None, max_value: float | None
) -> str:
    bounds = {"<": min_value, ">": max_value}
    predicates = [
        f"{expr} {op} {bound}" for op, bound in bounds.items() if bound is not None
    ]
    return " OR ".join(predicates) or "false"


def exists(column: str) -> Expectation:
    """Expect ``column`` to exist."""
    return Expectation(f"exists_{column}", (column,))


def not_null(column: str) -> Expectation:
    """Expect ``column`` to contain no nulls."""
    return Expectation(f"not_null_{column}", (column,), f"{quoted(column)} IS NULL")


def between(
    column: str, min_value: float | None = None, max_value: float | None = None
) -> Expectation:
    """Expect the values of ``column`` to be within the inclusive bounds."""
    return Expectation(
        f"range_{column}",
        (column,),
        _out_of_range_sql(quoted(column), min_value, max_value),
    )


def length_between(
    column: str, min_value: int | None = None, max_value: int | None = None
) -> Expectation:
    """Expect the character length of ``column`` to be within the inclusive bounds."""
    out_of_range = _out_of_range_sql(f"length({quoted(column)})", min_value, max_value)
    return Expectation(f"length_{column}", (column,), out_of_range)


def row_count_between(
    min_value: int | None = None, max_value: int | None = None
) -> Expectation:
    """Expect the row count to be within the inclusive bounds."""
    return Expectation(
        "table_size",
        holds=f"NOT ({_out_of_range_sql('count(*)', min_value, max_value)})",
    )


def greater(
    name: str, columns: Sequence[str], left: str, right: str, or_equal: bool = False
) -> Expectation:
    """Expect the SQL expression ``left`` to exceed ``right`` in every row. Nulls fail."""
    comparison = f"({left}) {'>=' if or_equal else '>'} ({right})"
    return Expectation(name, tuple(columns), f"({comparison}) IS NOT TRUE")


def implies(
    name: str, columns: Sequence[str], condition: str, consequence: str
) -> Expectation:
    """Expect ``consequence`` to be true or null wherever the SQL ``condition`` is true."""
    return Expectation(name, tuple(columns), f"({condition}) AND NOT ({consequence})")


# Default expectations for each batch of scored events.
UNFLAGGED_ERRORS = "error_implies_anomaly"
SCORED_SUITE: Suite = (
    exists("timestamp"),
    exists("anomaly_score"),
    exists("bot_score"),
    exists("country"),
    not_null("user_id"),
    not_null("ip"),
    not_null("status_code"),
    between("anomaly_score", 0, 1),
    between("bot_score", 0, 1),
    between("status_code", 100, 599),
    length_between("user_id", 8, 20),
    row_count_between(50, 50_000),
    greater(
        "score_reaches_threshold",
        ("anomaly_score", "status_code"),
        "anomaly_score",
        "if(status_code >= 400, 0.3D, 0D)",
        or_equal=True,
    ),
    implies(
        UNFLAGGED_ERRORS,
        ("anomaly_score", "status_code"),
        "status_code >= 400",
        "anomaly_score > 0.3D",
    ),
)

_EXPECTATION_BUILDERS = {
    builder.__name__: builder
    for builder in (
        exists,
        not_null,
        between,
        length_between,
        row_count_between,
        greater,
        implies,
    )
}


def _pair_greater(column_A: str, column_B: str, or_equal: bool = False) -> Expectation:
    name = f"{column_A}_above_{column_B}"
    columns = (column_A, column_B)
    return greater(name, columns, *map(quoted, columns), or_equal)


# Supported Great Expectations expectation types, mapped to their builders.
_GREAT_EXPECTATIONS_BUILDERS = {
    "expect_column_to_exist": exists,
    "expect_column_values_to_not_be_null": not_null,
    "expect_column_values_to_be_between": between,
    "expect_column_value_lengths_to_be_between": length_between,
    "expect_table_row_count_to_be_between": row_count_between,
    "expect_column_pair_values_a_to_be_greater_than_b": _pair_greater,
}


def suite_from_definition(definition: Mapping[str, Any]) -> Suite:
    """Build a suite from ``expectations``, each with a builder name (``kind``) and its arguments.

    Great Expectations entries with ``expectation_type`` and ``kwargs`` are also supported.
    Unsupported options that would change their meaning, such as ``mostly``, raise an error.
    """
    builders = _EXPECTATION_BUILDERS | _GREAT_EXPECTATIONS_BUILDERS
    suite = []
    for entry in definition["expectations"]:
        kwargs = dict(entry.get("kwargs", entry))
        kind = kwargs.pop("kind", entry.get("expectation_type"))
        if kind not in builders:
            raise ValueError(
                f"unknown kind of expectation {kind!r}; choose from {sorted(builders)}"
            )
        if kwargs.get("ignore_row_if") in ("never", "neither"):
            del kwargs["ignore_row_if"]
        suite.append(builders[kind](**kwargs))
    return tuple(suite)


def validate(
    rows: DataFrame,
    /,
    suite: Suite = SCORED_SUITE,
    by: Sequence[str] = (),
    **metrics: Column,
) -> DataFrame:
    """Return a report per group with ``row_count``, ``results``, ``success`` and ``metrics``."""
    available_columns = set(rows.columns)

    def build_result(expectation: Expectation) -> Column:
        failure_count = lit(None).cast("bigint")
        success = lit(False)
        if available_columns.issuperset(expectation.columns):
            success = F.expr(f"({expectation.holds}) IS TRUE")
            if expectation.fails_when is not None:
                failure_count = count_if(F.expr(expectation.fails_when))
                success &= failure_count == 0
        name = lit(expectation.name).alias("expectation")
        return struct(
            name, failure_count.alias("failing_rows"), success.alias("success")
        )

    reports = rows.groupBy(*by).agg(
        count("*").alias("row_count"),
        array(*map(build_result, suite)).cast(RESULTS_TYPE).alias("results"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    return reports.withColumn("success", ~array_contains("results.success", False))


def validate_batches(
    scored: DataFrame, suite: Suite = SCORED_SUITE, **metrics: Column
) -> DataFrame:
    """Return one report per scoring batch, timestamped with the batch's latest ``scored_at``."""
    return validate(
        scored, suite, ["batch_id"], validated_at=F.max("scored_at"), **metrics
    )


def explode_results(reports: DataFrame) -> DataFrame:
    """Explode reports into one row per ``expectation``, with ``failing_rows`` and ``success``."""
    return reports.drop("success").select("*", inline("results")).drop("results")


def with_summary_metrics(reports: DataFrame) -> DataFrame:
    """Add dashboard summary metrics to each report."""
    failed_count = size(array_remove("results.success", True))
    failing_rows = map_from_arrays("results.expectation", "results.failing_rows")
    return reports.withColumns(
        {
            "evaluated": size("results"),
            "failed": failed_count,
            "failed_share": try_divide(failed_count, size("results")),
            "unflagged_errors": failing_rows[UNFLAGGED_ERRORS],
        }
    )


def count_failures(
    rows: DataFrame, by: Sequence[str], suite: Suite = SCORED_SUITE
) -> DataFrame:
    """Count ``failing_rows`` per ``by`` and ``expectation``, omitting groups with no failures."""
    failure_exprs = (
        when(F.expr(expectation.fails_when), expectation.name)
        for expectation in suite
        if expectation.fails_when is not None
        and set(expectation.columns) <= set(rows.columns)
    )
    failed_names = array(*failure_exprs).cast("array<string>")
    return (
        rows.select(*by, explode(failed_names).alias("expectation"))
        .filter(col("expectation").isNotNull())
        .groupBy(*by, "expectation")
        .agg(count("*").alias("failing_rows"))
    )


def validate_first_rows(
    scored: DataFrame, max_rows: int = MAX_VALIDATION_ROWS, suite: Suite = SCORED_SUITE
) -> DataFrame:
    """Validate the first ``max_rows`` rows deterministically and count the ``skipped_rows``.

    Rows are ordered by batch, event and all other columns. Spark's top-k sends ``max_rows`` rows
    from every partition to one task, so rows that cannot qualify are filtered out first.
    """
    batch_sizes = scored.groupBy("batch_id").agg(count("*").alias("size"))
    row_offset = F.sum("size").over(Window.orderBy("batch_id")) - col("size")
    first_batches = (
        batch_sizes.orderBy("batch_id")
        .limit(max_rows)
        .withColumn("room", max_rows - row_offset)
    )
    last_batch = first_batches.filter(col("room") > 0).orderBy(desc("batch_id")).first()

    candidates = (
        scored.filter(col("batch_id") <= last_batch.batch_id) if last_batch else scored
    )
    if last_batch and last_batch.size > 2 * max_rows:
        in_last_batch = col("batch_id") == last_batch.batch_id
        cutoff = percentile_approx(
            "event_id", last_batch.room / last_batch.size + RANK_MARGIN, ACCURACY
        )
        # The percentile sketch uses doubles, which lose precision for large IDs.
        max_event_id = scored.filter(in_last_batch).agg(cutoff.cast("double")).scalar()
        candidates = candidates.filter(
            ~in_last_batch | (col("event_id").cast("double") <= max_event_id)
        )

    sort_columns = dict.fromkeys(["batch_id", "event_id", *scored.columns])
    report = validate(candidates.orderBy(*sort_columns).limit(max_rows), suite)
    return report.withColumn(
        "skipped_rows", scored.agg(count("*")).scalar() - col("row_count")
    )
