"""Service-level objectives (SLOs): error budgets and burn rates from a history of observations.

An observation has ``slo_name``, ``observed_at`` and ``success``; a target has ``slo_name`` and
``target_percent``. SLOs without a target are skipped. All window bounds are inclusive.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    greatest,
    inline,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from logsieve.functions.clock import DAY, HOUR, MINUTE, lookback_expiry, window_index
from logsieve.functions.scores import CRITICAL, DEGRADED, HEALTHY
from logsieve.operators.running import with_running_aggregates
from logsieve.operators.ticks import MetricSpec, Ticks

# Lookback windows for the error budget and both burn rates, and the burn-rate alert thresholds.
SLO_WINDOWS = {"budget": 7 * DAY, "fast": HOUR, "slow": 6 * HOUR}
FAST_BURN_LIMIT = 0.2
SLOW_BURN_LIMIT = 0.05
HISTORY_LENGTH = 1_000

# Target success rate per SLO, in percent.
DEFAULT_TARGETS = {
    "pipeline_freshness": 99.5,
    "contract_compliance": 99.0,
    "ml_anomaly_precision": 60.0,
    "spark_batch_latency": 95.0,
}

# Maps each health check to its SLO.
SLO_BY_CHECK = {
    "partition_freshness": "pipeline_freshness",
    "contract_compliance": "contract_compliance",
    "anomaly_precision": "ml_anomaly_precision",
    "batch_latency": "spark_batch_latency",
}
_DEGRADED_WITHOUT_DATA = ("anomaly_precision", "batch_latency")

_NUM_SALT_BUCKETS = 256


def observations_from_check_results(check_results: DataFrame) -> DataFrame:
    """Convert check results to observations. Healthy is a success; no-data results are skipped."""
    slo_lookup = map_from_arrays(lit([*SLO_BY_CHECK]), lit([*SLO_BY_CHECK.values()]))
    check_name = col("check_name")
    has_no_data = check_name.isin(*_DEGRADED_WITHOUT_DATA) & (
        col("severity") == DEGRADED
    )
    return check_results.filter(check_name.isin(*SLO_BY_CHECK) & ~has_no_data).select(
        slo_lookup[check_name].alias("slo_name"),
        col("as_of").alias("observed_at"),
        (col("severity") == HEALTHY).alias("success"),
    )


def trim_history(observations: DataFrame, limit: int = HISTORY_LENGTH) -> DataFrame:
    """Keep the latest ``limit`` observations per SLO, with ``recency_rank``; failures win ties.

    Each salt bucket is trimmed first to bound the input size of the final ranking.
    """

    def keep_latest(df: DataFrame, *partition_keys: Column | str) -> DataFrame:
        window = Window.partitionBy(*partition_keys).orderBy(
            desc("observed_at"), "success"
        )
        ranked = df.withColumn("recency_rank", row_number().over(window))
        return ranked.filter(col("recency_rank") <= limit)

    salt = pmod(xxhash64("observed_at"), _NUM_SALT_BUCKETS)
    return keep_latest(keep_latest(observations, "slo_name", salt), "slo_name")


def count_by_timestamp(observations: DataFrame) -> DataFrame:
    """Return the ``observed`` and ``succeeded`` counts per SLO and timestamp."""
    return observations.groupBy("slo_name", "observed_at").agg(
        F.count("*").alias("observed"), count_if("success").alias("succeeded")
    )


def slo_window_counts(window_name: str, weight: Column) -> dict[str, Column]:
    """Map :func:`count_by_timestamp` columns to weighted window counts for :func:`with_status`."""
    return {
        f"{window_name}_{count}": weight * col(count)
        for count in ("observed", "succeeded")
    }


def with_error_budget(counts: DataFrame, targets: DataFrame) -> DataFrame:
    """Add error budget columns computed from the budget window's counts.

    ``budget_remaining`` is the success rate minus the allowed error rate, in percent.
    ``budget_consumed`` is the error rate divided by the allowed error rate.
    """
    observed = col("budget_observed")
    succeeded = col("budget_succeeded")
    allowed_error_rate = (100 - col("target_percent")) / 100
    budget_columns = {
        "observations": observed,
        "successes": succeeded,
        "budget_remaining": 100
        * greatest(succeeded / observed - allowed_error_rate, lit(0.0)),
        "budget_consumed": when(
            allowed_error_rate > 0,
            (observed - succeeded) / observed / allowed_error_rate,
        ),
    }
    return (
        counts.filter(observed > 0)
        .join(targets, "slo_name")
        .withColumns(budget_columns)
    )


def with_status(counts: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the error budget, burn rates and ``severity`` from the counts of all SLO windows."""

    def compute_burn_rate(window_name: str) -> Column:
        return zeroifnull(
            1 - try_divide(f"{window_name}_succeeded", f"{window_name}_observed")
        )

    status_columns = {
        "fast_burn": compute_burn_rate("fast"),
        "slow_burn": compute_burn_rate("slow"),
        "severity": when(compute_burn_rate("fast") > FAST_BURN_LIMIT, CRITICAL)
        .when(compute_burn_rate("slow") > SLOW_BURN_LIMIT, DEGRADED)
        .otherwise(HEALTHY),
    }
    return with_error_budget(counts, targets).withColumns(status_columns)


def budget_at_observations(observations: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute only the error budget, at half the cost of :func:`status_at_observations`."""
    return with_error_budget(
        _counts_at_observations(observations, targets, "budget"), targets
    )


def status_at_observations(observations: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute each SLO's status at each of its observation timestamps."""
    return with_status(
        _counts_at_observations(observations, targets, *SLO_WINDOWS), targets
    )


def _counts_at_observations(
    observations: DataFrame, targets: DataFrame, *window_names: str
) -> DataFrame:
    """Compute rolling counts for the named windows at each observation timestamp.

    A sliding window would sort an entire SLO in one task and re-aggregate its frame for every row.
    Instead, running sums add each timestamp's counts once and subtract them on expiry per window.
    """
    boundary_times = {None: col("observed_at")}
    boundary_times |= {
        name: lookback_expiry("observed_at", SLO_WINDOWS[name]) for name in window_names
    }
    boundaries = (
        struct(timestamp.alias("at"), lit(name).cast("string").alias("leaves"))
        for name, timestamp in boundary_times.items()
    )
    is_start = col("leaves").isNull()
    sums = {}
    for name in window_names:
        sums |= slo_window_counts(
            name, when(is_start, 1).when(col("leaves") == name, -1)
        )

    counts_with_target = count_by_timestamp(observations).join(
        targets, "slo_name", "left_semi"
    )
    events = counts_with_target.select("*", inline(array(*boundaries)))
    block = window_index("at", MINUTE)
    counts = with_running_aggregates(
        events, by=["slo_name"], order=["at", is_start], block=block, sums=sums
    )
    return counts.filter(is_start)


def status_at_ticks(
    ticks: Ticks, observations: DataFrame, targets: DataFrame
) -> DataFrame:
    """Compute the status at each tick for SLOs with observations in the budget window."""
    counts = observations.withColumns(
        {"observed": lit(1), "succeeded": col("success").cast("int")}
    )
    specs = [
        MetricSpec(
            lit(True),
            col("observed_at"),
            lookback_expiry("observed_at", lookback),
            slo_window_counts(name, lit(1)),
        )
        for name, lookback in SLO_WINDOWS.items()
    ]
    return with_status(ticks.measure(counts, specs, ["slo_name"]), targets)
