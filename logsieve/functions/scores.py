"""Scoring expressions, thresholds and health check severity levels."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    ln,
    size,
    sqrt,
    try_divide,
    when,
    zip_with,
)

# The alert threshold is exclusive; the bot threshold is inclusive.
ALERT_THRESHOLD = 0.8
BOT_THRESHOLD = 0.7

HEURISTIC_MODE = "heuristic_proxy"
FOREST_MODE = "isolation_forest"

SCORE_BINS = 10

HEALTHY = "healthy"
DEGRADED = "degraded"
CRITICAL = "critical"


def heuristic_score() -> Column:
    """Compute a rule-based anomaly score from request rate, error rate and latency, capped at 1."""
    return expr(
        "least(1D, (req_per_minute_per_ip / 50D + 1.5D * error_rate_5min"
        " + avg_latency_15min / 3000D) / 3.5D)"
    )


def is_alert(threshold: float = ALERT_THRESHOLD) -> Column:
    """Return whether ``anomaly_score`` exceeds the alert threshold."""
    return col("anomaly_score") > threshold


def is_flagged_bot() -> Column:
    """Return whether ``bot_score`` meets or exceeds the bot threshold."""
    return col("bot_score") >= BOT_THRESHOLD


def score_bin(score: Column) -> Column:
    """Return the histogram bin of a non-null score, clamping the score to [0, 1]."""
    clamped = least(greatest(score, lit(0.0)), lit(1.0))
    return least(floor(clamped * SCORE_BINS), lit(SCORE_BINS - 1)).cast("int")


def array_sum(values: Column) -> Column:
    """Sum a numeric array."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def shares(counts: Column) -> Column:
    """Normalize an array of counts to sum to 1. Return an array of nulls if all counts are 0."""
    return zip_with(counts, array_repeat(array_sum(counts), size(counts)), try_divide)


def jensen_shannon_distance(p_dist: Column, q_dist: Column) -> Column:
    """Compute the Jensen-Shannon distance between two probability arrays, in [0, sqrt(ln 2)]."""

    def divergence(p: Column, q: Column) -> Column:
        mean = (p + q) / 2
        return sum(
            when(x == 0, 0.0).otherwise(x * ln(try_divide(x, mean))) for x in (p, q)
        )

    # Floating-point error can make the sum slightly negative for nearly identical distributions.
    return sqrt(F.abs(array_sum(zip_with(p_dist, q_dist, divergence))) / 2)


def verdict(is_healthy: Column, failure_severity: str = CRITICAL) -> Column:
    """Map a check result to a severity. A null result is inconclusive and maps to degraded."""
    return (
        when(is_healthy, HEALTHY)
        .when(~is_healthy, failure_severity)
        .otherwise(DEGRADED)
    )
