"""Alert precision from analyst reviews. An event's latest completed review is its label."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    inline,
    lit,
    max_by,
    struct,
    try_divide,
    zeroifnull,
)

from logsieve.execution import add_optimizer_barrier
from logsieve.functions.clock import MINUTE, window_index
from logsieve.functions.scores import is_alert, verdict
from logsieve.operators.running import with_running_aggregates
from logsieve.operators.ticks import MetricSpec, Ticks

MIN_PRECISION = 0.6
CANDIDATE_THRESHOLDS = (50, 60, 70, 80, 90)


def _filter_completed_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.filter(col("event_id").isNotNull() & col("confirmed").isNotNull())


def _with_precision_ratio(counts: DataFrame) -> DataFrame:
    return counts.withColumn("precision_ratio", try_divide("confirmed", "reviewed"))


def precision_at_ticks(
    ticks: Ticks,
    alerts: DataFrame,
    reviews: DataFrame,
    min_precision: float = MIN_PRECISION,
) -> DataFrame:
    """Compute precision from the alerts ``reviewed`` and ``confirmed`` as of each tick.

    Each review is converted to a delta against its event's previous label.
    """
    decisions = _filter_completed_reviews(reviews).groupBy("event_id", "reviewed_at")
    decisions = with_running_aggregates(
        decisions.agg(max_by("confirmed", "review_id").cast("int").alias("upheld")),
        by=["event_id"],
        order=["reviewed_at"],
        block=window_index("reviewed_at", MINUTE),
        maxima={"previous": struct("reviewed_at", "upheld")},
        exclusive=True,
    )
    first_alerts = alerts.groupBy("event_id").agg(F.min("scored_at").alias("raised_at"))
    deltas = {
        "reviewed": col("previous").isNull(),
        "confirmed": col("upheld") - zeroifnull("previous.upheld"),
    }
    spec = MetricSpec(lit(True), greatest("reviewed_at", "raised_at"), sums=deltas)
    metrics = _with_precision_ratio(
        ticks.measure(
            decisions.join(add_optimizer_barrier(first_alerts), "event_id"), [spec]
        )
    )
    return metrics.withColumn(
        "severity", verdict(col("precision_ratio") >= min_precision)
    )


def precision_by_threshold(
    scored: DataFrame,
    reviews: DataFrame,
    threshold_percents: Sequence[int] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Compute precision and ``flagged``, ``reviewed`` and ``confirmed`` counts per threshold."""
    candidates = scored.filter(is_alert(min(threshold_percents) / 100))
    max_scores = candidates.groupBy("event_id").agg(
        F.max("anomaly_score").alias("anomaly_score")
    )
    latest_label = max_by("confirmed", struct("reviewed_at", "review_id"))
    labels = (
        _filter_completed_reviews(reviews)
        .groupBy("event_id")
        .agg(latest_label.alias("upheld"))
    )
    is_confirmed = col("upheld")
    threshold_structs = (
        struct(
            lit(percent).alias("threshold_percent"),
            count_if(is_alert(percent / 100)).alias("flagged"),
            count_if(is_alert(percent / 100) & is_confirmed.isNotNull()).alias(
                "reviewed"
            ),
            count_if(is_alert(percent / 100) & is_confirmed).alias("confirmed"),
        )
        for percent in threshold_percents
    )
    counts = max_scores.join(labels, "event_id", "left").agg(
        array(*threshold_structs).alias("thresholds")
    )
    return _with_precision_ratio(counts.select(inline("thresholds")))
