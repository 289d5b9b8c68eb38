"""Model monitoring per version: score distribution, drift from the previous version, accuracy."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    greatest,
    lag,
    lit,
    posexplode,
    sqrt,
    struct,
    try_divide,
    when,
)

from logsieve.execution import (
    compute_once,
    with_join_hint,
    materialize,
    estimate_total_bytes,
)
from logsieve.functions.clock import from_micros
from logsieve.functions.scores import (
    SCORE_BINS,
    is_flagged_bot,
    jensen_shannon_distance,
    score_bin,
    shares,
    verdict,
)
from logsieve.operators.running import with_range_partitioned_sums
from logsieve.operators.ticks import MetricSpec, Ticks
from logsieve.operators.versions import compute_role_intervals

MAX_DISTANCE = 0.15


def filter_scored_rows(scored: DataFrame, *versions: int) -> DataFrame:
    """Return rows with a model version and an anomaly score, limited to ``versions`` if given."""
    valid_rows = scored.filter(
        col("model_version").isNotNull() & col("anomaly_score").isNotNull()
    )
    return (
        valid_rows.filter(col("model_version").isin(*versions))
        if versions
        else valid_rows
    )


def _bin_scores(scored: DataFrame) -> DataFrame:
    return filter_scored_rows(scored).withColumn("bin", score_bin(col("anomaly_score")))


def _compute_distributions(scored: DataFrame) -> DataFrame:
    counts = [count_if(col("bin") == bin_index) for bin_index in range(SCORE_BINS)]
    histograms = (
        _bin_scores(scored).groupBy("model_version").agg(array(*counts).alias("counts"))
    )
    return histograms.withColumn("shares", shares(col("counts")))


def _with_drift(
    pairs: DataFrame, current: Column, previous: Column, max_distance: float
) -> DataFrame:
    distances = compute_once(pairs, distance=jensen_shannon_distance(current, previous))
    return distances.withColumn("severity", verdict(col("distance") <= max_distance))


def compute_score_histograms(scored: DataFrame) -> DataFrame:
    """Return ``row_count`` and ``share`` per version and score ``bin``, including empty bins."""
    bins = posexplode("counts").alias("bin", "row_count")
    return (
        _compute_distributions(scored)
        .select("model_version", bins, "shares")
        .select(
            "model_version", "bin", "row_count", get("shares", "bin").alias("share")
        )
    )


def drift_by_version(
    scored: DataFrame, max_distance: float = MAX_DISTANCE
) -> DataFrame:
    """Compute the Jensen-Shannon ``distance`` between consecutive versions' score distributions."""
    previous = lag(struct("model_version", "shares")).over(
        Window.orderBy("model_version")
    )
    pairs = (
        _compute_distributions(scored)
        .withColumn("previous", previous)
        .dropna(subset="previous")
    )
    return _with_drift(
        pairs, col("shares"), col("previous.shares"), max_distance
    ).select(
        "model_version",
        col("previous.model_version").alias("previous_version"),
        "distance",
        "severity",
    )


def drift_at_ticks(
    ticks: Ticks,
    model_objects: DataFrame,
    scored: DataFrame,
    max_distance: float = MAX_DISTANCE,
) -> DataFrame:
    """Compute the ``distance`` between the two latest versions' scores as of each tick."""
    is_unexpired = col("until").isNull() | (col("until") > from_micros(ticks.first))
    intervals = materialize(compute_role_intervals(model_objects).filter(is_unexpired))
    size_bytes, min_version = intervals.agg(
        estimate_total_bytes(intervals), F.min("model_version")
    ).first()
    # This filter is pushed down to the scan, so a live monitor skips the files of retired versions.
    binned = _bin_scores(scored.filter(col("model_version") >= lit(min_version)))
    scores = binned.select("model_version", "scored_at", "bin")
    scores_with_roles = scores.join(
        with_join_hint(intervals, size_bytes), "model_version"
    )
    facts = scores_with_roles.unionByName(intervals, allowMissingColumns=True)

    has_role = {role: col("role") == role for role in ("latest", "previous")}
    bins = {
        role: [f"{role}_{bin_index}" for bin_index in range(SCORE_BINS)]
        for role in has_role
    }
    spec = MetricSpec(
        where=lit(True),
        since=greatest("since", "scored_at"),
        until=col("until"),
        sums={
            name: has_role[role] & (col("bin") == bin_index)
            for role, names in bins.items()
            for bin_index, name in enumerate(names)
        },
        maxima={
            f"{role}_version": when(has_role[role], col("model_version"))
            for role in bins
        },
    )
    latest, previous = (shares(array(*names)) for names in bins.values())
    metrics = _with_drift(ticks.measure(facts, [spec]), latest, previous, max_distance)
    return metrics.select(
        "as_of", "latest_version", "previous_version", "distance", "severity"
    )


def accuracy_by_version(scored: DataFrame) -> DataFrame:
    """Compute each version's bot confusion matrix, exact AUC, and latency MAE and RMSE.

    The AUC is a rank sum over the distinct scores, which avoids pairwise row comparisons.
    """
    is_bot = col("is_bot") == 1
    is_human = col("is_bot") == 0
    is_flagged = is_flagged_bot()
    confusion_cases = {
        "true_positives": is_bot & is_flagged,
        "false_positives": is_human & is_flagged,
        "false_negatives": is_bot & ~is_flagged,
        "true_negatives": is_human & ~is_flagged,
    }
    error = col("predicted_latency") - col("response_time_ms")
    versioned = scored.filter(col("model_version").isNotNull())
    by_score = versioned.groupBy("model_version", "bot_score").agg(
        *(
            count_if(condition).alias(name)
            for name, condition in confusion_cases.items()
        ),
        count(error).alias("compared"),
        F.sum(F.abs(error)).alias("absolute"),
        F.sum(error * error).alias("squared"),
    )

    bot_count = (col("true_positives") + col("false_negatives")).cast("double")
    human_count = col("false_positives") + col("true_negatives")
    ranked = with_range_partitioned_sums(
        by_score,
        by=["model_version"],
        order=["bot_score"],
        preceding={"humans_below": human_count},
    )
    mann_whitney_u = F.sum(bot_count * (col("humans_below") + human_count / 2))
    return ranked.groupBy("model_version").agg(
        *(F.sum(name).alias(name) for name in confusion_cases),
        try_divide(mann_whitney_u, F.sum(bot_count) * F.sum(human_count)).alias(
            "bot_auc"
        ),
        try_divide(F.sum("absolute"), F.sum("compared")).alias("latency_mae"),
        sqrt(try_divide(F.sum("squared"), F.sum("compared"))).alias("latency_rmse"),
    )
