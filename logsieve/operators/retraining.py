"""Compute the volume-based model retraining schedule for a full history of batches.

The first batch triggers training. Each later batch adds its row count to a counter; reaching the
threshold triggers retraining and resets it. A day depends on the previous day only through this
counter, so each day's end state is precomputed for every possible starting counter. These small
summaries are folded in order to get each day's start state, then all days are replayed in parallel.
"""

from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    get,
    inline,
    lit,
    pandas_udf,
    sort_array,
    struct,
    zeroifnull,
    zip_with,
)

from logsieve.execution import add_optimizer_barrier
from logsieve.functions.clock import DAY, window_index
from logsieve.operators.features import BATCH_INTERVAL, arrival_batch_start

RETRAIN_AFTER_ROWS = 500


def compute_batch_sizes(
    events: DataFrame, interval: timedelta = BATCH_INTERVAL
) -> DataFrame:
    """Return the ``row_count`` of each non-empty scoring interval, keyed by ``batch_start``."""
    batches = events.groupBy(arrival_batch_start(interval).alias("batch_start"))
    return batches.agg(count("*").alias("row_count"))


def build_retrain_schedule(
    batches: DataFrame, threshold: int = RETRAIN_AFTER_ROWS
) -> DataFrame:
    """Add ``retrained``, ``model_version`` and ``rows_since_retrain`` as of each batch's end."""

    @pandas_udf("first array<bigint>, trainings array<bigint>, counter array<bigint>")
    def summarize_days(batch_sizes: pd.Series) -> pd.DataFrame:
        summaries = [
            _compute_day_end_states(day_sizes, threshold) for day_sizes in batch_sizes
        ]
        return pd.DataFrame(summaries, columns=["first", "trainings", "counter"])

    @pandas_udf("trainings array<bigint>, counter array<bigint>")
    def replay_days(batch_sizes: pd.Series, counters: pd.Series) -> pd.DataFrame:
        days = [
            _simulate_day(day_sizes, counter, threshold)
            for day_sizes, counter in zip(batch_sizes, counters)
        ]
        return pd.DataFrame(days, columns=["trainings", "counter"])

    sorted_batches = sort_array(collect_list(struct("batch_start", "row_count")))
    by_day = batches.groupBy(window_index("batch_start", DAY).alias("day"))
    days = add_optimizer_barrier(
        by_day.agg(sorted_batches.alias("batches"), F.sum("row_count").alias("rows"))
    )
    summaries = days.select(
        "day", "rows", summarize_days("batches.row_count").alias("endings")
    )
    sorted_summaries = summaries.agg(
        sort_array(collect_list(struct("*"))).alias("days")
    )
    start_states = sorted_summaries.select(
        inline(_compute_day_start_states(col("days"), threshold))
    )

    replayed = days.join(start_states, "day").withColumn(
        "after", replay_days("batches.row_count", "counter")
    )
    batch_states = inline(arrays_zip("batches", "after.trainings", "after.counter"))
    return replayed.select(
        "version", batch_states.alias("batch", "trainings", "counter")
    ).select(
        "batch.*",
        (col("counter") == 0).alias("retrained"),
        (col("version") + col("trainings")).cast("int").alias("model_version"),
        col("counter").alias("rows_since_retrain"),
    )


def _compute_day_start_states(days: Column, threshold: int) -> Column:
    """Compute the model version and row counter at the start of each day.

    The counter is initialized to the threshold so that the first batch triggers training.
    """

    def build_state(version: Column, counter: Column) -> Column:
        return struct(
            version.cast("bigint").alias("version"),
            counter.cast("bigint").alias("counter"),
        )

    def append_end_state(states: Column, day: Column) -> Column:
        current = element_at(states, -1)
        end_states = day["endings"]
        first_retrain_index = F.size(
            F.filter(
                end_states["first"],
                lambda row_count: current["counter"] + row_count < threshold,
            )
        )
        end_state = build_state(
            current["version"]
            + zeroifnull(get(end_states["trainings"], first_retrain_index)),
            coalesce(
                get(end_states["counter"], first_retrain_index),
                current["counter"] + day["rows"],
            ),
        )
        return concat(states, array(end_state))

    states = aggregate(
        days, array(build_state(lit(0), lit(threshold))), append_end_state
    )
    return zip_with(
        days, states, lambda day, start_state: start_state.withField("day", day["day"])
    )


def _compute_day_end_states(
    batch_sizes: np.ndarray, threshold: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the end-of-day state for each batch that could trigger the day's first retrain.

    Return arrays of the cumulative rows at that batch, the day's retrain count and final counter.
    """
    cumulative_rows = np.cumsum(batch_sizes)
    next_retrain = np.searchsorted(cumulative_rows, cumulative_rows + threshold)
    retrain_counts = np.ones_like(cumulative_rows)
    counters = cumulative_rows[-1] - cumulative_rows
    for i in np.flatnonzero(next_retrain < len(cumulative_rows))[::-1]:
        retrain_counts[i] += retrain_counts[next_retrain[i]]
        counters[i] = counters[next_retrain[i]]
    num_candidates = np.searchsorted(cumulative_rows, threshold) + 1
    return (
        cumulative_rows[:num_candidates],
        retrain_counts[:num_candidates],
        counters[:num_candidates],
    )


def _simulate_day(
    batch_sizes: np.ndarray, counter: int, threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the running retrain count and row counter per batch, starting from ``counter``."""
    counters = np.empty_like(batch_sizes)
    for i, size in enumerate(batch_sizes):
        counters[i] = counter = advance_counter(counter, size, threshold)
    return np.cumsum(counters == 0), counters


def advance_counter(
    counter: int, batch_rows: int, threshold: int = RETRAIN_AFTER_ROWS
) -> int:
    """Return the counter after a non-empty batch: 0 if and only if it triggers retraining."""
    return 0 if counter + batch_rows >= threshold else counter + batch_rows
