"""Bin continuous features to the resolution that tree models use anyway.

MLlib discretizes each feature into 32 bins before training a tree. Binning up front lets events
with identical bins be aggregated into counts, instead of scanned at every level of every tree.

Each value maps to its nearest bin center, and MLlib splits at the midpoint of adjacent values. The
fitted trees therefore route a raw value the same way as its center, so scoring needs no binning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log2, signum, when

# MLlib's 32 bins, minus the one it may add for zero.
MAX_BINS = 31

# Number of histogram buckets per power of two, which bounds the size of the histogram.
_STEPS = 64


def bin_columns(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Round each of ``columns`` to bin centers computed from all rows, independent of row order."""
    values = events.select(*(col(name).cast("double") for name in columns))
    log_bucket = floor(_STEPS * log2(F.abs("value")))
    histogram = (
        values.unpivot([], list(columns), "name", "value")
        .groupBy("name", signum("value"), log_bucket)
        .agg(F.min("value").alias("least"), F.count("*").alias("events"))
        .collect()
    )
    binned_columns = {}
    for name in columns:
        counts = sorted(
            (row.least, row.events) for row in histogram if row.name == name
        )
        binned_columns[name] = _nearest_bin_center(
            col(name), _compute_bin_centers(counts)
        )
    return events.withColumns(binned_columns)


def _compute_bin_centers(counts: Sequence[tuple[float, int]]) -> list[float]:
    """Return the medians of roughly equal-frequency bins. A very frequent value takes one bin."""
    centers, current_bin, bin_weight = [], [], 0
    remaining_weight = sum(count for _, count in counts)
    for index, (value, count) in enumerate(counts):
        bin_weight += count
        current_bin.append((value, bin_weight))
        remaining_bins = MAX_BINS - len(centers)
        if (
            bin_weight * remaining_bins >= remaining_weight
            or len(counts) - index <= remaining_bins
        ):
            centers.append(
                next(
                    candidate
                    for candidate, cumulative in current_bin
                    if 2 * cumulative >= bin_weight
                )
            )
            remaining_weight, current_bin, bin_weight = (
                remaining_weight - bin_weight,
                [],
                0,
            )
    return centers or [0.0]


def _nearest_bin_center(value: Column, levels: Sequence[float]) -> Column:
    """Find the nearest bin center by binary search. Ties round down, as in a tree split."""
    if len(levels) == 1:
        return lit(levels[0])
    lower = levels[: len(levels) // 2]
    upper = levels[len(levels) // 2 :]
    is_lower = value <= (lower[-1] + upper[0]) / 2
    return when(is_lower, _nearest_bin_center(value, lower)).otherwise(
        _nearest_bin_center(value, upper)
    )
