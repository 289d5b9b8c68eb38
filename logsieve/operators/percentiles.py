"""Exact percentiles for groups of any size.

``percentile_disc`` collects a group's distinct values in one task. To avoid that, a quantile sketch
first bounds each percentile. A second pass only counts the values outside the bounds, and ranks the
few inside.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    struct,
    when,
)

from logsieve.execution import materialize, measured

# The sketch's relative rank error is at most 1 / ACCURACY; the bounds allow several times that.
ACCURACY = 10_000
RANK_MARGIN = 4 / ACCURACY


def summarize_with_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    *aggregates: Column,
) -> DataFrame:
    """Return ``aggregates`` and the named percentiles for each non-null ``group_cols`` key.

    A percentile is the smallest value in ``value_col`` with at least that percentage of the group's
    non-null values at or below it. It is null if the group has no non-null values.
    """
    quantiles = [
        min(max(percent / 100 + margin, 0.0), 1.0)
        for percent in percentiles.values()
        for margin in (-RANK_MARGIN, RANK_MARGIN)
    ]
    approx_bounds = percentile_approx(value_col, quantiles, ACCURACY).alias("_brackets")
    groups = materialize(df.groupBy(*group_cols).agg(*aggregates, approx_bounds))

    # Clamping values to the bounds does not change a percentile that lies within them.
    bounds = col("_brackets")
    clamped = (
        struct(
            lit(percent).alias("_percent"),
            least(greatest(value_col, bounds[2 * i]), bounds[2 * i + 1]).alias(
                "_value"
            ),
        )
        for i, percent in enumerate(percentiles.values())
    )
    counts = (
        df.filter(col(value_col).isNotNull())
        .join(measured(groups.select(*group_cols, bounds)), list(group_cols))
        .select(*group_cols, inline(array(*clamped)))
        .groupBy(*group_cols, "_percent", "_value")
        .count()
    )

    running_window = Window.partitionBy(*group_cols, "_percent").orderBy("_value")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    reaches_rank = F.sum("count").over(running_window) * 100 >= F.sum("count").over(
        full_window
    ) * col("_percent")
    candidates = (
        counts.repartition(*group_cols)
        .withColumn("_reached", reaches_rank)
        .filter("_reached")
    )
    exact_percentiles = candidates.groupBy(*group_cols).agg(
        *(
            F.min(when(col("_percent") == percent, col("_value"))).alias(name)
            for name, percent in percentiles.items()
        )
    )
    return groups.drop("_brackets").join(exact_percentiles, list(group_cols), "left")
