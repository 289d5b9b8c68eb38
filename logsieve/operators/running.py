"""Skew-resistant running sums and maxima that avoid sorting a large group in a single task.

A plain window shuffles all rows for a key to one task. Here each key is split into consecutive
blocks: the window runs within each block, and the carry-over comes from per-block aggregates.
"""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, spark_partition_id, struct, zeroifnull

from logsieve.execution import add_optimizer_barrier, materialize

Measures = Mapping[str, Column | str]

NO_MEASURES: Measures = MappingProxyType({})

# Up to this row count, a single-task sort is cheaper than splitting into blocks.
SINGLE_TASK_ROWS = 100_000


def with_running_aggregates(
    rows: DataFrame,
    *,
    by: Sequence[str] = (),
    order: Sequence[Column | str],
    block: Column | None,
    sums: Measures = NO_MEASURES,
    maxima: Measures = NO_MEASURES,
    exclusive: bool = False,
) -> DataFrame:
    """Add running ``sums`` and ``maxima`` under the given column names.

    ``block`` must be non-decreasing in ``order``; pass None only for inputs known to be small.
    ``exclusive`` excludes the current row. An empty frame has a sum of 0 and a null maximum.
    """
    if block is None:
        return rows.withColumns(_window_aggregates(by, order, sums, maxima, exclusive))

    block_rows = add_optimizer_barrier(rows).withColumn(
        "_block", struct(*by, block.alias("_number"))
    )
    block_aggs = block_rows.groupBy("_block").agg(
        *(F.sum(value).alias(name) for name, value in sums.items()),
        *(F.max(value).alias(name) for name, value in maxima.items()),
    )
    block_measures = ({name: name for name in measures} for measures in (sums, maxima))
    preceding_aggs = _window_aggregates(
        [f"_block.{key}" for key in by], ["_block._number"], *block_measures, True
    )
    carry_struct = struct(
        *(value.alias(name) for name, value in preceding_aggs.items())
    )
    joined = block_rows.join(
        block_aggs.select("_block", carry_struct.alias("_carry")), "_block"
    )

    carry = col("_carry")
    local_aggs = _window_aggregates(["_block"], order, sums, maxima, exclusive)
    columns = {name: carry[name] + local_aggs[name] for name in sums}
    columns |= {name: greatest(carry[name], local_aggs[name]) for name in maxima}
    return joined.withColumns(columns).drop("_block", "_carry")


def with_range_partitioned_sums(
    rows: DataFrame,
    *,
    by: Sequence[str],
    order: Sequence[Column | str],
    preceding: Measures,
) -> DataFrame:
    """Add exclusive running sums of the ``preceding`` measures over possibly skewed sort keys.

    Large inputs are range-partitioned into balanced blocks and materialized immediately, because
    recomputing them would sample different partition boundaries.
    """
    rows, block = materialize(rows), None
    if rows.count() > SINGLE_TASK_ROWS:
        partitioned = rows.repartitionByRange(*by, *order).withColumn(
            "_range", spark_partition_id()
        )
        rows = materialize(partitioned)
        block = col("_range")
    summed = with_running_aggregates(
        rows, by=by, order=order, block=block, sums=preceding, exclusive=True
    )
    return summed.drop("_range")


def _window_aggregates(
    by: Sequence[str],
    order: Sequence[Column | str],
    sums: Measures,
    maxima: Measures,
    exclusive: bool,
) -> dict[str, Column]:
    frame_end = -1 if exclusive else Window.currentRow
    window = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    columns = {
        name: zeroifnull(F.sum(value).over(window)) for name, value in sums.items()
    }
    return columns | {name: F.max(value).over(window) for name, value in maxima.items()}
