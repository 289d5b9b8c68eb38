"""Point-in-time metrics at many evaluation timestamps (ticks), in one pass over the facts.

A range join would duplicate each fact for every tick in its lookback window. Instead, a fact is
added at the first tick where it is active and subtracted at the first where it has expired. These
deltas are pre-aggregated per tick before any shuffle, and running sums give the metric values.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from logsieve.execution import ROW_BYTES, with_join_hint
from logsieve.functions.clock import DAY, MICROSECOND, MINUTE, from_micros, window_index
from logsieve.operators.running import SINGLE_TASK_ROWS, with_running_aggregates

_MAX_SLOTS = 500_000


@dataclass(frozen=True)
class MetricSpec:
    """Aggregations over the facts that match ``where`` and have a non-null ``since``.

    ``sums`` cover the facts with ``since <= as_of < until``; a null ``until`` means no expiry.
    ``arrivals`` do the same, but count each fact only at the first tick at or after ``since``.
    ``maxima`` are running maxima over all facts so far, and may include expired ones.
    """

    where: Column
    since: Column
    until: Column | None = None
    sums: Mapping[str, Column] = field(default_factory=dict)
    arrivals: Mapping[str, Column] = field(default_factory=dict)
    maxima: Mapping[str, Column] = field(default_factory=dict)


class Ticks:
    """Distinct ``as_of`` times. ``first`` and ``last`` are epoch microseconds, or None if empty."""

    def __init__(self, ticks: DataFrame) -> None:
        self.frame = ticks.select("as_of")
        epoch_micros = unix_micros("as_of")
        self.first, self.last, self.count = self.frame.agg(
            F.min(epoch_micros), F.max(epoch_micros), count("*")
        ).first()

    def after(self, epoch_micros: int | None) -> "Ticks":
        """Return the ticks after ``epoch_micros``, or all ticks if it is None."""
        if epoch_micros is None:
            return self
        return Ticks(self.frame.filter(col("as_of") > from_micros(epoch_micros)))

    def assign(self, facts: DataFrame, timestamp_col: str) -> DataFrame:
        """Add ``as_of``, the first tick at or after ``timestamp_col``, dropping facts without one.

        The interval ending at each tick is exploded into the time slots it overlaps. This turns the
        range join into an equi-join against a table with at most ticks + slots rows. Slots are one
        minute wide, unless the ticks span years.
        """
        time_span = (self.last - self.first) * MICROSECOND if self.count else MINUTE
        slot_width = max(MINUTE, time_span / _MAX_SLOTS)
        intervals = with_running_aggregates(
            self.frame,
            order=["as_of"],
            block=self._blocks(),
            maxima={"_previous": "as_of"},
            exclusive=True,
        )
        slots = sequence(
            window_index(coalesce("_previous", "as_of"), slot_width),
            window_index("as_of", slot_width),
        )
        tick_lookup = intervals.withColumn("_slot", explode(slots))

        effective_time = greatest(timestamp_col, from_micros(self.first))
        join_condition = (
            (window_index(effective_time, slot_width) == col("_slot"))
            & (effective_time <= col("as_of"))
            & coalesce(effective_time > col("_previous"), lit(True))
        )
        facts_in_range = facts.filter(col(timestamp_col) <= from_micros(self.last))
        max_lookup_rows = self.count + time_span // slot_width + 1
        joined = facts_in_range.join(
            with_join_hint(tick_lookup, max_lookup_rows * ROW_BYTES), join_condition
        )
        return joined.drop("_slot", "_previous")

    def measure(
        self, facts: DataFrame, specs: Sequence[MetricSpec], by: Sequence[str] = ()
    ) -> DataFrame:
        """Compute all metrics per tick and non-null ``by`` key, including ticks with no facts."""
        first_tick = from_micros(self.first)
        boundaries = [
            boundary
            for spec_index, spec in enumerate(specs)
            for boundary in _boundary_events(spec_index, spec, first_tick)
        ]
        matching_facts = facts.filter(
            reduce(operator.or_, (spec.where for spec in specs))
        )
        events = self.assign(
            matching_facts.select("*", inline(array(*boundaries))), "_at"
        )
        deltas = events.groupBy(*by, "as_of").agg(
            *(
                delta
                for spec_index, spec in enumerate(specs)
                for delta in _metric_deltas(spec_index, spec)
            )
        )
        arrivals = {name: zeroifnull(name) for spec in specs for name in spec.arrivals}
        dense_deltas = self._for_each(facts, by).join(deltas, [*by, "as_of"], "left")
        dense_deltas = dense_deltas.withColumns(arrivals)

        sums = {name: name for spec in specs for name in spec.sums}
        maxima = {name: name for spec in specs for name in spec.maxima}
        if not (sums or maxima):
            return dense_deltas
        return with_running_aggregates(
            dense_deltas,
            by=by,
            order=["as_of"],
            block=self._blocks(),
            sums=sums,
            maxima=maxima,
        )

    def _blocks(self) -> Column | None:
        return window_index("as_of", DAY) if self.count > SINGLE_TASK_ROWS else None

    def _for_each(self, facts: DataFrame, by: Sequence[str]) -> DataFrame:
        """Build every (key, tick) pair by exploding keys into days and joining each day's ticks."""
        if not by:
            return self.frame
        days = sequence(
            *(
                window_index(from_micros(bound), DAY)
                for bound in (self.first, self.last)
            )
        )
        date_spine = facts.select(*by).distinct().withColumn("_day", explode(days))
        ticks = self.frame.withColumn("_day", window_index("as_of", DAY))
        return date_spine.join(
            with_join_hint(ticks, self.count * ROW_BYTES), "_day"
        ).drop("_day")


def _boundary_events(
    spec_index: int, spec: MetricSpec, first_tick: Column
) -> list[Column]:
    """Build a fact's start (+1) and expiry (-1) events, with a null time if one never occurs."""
    is_counted = spec.where & _is_before(greatest(spec.since, first_tick), spec.until)
    boundary_times = {1: spec.since}
    if spec.until is not None and spec.sums:
        boundary_times[-1] = spec.until
    return [
        struct(
            lit(spec_index).alias("_tally"),
            lit(sign).alias("_sign"),
            when(is_counted, timestamp).alias("_at"),
        )
        for sign, timestamp in boundary_times.items()
    ]


def _metric_deltas(spec_index: int, spec: MetricSpec) -> list[Column]:
    """Build aggregate expressions for the per-tick change to each metric in ``spec``."""
    matches_spec = col("_tally") == spec_index
    is_start = matches_spec & (col("_sign") == 1)
    is_unexpired_start = is_start & _is_before(col("as_of"), spec.until)

    def signed_sum(condition: Column, value: Column) -> Column:
        return F.sum(when(condition, col("_sign") * value.cast("bigint")))

    return [
        *(
            signed_sum(matches_spec, value).alias(name)
            for name, value in spec.sums.items()
        ),
        *(
            signed_sum(is_unexpired_start, value).alias(name)
            for name, value in spec.arrivals.items()
        ),
        *(
            F.max(when(is_start, value)).alias(name)
            for name, value in spec.maxima.items()
        ),
    ]


def _is_before(timestamp: Column, until: Column | None) -> Column:
    return lit(True) if until is None else coalesce(timestamp < until, lit(True))
