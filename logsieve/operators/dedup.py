"""TTL-based deduplication.

The first record for a key is kept, as is the first to arrive at least ``ttl`` after the last kept
record. Dropped duplicates do not extend the TTL, so each decision depends on the previous one.

Most keys have only a few records and are deduplicated with a window function. A *hot* key, such as
one from a sender stuck in a retry loop, can cause arbitrary skew and is split up instead.
Time is bucketed into slots of one ``ttl``, and every slot into the same narrow *bands*. Adding
``ttl`` to an arrival time gives the same band in the next slot, so the kept records form *runs*
within a single band, each starting at the first arrival in some band and slot. Candidate runs are
computed independently per band, then chained per key using only their start and end times. Both
code paths produce the same result.
"""

from collections.abc import Sequence
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    ceil,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    greatest,
    inline,
    lit,
    pandas_udf,
    pmod,
    sort_array,
    sqrt,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from logsieve.execution import (
    ROW_BYTES,
    add_optimizer_barrier,
    with_join_hint,
    materialize,
)
from logsieve.functions.clock import floor_divide, to_micros, seconds_between
from logsieve.schemas import LOGGED_FIELDS

# The deduplication key that identifies a request, and its time to live.
EVENT_KEY = ("user_id", "timestamp", "endpoint")
DEDUP_TTL = timedelta(minutes=30)

HOT_KEY_THRESHOLD = 256
_MIN_BANDS = 1024


def mark_duplicates(
    df: DataFrame,
    id_column: str,
    key_cols: Sequence[str] = EVENT_KEY,
    ttl: timedelta = DEDUP_TTL,
    crowded_above: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Add ``is_duplicate``, plus the ``kept_id`` and ``kept_at`` of the matching kept record.

    Records are ordered by ``received_at``, then by the unique ``id_column``. Key comparison is
    null-safe. The key columns are scanned once eagerly to detect hot keys.
    """
    arrival = struct(unix_micros("received_at").alias("at"), col(id_column).alias("id"))
    keyed_df = df.withColumns({"_hash": xxhash64(*key_cols), "_arrival": arrival})
    hot_keys_df = materialize(
        keyed_df.groupBy("_hash").count().where(col("count") > crowded_above)
    )
    if hot_key_count := hot_keys_df.count():
        # Scale with the square root of the key's row count to keep both bands and run lists small.
        num_bands = greatest(lit(_MIN_BANDS), ceil(sqrt("count") / 16))
        hot_keys_df = with_join_hint(
            hot_keys_df.select("_hash", num_bands.alias("_bands")),
            hot_key_count * ROW_BYTES,
        )
        regular_df = _dedup_regular_keys(
            keyed_df.join(hot_keys_df, "_hash", "left_anti"), key_cols, to_micros(ttl)
        )
        marked_df = regular_df.unionByName(
            _dedup_hot_keys(
                keyed_df.join(hot_keys_df, "_hash"), key_cols, to_micros(ttl)
            )
        )
    else:
        marked_df = _dedup_regular_keys(keyed_df, key_cols, to_micros(ttl))
    return marked_df.select(
        *df.columns,
        (col("_keeper.id") != col(id_column)).alias("is_duplicate"),
        col("_keeper.id").alias("kept_id"),
        timestamp_micros("_keeper.at").alias("kept_at"),
    )


def drop_duplicates(df: DataFrame, id_column: str) -> DataFrame:
    """Drop the records flagged by :func:`mark_duplicates`, preserving the input schema."""
    marked_df = mark_duplicates(df, id_column)
    return marked_df.where(~col("is_duplicate")).select(*df.columns)


def describe_duplicates(df: DataFrame, id_column: str) -> DataFrame:
    """Return each duplicate's ``gap_seconds`` to its kept record and whether any field ``differs``."""
    payload = struct(*LOGGED_FIELDS)
    duplicates_df = mark_duplicates(df, id_column).where("is_duplicate")
    originals_df = df.select(
        col(id_column).alias("kept_id"), payload.alias("_original")
    )
    return duplicates_df.join(originals_df.hint("merge"), "kept_id").select(
        id_column,
        "kept_id",
        seconds_between("kept_at", "received_at").alias("gap_seconds"),
        (~payload.eqNullSafe(col("_original"))).alias("differs"),
    )


def _dedup_regular_keys(
    keyed_df: DataFrame, key_cols: Sequence[str], ttl: int
) -> DataFrame:
    """Add ``_keeper``, the latest kept arrival as of each record, for keys with few records."""
    window_spec = Window.partitionBy("_hash", *key_cols).orderBy("_arrival")
    window_spec = window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    arrivals = col("_arrivals")
    last_kept = aggregate(
        arrivals,
        arrivals[0],
        lambda acc, arrival: when(arrival["at"] >= acc["at"] + ttl, arrival).otherwise(
            acc
        ),
    )
    arrivals_df = keyed_df.withColumn(
        "_arrivals", collect_list("_arrival").over(window_spec)
    )
    return arrivals_df.withColumn("_keeper", last_kept).drop("_arrivals")


def _dedup_hot_keys(
    keyed_df: DataFrame, key_cols: Sequence[str], ttl: int
) -> DataFrame:
    """Add ``_keeper`` for hot keys using the banding algorithm in the module docstring."""
    hot_df = keyed_df.withColumn("_key", struct(*key_cols))
    arrived_at = col("_arrival.at")
    band = floor_divide(pmod(arrived_at, ttl) * col("_bands"), ttl)
    distinct_times_df = hot_df.groupBy(
        "_key", band.alias("_band"), arrived_at.alias("at")
    ).agg(F.min("_arrival.id").alias("id"))
    arrivals = sort_array(collect_list(struct("at", "id")))
    bands_df = add_optimizer_barrier(
        distinct_times_df.groupBy("_key", "_band").agg(arrivals.alias("arrivals"))
    )

    @pandas_udf("start array<bigint>, end array<bigint>")
    def find_runs(times: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_compute_band_runs(band, ttl) for band in times], columns=["start", "end"]
        )

    runs_df = bands_df.select(
        "_key", "_band", find_runs("arrivals.at").alias("runs")
    ).select(
        "_key",
        "_band",
        inline(arrays_zip("runs.start", "runs.end")).alias("start", "end"),
    )
    sorted_runs = sort_array(collect_list(struct("start", "end", "_band")))
    selected_runs_df = runs_df.groupBy("_key").agg(sorted_runs.alias("runs"))
    selected_runs_df = selected_runs_df.select(
        "_key", inline(_filter_by_min_gap(col("runs"), "start", "end", ttl))
    )
    run_arrivals = F.filter(
        "arrivals", lambda item: item["at"].between(col("start"), col("end"))
    )
    retained_df = selected_runs_df.join(bands_df, ["_key", "_band"]).select(
        "_key",
        explode(_filter_by_min_gap(run_arrivals, "at", "at", ttl)).alias("_keeper"),
    )

    kept_at = col("_keeper.at")
    kept_slot = floor_divide(kept_at, ttl)
    slot_lookup_df = retained_df.withColumn(
        "_slot", explode(array(kept_slot, kept_slot + 1))
    )
    return (
        hot_df.withColumn("_slot", floor_divide(arrived_at, ttl))
        .join(slot_lookup_df, ["_key", "_slot"])
        .where((arrived_at >= kept_at) & (arrived_at < kept_at + ttl))
        .drop("_key", "_slot", "_bands")
    )


def _filter_by_min_gap(
    items: Column, start_field: str, end_field: str, ttl: int
) -> Column:
    """Greedily select from sorted ``items`` so each starts at least ``ttl`` after the last ends."""

    def append_if_ttl_elapsed(acc: Column, item: Column) -> Column:
        ttl_elapsed = item[start_field] >= element_at(acc, -1)[end_field] + ttl
        return when(ttl_elapsed, concat(acc, array(item))).otherwise(acc)

    return aggregate(items, F.slice(items, 1, 1), append_if_ttl_elapsed)


def _compute_band_runs(times: np.ndarray, ttl: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end times of a band's runs, one from each slot's first arrival."""
    if len(times) == 1:
        return times, times
    slots = times // ttl
    next_idx = np.searchsorted(times, times + ttl).clip(max=len(times) - 1)
    continues_run = (times[next_idx] >= times + ttl) & (slots[next_idx] == slots + 1)
    end_idx = np.where(continues_run, next_idx, np.arange(len(times)))
    while not np.array_equal(next_end_idx := end_idx[end_idx], end_idx):
        end_idx = next_end_idx
    start_idx = np.flatnonzero(np.diff(slots, prepend=slots[0] - 1))
    return times[start_idx], times[end_idx[start_idx]]
