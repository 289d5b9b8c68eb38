"""Streaming jobs that maintain counter and gauge tables for dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from logsieve.execution import cached
from logsieve.functions.clock import (
    HOUR,
    from_micros,
    shift,
    format_utc_date,
    window_start,
)
from logsieve.operators import slo
from logsieve.operators.contract import (
    EVENT_CONTRACT,
    Contract,
    count_violations_hourly,
    with_violations,
)
from logsieve.operators.features import BATCH_INTERVAL
from logsieve.schemas import OBSERVATION_SCHEMA, RECORD_SCHEMA
from logsieve.sources.store import Store
from logsieve.sources.table import StateTable
from logsieve.streaming.batches import (
    TriggerInterval,
    read_parquet_stream,
    build_load_name,
    start_foreach_batch,
)

_SLO_COUNTS_SCHEMA = {
    "slo_name": "string",
    "observed_at": "timestamp",
    "observed": "bigint",
    "succeeded": "bigint",
}


def start_violation_counters(
    spark: SparkSession,
    records_path: str,
    store: Store,
    *,
    contract: Contract = EVENT_CONTRACT,
    interval: TriggerInterval = BATCH_INTERVAL,
) -> StreamingQuery:
    """Count contract violations in incoming text records by hour, field and reason.

    There is no watermark, so late records are never dropped; state grows by a few counters an hour.
    Running totals are upserted rather than increments, which makes replays idempotent.
    """
    schema = dict.fromkeys(contract.fields, "string") | RECORD_SCHEMA
    validated_df = with_violations(
        read_parquet_stream(spark, records_path, schema), contract
    )

    def upsert_counters(updates_df: DataFrame, batch_id: int) -> None:
        store.violation_counters.upsert(updates_df, ["hour_start", "field", "reason"])

    checkpoint = store.checkpoint("violation_counters")
    return start_foreach_batch(
        count_violations_hourly(validated_df),
        upsert_counters,
        checkpoint,
        interval,
        "update",
    )


def start_slo_gauges(
    spark: SparkSession,
    observations_path: str,
    targets: DataFrame,
    store: Store,
    *,
    interval: TriggerInterval = BATCH_INTERVAL,
) -> StreamingQuery:
    """Maintain each SLO's status as of the latest observation, regardless of arrival order.

    Hourly totals are kept as state to avoid rereading a week of observations on every batch. The
    stored history is read only for the first hour of each SLO window.
    """
    checkpoint = store.checkpoint("slo_gauges")
    hourly_state = StateTable(f"{checkpoint}/hourly_totals", _SLO_COUNTS_SCHEMA)

    def refresh_gauges(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        with cached(slo.count_by_timestamp(batch_df)) as counts_df:
            store.slo_probes.replace_load(
                counts_df, build_load_name(batch_df, batch_id)
            )
            hourly_df = _aggregate_by_hour(
                hourly_state.before(session, batch_id).union(counts_df)
            )
            (as_of,) = hourly_df.agg(F.max(unix_micros("observed_at"))).first()
            retention_cutoff = shift(from_micros(as_of), -max(slo.SLO_WINDOWS.values()))
            hourly_state.pass_on(
                hourly_df.filter(col("observed_at") >= retention_cutoff), batch_id
            )
            totals_df = _compute_horizon_totals(
                hourly_df, store.slo_probes.read(session), as_of
            )
            gauges_df = slo.with_status(totals_df, targets).withColumn(
                "as_of", from_micros(as_of)
            )
            store.slo_gauges.replace_load(gauges_df, "current")

    stream_df = read_parquet_stream(spark, observations_path, OBSERVATION_SCHEMA)
    return start_foreach_batch(stream_df, refresh_gauges, checkpoint, interval)


def _aggregate_by_hour(counts_df: DataFrame) -> DataFrame:
    """Sum counts per SLO and hour, keeping each hour's latest observation timestamp."""
    hourly_df = counts_df.groupBy(
        "slo_name", window_start("observed_at", HOUR).alias("hour")
    ).agg(
        F.max("observed_at").alias("observed_at"),
        F.sum("observed").alias("observed"),
        F.sum("succeeded").alias("succeeded"),
    )
    return hourly_df.drop("hour")


def _compute_horizon_totals(
    hourly_df: DataFrame, history_df: DataFrame, as_of: int | None
) -> DataFrame:
    """Sum counts per SLO window, using history for its partial first hour, then hourly totals."""
    observed_at = col("observed_at")
    is_hourly_total = col("is_hour")
    history_filter, count_exprs = lit(False), {}
    for name, duration in slo.SLO_WINDOWS.items():
        start = shift(from_micros(as_of), -duration)
        next_hour = shift(window_start(start, HOUR), HOUR)
        in_first_hour = (observed_at >= start) & (observed_at < next_hour)
        history_filter |= (col("date") == format_utc_date(start)) & in_first_hour
        in_window = when(is_hourly_total, observed_at >= next_hour).otherwise(
            in_first_hour
        )
        count_exprs |= slo.slo_window_counts(name, in_window.cast("int"))
    partial_hours_df = history_df.filter(history_filter).select(
        *_SLO_COUNTS_SCHEMA, lit(False)
    )
    combined_df = hourly_df.withColumn("is_hour", lit(True)).union(partial_hours_df)
    return combined_df.groupBy("slo_name").agg(
        *(F.sum(expr).alias(name) for name, expr in count_exprs.items())
    )
