"""SLO tracking: error budgets, burn rate alerts and notifications from health check results."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, map_from_arrays

from logsieve.functions.clock import from_micros, shift, format_utc_date
from logsieve.operators import slo
from logsieve.operators.ticks import Ticks
from logsieve.sources.store import Store


def build_targets_table(spark: SparkSession, targets: Mapping[str, float]) -> DataFrame:
    """Convert the configured SLO targets to a lookup table for the operators to join."""
    target_map = map_from_arrays(lit([*targets]), lit([*targets.values()]))
    rows = explode(target_map.cast("map<string,double>")).alias(
        "slo_name", "target_percent"
    )
    return spark.range(1, numPartitions=1).select(rows)


def track_slos(
    ticks: Ticks, check_results: DataFrame, targets: DataFrame, store: Store
) -> None:
    """Upsert check results into the SLO history and store each SLO's status at ``ticks``.

    Results already in the history are not duplicated. History reads are limited to the dates that
    the longest SLO lookback window needs.
    """
    spark = check_results.sparkSession
    lookback_start = shift(from_micros(ticks.first), -max(slo.SLO_WINDOWS.values()))
    in_lookback = col("date") >= format_utc_date(lookback_start)
    observations = slo.observations_from_check_results(check_results)
    store.slo_history.upsert(observations, ["slo_name", "observed_at"])
    status = slo.status_at_ticks(
        ticks, store.slo_history.read(spark).filter(in_lookback), targets
    )
    store.slo_status.upsert(status, ["slo_name", "as_of"])
