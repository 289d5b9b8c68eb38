"""Format health check and SLO results as alert messages for a pager or chat channel."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    format_string,
    lit,
    map_from_arrays,
    printf,
    sort_array,
    struct,
    when,
)

from logsieve.functions.scores import CRITICAL, HEALTHY

_MESSAGE_TEMPLATES = {
    "ingestion_health": "only %.0f new arrivals in the raw table",
    "partition_freshness": "this hour's scored folder got %.0f files in time",
    "schema_drift": "%.0f new raw files have added or missing columns",
    "contract_compliance": "a share of only %.4f of what was stored met the contract",
    "model_decay": "the scores of the two newest models are %.4f apart",
    "batch_latency": "the newest scored file came %.1f seconds after the newest raw file",
    "anomaly_precision": "analysts confirm a share of only %.3f of the alerts",
    "dq_report_presence": "%.0f quality reports were written lately",
    "cost_sentinel": "this hour's raw folder holds %.0f bytes",
    "fast_burn": "a share of %.3f of the last hour's observations failed",
    "slow_burn": "a share of %.3f of the last six hours' observations failed",
}


def notifications(
    check_results: DataFrame,
    slo_status: DataFrame,
    drift_findings: DataFrame | None = None,
) -> DataFrame:
    """Build one ``message`` per tick for each unhealthy check or SLO.

    An SLO appears under the ``check_name`` ``slo:<name>``. A schema drift message lists its tick's
    ``drift_findings``, which come from :func:`logsieve.operators.drift.first_drifted_files`.
    """
    is_fast_burn = col("severity") == CRITICAL
    slo_rows = slo_status.select(
        "as_of",
        concat(lit("slo:"), "slo_name").alias("check_name"),
        "severity",
        when(is_fast_burn, col("fast_burn"))
        .otherwise(col("slow_burn"))
        .alias("measured"),
        when(is_fast_burn, "fast_burn").otherwise("slow_burn").alias("topic"),
    )
    check_rows = check_results.withColumn("topic", col("check_name")).select(
        *slo_rows.columns
    )
    template = map_from_arrays(
        lit([*_MESSAGE_TEMPLATES]), lit([*_MESSAGE_TEMPLATES.values()])
    )[col("topic")]
    formatted = printf(coalesce(template, lit("measured %s")), "measured")
    message = when(col("measured").isNull(), "nothing to measure yet").otherwise(
        formatted
    )
    unhealthy = check_rows.union(slo_rows).filter(col("severity") != HEALTHY)
    if drift_findings is not None:
        unhealthy = unhealthy.join(
            _drift_details(drift_findings), ["as_of", "topic"], "left"
        )
        message = concat_ws(": ", message, "details")
    return unhealthy.select("as_of", "check_name", "severity", message.alias("message"))


def _drift_details(findings: DataFrame) -> DataFrame:
    detail = format_string(
        "%s adds [%s] and misses [%s]", "object_path", "added", "missing"
    )
    sorted_details = sort_array(collect_list(struct("place", detail.alias("detail"))))[
        "detail"
    ]
    details = findings.groupBy("as_of").agg(
        array_join(sorted_details, "; ").alias("details")
    )
    return details.withColumn("topic", lit("schema_drift"))
