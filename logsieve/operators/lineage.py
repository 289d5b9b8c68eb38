"""Lineage and audit records of each run's inputs, outputs and model versions."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    current_timestamp,
    expr,
    from_json,
    inline,
    lit,
    md5,
    struct,
)

from logsieve.execution import add_optimizer_barrier
from logsieve.functions.clock import format_compact_timestamp, hour_partition_columns
from logsieve.functions.scores import ALERT_THRESHOLD, is_alert
from logsieve.schemas import FOOTER_TYPE, SCORED_EVENT_SCHEMA, Schema

START = "START"
COMPLETE = "COMPLETE"


@dataclass(frozen=True)
class LineageDataset:
    """A run's input or output dataset. The metric fields name columns of the runs DataFrame."""

    dataset: str
    direction: str
    schema: Schema
    row_count: str | None = None
    null_share: str | None = None
    anomaly_rate: str | None = None

    def as_struct(self) -> Column:
        """Return the struct that describes this dataset in a lineage record."""
        metrics = {
            "row_count": (self.row_count, "bigint"),
            "null_share": (self.null_share, "double"),
            "anomaly_rate": (self.anomaly_rate, "double"),
        }
        columns = [
            {"name": name, "type_name": dtype} for name, dtype in self.schema.items()
        ]
        return struct(
            lit(self.dataset).alias("dataset"),
            lit(self.direction).alias("direction"),
            from_json(lit(json.dumps(columns)), FOOTER_TYPE).alias("columns"),
            *(
                (col(source_col) if source_col else lit(None)).cast(dtype).alias(name)
                for name, (source_col, dtype) in metrics.items()
            ),
        )


def build_lineage_records(
    runs: DataFrame,
    job_name: str,
    load: str,
    event_type: str,
    datasets: Sequence[LineageDataset],
) -> DataFrame:
    """Build one lineage record per run and dataset. ``run_id`` is stable across replays."""
    return runs.select(
        md5(concat_ws("/", lit(job_name), lit(load), "batch_id")).alias("run_id"),
        "batch_id",
        current_timestamp().alias("recorded_at"),
        lit(job_name).alias("job_name"),
        lit(load).alias("load"),
        lit(event_type).alias("event_type"),
        inline(array(*(dataset.as_struct() for dataset in datasets))),
    )


def batch_metrics(
    scored: DataFrame, alert_threshold: float = ALERT_THRESHOLD
) -> dict[str, Column]:
    """Return batch aggregates: row and alert counts, anomaly rate, fraction of rows with nulls."""
    has_null = expr(
        " OR ".join(
            f"{name} IS NULL" for name in SCORED_EVENT_SCHEMA if name in scored.columns
        )
    )
    row_count = count("*")
    alert_count = count_if(is_alert(alert_threshold))
    return {
        "rows": row_count,
        "alerts": alert_count,
        "null_share": count_if(has_null) / row_count,
        "anomaly_rate": alert_count / row_count,
    }


def audit_batches(scored: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return the row count, training metadata and report path per batch and model version."""
    version_stats = add_optimizer_barrier(
        scored.groupBy("batch_id", "model_version").agg(
            count("*").alias("row_count"), F.max("scored_at").alias("scored_at")
        )
    )
    finish_times = version_stats.groupBy("batch_id").agg(
        F.max("scored_at").alias("finished_at")
    )
    filename = concat(
        lit("validation-"), format_compact_timestamp("finished_at"), lit(".json")
    )
    return (
        version_stats.join(finish_times, "batch_id")
        .join(manifests, "model_version", "left")
        .select(
            "batch_id",
            "model_version",
            "row_count",
            "anomaly_mode",
            "batch_training_rows",
            concat_ws(
                "/", *hour_partition_columns("finished_at").values(), filename
            ).alias("report_path"),
        )
    )
