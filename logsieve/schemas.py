"""Declared schemas, as ordered mappings from column name to Spark SQL type."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

Schema = Mapping[str, str]

LOG_SCHEMA = {
    "timestamp": "string",
    "method": "string",
    "endpoint": "string",
    "status_code": "int",
    "response_time_ms": "double",
    "user_id": "string",
    "ip": "string",
    "session_id": "string",
    "user_agent": "string",
}
LOGGED_FIELDS = tuple(LOG_SCHEMA)
LOG_STRING_SCHEMA = dict.fromkeys(LOG_SCHEMA, "string")

EVENT_SCHEMA = LOG_SCHEMA | {
    "country": "string",
    "is_vpn": "boolean",
    "pipeline_version": "string",
    "processed_at": "string",
    "lane": "string",
    "is_bot": "int",
    "rejection_reason": "string",
}

LINE_SCHEMA = {"line_id": "bigint", "received_at": "timestamp", "line": "string"}
RECORD_SCHEMA = {"record_id": "bigint", "received_at": "timestamp"} | LOG_STRING_SCHEMA
RAW_EVENT_SCHEMA = {"event_id": "bigint", "landed_at": "timestamp"} | EVENT_SCHEMA

FEATURE_SCHEMA = {
    "hour_of_day": "int",
    "day_of_week": "int",
    "is_weekend": "double",
    "req_per_minute_per_ip": "bigint",
    "error_rate_5min": "double",
    "avg_latency_15min": "double",
}

SCORED_EVENT_SCHEMA = {
    "event_id": "bigint",
    "batch_id": "bigint",
    "scored_at": "timestamp",
    "timestamp": "string",
    "method": "string",
    "endpoint": "string",
    "status_code": "int",
    "response_time_ms": "double",
    "user_id": "string",
    "ip": "string",
    "country": "string",
    "is_bot": "int",
    "anomaly_score": "double",
    "bot_score": "double",
    "predicted_latency": "double",
    "model_version": "int",
}

REVIEW_SCHEMA = {
    "review_id": "bigint",
    "event_id": "bigint",
    "reviewed_at": "timestamp",
    "confirmed": "boolean",
}
OBSERVATION_SCHEMA = {
    "slo_name": "string",
    "observed_at": "timestamp",
    "success": "boolean",
}
GEO_RANGE_SCHEMA = {"ip_start": "bigint", "ip_end": "bigint", "country": "string"}

VIOLATIONS_TYPE = "array<struct<field:string,reason:string>>"
RESULTS_TYPE = "array<struct<expectation:string,failing_rows:bigint,success:boolean>>"
FOOTER_TYPE = "array<struct<name:string,type_name:string>>"


def quoted(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )


def conform(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast the schema's columns in order, filling missing columns with null."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({quoted(name) if name in existing_columns else 'NULL'} AS {data_type}) AS {quoted(name)}"
            for name, data_type in schema.items()
        )
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return conform(spark.range(0).drop("id").limit(0), schema)
