"""Parquet readers and input table schemas for the built-in queries."""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, xxhash64
from pyspark.sql.streaming import DataStreamReader

from logsieve import schemas
from logsieve.execution import ensure_parallelism

_NAME_VALUE_PAIRS_TYPE = "array<struct<name:string,value:string>>"
_OBJECT_METADATA_SCHEMA = {
    "object_path": "string",
    "size_bytes": "bigint",
    "modified_at": "timestamp",
}

INPUT_SCHEMAS: dict[str, schemas.Schema] = {
    "http_requests": {
        "request_id": "bigint",
        "finished_at": "timestamp",
        "method": "string",
        "url_path": "string",
        "status_code": "int",
        "elapsed_ns": "bigint",
        "peer_ip": "string",
        "headers": _NAME_VALUE_PAIRS_TYPE,
        "cookies": _NAME_VALUE_PAIRS_TYPE,
    },
    "syslog_lines": schemas.LINE_SCHEMA,
    "intake_records": schemas.RECORD_SCHEMA,
    "raw_events": schemas.RAW_EVENT_SCHEMA,
    "scored_events": schemas.SCORED_EVENT_SCHEMA,
    "alert_reviews": schemas.REVIEW_SCHEMA,
    "stored_objects": _OBJECT_METADATA_SCHEMA
    | {"dataset": "string", "footer": schemas.FOOTER_TYPE},
    "model_objects": _OBJECT_METADATA_SCHEMA | {"body": "string"},
    "slo_observations": schemas.OBSERVATION_SCHEMA,
    "slo_targets": {"slo_name": "string", "target_percent": "double"},
    "monitor_ticks": {"as_of": "timestamp"},
    "geo_ranges": schemas.GEO_RANGE_SCHEMA,
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: schemas.Schema) -> DataFrame:
    """Read Parquet with an explicit schema; columns missing from the files are null."""
    return spark.read.schema(schemas.to_ddl(schema)).parquet(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read log lines with enough parallelism for parsing, as compressed logs yield few splits."""
    return ensure_parallelism(read_parquet(spark, path, schemas.LINE_SCHEMA), "line_id")


def read_raw_events(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    file_filter: Column | None = None,
) -> DataFrame:
    """Recursively read raw events from any producer under ``path``, in batch or streaming mode.

    Missing event IDs and landing times are derived from file metadata, so reads are deterministic.
    ``file_filter`` is a predicate on ``_metadata``.
    """
    events = reader.schema(schemas.to_ddl(schemas.RAW_EVENT_SCHEMA)).parquet(
        path, recursiveFileLookup=True
    )
    return (events if file_filter is None else events.filter(file_filter)).withColumns(
        {
            "event_id": coalesce(
                "event_id", xxhash64("_metadata.file_path", "_metadata.row_index")
            ),
            "landed_at": coalesce("landed_at", "_metadata.file_modification_time"),
        }
    )


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return read_parquet(spark, input_path(data_dir, name), INPUT_SCHEMAS[name])


def read_input_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read an input table with schema inference, so that checks can detect missing columns."""
    return spark.read.parquet(input_path(data_dir, name))
