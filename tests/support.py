"""Test data builders and order-independent row comparisons with floating-point tolerance."""

import json
import math
import os
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logsieve.schemas import Schema, to_ddl
from logsieve.sources.inputs import INPUT_SCHEMAS, input_path
from logsieve.sources.store import Store

START = datetime(2026, 3, 16, 14, tzinfo=UTC)


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(minutes: float = 0, **offsets: float) -> datetime:
    """Return a timestamp offset from ``START``, a Monday at 14:00 UTC."""
    return START + timedelta(minutes=minutes, **offsets)


def make_log_line(**overrides) -> str:
    """A syslog line, made up for the tests, that is valid unless ``changes`` break it."""
    fields = {
        "timestamp": START.isoformat(),
        "method": "GET",
        "endpoint": "/",
        "status_code": 200,
        "response_time_ms": 12.5,
        "user_id": "usr_aaaaaaaa",
        "ip": "192.0.2.1",
    }
    return f"<134>1 - web.invalid webapp - - - {json.dumps(fields | overrides)}"


def make_arrow_table(schema: Schema, records: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from mappings or tuples in schema order; missing fields are null."""
    mappings = [
        row if isinstance(row, Mapping) else dict(zip(schema, row)) for row in records
    ]
    return pa.Table.from_pylist(
        mappings, to_arrow_schema(StructType.fromDDL(to_ddl(schema)))
    )


def frame(
    spark: SparkSession, schema: Schema, records: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, records))


def rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps in UTC."""
    table = table.select(list(columns)) if columns else table
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sort_rows(zip(*map(_column_to_list, table.columns)))


def snapshot_datasets(
    spark: SparkSession, store: Store, *datasets: str
) -> dict[str, list[tuple]]:
    """Collect each dataset's rows, excluding the run metadata ``load`` and ``recorded_at``."""
    dfs = {name: getattr(store, name).read(spark) for name in datasets}
    return {name: rows(df.drop("load", "recorded_at")) for name, df in dfs.items()}


def sort_rows(records: Iterable[tuple]) -> list[tuple]:
    return sorted(records, key=_sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual, expected = sort_rows(actual), sort_rows(expected)
    mismatches = [pair for pair in zip(actual, expected) if not _is_close(*pair)]
    assert mismatches[:3] == []
    assert len(actual) == len(expected)


def run_sql(statement: str, input_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            connection.read_parquet(input_path(input_dir, name)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(df: DataFrame, statement: str, input_dir: str) -> None:
    expected = run_sql(statement, input_dir)
    assert df.columns == expected.column_names
    assert_same_rows(rows(df), rows(expected))


@contextmanager
def configured(spark, settings: dict[str, str]):
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan from adaptive query execution (AQE)."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("\n+- == Initial Plan ==")[0]


def _column_to_list(column: pa.ChunkedArray) -> list:
    if pa.types.is_timestamp(column.type):
        naive_timestamps = column.cast(pa.timestamp("us")).to_pylist()
        return [value and value.replace(tzinfo=UTC) for value in naive_timestamps]
    return column.to_pylist()


def _sort_key(value):
    if isinstance(value, Mapping):
        value = tuple(value.values())
    if isinstance(value, (tuple, list)):
        return True, tuple(map(_sort_key, value))
    return value is not None, value


def _is_close(first, second) -> bool:
    if isinstance(first, (tuple, list)) and isinstance(second, (tuple, list)):
        return len(first) == len(second) and all(map(_is_close, first, second))
    if isinstance(first, float) and isinstance(second, (float, int)):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-9)
    return first == second
