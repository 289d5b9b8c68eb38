"""Schema drift detection: compare the schemas of stored files against a baseline."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    arrays_zip,
    coalesce,
    col,
    count,
    lit,
    map_from_arrays,
    row_number,
    size,
    sort_array,
    when,
)

from logsieve.operators.ticks import Ticks
from logsieve.schemas import EVENT_SCHEMA, FOOTER_TYPE, Schema

Baseline = Mapping[str, str]

# Maps Spark type names to Parquet footer type names, where they differ.
_FOOTER_TYPE_NAMES = {
    "int": "int32",
    "bigint": "int64",
    "boolean": "bool",
    "timestamp": "timestamp[ns]",
}


def schema_to_baseline(schema: Schema) -> Baseline:
    """Convert ``schema`` to the column names and types expected in a Parquet footer."""
    return {
        name: _FOOTER_TYPE_NAMES.get(data_type, data_type)
        for name, data_type in schema.items()
    }


EVENT_BASELINE = schema_to_baseline(EVENT_SCHEMA)


def is_raw_parquet() -> Column:
    """Return whether a listed object is a Parquet data file in the raw table."""
    return (col("dataset") == "raw") & col("object_path").endswith(".parquet")


def _diff_schema(baseline: Baseline) -> dict[str, Column]:
    """Return the added, missing and retyped column names in ``footer`` relative to the baseline.

    Most files match the baseline, so an equality check short-circuits the diff.
    """
    actual_fields = coalesce("footer", array().cast(FOOTER_TYPE))
    names = lit([*baseline])
    types = lit([*baseline.values()])
    expected_types = map_from_arrays(names, types)
    retyped_fields = F.filter(
        actual_fields,
        lambda field: expected_types[field["name"]]
        != coalesce(field["type_name"], lit("")),
    )
    changes = {
        "added": array_except(
            actual_fields["name"], array_append(names, lit(None).cast("string"))
        ),
        "missing": array_except(names, actual_fields["name"]),
        "retyped": array_distinct(retyped_fields["name"]),
    }
    is_unchanged = actual_fields == arrays_zip(names, types).cast(FOOTER_TYPE)
    return {
        change_type: when(is_unchanged, array()).otherwise(diff)
        for change_type, diff in changes.items()
    }


def drifts(baseline: Baseline = EVENT_BASELINE) -> Column:
    """Return whether ``footer`` has added or missing columns. Unreadable files are missing all."""
    changes = _diff_schema(baseline)
    return size(changes["added"]) + size(changes["missing"]) > 0


def with_schema_drift(
    files_df: DataFrame, baseline: Baseline = EVENT_BASELINE
) -> DataFrame:
    """Add sorted, comma-separated ``added``, ``missing`` and ``retyped``, and a ``drifts`` flag."""
    changes = _diff_schema(baseline)
    change_lists = {
        change_type: array_join(sort_array(change_type), ",") for change_type in changes
    }
    drift_flag = {"drifts": size("added") + size("missing") > 0}
    return files_df.withColumns(changes).withColumns(change_lists | drift_flag)


def first_drifted_files(
    ticks: Ticks,
    objects_df: DataFrame,
    baseline: Baseline = EVENT_BASELINE,
    top_n: int = 5,
) -> DataFrame:
    """Return each tick's first ``top_n`` drifted files by path, with its ``drifting_files`` count.

    Spark applies the per-tick limit before the shuffle, so a bad release that makes every file
    drift does not send all rows to a single task.
    """
    drifted_df = ticks.assign(
        objects_df.filter(is_raw_parquet() & drifts(baseline)), "modified_at"
    )
    counts_df = drifted_df.groupBy("as_of").agg(count("*").alias("drifting_files"))
    rank = row_number().over(Window.partitionBy("as_of").orderBy("object_path"))
    top_df = drifted_df.withColumn("place", rank).filter(col("place") <= top_n)
    return with_schema_drift(top_df, baseline).join(counts_df, "as_of")
