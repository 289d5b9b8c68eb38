"""Persistent file inventory that lets the monitor read each file's metadata only once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, when

from logsieve.functions.clock import now
from logsieve.sources.filesystem import FileSystem
from logsieve.sources.listing import (
    FILE_METADATA_TYPE,
    list_datasets,
    read_file_metadata,
)
from logsieve.sources.store import Store
from logsieve.sources.table import StateTable, is_current

_INSPECTED_DATASETS = ("raw", "scored", "quarantine")
_LISTED_DATASETS = (*_INSPECTED_DATASETS, "reports", "models")
_INVENTORY_SCHEMA = dict.fromkeys(
    ("dataset", "object_path", "relative_path"), "string"
) | {
    "size_bytes": "bigint",
    "modified_at": "timestamp",
    "first_seen_at": "timestamp",
    "contents": FILE_METADATA_TYPE,
}


def build_inventory(spark: SparkSession, store: Store) -> DataFrame:
    """Save and return a listing of the store's current files with metadata and ``first_seen_at``.

    All directories are listed because a file can become visible long after it was written. Only
    files missing from the previous inventory are opened.
    """
    inventory_dir = f"{store.location('monitor')}/inventory"
    fs = FileSystem(spark, inventory_dir)
    state_table = StateTable(inventory_dir, _INVENTORY_SCHEMA)
    version = (fs.read_json(f"{inventory_dir}/last.json") or 0) + 1

    listing = list_datasets(
        spark, {name: store.location(name) for name in _LISTED_DATASETS}
    )
    for name in _LISTED_DATASETS:
        is_current_file = is_current(spark, store.location(name), "relative_path")
        listing = listing.filter((col("dataset") != name) | is_current_file)
    join_keys = ["object_path", "size_bytes", "modified_at"]
    previous = state_table.before(spark, version).select(
        *join_keys, "first_seen_at", "contents"
    )
    needs_metadata = col("first_seen_at").isNull() & col("dataset").isin(
        *_INSPECTED_DATASETS
    )
    metadata_columns = {
        "contents": coalesce(
            "contents", read_file_metadata(when(needs_metadata, col("path")))
        ),
        "first_seen_at": coalesce("first_seen_at", greatest(now(), "modified_at")),
    }
    state_table.pass_on(
        listing.join(previous, join_keys, "left").withColumns(metadata_columns), version
    )
    fs.write_json(f"{inventory_dir}/last.json", version)
    return (
        state_table.before(spark, version + 1)
        .select("*", "contents.*")
        .fillna({"records": 0})
    )
