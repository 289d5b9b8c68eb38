"""File listings as DataFrames: paths, sizes, modification times and Parquet footer metadata.

Executors list directories and open files using PyArrow, which reads object store credentials
from the environment.
"""

import io
import math
from collections.abc import Callable, Iterator, Mapping
from functools import cache, partial
from itertools import batched
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    count,
    explode,
    lit,
    map_from_arrays,
    posexplode,
    regexp_extract,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from logsieve.schemas import FOOTER_TYPE
from logsieve.sources.filesystem import FileSystem

FILE_METADATA_TYPE = f"struct<footer:{FOOTER_TYPE},records:bigint,newest_version:int>"

# Directories at this depth (days in the hourly layout) are repartitioned across all cores.
SHARED_LEVELS = 3

# An entry with a null size is a directory that has not been listed yet.
_ENTRY_SCHEMA = "dataset string, path string, relative_path string, size_bytes bigint, modified_at timestamp"
_ARROW_SCHEMES = {"s3a": "s3"}


def list_files(spark: SparkSession, dataset: str, root: str) -> DataFrame:
    """List the files under ``root``; see :func:`list_datasets`."""
    return list_datasets(spark, {dataset: root})


def list_datasets(spark: SparkSession, roots: Mapping[str, str]) -> DataFrame:
    """Recursively list each dataset's files, including empty ones, without reading them.

    ``path`` is a URI, and ``object_path`` is the dataset name followed by ``relative_path``.
    Following Spark's convention, names starting with ``_`` or ``.`` are hidden and are skipped.
    """
    schema = StructType.fromDDL(_ENTRY_SCHEMA)
    uris = [FileSystem(spark, root).uri(root).rstrip("/") for root in roots.values()]
    dataset_roots = explode(map_from_arrays(lit([*roots]), lit(uris)))
    placeholder_cols = lit(""), lit(None).cast("bigint"), lit(None).cast("timestamp")
    roots_df = (
        spark.range(1, numPartitions=1)
        .select(dataset_roots, *placeholder_cols)
        .toDF(*schema.names)
    )
    list_entries = partial(_list_folders, schema=to_arrow_schema(schema))
    top_levels_df = roots_df.mapInArrow(
        partial(list_entries, levels=SHARED_LEVELS), schema
    )
    repartitioned_df = top_levels_df.repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    return repartitioned_df.mapInArrow(
        partial(list_entries, levels=math.inf), schema
    ).select(
        "dataset",
        "path",
        "relative_path",
        concat_ws("/", "dataset", "relative_path").alias("object_path"),
        "size_bytes",
        "modified_at",
    )


def summarize_folders(listing: DataFrame) -> DataFrame:
    """Return the file count, total size and latest modification time per dataset and directory."""
    folder = regexp_extract("relative_path", r"(?s)\A(.*)/", 1).alias("folder")
    return listing.groupBy("dataset", folder).agg(
        count("*").alias("files"),
        F.sum("size_bytes").alias("size_bytes"),
        F.max("modified_at").alias("newest_modified_at"),
    )


def list_parquet_columns(listing: DataFrame) -> DataFrame:
    """Return one row per Parquet file and column, with its name, 1-based position and type."""
    parquet_files_df = listing.where(col("path").endswith(".parquet"))
    columns_df = parquet_files_df.select("*", posexplode(read_footer(col("path"))))
    return columns_df.select(
        *listing.columns,
        col("col.name").alias("column_name"),
        (col("pos") + 1).alias("column_position"),
        "col.type_name",
    )


def read_footer(path: Column) -> Column:
    """Return the column names and types of the Parquet file at ``path``, or null if unavailable."""
    return read_file_metadata(path)["footer"]


def read_file_metadata(path: Column) -> Column:
    """Return a file's record count and, for Parquet, its columns and highest model version.

    Only the footer of a Parquet file is read. The result is null if the path is null, the file is
    missing, or the file is neither Parquet nor a ``.json`` file.
    """
    arrow_type = to_arrow_type(StructType.fromDDL(FILE_METADATA_TYPE))

    @arrow_udf(FILE_METADATA_TYPE)
    def read_metadata_udf(paths: pa.Array) -> pa.Array:
        get_filesystem = cache(pyarrow.fs.FileSystem.from_uri)
        return pa.array(
            [uri and _read_metadata(uri, get_filesystem) for uri in paths.to_pylist()],
            arrow_type,
        )

    return read_metadata_udf(path)


def _list_folders(
    batches: Iterator[pa.RecordBatch], levels: float, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Replace each directory entry with its contents, recursing up to ``levels`` deep."""
    get_filesystem = cache(pyarrow.fs.FileSystem.from_uri)

    def walk(entry: dict, levels: float) -> Iterator[dict]:
        if entry["size_bytes"] is not None or not levels:
            yield entry
            return
        fs, folder = _resolve_uri(entry["path"], get_filesystem)
        for child in fs.get_file_info(
            pyarrow.fs.FileSelector(folder, allow_not_found=True)
        ):
            if not (name := child.base_name).startswith(("_", ".")):
                child_entry = {
                    "path": f"{entry['path']}/{quote(name, safe='=')}",
                    "relative_path": f"{entry['relative_path']}/{name}".removeprefix(
                        "/"
                    ),
                    "size_bytes": child.size if child.is_file else None,
                    "modified_at": child.mtime,
                }
                yield from walk(entry | child_entry, levels - 1)

    entries = (entry for batch in batches for entry in batch.to_pylist())
    for chunk in batched(
        (item for entry in entries for item in walk(entry, levels)), 10_000
    ):
        yield pa.RecordBatch.from_pylist(list(chunk), schema)


def _resolve_uri(
    uri: str, get_filesystem: Callable
) -> tuple[pyarrow.fs.FileSystem, str]:
    scheme, authority, path, *_ = urlsplit(uri)
    fs, root = get_filesystem(f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/")
    return fs, root.rstrip("/") + unquote(path)


def _read_metadata(uri: str, get_filesystem: Callable) -> dict | None:
    fs, path = _resolve_uri(uri, get_filesystem)
    try:
        if path.endswith(".json"):
            with io.BufferedReader(fs.open_input_stream(path)) as lines:
                return {"records": sum(not line.isspace() for line in lines)}
        footer = pyarrow.parquet.read_metadata(path, filesystem=fs)
    except (FileNotFoundError, pa.ArrowInvalid):
        return None
    versions = [
        statistics.max
        for column_index, name in enumerate(footer.schema.names)
        if name == "model_version"
        and footer.schema.column(column_index).physical_type == "INT32"
        for group_index in range(footer.num_row_groups)
        if (statistics := footer.row_group(group_index).column(column_index).statistics)
        is not None
        and statistics.has_min_max
    ]
    arrow_schema = footer.schema.to_arrow_schema()
    return {
        "footer": [
            {"name": field.name, "type_name": str(field.type)} for field in arrow_schema
        ],
        "records": footer.num_rows,
        "newest_version": max(versions, default=None),
    }
