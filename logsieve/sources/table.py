"""File-based Parquet and JSON tables with explicit schemas and idempotent write operations."""

import re
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, replace
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, substring_index, to_json

from logsieve.execution import cached
from logsieve.schemas import Schema, conform, to_ddl, create_empty_df
from logsieve.sources.filesystem import FileSystem

_FORMAT_OPTIONS = {
    "parquet": {},
    # By default, Spark omits null fields from JSON and truncates timestamps to milliseconds.
    "json": {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
    },
}

# Manifest of files superseded by a rerun. They remain in storage but are filtered out on read.
_SUPERSEDED_MANIFEST = "_superseded.json"

# A load named "<load>.plus-<suffix>" supplements that base load and is superseded with it.
SUPPLEMENT_SEPARATOR = ".plus-"

# Prefix of micro-batch load names.
STREAM_LOAD_PREFIX = "stream-"


def is_current(
    spark: SparkSession, root: str, path_col: str = "_metadata.file_path"
) -> Column:
    """Return a predicate that excludes files under ``root`` that a rerun has superseded."""
    if not (
        superseded := FileSystem(spark, root).read_json(
            f"{root}/{_SUPERSEDED_MANIFEST}"
        )
    ):
        return lit(True)
    return ~substring_index(path_col, "/", -1 - superseded[0].count("/")).isin(
        superseded
    )


def get_base_load(load: str) -> str:
    """Return the load name without its supplement suffix, if any."""
    return load.partition(SUPPLEMENT_SEPARATOR)[0]


def rebalanced(rows: DataFrame, partitions: Sequence[str]) -> DataFrame:
    """Rebalance rows by the partition columns, splitting skewed partitions."""
    return rows.hint("rebalance", *partitions)


def dealt_to_all_cores(rows: DataFrame, partitions: Sequence[str]) -> DataFrame:
    """Repartition across all cores, for many tiny partitions where per-file overhead dominates."""
    return rows.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, *partitions
    )


def as_they_are(rows: DataFrame, partitions: Sequence[str]) -> DataFrame:
    """Skip the shuffle, for output that goes to one directory and is about the input's size."""
    return rows


@dataclass(frozen=True)
class Table:
    """A dataset stored as a directory of files.

    ``schema`` includes the partition columns. ``derived`` computes partition columns from other
    columns, so writers need not know the layout. ``arrange`` distributes rows across write tasks.
    ``compression`` overrides the session's codec.
    """

    path: str
    schema: Schema
    partitions: tuple[str, ...] = ()
    derived: Callable[[], dict[str, Column]] = dict
    format: str = "parquet"
    arrange: Callable[[DataFrame, Sequence[str]], DataFrame] = rebalanced
    compression: str | None = None

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the table directory exists."""
        return FileSystem(spark, self.path).exists(self.path)

    def read(
        self, spark: SparkSession, partition_dirs: Collection[str] = ("",)
    ) -> DataFrame:
        """Read the stored rows, if any. Pass ``partition_dirs`` to list and read only those."""
        paths = (f"{self.path}/{folder}" for folder in partition_dirs)
        if not (
            existing_paths := list(filter(FileSystem(spark, self.path).exists, paths))
        ):
            return create_empty_df(spark, self.schema)
        reader = spark.read.schema(to_ddl(self.schema)).options(
            **_FORMAT_OPTIONS[self.format]
        )
        rows = reader.load(existing_paths, self.format, basePath=self.path)
        return rows.filter(is_current(spark, self.path))

    def superseding(
        self, spark: SparkSession, loads: Collection[str]
    ) -> AbstractContextManager:
        """Return a context manager that supersedes the previous files of ``loads`` on success.

        Dynamic partition overwrite replaces only partitions that receive new rows. Stale files that
        an earlier run left in other partitions are recorded in the superseded manifest.
        """

        def belongs_to_loads(path: str) -> bool:
            load = path.split("/")[-2].removeprefix("load=")
            return load in loads or get_base_load(load) in loads

        load_glob = (
            f"{'*/' * self.partitions.index('load')}load={commonprefix([*loads])}*"
        )
        return self._superseding(spark, [load_glob], belongs_to_loads)

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` to the table."""
        self._writer(rows).mode("append").save(self.path)

    def append_missing(self, rows: DataFrame, key_cols: Sequence[str]) -> None:
        """Append only the ``rows`` whose key is not already in the table."""
        self.append(
            rows.join(self.read(rows.sparkSession), list(key_cols), "left_anti")
        )

    def append_once(self, rows: DataFrame, load: str) -> None:
        """Append ``rows`` unless ``load`` was the last appended, never rewriting a published file.

        A downstream streaming reader would treat a rewritten file as new. The load is therefore
        staged and then moved into place, and a retry only completes the remaining moves.
        """
        fs = FileSystem(rows.sparkSession, self.path)
        root = fs.qualify(self.path)
        staging_dir = f"{root}/_staged"
        marker_path = f"{root}/_staged/_finished.json"
        if fs.read_json(marker_path) != load:
            replace(self, path=staging_dir).overwrite(
                rows.withColumn("load", lit(load))
            )
            fs.write_json(marker_path, load)
        for load_dir in fs.glob(
            f"{staging_dir}/{'*/' * self.partitions.index('load')}load=*"
        ):
            fs.move(load_dir, root + load_dir.removeprefix(staging_dir))

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the entire table. Intended for directories owned by a single job."""
        self._overwriting(self._writer(rows), "static").save(self.path)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self._overwriting(self._writer(rows), "dynamic").save(self.path)

    def replace_folders(self, rows: DataFrame, partition_dirs: Collection[str]) -> None:
        """Replace the contents of all ``partition_dirs``, including those that receive no rows."""
        with self._superseding(rows.sparkSession, partition_dirs):
            self.replace(rows)

    def replace_load(self, rows: DataFrame, load: str) -> None:
        """Write ``rows`` under the given ``load`` partition value, replacing any earlier attempt.

        A replayed micro-batch writes the same partitions again, so streaming loads skip the scan
        for stale files.
        """
        if self.partitions == ("load",):
            data_schema = {
                name: dtype for name, dtype in self.schema.items() if name != "load"
            }
            Table(
                f"{self.path}/load={_validate_load_name(load)}",
                data_schema,
                format=self.format,
            ).overwrite(rows)
        elif load.startswith(STREAM_LOAD_PREFIX):
            self.replace(rows.withColumn("load", lit(_validate_load_name(load))))
        else:
            with self.superseding(rows.sparkSession, [_validate_load_name(load)]):
                self.replace(rows.withColumn("load", lit(load)))

    def replace_keeping(self, rows: DataFrame, condition: Column) -> None:
        """Like :meth:`replace`, but filter on ``condition``, even if that empties a partition.

        Spark overwrites only the partitions it writes to, so a blank line is written to each
        partition that has rows filtered out. JSON readers skip blank lines.
        """
        if self.format != "json":
            raise ValueError("only a JSON table can have a partition emptied in place")
        data_cols = [name for name in self.schema if name not in self.partitions]
        json_line = to_json(struct(*data_cols), _FORMAT_OPTIONS["json"])
        retained_df = self._laid_out(rows.filter(condition)).select(
            *self.partitions, json_line.alias("line")
        )
        placeholder_df = (
            self._laid_out(rows.filter(~condition))
            .select(*self.partitions, lit(""))
            .distinct()
        )
        lines_df = self.arrange(retained_df.union(placeholder_df), self.partitions)
        self._overwriting(lines_df.write.partitionBy(*self.partitions), "dynamic").text(
            self.path
        )

    def upsert(
        self,
        rows: DataFrame,
        key_cols: Sequence[str],
        precedence: Sequence[Column] = (),
    ) -> None:
        """Upsert ``rows``, keeping the highest ``precedence`` per key; incoming rows win ties.

        The table must have a single low-cardinality partition column derived from the key, such as
        a date or bucket. Only the partitions present in ``rows`` are read and rewritten.
        """
        (partition_col,) = self.partitions
        with cached(self._laid_out(rows)) as incoming_df:
            affected_partitions = [
                row[0] for row in incoming_df.select(partition_col).distinct().collect()
            ]
            if not affected_partitions:
                return
            existing_df = self.read(rows.sparkSession).filter(
                col(partition_col).isin(affected_partitions)
            )
            combined_df = existing_df.withColumn("_incoming", lit(False)).unionByName(
                incoming_df.withColumn("_incoming", lit(True))
            )
            top_ranked = F.max(
                struct(*precedence, "_incoming", struct(*self.schema).alias("row"))
            )
            self.replace(
                combined_df.groupBy(*key_cols)
                .agg(top_ranked["row"].alias("row"))
                .select("row.*")
            )

    @contextmanager
    def _superseding(
        self,
        spark: SparkSession,
        partition_dirs: Collection[str],
        path_filter: Callable[[str], bool] | None = None,
    ) -> Iterator[None]:
        """Supersede old files left in ``partition_dirs`` after the block, optionally filtered."""
        fs = FileSystem(spark, self.path)
        root = fs.qualify(self.path)

        def list_data_files() -> set[str]:
            paths = (
                path
                for folder in partition_dirs
                for path in fs.glob(f"{root}/{folder}/part-*")
            )
            return set(
                filter(path_filter, (path.removeprefix(f"{root}/") for path in paths))
            )

        previous_files = list_data_files()
        yield
        if previous_files and (stale_files := previous_files & list_data_files()):
            manifest_path = f"{root}/{_SUPERSEDED_MANIFEST}"
            other_entries = set(fs.read_json(manifest_path) or ()) - previous_files
            fs.write_json(manifest_path, sorted(other_entries | stale_files))

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        return conform(rows.withColumns(self.derived()), self.schema)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        writer = self.arrange(self._laid_out(rows), self.partitions).write.format(
            self.format
        )
        if self.compression:
            writer = writer.option("compression", self.compression)
        return writer.partitionBy(*self.partitions).options(
            **_FORMAT_OPTIONS[self.format]
        )

    @staticmethod
    def _overwriting(writer: DataFrameWriter, overwrite_mode: str) -> DataFrameWriter:
        return writer.mode("overwrite").option("partitionOverwriteMode", overwrite_mode)


@dataclass(frozen=True)
class StateTable:
    """A small state table, owned by one job, that every micro-batch reads and rewrites.

    Batches alternate between two directories, so a replayed batch still finds its input state
    intact. Rows that are not carried forward are removed two batches after they were written.
    """

    path: str
    schema: Schema

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Read the state written by the previous batch."""
        return self._written_by(batch_id - 1).read(spark)

    def pass_on(self, rows: DataFrame, batch_id: int) -> None:
        """Write ``rows`` as the state for the next batch."""
        self._written_by(batch_id).overwrite(rows)

    def _written_by(self, batch_id: int) -> Table:
        state_dir = "odd" if batch_id % 2 else "even"
        return Table(f"{self.path}/{state_dir}", self.schema, arrange=as_they_are)


def _validate_load_name(load: str) -> str:
    """Validate a load name to prevent path traversal, as it becomes part of an overwritten path."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", load):
        raise ValueError(
            f"a load is named with letters, digits, '_', '.' and '-', not {load!r}"
        )
    return load
