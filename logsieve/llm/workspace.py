"""Tables and manifests persisted in shared storage, so they survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logsieve.execution import new_work_dir
from logsieve.sources.filesystem import FileSystem

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace(FileSystem):
    """A directory of immutable, uniquely named Parquet tables."""

    def __init__(self, spark: SparkSession, directory: str) -> None:
        super().__init__(spark, directory)
        self.spark = spark
        self.folder = directory.rstrip("/")
        self._written: set[str] = set()

    def save(self, df: DataFrame, purpose: str, *partition_by: str) -> str:
        """Write a new table and return its name."""
        name = f"{purpose}-{uuid.uuid4().hex}"
        self._written.add(name)
        with _eager_shuffle_cleanup(self.spark):
            writer = df.write.partitionBy(*partition_by)
            writer.parquet(f"{self.folder}/{name}", compression="zstd")
        return name

    def load(self, *table_names: str, schema: StructType | None = None) -> DataFrame:
        """Read tables that share a schema into a single DataFrame."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*(f"{self.folder}/{name}" for name in table_names))

    def table(self, df: DataFrame, purpose: str) -> DataFrame:
        """Materialize ``df`` as Parquet. Unlike a checkpoint, this allows column pruning."""
        return self.load(self.save(df, purpose), schema=df.schema)

    def discard(self, *table_names: str) -> None:
        """Delete the given tables, skipping any that this instance did not write."""
        for name in self._written.intersection(table_names):
            self._files.delete(self._path(f"{self.folder}/{name}"), True)
            self._written.remove(name)

    def discard_all(self) -> None:
        """Delete every table written by this instance."""
        self.discard(*self._written)

    def read_manifest(self) -> Any:
        """Return the last committed manifest, or None if there is none."""
        return self.read_json(f"{self.folder}/manifest.json")

    def commit(self, manifest: Any) -> None:
        """Commit the manifest of live tables. A job that fails earlier has no visible effect."""
        self.write_json(f"{self.folder}/manifest.json", manifest)


@contextmanager
def scratch(spark: SparkSession, purpose: str) -> Iterator[Workspace]:
    """Yield a workspace whose tables are deleted on exit. Materialize any results needed later."""
    workspace = Workspace(spark, new_work_dir(spark, purpose))
    try:
        yield workspace
    finally:
        workspace.discard_all()


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a write's shuffle files immediately instead of at garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
