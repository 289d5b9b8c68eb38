"""Single-file operations using the Hadoop FileSystem API, for any storage that Spark supports."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper for the Hadoop file system at ``location``, using the session's configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(location).getFileSystem(self._settings)

    def qualify(self, path: str) -> str:
        """Return ``path`` as an absolute path with a scheme, as it appears in file listings."""
        return self._files.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return the fully qualified ``path`` as a URI with special characters escaped."""
        return self._files.makeQualified(self._path(path)).toUri().toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._files.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the fully qualified paths that match ``pattern``."""
        matches = self._files.globStatus(self._path(pattern)) or []
        return [match.getPath().toString() for match in matches]

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._files.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Move a file or directory, creating parent directories. ``target`` must not exist."""
        destination = self._path(target)
        self._files.mkdirs(destination.getParent())
        if not self._files.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    def remove_own_folder(self, path: str) -> None:
        """Recursively delete a directory. Only use on directories created by the running job."""
        self._files.delete(self._path(path), True)

    def read_json(self, path: str) -> Any:
        """Read a small JSON file, or return None if it does not exist."""
        if not self.exists(path):
            return None
        stream = self._files.open(self._path(path))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, path: str, document: Any) -> None:
        """Write a small JSON file atomically, so readers never see a partial write."""
        target = self._path(path)
        temp_path = self._path(target.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path)
        try:
            stream.write(json.dumps(document, indent=2).encode())
        finally:
            stream.close()
        rename_enum = getattr(self._hadoop, "Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            self._files.getUri(), self._settings
        )
        context.rename(temp_path, target, options)
