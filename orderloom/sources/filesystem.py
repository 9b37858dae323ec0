"""File operations not provided by the DataFrame API, for any storage that Spark can access."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `location`, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of `path`, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def depth(self, path: str) -> int:
        """Return the number of path components from the file system root to `path`."""
        return self._fs.makeQualified(self._path(path)).depth()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def entries(self, path: str) -> dict[str, str]:
        """List a directory as a mapping of names to full paths. For a file, list only that file."""
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._path(path))
        )
        # Concatenate the paths in the JVM so a listing of any size is transferred in a single Py4J call.
        joined_paths = (
            getattr(self._jvm, "scala.runtime.ScalaRunTime")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        return {
            entry.rpartition("/")[2]: entry
            for entry in joined_paths.split("\0")
            if entry
        }

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new_text(self, folder: str, name: str, text: str) -> bool:
        """Atomically create a file containing `text`. Return False if it already exists."""
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        return self.rename(temp_path, f"{folder}/{name}")

    def rename(self, path: str, new_path: str) -> bool:
        """Rename `path` to `new_path`. Return False without changing anything if `new_path` already exists."""
        return not self.exists(new_path) and self._fs.rename(
            self._path(path), self._path(new_path)
        )
