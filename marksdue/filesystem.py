"""Small-file operations on any Spark-accessible storage, using the Hadoop FileSystem API."""

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location`` (local, HDFS or object store)."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._tools = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
        self._settings = spark._jsc.hadoopConfiguration()
        self._system = self._path(location).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        """Return whether the path is a directory."""
        return self._system.isDirectory(self._path(path))

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(path))

    def absolute(self, path: str) -> str:
        """Return the fully qualified path with its scheme, as Spark's file sources report it."""
        return self._system.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def names(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.is_folder(directory):
            return []
        entries = self._system.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def copy(self, source: str, target: str) -> None:
        """Copy a small file or directory to a new path."""
        copy_args = self._system, self._path(source), self._system, self._path(target)
        self._tools.copy(*copy_args, False, self._settings)

    def rename(self, source: str, target: str) -> None:
        """Move a file or directory, raising ``FileExistsError`` if the target exists."""
        self._system.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(f"another job has written {target}")

    def read_text(self, path: str) -> str:
        """Read an entire UTF-8 file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)
