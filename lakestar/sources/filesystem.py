"""File system operations that DataFrame readers and writers do not provide."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system that Spark supports, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._new_path = sc._jvm.org.apache.hadoop.fs.Path
        self._fs = self._new_path(path).getFileSystem(sc._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(self._new_path(path))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._fs.exists(self._child(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory. The destination must not exist."""
        if self.has(new_name) or not self._fs.rename(
            self._child(name), self._child(new_name)
        ):
            raise FileExistsError(
                f"another writer has already created {self._child(new_name).toString()}"
            )

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raises ``FileExistsError`` if it already exists."""
        temp_name = f"draft-{uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def make_temporary_child(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted on application exit, and return its name."""
        name = f"{prefix}-{uuid4().hex}"
        self._fs.mkdirs(self._child(name))
        self._fs.deleteOnExit(self._child(name))
        return name

    def remove_if_temporary(self) -> None:
        """Delete this directory now, but only if ``make_temporary_child`` created it in this application."""
        if self._fs.cancelDeleteOnExit(self._path):
            self._fs.delete(self._path, True)

    def _child(self, name: str):
        return self._new_path(self._path, name)

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._child(pattern)) or []
