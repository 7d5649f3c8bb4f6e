"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A file or directory path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @cached_property
    def _handle(self) -> JavaObject:
        return getattr(self.spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")(
            self.path
        )

    @cached_property
    def _storage(self) -> JavaObject:
        return self._handle.getFileSystem(
            self.spark.sparkContext._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def full_path(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark would resolve it."""
        return self._storage.makeQualified(self._handle).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._storage.makeQualified(self._handle).toUri().toASCIIString()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._storage.getContentSummary(self._handle).getLength()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._storage.exists(self._handle)

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        return self._storage.isFile(self._handle)

    def version(self) -> str:
        """Return a token for change detection, based on the file's modification time and size."""
        status = self._storage.getFileStatus(self._handle)
        return f"{status.getModificationTime()}-{status.getLen()}"

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it doesn't exist."""
        entries = self._storage.listStatus(self._handle) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def touch(self) -> None:
        """Create an empty marker file and any missing parent directories."""
        self._storage.createNewFile(self._handle)

    def write_note(self, text: str) -> None:
        """Write a short string to the file, overwriting any existing content."""
        with closing(self._storage.create(self._handle, True)) as stream:
            stream.write(text.encode())

    def read_note(self) -> str:
        """Return the text written by ``write_note``, or an empty string if the file is missing."""
        if not self.exists():
            return ""
        with closing(self._storage.open(self._handle)) as stream:
            return stream.readAllBytes().decode()

    @contextmanager
    def work_folder(self, prefix: str) -> Iterator["Location"]:
        """Yield a temporary subdirectory that is deleted on success and kept on failure."""
        temp_dir = self / f"{prefix}{uuid.uuid4().hex}"
        self._storage.mkdirs(temp_dir._handle)
        yield temp_dir
        self._storage.delete(temp_dir._handle, True)
