"""File operations used by loads, on any Hadoop-compatible file system."""

import errno
import os
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder addressed by path or URI, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _at(self, name: str):
        return self._hadoop_path(self / name)

    def uri(self, name: str) -> str:
        """Return an entry's fully qualified URI, which is independent of the working directory."""
        return self._files.makeQualified(self._at(name)).toString()

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def make(self, name: str = "") -> None:
        if not self._files.mkdirs(self._at(name)):
            raise OSError(f"cannot create {self / name}")

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._at(name))
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, raising ``FileExistsError`` if it already exists.

        On object stores, concurrent writers can still race to create the same file.
        """
        parent, separator, _ = name.rpartition("/")
        temp_path = self._at(f"{parent}{separator}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            if not self._linked(temp_path, self._at(name)):
                if self.exists(name) or not self._files.rename(
                    temp_path, self._at(name)
                ):
                    raise FileExistsError(self / name)
        finally:
            self._files.delete(temp_path, False)

    def _linked(self, *paths) -> bool:
        """Try to create a hard link; return False if the file system does not support it.

        A local rename overwrites an existing target, whereas a hard link fails.
        """
        if self._files.getUri().getScheme() != "file":
            return False
        try:
            os.link(
                *(self._files.makeQualified(path).toUri().getPath() for path in paths)
            )
        except OSError as error:
            if error.errno in (errno.EPERM, errno.ENOSYS, errno.ENOTSUP):
                return False
            raise
        return True


class TemporaryFolder(Folder):
    """Context manager that creates a unique folder under ``parent`` and deletes it on exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/work-{uuid.uuid4().hex}")

    def __enter__(self) -> "TemporaryFolder":
        self.make()
        return self

    def __exit__(self, *error) -> None:
        self._files.delete(self._at(""), True)
