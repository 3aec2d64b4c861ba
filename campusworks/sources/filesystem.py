"""Hadoop file system helpers for operations that Spark's writers do not provide."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on the cluster's shared file system."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __contains__(self, name: str) -> bool:
        return self._files.exists(self._path_type(self._path, name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, possibly into a subfolder. The target must not already exist."""
        target = self._path_type(self._path, new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._path_type(self._path, name), target
        ):
            raise FileExistsError(target.toString())

    def names(self) -> list[str]:
        """List the names of the folder's entries, or return an empty list if it does not exist."""
        if not self._files.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._path_type(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_name = f".{name}.{uuid.uuid4().hex}"
        stream = self._files.create(self._path_type(self._path, temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)


class TemporaryFolder(Folder):
    """A new, randomly named folder that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/scratch-{uuid.uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
