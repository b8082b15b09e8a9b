"""I/O for small metadata files on any Spark-supported file system: local, HDFS or an object store."""

import json
import os
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

type AnyPath = str | os.PathLike | Location


class Location:
    """A path on a Hadoop file system. Reads and writes only manifests, never table data."""

    def __init__(self, spark: SparkSession, path: AnyPath):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def absolute(self) -> "Location":
        """Return the fully qualified location, independent of the working directory."""
        fs, path = self._resolve()
        return Location(self.spark, fs.makeQualified(path).toString())

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, excluding those Spark treats as hidden."""
        fs, path = self._resolve()
        entries = fs.listStatus(path) if fs.exists(path) else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def make_folder(self) -> "Location":
        fs, path = self._resolve()
        fs.mkdirs(path)
        return self

    def move_to(self, target: "Location") -> None:
        """Move this file or folder to ``target`` with a single rename."""
        fs, path = self._resolve()
        target_path = target._resolve()[1]
        if fs.exists(target_path) or not fs.rename(path, target_path):
            error_type = FileExistsError if fs.exists(target_path) else OSError
            raise error_type(f"Could not move {self} to {target}")

    def read_text(self) -> str:
        fs, path = self._resolve()
        if not fs.exists(path):
            raise FileNotFoundError(self.path)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite the file."""
        fs, path = self._resolve()
        stream = fs.create(path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_json(self) -> Any:
        return json.loads(self.read_text())

    def write_json(self, value: Any) -> None:
        self.write_text(json.dumps(value, sort_keys=True, default=str) + "\n")

    def publish_json(self, value: Any) -> None:
        """Create a JSON file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_file = (
            Location(self.spark, self.path.rpartition("/")[0]) / f"_draft-{uuid4().hex}"
        )
        temp_file.write_json(value)
        fs, temp_path = temp_file.absolute()._resolve()
        if temp_path.toUri().getScheme() != "file":
            return temp_file.move_to(self)
        # A local rename would overwrite a concurrently created file; a hard link fails instead.
        try:
            os.link(
                temp_path.toUri().getPath(),
                self.absolute()._resolve()[1].toUri().getPath(),
            )
        finally:
            fs.delete(temp_path, False)


class ManagedFolder(Location):
    """A uniquely named folder created by this run. This is the only path type that supports deletion."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, parent / f"{prefix}-{uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        fs, path = self._resolve()
        fs.cancelDeleteOnExit(path)
        fs.delete(path, True)

    def remove_at_exit(self) -> None:
        fs, path = self._resolve()
        fs.deleteOnExit(path)


@contextmanager
def new_folder(parent: Location, prefix: str) -> Iterator[ManagedFolder]:
    """Yield a new folder and delete it if the block raises an exception."""
    folder = ManagedFolder(parent, prefix)
    try:
        yield folder
    except Exception:
        folder.remove()
        raise
