"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import os
from contextlib import suppress
from uuid import uuid4

from pyspark.sql import SparkSession

# File systems where rename is atomic and fails if the target exists.
_ATOMIC_CREATE_SCHEMES = ("hdfs",)

# On a mounted disk a rename overwrites, but a hard link, where supported, does not.
_LINKING_SCHEMES = ("file",)


class SharedPath:
    """A ``pathlib.Path``-style path on HDFS, an object store or a mounted disk."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self}/{name}")

    @property
    def depth(self) -> int:
        return self._path.depth()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def child_names(self) -> list[str]:
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def rename_if_free(self, target: "SharedPath") -> bool:
        """Rename to ``target``. Return False if it exists or another writer is creating it."""
        scheme = self._fs.getScheme()
        if scheme in _LINKING_SCHEMES:
            with suppress(OSError):
                os.link(self._path.toUri().getPath(), target._path.toUri().getPath())
                self.remove()
                return True
        if scheme in _ATOMIC_CREATE_SCHEMES:
            return self._fs.rename(self._path, target._path)
        return not target.exists() and self._rename_if_alone(target)

    def _rename_if_alone(self, target: "SharedPath") -> bool:
        """Guard the rename with a lock file, for stores where a rename may overwrite.

        Each writer creates its lock file before checking for others, so at least one of two
        concurrent writers detects the conflict and aborts. A stale lock left by a killed process
        makes writers fail until it is removed manually.
        """
        lock_dir = SharedPath(self._spark, f"{target}.claims")
        lock_file = lock_dir / uuid4().hex
        lock_file.write_text("")
        try:
            has_lock = len(lock_dir.child_names()) == 1
            return (
                has_lock
                and not target.exists()
                and self._fs.rename(self._path, target._path)
            )
        finally:
            lock_file.remove()

    def make_temporary_folder(self) -> None:
        """Create this folder and register it for deletion when the application exits."""
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete recursively. Only use on paths that this application named and created."""
        self._fs.delete(self._path, True)
