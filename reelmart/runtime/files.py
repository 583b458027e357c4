"""Shared storage access: Hadoop for small metadata operations on the driver, Arrow for I/O inside tasks."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from copy import copy
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


class SharedPath:
    """A path on any Hadoop file system available to the session. `str()` returns the path including its scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, child: str) -> "SharedPath":
        # Reuse the file system handle: journals create many paths, and a lookup for each would dominate their cost.
        child_path = copy(self)
        child_path._path = self._path_class(f"{self}/{child}")
        return child_path

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def child_names(self) -> list[str]:
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def glob(self, pattern: str) -> list[str]:
        return [
            status.getPath().toString()
            for status in self._fs.globStatus((self / pattern)._path) or ()
        ]

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: "SharedPath") -> bool:
        return self._fs.rename(self._path, target._path)

    def move(self, target: "SharedPath") -> None:
        """Rename to `target`, which must not exist, creating parent directories as needed."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self.rename(target):
            raise OSError(f"could not move {self} to {target}")

    def new_temporary_folder(self, prefix: str) -> "SharedPath":
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        temp_dir.make_folder()
        self._fs.deleteOnExit(temp_dir._path)
        return temp_dir

    @contextmanager
    def working_folder(self, prefix: str) -> Iterator["SharedPath"]:
        """Yield a uniquely named subdirectory and delete it when the context exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        temp_dir.make_folder()
        try:
            yield temp_dir
        finally:
            self._fs.delete(temp_dir._path, True)


def resolve_arrow_file_system(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a fully qualified path, such as `str(SharedPath)`, to an Arrow file system and a path within it."""
    scheme, _, rest = path.partition(":")
    arrow_scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    return arrow_fs.FileSystem.from_uri(f"{arrow_scheme}:{quote(rest, safe='/:@')}")


def open_input_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, fs_path = resolve_arrow_file_system(path)
    return file_system.open_input_file(fs_path)


@contextmanager
def create_in_task(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so retried and speculative tasks cannot corrupt it."""
    file_system, fs_path = resolve_arrow_file_system(path)
    parent_dir = fs_path.rpartition("/")[0]
    file_system.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.part"
    stream = file_system.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            yield stream
    except Exception:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, fs_path)
