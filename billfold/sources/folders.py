"""File system operations that Spark's readers and writers do not expose."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from typing import Self

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A directory on any file system supported by the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.path.rstrip('/')}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, for libraries that do not use Hadoop's defaults."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        fs, path = self._resolve()
        return fs.exists(path)

    def create(self) -> None:
        """Create the directory if it does not exist."""
        fs, path = self._resolve()
        fs.mkdirs(path)

    def mark(self, name: str, text: str = "") -> None:
        """Write a small marker file. Spark's readers skip it if its name starts with an underscore."""
        fs, path = (self / name)._resolve()
        with closing(fs.create(path)) as stream:
            stream.write(text.encode())

    def text_of(self, name: str) -> str | None:
        """Return the contents of a marker file, or None if it does not exist."""
        fs, path = (self / name)._resolve()
        if not fs.exists(path):
            return None
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    @contextmanager
    def marked(self, name: str) -> Iterator[None]:
        """Create a new marker file and delete it when the `with` block exits."""
        fs, path = (self / name)._resolve()
        fs.create(path, False).close()
        try:
            yield
        finally:
            fs.delete(path, False)

    def modification_times(self) -> dict[str, float]:
        """Map each entry's name to its modification time, in epoch seconds on the file system's clock."""
        fs, path = self._resolve()
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in fs.listStatus(path)
        }

    def find(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to this directory."""
        fs, path = (self / pattern)._resolve()
        depth = pattern.count("/") + 1
        matches = [status.getPath().toString() for status in fs.globStatus(path) or []]
        return ["/".join(match.split("/")[-depth:]) for match in matches]

    def temporary_child(self, name: str) -> Self:
        """Create a new subdirectory that is deleted when the application exits."""
        child = self / name
        if child.exists():
            raise FileExistsError(child.path)
        fs, path = child._resolve()
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return child

    @contextmanager
    def passing_child(self, name: str) -> Iterator[Self]:
        """Create a new subdirectory that is deleted when the `with` block exits."""
        child = self.temporary_child(name)
        fs, path = child._resolve()
        try:
            yield child
        finally:
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
