"""Basic file operations on any file system accessible to the Spark session."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory path, resolved the same way as by Spark's readers and writers."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, posixpath.join(self.path, name))

    @cached_property
    def _path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def scheme(self) -> str:
        """The file system's URI scheme, such as ``file`` or ``hdfs``."""
        return self._path.toUri().getScheme() or self._files.getUri().getScheme()

    @property
    def qualified(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._files.makeQualified(self._path).toString()

    @property
    def arrow_uri(self) -> str:
        """The URI that PyArrow uses to open this location on an executor."""
        uri = self._files.makeQualified(self._path).toUri().toASCIIString()
        return uri.replace("s3a://", "s3://", 1)

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._path).isDirectory()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file. Fails if the file already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename_to(self, target: Location) -> bool:
        return self._files.rename(self._path, target._path)


class ManagedFolder(Location):
    """A directory newly created by this run. Only these directories are ever deleted."""

    @classmethod
    def beneath(cls, parent: Location, name: str) -> ManagedFolder:
        folder = cls(parent.spark, (parent / name).path)
        if folder.exists():
            raise FileExistsError(folder.path)
        folder.make_folder()
        return folder

    def remove(self) -> None:
        self._files.delete(self._path, True)
