"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_class(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the folder's fully qualified URI, which resolves the same way on every node."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self, name: str) -> bool:
        """Return whether the named file or folder exists."""
        return self._system.exists(self._child(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the full paths under this folder that match a glob pattern, sorted by name."""
        statuses = self._system.globStatus(self._child(pattern)) or []
        return [status.getPath().toString() for status in statuses]

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        with closing(self._system.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def read_start(self, name: str, length: int) -> bytes:
        """Read the first `length` bytes of a file, given its relative or full path.

        Like Spark's readers, this decompresses files with an extension such as `.gz`.
        """
        path = self._child(name)
        codecs = self._spark._jvm.org.apache.hadoop.io.compress
        codec_factory = codecs.CompressionCodecFactory(
            self._spark._jsc.hadoopConfiguration()
        )
        with closing(self._system.open(path)) as stream:
            if (codec := codec_factory.getCodec(path)) is None:
                return bytes(stream.readNBytes(length))
            with closing(codec.createInputStream(stream)) as decompressed_stream:
                return bytes(decompressed_stream.readNBytes(length))

    def write_text(self, name: str, text: str) -> None:
        """Encode text as UTF-8 and write it with `write_bytes`."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file atomically. Raise `FileExistsError` if it already exists."""
        target_path = self._child(name)
        temp_path = self._path_class(
            target_path.getParent(), f".{uuid.uuid4().hex}.draft"
        )
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(content)
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def remove(self) -> None:
        """Delete the folder recursively. Use only for scratch folders the running job created."""
        self._system.delete(self._path, True)

    def _child(self, name: str) -> JavaObject:
        return self._path_class(self._path, name)
