"""File operations missing from Spark's API, for any Hadoop file system accessible to the cluster."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def glob_escaped(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


class Folder:
    """A folder identified by a path or URI. Its methods never delete or overwrite pre-existing files."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(hadoop_path).toString()

    def _child(self, name: str):
        return self._new_path(self.path, name)

    def create(self) -> None:
        self._files.mkdirs(self._new_path(self.path))

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or None if nothing matches."""
        statuses = self._files.globStatus(self._child(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def names(self, pattern: str) -> list[str]:
        """List the names matching a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._child(pattern)) or ()
        ]

    def read_start(self, name: str, num_bytes: int) -> bytes:
        """Read a file's first ``num_bytes`` bytes, decompressing it if its extension indicates a compression codec."""
        stream = self._files.open(self._child(name))
        codec = self._codecs().getCodec(self._child(name))
        try:
            stream = codec.createInputStream(stream) if codec else stream
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def _codecs(self):
        return self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            self._files.getConf()
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a new file atomically via a temporary file. Raise FileExistsError if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder, failing if the target exists. Not usable as a lock: check-then-rename can race."""
        if self.has(new_name):
            raise FileExistsError(f"{self.path}/{new_name} exists already")
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named temporary subfolder and delete it when the context exits."""
        temp_path = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(temp_path)
        try:
            yield temp_path.toString()
        finally:
            self._files.delete(temp_path, True)
