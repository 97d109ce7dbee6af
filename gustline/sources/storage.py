"""Path utilities and I/O for small JSON records on any file system supported by Spark."""

from __future__ import annotations

import json
import re
import threading
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Any, Self

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Matches data files, partition directories, commit markers, staging directories and checksums.
_JOB_OUTPUT_PATTERN = re.compile(r"\.?(part-|_|spark-staging-)|\w+=")
_CLAIM_LOCK = threading.Lock()


@dataclass(frozen=True)
class Location:
    """A file or directory identified by a local path or a Hadoop URI."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _files(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified URI in the format used by Spark's file sources."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def matches(self) -> Iterator[str]:
        """Expand this path as a glob pattern and return the matching URIs."""
        statuses = self._files.globStatus(self._path) or []
        return (statuses[index].getPath().toString() for index in range(len(statuses)))

    def require(self, description: str) -> Location:
        if not self.exists():
            raise FileNotFoundError(f"{description} does not exist: {self.uri}")
        return self

    def require_replaceable(self) -> None:
        """Raise ``FileExistsError`` unless this path is absent or contains only Spark job output.

        Spark's overwrite mode clears any target directory, so a mistyped path could destroy data.
        """
        if not self.exists():
            return
        is_directory = self._files.getFileStatus(self._path).isDirectory()
        if not is_directory or not all(
            _JOB_OUTPUT_PATTERN.match(name) for name in self.names()
        ):
            raise FileExistsError(
                f"will not replace {self.uri}, which is not earlier output"
            )

    def names(self) -> list[str]:
        """Return sorted entry names. Intended for small directories, such as version listings."""
        return sorted(uri.rpartition("/")[2] for uri in (self / "*").matches())

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def claim(self) -> bool:
        """Create an empty file if it does not exist, and return whether this call created it.

        Hadoop's check-then-create is not atomic on local disk, so a lock serializes threads.
        Mutual exclusion across processes requires a file system with atomic create, such as HDFS.
        """
        try:
            with _CLAIM_LOCK:
                self._files.create(self._path, False).close()
        except Py4JJavaError:
            if self.exists():
                return False
            raise
        return True

    def write_json(self, record: Any) -> None:
        """Write a new JSON record to a temporary file, then rename it to prevent partial reads."""
        temp_file = Location(self.spark, f"{self.uri}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(json.dumps(record, indent=2, default=str).encode())
        finally:
            stream.close()
        if not self._files.rename(temp_file._path, self._path):
            raise OSError(f"could not create {self.uri}")

    def read_json(self) -> Any:
        stream = self._files.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def parquet_schema(self) -> str:
        """Read the schema from a Parquet file's footer as a string, without running a Spark job."""
        reader = getattr(self.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        footer = reader.readFooter(self._files.getConf(), self._path)
        return footer.getFileMetaData().getSchema().toString()

    def new_folder(self, prefix: str) -> ScratchPath:
        """Return a unique scratch path under this directory."""
        return ScratchPath(self.spark, (self / f"{prefix}-{uuid.uuid4().hex}").uri)


class ScratchPath(Location):
    """A temporary path owned by this process. Only scratch paths support deletion."""

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)
