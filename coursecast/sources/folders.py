"""Directory utilities for Hadoop-compatible file systems. This module never deletes data."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from coursecast.runtime import new_shared_path

logger = logging.getLogger(__name__)

PUBLISHED_MARKER = "_PUBLISHED"


class Folder:
    """A directory accessed through the Hadoop FileSystem for its path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._entry("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _entry(self, name: str):
        return self._as_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI of the directory, including its scheme."""
        return self._files.makeQualified(self._entry("")).toUri().toASCIIString()

    def make(self) -> None:
        self._files.mkdirs(self._entry(""))

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def names(self, subdir: str = "") -> list[str]:
        """List sorted entry names in the directory or `subdir`; return `[]` if it is missing."""
        entries = (
            self._files.listStatus(self._entry(subdir)) if self.has(subdir) else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def touch(self, name: str) -> None:
        self._files.create(self._entry(name), False).close()

    def move(self, name: str, new_name: str) -> None:
        self._files.mkdirs(self._entry(new_name).getParent())
        if self.has(new_name) or not self._files.rename(
            self._entry(name), self._entry(new_name)
        ):
            raise OSError(f"could not move {name} to {new_name} in {self.path}")


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return `output_dir` if given, otherwise a new path in the cluster's shared directory."""
    folder = (
        str(output_dir).rstrip("/") if output_dir else new_shared_path(spark, job_name)
    )
    logger.info("%s writes to %s", job_name, folder)
    return folder


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path to write to, then move the output to `path` on success.

    A failed write leaves the previous output intact; a successful one moves it to `_replaced`.
    The swap takes two renames, which are not atomic on object stores. The `_PUBLISHED` marker is
    therefore written last: output is only guaranteed complete if `is_published` returns True.
    """
    parent, separator, name = str(path).rstrip("/").rpartition("/")
    folder = Folder(spark, parent if separator else ".")
    version = f"{name}-{uuid.uuid4().hex}"
    yield f"{folder.path}/_staging/{version}"
    if folder.has(name):
        folder.move(name, f"_replaced/{version}")
    folder.move(f"_staging/{version}", name)
    folder.touch(f"{name}/{PUBLISHED_MARKER}")


def is_published(spark: SparkSession, path: str) -> bool:
    return Folder(spark, path).has(PUBLISHED_MARKER)
