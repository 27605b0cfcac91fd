"""Binary file writes and byte-range reads for tasks, on any file system that PyArrow supports."""

import io
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from coursecast.sources.folders import Folder

BUFFER_BYTES = 1 << 20


def create_empty_dir(spark: SparkSession, path: str) -> str:
    """Create a task output directory and return its URI. Raise FileExistsError if not empty."""
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.make()
    return folder.uri


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def open_for_reading(uri: str) -> BinaryIO:
    """Open a seekable stream of the file's raw bytes, without decompression."""
    fs, path = _resolve_filesystem(uri)
    return io.BufferedReader(fs.open_input_file(path), BUFFER_BYTES)


@contextmanager
def writing(folder_uri: str, name: str) -> Iterator[BinaryIO]:
    """Yield a stream to a temporary file that is renamed to `name` once the write completes.

    A task that fails mid-write leaves behind a hidden temporary file, which readers ignore.
    """
    fs, dir_path = _resolve_filesystem(folder_uri)
    temp_path = f"{dir_path}/.{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, f"{dir_path}/{name}")
