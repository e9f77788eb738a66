"""Executor-side file I/O through PyArrow, for custom file names that Spark's writers do not support.

The folder must be on a shared mount, HDFS or an object store.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

BUFFER_BYTES = 1 << 20


def resolve_file_system(location: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow file system and the path within it."""
    return FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe="/:@")
    )


@contextmanager
def replacing(files: FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically. A failed attempt leaves a hidden temporary file, and a retry overwrites the target."""
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    with files.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as file:
        yield file
    files.move(temp_path, path)
