"""Arrow-based file I/O for Python tasks, which cannot access Hadoop file systems.

Arrow reads credentials from the worker's environment or role, not from the Hadoop configuration.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Supported Hadoop URI schemes, mapped to their Arrow equivalents.
FILESYSTEM_SCHEMES = {"s3a": "s3"} | {
    scheme: scheme for scheme in ("abfs", "abfss", "file", "gs", "hdfs", "s3")
}

# Pickle this module by value so that workers don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def open_file(path: str) -> pa.NativeFile:
    """Open a file by its fully qualified URI for random-access reads."""
    fs, file_path = _resolve_filesystem(path)
    return fs.open_input_file(file_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file, then rename it, so a failed task exposes no partial output."""
    fs, file_path = _resolve_filesystem(path)
    parent_dir, _, file_name = file_path.rpartition("/")
    temp_path = f"{parent_dir}/.{file_name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None, buffer_size=2**20) as file:
        yield file
    fs.move(temp_path, file_path)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    scheme, _, rest = path.partition(":")
    return FileSystem.from_uri(
        f"{FILESYSTEM_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )
