"""Direct file I/O from Spark tasks, on any file system that Arrow supports."""

import uuid

import pyarrow as pa
from pyarrow import fs


def _resolve_path(folder: str, filename: str) -> tuple[fs.FileSystem, str]:
    """Resolve a file under a Hadoop-style folder URI, which has a scheme and is not URL-encoded."""
    if folder.startswith("file:"):
        return (
            fs.LocalFileSystem(use_mmap=True),
            f"{folder.removeprefix('file:')}/{filename}",
        )
    return fs.FileSystem.from_uri(f"{folder}/{filename}")


def unique_attempt_filename(prefix: str, extension: str) -> str:
    """Generate a file name that is unique across all task attempts.

    A file becomes visible only once a table committed by Spark references it, so files from failed
    or speculative attempts are never read.
    """
    return f"{prefix}-{uuid.uuid4().hex}.{extension}"


def create(folder: str, filename: str) -> pa.NativeFile:
    """Open a new file for writing."""
    file_system, path = _resolve_path(folder, filename)
    return file_system.open_output_stream(path, compression=None)


def open_file(folder: str, filename: str) -> pa.NativeFile:
    """Open a file for random access. Files on a mounted file system are memory-mapped."""
    file_system, path = _resolve_path(folder, filename)
    return file_system.open_input_file(path)
