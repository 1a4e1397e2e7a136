"""Read and write binary files on shared storage from Spark tasks.

Files are content-addressed and written atomically, so a retried or duplicate task cannot corrupt
another attempt's output. The job's index, which Spark commits, is the source of truth for which
files belong to the output.
"""

import hashlib
import re
import uuid
from collections.abc import Buffer

import pyarrow as pa
from pyarrow import fs


def content_addressed_name(content: Buffer) -> str:
    """Return a file name derived from the content's SHA-256 hash."""
    return hashlib.sha256(content).hexdigest()[:32]


def write_file(path: str, content: Buffer) -> None:
    """Write a file atomically, creating parent directories as needed."""
    filesystem, fs_path = _resolve_filesystem(path)
    parent_dir = fs_path.rpartition("/")[0]
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/_{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    filesystem.move(temp_path, fs_path)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))
