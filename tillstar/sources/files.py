"""Small per-file helpers run inside Spark tasks (one call per file, never
per row): reading a file's first line and copying a file."""

from __future__ import annotations

import sys

from pyarrow import fs as pafs
from pyspark import cloudpickle

# Ship these helpers to Python workers by value, so tasks run them even
# where this package is not installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK = 1 << 16


def _resolve(uri: str):
    """A pyarrow file system and path for a Hadoop-style or plain path."""
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    if "://" not in uri:
        return pafs.LocalFileSystem(), uri
    scheme, rest = uri.split("://", 1)
    # Hadoop's names for the S3 connector; both open the same objects.
    return pafs.FileSystem.from_uri(f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{rest}")


def first_line(uri: str) -> str | None:
    """The first line of a file without its line break; None when the file
    is empty. Reads only as far as the first line break."""
    filesystem, path = _resolve(uri)
    buf = b""
    with filesystem.open_input_stream(path) as stream:
        while True:
            chunk = stream.read(_CHUNK)
            if not chunk:
                break
            buf += chunk
            if b"\n" in chunk:
                break
    if not buf:
        return None
    line = buf.split(b"\n", 1)[0]
    if line.endswith(b"\r"):
        line = line[:-1]
    return line.decode("utf-8", errors="replace")


def copy_file(src: str, dst: str) -> None:
    """Copies one file, creating the destination folder."""
    src_fs, src_path = _resolve(src)
    dst_fs, dst_path = _resolve(dst)
    parent = dst_path.rsplit("/", 1)[0]
    dst_fs.create_dir(parent, recursive=True)
    with src_fs.open_input_stream(src_path) as reader, \
            dst_fs.open_output_stream(dst_path) as writer:
        while True:
            chunk = reader.read(_CHUNK)
            if not chunk:
                break
            writer.write(chunk)


def write_text(uri: str, text: str) -> None:
    """Writes one text file (UTF-8), creating its folder."""
    filesystem, path = _resolve(uri)
    filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with filesystem.open_output_stream(path) as writer:
        writer.write(text.encode("utf-8"))


def delete_folder(uri: str) -> None:
    """Removes a folder and its contents."""
    filesystem, path = _resolve(uri)
    filesystem.delete_dir(path)
