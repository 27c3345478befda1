"""Streaming file I/O from within Spark tasks, on any shared file system that PyArrow supports."""

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

_URI_PATTERN = re.compile(
    r"(?:(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<host>[^/]*))?)?(?P<path>.*)", re.S
)
# Maps Hadoop URI schemes to their PyArrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}


class FileEntry(NamedTuple):
    """A file's name, size and modification time in microseconds. Directories have only a name."""

    name: str
    size: int | None = None
    modified: int | None = None


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path`` and ``length`` of non-empty files under a path, without opening them.

    As usual in Spark, names starting with ``_`` or ``.`` are ignored.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(path).select("path", "length").where("length > 0")


def list_directory(folder: str) -> Iterator[FileEntry]:
    """List a directory non-recursively, including empty and hidden files.

    Local and mounted directories are listed lazily. For object stores, PyArrow returns the whole
    listing at once.
    """
    filesystem, path = _resolve_filesystem(folder)
    if not isinstance(filesystem, fs.LocalFileSystem):
        yield from map(_to_file_entry, filesystem.get_file_info(fs.FileSelector(path)))
        return
    with os.scandir(path) as entries:
        for entry in entries:
            # An upstream writer may rename its temporary file during the listing.
            with suppress(FileNotFoundError):
                stat_result = entry.stat()
                metadata = (
                    ()
                    if entry.is_dir()
                    else (stat_result.st_size, stat_result.st_mtime_ns // 1000)
                )
                yield FileEntry(entry.name, *metadata)


def walk_files(root: str, folder: str) -> Iterator[FileEntry]:
    """Recursively list the files in ``root/folder``, with paths relative to ``root``."""
    for entry in list_directory(f"{root}/{folder}"):
        path = f"{folder}/{entry.name}"
        yield from (
            walk_files(root, path)
            if entry.size is None
            else [entry._replace(name=path)]
        )


def stat_file(uri: str) -> FileEntry:
    """Return a file's current metadata. Size and modification time are None if it is missing."""
    filesystem, path = _resolve_filesystem(uri)
    return _to_file_entry(filesystem.get_file_info(path))


def _to_file_entry(info: fs.FileInfo) -> FileEntry:
    return FileEntry(
        info.base_name, *((info.size, info.mtime_ns // 1000) if info.is_file else ())
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file, so that a failed task can be retried safely."""
    filesystem, path = _resolve_filesystem(folder)
    temp_path = f"{path}/_{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{path}/{name}")


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, host, path = _URI_PATTERN.fullmatch(uri).groups("")
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{_SCHEME_ALIASES.get(scheme, scheme)}://{host}{quote(path)}"
    )
