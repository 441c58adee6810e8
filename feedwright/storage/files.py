"""Byte-level file access that works the same on the driver and the executors.

A location is a path on a mounted file system or a full URI (``s3a://``, ``gs://``, ``hdfs://``).
It is taken literally: spaces and percent signs are not decoded. Caller-supplied roots go through ``qualify_location`` first.
"""

import io
import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import SparkSession

CHUNK_BYTES = 4 << 20
_DEFAULT_FS_KEY = "fs.defaultFS"

_remote_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def qualify_location(spark: SparkSession, location: str) -> str:
    """Qualify ``location`` so that tasks resolve it the same way as Spark's readers and writers.

    Spark resolves a path without a scheme against the cluster's default file system, which may not be mounted.
    """
    if re.match(r"[a-z][a-z0-9]*:/", location):
        return location
    default_fs = spark.conf.get(
        _DEFAULT_FS_KEY, None
    ) or spark._jsc.hadoopConfiguration().get(_DEFAULT_FS_KEY)
    if default_fs.startswith("file:"):
        return location
    if not location.startswith("/"):
        raise ValueError(
            f"The path {location!r} is on {default_fs}, where it must be absolute"
        )
    return default_fs.removesuffix("/") + location


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the file system for ``location`` and the path within it."""
    remote_match = re.match(
        r"(?!file:)([a-z][a-z0-9]*)://([^/]*)/?(.*)", location, re.DOTALL
    )
    if remote_match is None:
        return fs.LocalFileSystem(), os.path.abspath(
            re.sub(r"^file:(//)?", "", location)
        )
    scheme, authority, path = remote_match.groups()
    root_uri = f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    if root_uri not in _remote_filesystem_cache:
        _remote_filesystem_cache[root_uri] = fs.FileSystem.from_uri(root_uri)
    filesystem, base_path = _remote_filesystem_cache[root_uri]
    return filesystem, f"{base_path.rstrip('/')}/{path}"


def is_mounted(location: str) -> bool:
    """Return whether ``location`` is on a mounted file system, where multiple tasks can write to the same file."""
    return isinstance(resolve_filesystem(location)[0], fs.LocalFileSystem)


def safe_join(root: str, key: str) -> str:
    """Join ``key`` onto ``root``. Keys come from data, so path traversal is rejected."""
    if ".." in key.split("/"):
        raise ValueError(f"The key {key!r} leaves its folder")
    return f"{root.rstrip('/')}/{key.lstrip('/')}"


def get_file_size(location: str) -> int | None:
    """Return the file size in bytes, or None if the file does not exist."""
    filesystem, path = resolve_filesystem(location)
    file_info = filesystem.get_file_info(path)
    return file_info.size if file_info.is_file else None


def open_source(source: str | bytes) -> BinaryIO:
    """Open a file, given either its location or its content, for seekable reading."""
    if isinstance(source, str):
        filesystem, path = resolve_filesystem(source)
        return io.BufferedReader(filesystem.open_input_file(path), 1 << 20)
    return io.BytesIO(source)


@contextmanager
def opened(file: object, source: str | bytes) -> Iterator[BinaryIO]:
    """Wrap ``open_source``, re-raising errors as ``OSError`` that names the location, or ``file`` for inline content."""
    try:
        with open_source(source) as stream:
            yield stream
    except Exception as error:
        raise OSError(
            f"Cannot read {source if isinstance(source, str) else file}: {error}"
        ) from error


@contextmanager
def create(location: str) -> Iterator[BinaryIO]:
    """Write a file atomically by writing to a temporary file and renaming it on success.

    Readers therefore never see a partial file, even if a task fails or runs twice.
    """
    filesystem, path = resolve_filesystem(location)
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(folder)
    try:
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            yield stream
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)


def open_direct_output(location: str) -> BinaryIO:
    """Open a file for direct writing. The caller must publish its name only after the write completes.

    This avoids renaming a temporary file, which requires a full copy on object stores.
    """
    filesystem, path = resolve_filesystem(location)
    filesystem.create_dir(posixpath.dirname(path))
    return filesystem.open_output_stream(path, compression=None)


def read_range(location: str, offset: int, length: int) -> Iterator[bytes]:
    """Yield ``length`` bytes starting at ``offset``, in chunks of at most ``CHUNK_BYTES``."""
    filesystem, path = resolve_filesystem(location)
    with filesystem.open_input_file(path) as stream:
        for start in range(offset, offset + length, CHUNK_BYTES):
            yield stream.read_at(min(CHUNK_BYTES, offset + length - start), start)
