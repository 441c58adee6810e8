"""Assembling named output files from a header, byte ranges of spool files, and a footer.

Large files are written by many tasks in parallel. On a mounted file system, the tasks write to the same file at
different offsets; on a store that supports concatenation, such as HDFS, each writes one part file. Elsewhere, a single
task streams the serialized bytes. A workbook is always written by a single task, but its row count is bounded.
"""

import hashlib
import logging
import posixpath
import uuid
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwright.sinks.spools import FILE_ID
from feedwright.sinks.workbooks import MAX_SHEET_ROWS, write_workbook
from feedwright.storage.concatenation import can_concatenate, concatenate
from feedwright.storage.files import (
    create,
    is_mounted,
    resolve_filesystem,
    read_range,
    get_file_size,
    safe_join,
)
from feedwright.storage.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    passing_folder,
)
from feedwright.storage.tasks import repartition_files, per_file_udf

log = logging.getLogger(__name__)

_CONTENT_COLUMNS = ("head", "_segments", "tail")

# Maps a file key to the path of its temporary file.
TempPathFn = Callable[[str], str]


def assemble_files(files: DataFrame, root: str, chunk_bytes: int) -> DataFrame:
    """Write the files, chunking those over ``chunk_bytes`` where supported, and return them with ``size_bytes``."""
    is_workbook = F.col("_is_workbook")
    size = F.col("_bytes")
    supports_chunks = is_mounted(root) or can_concatenate(files.sparkSession, root)
    is_chunked = (
        (size > chunk_bytes)
        & ~is_workbook
        & F.col("file_key").isNotNull()
        & supports_chunks
    )
    sheet_rows = F.when(is_workbook, F.col("row_count") + 1)
    metrics = [
        F.count("*"),
        F.count("file_key"),
        F.coalesce(F.sum(size), F.lit(0)),
        F.max(is_chunked),
    ]
    metrics += [F.max(sheet_rows), F.max_by("file_key", sheet_rows)]
    files, (
        file_count,
        keyed_count,
        total_bytes,
        any_chunked,
        max_rows,
        largest_workbook,
    ) = checkpoint_with_metrics(files, metrics)
    if max_rows and max_rows > MAX_SHEET_ROWS:
        raise ValueError(
            f"{largest_workbook} would have {max_rows:,} rows; a sheet holds {MAX_SHEET_ROWS:,}"
        )
    if keyed_count < file_count:
        log.warning(
            "%d of %d files have no key of their own and are not written",
            file_count - keyed_count,
            file_count,
        )

    write_whole = per_file_udf(partial(_write_whole_file, root), pa.int64())(
        "file_key", is_workbook, *_CONTENT_COLUMNS
    )
    written_files = repartition_files(
        files.where(~is_chunked), [FILE_ID], file_count, total_bytes
    ).withColumn("size_bytes", write_whole)
    if any_chunked:
        written_files = written_files.unionByName(
            _assemble_in_chunks(files.where(is_chunked), root)
        )
    return checkpoint(
        written_files.drop(FILE_ID, "_segments", "_bytes", "_is_workbook")
    )


def _assemble_in_chunks(files: DataFrame, root: str) -> DataFrame:
    """Write each file to a temporary path in parallel chunks, then rename it to its final path."""
    if is_mounted(root):
        temp_path_fn = partial(_sibling_temp_path, root, uuid.uuid4().hex)
        _copy_segments(files, partial(_write_at_offset, temp_path_fn), "position")
        return _commit_files(files, root, temp_path_fn)
    with passing_folder(files.sparkSession, ".parts", parent=root) as folder:
        temp_path_fn = partial(_hashed_temp_path, folder)
        _copy_segments(files, partial(_write_part, temp_path_fn), "part")
        # The driver only handles paths here, and only for files that exceed the chunk size.
        for file_key, part_count in files.select(
            "file_key", F.size("_segments")
        ).toLocalIterator():
            temp_path = temp_path_fn(file_key)
            concatenate(
                files.sparkSession,
                [f"{temp_path}.{part}" for part in range(part_count)],
                temp_path,
            )
        return checkpoint(_commit_files(files, root, temp_path_fn))


def _copy_segments(
    files: DataFrame, write_fn: Callable[..., int], position_column: str
) -> None:
    """Call ``write_fn`` on all segments in parallel, passing the byte offset or part number in ``position_column``."""
    index, segment = F.col("pos"), F.col("col")
    preceding_window = (
        Window.partitionBy("file_key")
        .orderBy(index)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    position = F.coalesce(
        F.octet_length("head") + F.sum(segment["length"]).over(preceding_window),
        F.lit(0),
    )
    segments = files.select(
        "file_key",
        "head",
        "tail",
        F.size("_segments").alias("count"),
        F.posexplode("_segments"),
    )
    chunks = segments.select(
        "file_key",
        index.alias("part"),
        position.alias("position"),
        F.when(index == 0, F.col("head")).otherwise("").alias("head"),
        F.array(segment).alias("_segments"),
        F.when(index == F.col("count") - 1, F.col("tail")).otherwise("").alias("tail"),
    )
    repartitioned_df = repartition_files(
        chunks,
        ["file_key", "position"],
        *files.agg(F.sum(F.size("_segments")), F.sum("_bytes")).first(),
    )
    checkpoint(
        repartitioned_df.select(
            per_file_udf(write_fn, pa.int64())(
                "file_key", position_column, *_CONTENT_COLUMNS
            )
        )
    )


def _commit_files(files: DataFrame, root: str, draft_of: TempPathFn) -> DataFrame:
    return files.withColumn(
        "size_bytes",
        per_file_udf(partial(_commit_file, root, draft_of), pa.int64())("file_key"),
    )


def _sibling_temp_path(root: str, token: str, file_key: str) -> str:
    return f"{safe_join(root, file_key)}.{token}.draft"


def _hashed_temp_path(folder: str, file_key: str) -> str:
    return f"{folder}/{hashlib.sha256(file_key.encode()).hexdigest()}"


def _iter_chunks(head: str, segments: list[dict] | None, tail: str) -> Iterator[bytes]:
    yield head.encode()
    for segment in segments or ():
        yield from read_range(segment["spool"], segment["offset"], segment["length"])
    yield tail.encode()


def _write_whole_file(
    root: str, file_key: str | None, is_workbook: bool, *content
) -> int | None:
    if file_key is None:
        return None
    with create(safe_join(root, file_key)) as stream:
        if is_workbook:
            write_workbook(stream, _iter_chunks(*content))
        else:
            stream.writelines(_iter_chunks(*content))
        return stream.tell()


def _write_at_offset(
    draft_of: TempPathFn, file_key: str, position: int, *content
) -> int:
    filesystem, path = resolve_filesystem(draft_of(file_key))
    filesystem.create_dir(posixpath.dirname(path))
    open(path, "ab").close()
    with open(path, "r+b") as stream:
        stream.seek(position)
        stream.writelines(_iter_chunks(*content))
        return stream.tell()


def _write_part(draft_of: TempPathFn, file_key: str, part: int, *content) -> int:
    with create(f"{draft_of(file_key)}.{part}") as stream:
        stream.writelines(_iter_chunks(*content))
        return stream.tell()


def _commit_file(root: str, draft_of: TempPathFn, file_key: str) -> int:
    final_path = safe_join(root, file_key)
    temp_path = draft_of(file_key)
    filesystem, path = resolve_filesystem(final_path)
    # The temporary file is missing if a previous attempt of this task already moved it.
    if get_file_size(temp_path) is not None:
        filesystem.create_dir(posixpath.dirname(path))
        filesystem.move(resolve_filesystem(temp_path)[1], path)
    return get_file_size(final_path)
