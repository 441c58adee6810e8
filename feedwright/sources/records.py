"""Split delimited files into records on the executors. Field parsing is left to Spark."""

import codecs
import gzip
import io
import posixpath
import re
import tarfile
from collections.abc import Iterable, Iterator
from itertools import chain, islice
from typing import BinaryIO

from feedwright.definitions.datasets import FileFormat
from feedwright.storage.files import CHUNK_BYTES


def iter_file_records(stream: BinaryIO, file_format: FileFormat) -> Iterator[bytes]:
    """Yield the records of a plain or gzipped file, or of all matching archive members, without line endings."""
    member = None
    for _, member in iter_archive_members(stream, file_format):
        yield from _assemble_records(
            skip_lines(member, file_format.skip_rows), file_format
        )
    if member is None:
        raise ValueError(
            f"the archive has no member named {file_format.member_prefix}*{file_format.member_suffix}"
        )


def iter_archive_members(
    stream: BinaryIO, file_format: FileFormat
) -> Iterator[tuple[str, BinaryIO]]:
    """Yield the path and stream of each matching archive member. Other files yield one member with an empty path."""
    if file_format.file_type == "csv":
        yield "", stream
    elif file_format.file_type == "csv_gz":
        yield "", io.BufferedReader(gzip.GzipFile(fileobj=stream))
    else:
        prefix = file_format.member_prefix
        suffix = file_format.member_suffix
        with tarfile.open(fileobj=stream) as archive:
            for member in archive:
                name = posixpath.basename(member.name)
                if (
                    member.isfile()
                    and name.startswith(prefix)
                    and name.endswith(suffix)
                ):
                    yield member.name, archive.extractfile(member)
            # Without this check, an archive truncated at a member boundary would look complete.
            if archive.fileobj.tell() < archive.offset + tarfile.BLOCKSIZE:
                raise ValueError("the archive is cut short")
            read_to_end(archive.fileobj)


def read_to_end(stream: BinaryIO) -> None:
    """Drain the stream, since truncation of compressed data is only detected at EOF."""
    while stream.read(CHUNK_BYTES):
        pass


def skip_lines(lines: Iterator[bytes], num_lines: int) -> Iterator[bytes]:
    first_line = next(lines, b"").removeprefix(codecs.BOM_UTF8)
    return islice(chain([first_line], lines), num_lines, None)


def _assemble_records(
    lines: Iterable[bytes], file_format: FileFormat
) -> Iterator[bytes]:
    """Yield records, joining lines spanned by a quoted field and dropping blank records."""
    quote = file_format.quote_char.encode()
    ends_inside_quotes = re.compile(
        open_quote_pattern(file_format).encode(), re.DOTALL
    ).fullmatch
    buffered_lines: list[bytes] = []
    for line in lines:
        if buffered_lines:
            buffered_lines.append(line)
            if ends_inside_quotes(quote + line):
                continue
            line = b"".join(buffered_lines)
            buffered_lines = []
        elif quote in line and ends_inside_quotes(line):
            if not file_format.multiline:
                raise ValueError(
                    "a quoted field holds a line break, but the format is not multiline"
                )
            buffered_lines = [line]
            continue
        if record := line.removesuffix(b"\n").removesuffix(b"\r"):
            yield record
    if buffered_lines:
        raise ValueError("the file ends inside a quoted field")


def open_quote_pattern(file_format: FileFormat) -> str:
    """Return a regex matching a line whose last field has an unclosed quote."""
    sep, quote, escape = map(
        re.escape,
        (file_format.field_sep, file_format.quote_char, file_format.escape_char),
    )
    unclosed_field = rf"{quote}(?:[^{quote}{escape}]++|{escape}{quote}|[^{quote}])*+"
    up_to_sep = rf"(?:[^{sep}]++|(?!{sep}).)*+{sep}"
    return rf"(?:(?:{unclosed_field}{quote}|(?!{quote})){up_to_sep})*+{unclosed_field}"
