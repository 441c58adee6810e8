"""Read source files with Spark's built-in file sources, which split large files across tasks."""

import re
import shutil
import uuid
from collections.abc import Iterable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright.definitions.datasets import FileFormat
from feedwright.sources.records import open_quote_pattern
from feedwright.storage.files import (
    CHUNK_BYTES,
    create,
    is_mounted,
    resolve_filesystem,
    open_source,
)
from feedwright.storage.scratch import checkpoint, new_scratch_folder
from feedwright.storage.tasks import per_file_udf

PATH_COLUMN = "_path"
_SCHEME_PATTERN = r"^([a-z][a-z0-9]*:)?/+"


def with_readable_location(files_df: DataFrame) -> DataFrame:
    """Add a ``location`` that Spark can read, copying inline content and files with names Spark skips to scratch."""
    folder = new_scratch_folder(files_df.sparkSession, "delivered")
    return files_df.withColumn(
        "location",
        per_file_udf(partial(_ensure_readable_location, folder), pa.string())("source"),
    )


def escape_glob_paths(locations: Iterable[str]) -> list[str]:
    """Escape glob metacharacters, since Spark treats input paths as glob patterns."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location) for location in locations]


def input_file_path() -> Column:
    """Return the input file path of each row in a file scan, aliased to ``PATH_COLUMN``."""
    return F.col("_metadata.file_path").alias(PATH_COLUMN)


def replace_path_with_file_column(
    df: DataFrame, locations_df: DataFrame, file_column: str
) -> DataFrame:
    """Replace ``PATH_COLUMN`` with ``file_column`` by joining on the file location."""
    decoded_path = F.url_decode(F.replace(PATH_COLUMN, F.lit("+"), F.lit("%2B")))
    lookup_df = locations_df.select(
        file_column,
        F.regexp_replace("location", _SCHEME_PATTERN, "").alias(PATH_COLUMN),
    )
    # Broadcast to avoid a shuffle. This is always safe, as the lookup is smaller than the scan's own file listing.
    joined_df = df.withColumn(
        PATH_COLUMN, F.regexp_replace(decoded_path, _SCHEME_PATTERN, "")
    ).join(F.broadcast(lookup_df), PATH_COLUMN, "left")
    unknown_file_error = F.raise_error(
        F.concat(F.lit("Cannot tell which file this is: "), PATH_COLUMN)
    )
    return joined_df.withColumn(
        file_column, F.coalesce(file_column, unknown_file_error)
    ).drop(PATH_COLUMN)


def scan_lines(
    files_df: DataFrame, file_format: FileFormat, file_column: str
) -> DataFrame:
    """Read plain text files with one record per line into ``file_column``, ``row_no`` and ``record``."""
    locations_df = checkpoint(
        with_readable_location(files_df).select(file_column, "location")
    )
    paths = escape_glob_paths(
        location for (location,) in locations_df.select("location").collect()
    )
    if not paths:
        return locations_df.select(
            file_column,
            F.lit(0).cast("bigint").alias("row_no"),
            F.col("location").alias("record"),
        )
    lines_df = files_df.sparkSession.read.text(paths, lineSep="\n")
    lines_df = lines_df.select(
        input_file_path(),
        "_metadata.file_block_start",
        F.regexp_replace("value", r"\r\z", ""),
    )
    lines_df = _add_row_numbers(lines_df.toDF(PATH_COLUMN, "block", "record"))
    lines_df = lines_df.where(
        (F.col("row_no") > file_format.skip_rows) & (F.col("record") != "")
    )
    records_df = replace_path_with_file_column(
        _add_row_numbers(lines_df.drop("row_no")), locations_df, file_column
    )

    ends_inside_quotes = F.col("record").rlike(
        rf"(?s)\A{open_quote_pattern(file_format)}\z"
    )
    error_reason = F.when(~F.is_valid_utf8("record"), "it is not UTF8")
    error_reason = error_reason.when(
        ends_inside_quotes,
        "a quoted field holds a line break, but the format is not multiline",
    )
    read_error = F.raise_error(
        F.format_string(
            "Cannot read %s: %s", F.col(file_column).cast("string"), error_reason
        )
    )
    validated_record = F.when(error_reason.isNull(), F.col("record")).otherwise(
        read_error
    )
    return records_df.select(file_column, "row_no", validated_record.alias("record"))


def _add_row_numbers(lines_df: DataFrame) -> DataFrame:
    """Number each file's lines from 1, using per-block counts to avoid shuffling the lines."""
    lines_df = checkpoint(
        lines_df.withColumn("row_no", F.monotonically_increasing_id())
    )
    block_keys = [PATH_COLUMN, "block"]
    block_stats_df = lines_df.groupBy(block_keys).agg(
        F.count("*").alias("lines"), F.max("row_no").alias("last")
    )
    offset = F.sum("lines").over(
        Window.partitionBy(PATH_COLUMN).orderBy("block")
    ) - F.col("last")
    # Safe to broadcast: there is one row per file split, and the driver has already listed those splits.
    joined_df = lines_df.join(
        F.broadcast(block_stats_df.select(*block_keys, offset.alias("shift"))),
        block_keys,
    )
    return joined_df.withColumn("row_no", F.col("row_no") + F.col("shift")).drop(
        "shift"
    )


def _ensure_readable_location(folder: str, source: str | bytes) -> str:
    if isinstance(source, bytes) or re.search(
        r"(^|/)([_.][^/]*|[^/]*:[^/]*|[^/]*\._COPYING_)$", source
    ):
        with open_source(source) as input_stream, create(
            source := f"{folder}/{uuid.uuid4().hex}"
        ) as output_stream:
            shutil.copyfileobj(input_stream, output_stream, CHUNK_BYTES)
    return f"file:{resolve_filesystem(source)[1]}" if is_mounted(source) else source
