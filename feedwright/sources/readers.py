"""Read the files listed in a DataFrame into a single DataFrame of rows.

Parquet and plain text with one record per line use Spark's built-in file sources. Those cannot read archives or
workbooks, or skip a preamble and number the rows of multiline files. Such files are not splittable anyway, so each is
streamed by a single task as Arrow batches, leaving field parsing and all later processing to Spark.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from feedwright.definitions.datasets import Field, FileFormat
from feedwright.functions.columns import quote_identifier
from feedwright.sources.native import scan_lines
from feedwright.sources.parquet_files import scan_parquet
from feedwright.sources.records import iter_file_records
from feedwright.sources.workbooks import iter_sheet_rows
from feedwright.storage.files import opened
from feedwright.storage.tasks import BYTES_PER_TASK, repartition_files

_BATCH_ROWS = 10_000

_Reader = Callable[[BinaryIO], Iterator[list[pa.Array]]]


def read_files(
    files_df: DataFrame,
    file_format: FileFormat,
    fields: Sequence[Field],
    file_column: str = "file_name",
) -> DataFrame:
    """Read all files into ``file_column``, ``row_no`` and the unvalidated fields under their working names.

    ``files_df`` must have ``file_column``, ``size_bytes`` and ``source`` (a location or the file content).
    Delimited files and workbooks are read as strings and mapped to ``fields`` by position. Parquet files keep their
    own names and types. ``row_no`` starts at 1 in each file; for workbooks it is the sheet row number.
    An unreadable file fails the job with an error that names it.
    """
    names = [field.working_name for field in fields]
    if file_format.file_type == "xlsx":
        return _scan(
            distribute_files(files_df, file_column),
            partial(_read_workbook, len(names), file_format.skip_rows),
            names,
        )
    if file_format.file_type == "parquet":
        return scan_parquet(
            distribute_files(files_df, file_column), fields, file_column
        )
    csv_options = {
        "sep": file_format.field_sep,
        "quote": file_format.quote_char,
        "escape": file_format.escape_char,
        "charToEscapeQuoteEscaping": "\0",
    }
    parsed_record = F.from_csv(
        "record",
        ", ".join(f"{quote_identifier(name)} string" for name in names),
        csv_options,
    )
    return read_records(files_df, file_format, file_column).select(
        file_column, "row_no", F.inline(F.array(parsed_record))
    )


def read_records(
    files_df: DataFrame, file_format: FileFormat, file_column: str = "file_name"
) -> DataFrame:
    """Read delimited files like ``read_files``, but return each row as a single unparsed ``record``."""
    if file_format.file_type == "csv" and not file_format.multiline:
        return scan_lines(
            distribute_files(files_df, file_column), file_format, file_column
        )
    return _scan(
        distribute_files(files_df, file_column),
        partial(_read_delimited, file_format),
        ["record"],
    )


def distribute_files(files_df: DataFrame, file_column: str) -> DataFrame:
    """Return ``file_column`` and ``source`` for non-empty files, partitioned according to file count and total size."""
    files_df = files_df.where(F.col("size_bytes") > 0)
    file_count, total_bytes = files_df.agg(
        F.count("*"), F.coalesce(F.sum("size_bytes"), F.lit(0))
    ).first()
    files_df = files_df.select(file_column, "source")
    # Inline content is already partitioned by size, so a shuffle only pays off if cores would otherwise be idle.
    saturates_cores = (
        total_bytes
        >= BYTES_PER_TASK * files_df.sparkSession.sparkContext.defaultParallelism
    )
    if saturates_cores and isinstance(files_df.schema["source"].dataType, BinaryType):
        return files_df
    return repartition_files(files_df, [file_column], file_count, total_bytes)


def _scan(
    files_df: DataFrame, reader: _Reader, column_names: Sequence[str]
) -> DataFrame:
    string_fields = (StructField(name, StringType()) for name in column_names)
    output_schema = StructType(
        [files_df.schema[0], StructField("row_no", LongType()), *string_fields]
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, source in zip(*batch.columns):
                with opened(file_id, source.as_py()) as stream:
                    for columns in reader(stream):
                        yield pa.record_batch(
                            [pa.repeat(file_id, len(columns[0])), *columns],
                            names=output_schema.names,
                        )

    return files_df.mapInArrow(read_partition, output_schema)


def _read_delimited(
    file_format: FileFormat, stream: BinaryIO
) -> Iterator[list[pa.Array]]:
    for batch_index, batch in enumerate(
        batched(iter_file_records(stream, file_format), _BATCH_ROWS)
    ):
        row_numbers = batch_index * _BATCH_ROWS + np.arange(
            1, len(batch) + 1, dtype=np.int64
        )
        yield [pa.array(row_numbers), pa.array(batch, pa.binary()).cast(pa.string())]


def _read_workbook(
    width: int, skip_rows: int, stream: BinaryIO
) -> Iterator[list[pa.Array]]:
    for batch in batched(iter_sheet_rows(stream, width, skip_rows), _BATCH_ROWS):
        row_numbers, *columns = zip(*batch)
        yield [
            pa.array(row_numbers, pa.int64()),
            *(pa.array(values, pa.string()) for values in columns),
        ]
