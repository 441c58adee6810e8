"""Spool files: temporary per-task files of concatenated records, later assembled into the output files."""

import uuid
from collections.abc import Iterator
from decimal import Context, Decimal
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from feedwright.storage.files import open_direct_output
from feedwright.storage.scratch import checkpoint

FILE_ID = "_file"
AMOUNT_TYPE = "decimal(38,6)"

# A segment is the byte range of a spool file that belongs to one output file.
_SEGMENT_SCHEMA = pa.schema(
    {
        FILE_ID: pa.string(),
        "spool": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "rows": pa.int64(),
        "amount": pa.decimal128(38, 6),
    }
)


def spool_records(records_df: DataFrame, folder: str) -> DataFrame:
    """Write rendered records to one spool file per task.

    ``records_df`` must have ``FILE_ID``, ``record`` and ``amount`` columns and be grouped by file within each partition.

    Returns one row per output file, with its ordered ``_segments``, ``_bytes``, ``row_count`` and ``total``.
    A file has at most one segment per task, regardless of its row count.
    """
    segments_df = checkpoint(
        records_df.mapInArrow(
            partial(_write_spool, folder), from_arrow_schema(_SEGMENT_SCHEMA)
        )
    )
    return segments_df.groupBy(FILE_ID).agg(
        F.sort_array(F.collect_list(F.struct("spool", "offset", "length"))).alias(
            "_segments"
        ),
        F.sum("length").alias("_bytes"),
        F.sum("rows").alias("row_count"),
        F.sum("amount").alias("total"),
    )


def _write_spool(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Paths sort in partition order and are unique per task attempt, so output from failed attempts is never read.
    spool_path = f"{folder}/{TaskContext.get().partitionId():09d}-{uuid.uuid4().hex}"
    segments: list[dict] = []
    decimal_context = Context(prec=38)
    with open_direct_output(spool_path) as spool:
        for file_id, data, row_count, amount in (
            run for batch in batches for run in _iter_file_runs(batch)
        ):
            if not segments or segments[-1][FILE_ID] != file_id:
                segments.append(
                    dict(
                        zip(
                            _SEGMENT_SCHEMA.names,
                            (file_id, spool_path, spool.tell(), 0, 0, Decimal(0)),
                        )
                    )
                )
            segment = segments[-1]
            segment["length"] += spool.write(data)
            segment["rows"] += row_count
            segment["amount"] = decimal_context.add(segment["amount"], amount)
    yield pa.RecordBatch.from_pylist(segments, _SEGMENT_SCHEMA)


def _iter_file_runs(
    batch: pa.RecordBatch,
) -> Iterator[tuple[str, pa.Buffer, int, Decimal]]:
    """Yield the file ID, concatenated records, row count and total amount for each run of rows with the same file ID."""
    runs = pc.run_end_encode(batch[FILE_ID])
    offsets = [0, *runs.run_ends.to_pylist()]
    records_by_run = pa.ListArray.from_arrays(offsets, batch["record"])
    concatenated = pc.binary_join(records_by_run, pa.scalar(b"", batch["record"].type))
    for file_id, data, start, end in zip(
        runs.values.to_pylist(), concatenated, offsets, offsets[1:]
    ):
        yield file_id, data.as_buffer(), end - start, pc.sum(
            batch["amount"][start:end], min_count=0
        ).as_py()
