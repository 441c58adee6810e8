"""Export any number of named files, of any size, in a single job.

Spark's writers produce directories of part files, but recipients expect a single file with an exact name, a header
and a trailer. Rows are therefore rendered and spooled in evenly sized tasks, regardless of their target file, and
each file is then assembled from byte ranges of the spool files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions.columns import column, without_codegen, create_literal_df
from feedwright.operators.ordering import sort_evenly
from feedwright.sinks.assembly import assemble_files
from feedwright.sinks.layouts import Layout
from feedwright.sinks.spools import AMOUNT_TYPE, FILE_ID, spool_records
from feedwright.storage.files import qualify_location
from feedwright.storage.scratch import passing_folder
from feedwright.storage.tasks import BYTES_PER_TASK

_TOTAL_TYPE = "decimal(38,2)"


def write_files(
    rows: DataFrame,
    root: str,
    layout: Layout,
    *,
    files: DataFrame | None = None,
    on: Sequence[str] = ("file_key",),
    order_by: Sequence[str | Column] = (),
    in_order: bool = False,
    amount: str | None = None,
    piece_bytes: int = BYTES_PER_TASK,
) -> DataFrame:
    """Write each row to the file identified by its ``on`` columns, stored at ``file_key`` under ``root``.

    ``files`` has one row per file, with the ``on`` columns, ``file_key`` and any columns referenced by the layout
    options. A file with no rows is still written; a file with a null key is counted but not written. If ``files``
    is omitted, ``rows`` must contain ``file_key``. ``amount`` names the column that is summed into ``total``.

    Rows are sorted by ``order_by``, or keep their existing order if ``in_order`` is set. With neither, the order is
    unspecified and the rows are not shuffled, which suits large files; prefer an ordering for many small files.

    Returns one row per file with ``row_count``, ``total``, ``head``, ``tail`` and the stored ``size_bytes``.
    """
    root = qualify_location(rows.sparkSession, root)
    file_id = F.concat_ws("\0", *(column(name).cast("string") for name in on))
    amount_col = (column(amount) if amount else F.lit(None)).cast(AMOUNT_TYPE)
    rows = rows.withColumn(FILE_ID, file_id)
    if order_by:
        rows = sort_evenly(rows, [FILE_ID, *order_by])
    elif not in_order:
        rows = rows.sortWithinPartitions(FILE_ID)
    records_df = rows.select(
        FILE_ID,
        without_codegen(layout.record).cast("binary").alias("record"),
        amount_col.alias("amount"),
    )

    with passing_folder(rows.sparkSession, "spool") as spool_folder:
        manifest_df = spool_records(records_df, spool_folder)
        if files is None:
            manifest_df = manifest_df.withColumn("file_key", F.col(FILE_ID))
        else:
            manifest_df = files.withColumn(FILE_ID, file_id).join(
                manifest_df, FILE_ID, "left"
            )
        return assemble_files(
            _with_header_and_trailer(manifest_df, layout), root, piece_bytes
        )


def write_file(
    rows: DataFrame, root: str, file_key: str, layout: Layout, **options
) -> DataFrame:
    """Write a single file with ``write_files``. The file is created even if there are no rows."""
    file_key_col = F.lit(file_key).alias("file_key")
    single_file_df = create_literal_df(rows.sparkSession, [F.struct(file_key_col)])
    return write_files(
        rows.select("*", file_key_col), root, layout, files=single_file_df, **options
    )


def _with_header_and_trailer(manifest_df: DataFrame, layout: Layout) -> DataFrame:
    def skip_leading_bytes(segment: Column, index: Column) -> Column:
        skip_bytes = F.when(index == 0, layout.lead_bytes).otherwise(0)
        return segment.withField("offset", segment["offset"] + skip_bytes).withField(
            "length", segment["length"] - skip_bytes
        )

    total_cols = {
        "_bytes": F.coalesce("_bytes", F.lit(0)),
        "row_count": F.coalesce("row_count", F.lit(0)),
        "total": F.coalesce("total", F.lit(0)).cast(_TOTAL_TYPE),
    }
    layout_cols = {
        "head": layout.head,
        "tail": layout.tail,
        "_is_workbook": layout.is_workbook,
        "_segments": F.transform("_segments", skip_leading_bytes),
    }
    return manifest_df.withColumns(total_cols).withColumns(layout_cols)
