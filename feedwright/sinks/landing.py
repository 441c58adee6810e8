"""Copy delivered files, byte for byte, into the raw layer."""

import hashlib
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.definitions.datasets import Dataset
from feedwright.functions import names
from feedwright.operators.joins import Lookup
from feedwright.operators.ledger import raw_key
from feedwright.sources.drops import DropZone
from feedwright.storage.files import CHUNK_BYTES, create, open_source, safe_join
from feedwright.storage.scratch import checkpoint
from feedwright.storage.tasks import per_file_udf

_COPY_RESULT_TYPE = pa.struct(
    {"size_bytes": pa.int64(), "sha256": pa.string(), "text": pa.string()}
)


def copy_to_raw(
    entries_df: DataFrame, drop_zone: DropZone, dataset: Dataset, raw_root: str
) -> DataFrame:
    """Copy each ledger entry's data file, and its trigger file if it has one, to their raw keys.

    Returns the entries with ``trigger_text`` and the copied data file's ``size_bytes`` and ``sha256``.
    Copies run on the executors and are idempotent, so task retries are safe.
    """
    entry = F.struct(*entries_df.columns).alias("entry")
    file_name = F.col("file_name")
    data_file = F.struct(
        file_name, "modified_at", "raw_key", F.lit(False).alias("is_trigger")
    )
    trigger_file = F.struct(
        F.col("trigger_name").alias("file_name"),
        F.col("trigger_modified_at").alias("modified_at"),
        F.col("trigger_raw_key").alias("raw_key"),
        F.lit(True).alias("is_trigger"),
    )
    entry_files_df = checkpoint(entries_df).select(
        entry,
        F.inline(
            F.array(data_file, trigger_file) if dataset.paired else F.array(data_file)
        ),
    )
    # Don't join the entries to the files: they would grow too large to broadcast, forcing a shuffle of file contents.
    files_df = drop_zone.with_source(
        dataset, Lookup(entry_files_df.select(file_name, "modified_at").distinct())
    )
    raw_key_col = raw_key(dataset, file_name, F.col("modified_at"))
    is_trigger = F.lit(dataset.paired) & names.is_trigger(file_name)
    copy_result = per_file_udf(partial(_copy_file, raw_root), _COPY_RESULT_TYPE)(
        "source", raw_key_col, is_trigger
    )
    copy_results_df = files_df.select(
        raw_key_col.alias("raw_key"), copy_result.alias("receipt")
    )
    landed_df = (
        entry_files_df.join(copy_results_df.hint("merge"), "raw_key")
        .groupBy("entry")
        .agg(
            F.max(F.when(~F.col("is_trigger"), F.col("receipt"))).alias("data"),
            F.max("receipt.text").alias("trigger_text"),
        )
    )
    return checkpoint(
        landed_df.select("entry.*", "data.size_bytes", "data.sha256", "trigger_text")
    )


def _copy_file(
    raw_root: str, source: str | bytes, raw_key: str, keep_text: bool
) -> dict:
    digest = hashlib.sha256()
    size_bytes = 0
    content = b""
    with open_source(source) as src, create(safe_join(raw_root, raw_key)) as dst:
        while chunk := src.read(CHUNK_BYTES):
            dst.write(chunk)
            digest.update(chunk)
            size_bytes += len(chunk)
            content += chunk if keep_text else b""
    text = content.decode(errors="replace") if keep_text else None
    return {"size_bytes": size_bytes, "sha256": digest.hexdigest(), "text": text}
