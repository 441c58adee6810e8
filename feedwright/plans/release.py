"""Reprocessing quarantined rows after a dataset's validation rules have changed."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.definitions.datasets import Dataset
from feedwright.functions.columns import column
from feedwright.operators import quality
from feedwright.operators.history import FILE_ORDER
from feedwright.operators.joins import Lookup
from feedwright.plans.loading import load
from feedwright.storage.scratch import checkpoint
from feedwright.storage.tables import Table

_ROW_ORDER = [*FILE_ORDER, "row_no"]


def release_quarantined(
    target: Table,
    quarantine: Table,
    loaded_df: DataFrame,
    dataset: Dataset,
    clock: datetime,
) -> None:
    """Revalidate quarantined rows against ``dataset``, upsert those that now pass, and keep the rest in quarantine.

    ``loaded_df`` has the key, ``modified_at``, ``file_name`` and ``row_no`` of the valid rows loaded so far. A released
    row never overwrites a later one. The target records the quarantine version it has applied, so a run interrupted
    between the two writes is safe to retry.
    """
    validated_df = checkpoint(
        quality.validate_rows(quarantine.read(), dataset, FILE_ORDER)
    )
    released_df = quality.get_valid_rows(validated_df, dataset, FILE_ORDER)
    metadata_key = f"released:{quarantine.path}"
    if target.mark(metadata_key) != quarantine.version and not released_df.isEmpty():
        row_order = F.struct(*_ROW_ORDER)
        key = dataset.key
        matching_df = Lookup(released_df.select(*map(column, key)).distinct()).matching(
            loaded_df, key, null_safe=len(key) > 1
        )
        latest_per_key = Lookup(
            matching_df.groupBy(*map(column, key)).agg(
                F.max(row_order).alias("_newest")
            )
        )
        joined_df = latest_per_key.attach(released_df, key, null_safe=len(key) > 1)
        load(
            target,
            joined_df.where(F.col("_newest").isNull() | (row_order > F.col("_newest"))),
            "upsert",
            key=key,
            columns=dataset.column_names,
            order_by=_ROW_ORDER,
            clock=clock,
            source=F.col("file_name"),
            marks={metadata_key: quarantine.version},
        )
    quarantine.replace(quality.get_quarantined_rows(validated_df))
