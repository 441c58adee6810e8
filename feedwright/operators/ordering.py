"""Skew-tolerant ordering and window operations that never send a whole group to one task.

A standard window function sends each group to a single task, which fails when one group holds a large share
of the rows. Here the rows are range-partitioned instead. Each partition is processed independently, and only
one summary row is carried across each partition boundary.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright.functions.columns import column
from feedwright.operators.joins import join_on
from feedwright.storage.scratch import checkpoint

_SLICE = "_slice"
_PLACE = "_place"
_SPREAD = "_spread"
# monotonically_increasing_id stores the row index within the partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def get_latest_records(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the latest record for each key, with nulls sorting first. Tasks pre-aggregate before the shuffle."""
    value_columns = [name for name in df.columns if name not in key]
    latest_df = df.groupBy(*map(column, key)).agg(
        last_row(value_columns, order_by).alias("_last")
    )
    return latest_df.select(*map(column, key), "_last.*").select(
        *map(column, df.columns)
    )


def last_row(columns: Sequence[str], order_by: Sequence[str | Column]) -> Column:
    """Aggregate a group to a struct of the given columns from its last row, with nulls sorting first."""
    return F.max_by(F.struct(*map(column, columns)), F.struct(*map(column, order_by)))


def sort_evenly(
    df: DataFrame, order_by: Sequence[str | Column], num_partitions: int | None = None
) -> DataFrame:
    """Sort with a salt so that tied rows can span partitions. By default, Spark picks the partition count."""
    salted_df = df.withColumn(_SPREAD, F.spark_partition_id())
    sort_keys = [*map(column, order_by), _SPREAD]
    if num_partitions:
        return (
            salted_df.repartitionByRange(num_partitions, *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .drop(_SPREAD)
        )
    return salted_df.orderBy(*sort_keys).drop(_SPREAD)


def with_row_number(
    df: DataFrame, col_name: str, order_by: Sequence[str | Column] = ()
) -> DataFrame:
    """Add consecutive row numbers starting at 1, following ``order_by`` if given or else the existing row order.

    The result preserves that order across its partitions.
    """
    indexed_df = _pin_partitions(sort_evenly(df, order_by) if order_by else df)
    row_counts = dict(indexed_df.groupBy(_SLICE).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{_SLICE}]"
    )
    return indexed_df.withColumn(col_name, partition_offset + F.col(_PLACE)).drop(
        _SLICE, _PLACE
    )


def with_window_columns(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str | Column],
    *,
    number: str | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add columns computed from the preceding rows of each ordered group.

    ``number`` names a column for the 1-based row number within the group. ``previous`` maps output column
    names to expressions; each column holds its expression's last non-null value from a preceding row of the
    group. This is equivalent to ``lag`` for a struct, and to an as-of join for a sparsely populated expression.
    """
    previous = previous or {}
    group_cols = [column(name) for name in partition_by]
    indexed_df = _pin_partitions(sort_evenly(df, [*partition_by, *order_by]))

    last_values = (
        F.max_by(value, F.when(value.isNotNull(), F.col(_PLACE))).alias(name)
        for name, value in previous.items()
    )
    prior_partitions = (
        Window.partitionBy(*group_cols)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = (
        indexed_df.groupBy(*group_cols, _SLICE)
        .agg(F.count("*").alias("_size"), *last_values)
        .select(
            *group_cols,
            _SLICE,
            F.sum("_size").over(prior_partitions).alias("_rows_before"),
            *(
                F.last(name, ignorenulls=True).over(prior_partitions).alias(name)
                for name in previous
            ),
        )
        .where(F.col("_rows_before").isNotNull())
    )
    # Only a partition's first group can start in an earlier one, so the broadcast has at most one row per partition.
    joined_df = join_on(
        indexed_df,
        F.broadcast(carryover_df),
        [*partition_by, _SLICE],
        "left",
        null_safe=True,
    )

    local_window = Window.partitionBy(*group_cols, _SLICE).orderBy(_PLACE)
    prior_rows = local_window.rowsBetween(Window.unboundedPreceding, -1)
    new_columns = {
        name: F.coalesce(F.last(value, ignorenulls=True).over(prior_rows), F.col(name))
        for name, value in previous.items()
    }
    if number:
        new_columns[number] = F.coalesce(
            "_rows_before", F.lit(0)
        ) + F.row_number().over(local_window)
    return joined_df.withColumns(new_columns).drop(_SLICE, _PLACE, "_rows_before")


def _pin_partitions(df: DataFrame) -> DataFrame:
    """Checkpoint each row's partition ID and index. Range boundaries are sampled, so they must not be recomputed."""
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return checkpoint(
        df.withColumns({_SLICE: F.spark_partition_id(), _PLACE: row_index})
    )
