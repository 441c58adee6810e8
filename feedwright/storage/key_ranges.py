"""Range partitioning on a single key column. Each range is identified by its lower bound."""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from feedwright.functions.columns import column

LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1
_SAMPLES_PER_RANGE = 20


def key_to_ordinal(key: StructField) -> Column:
    """Map a numeric or temporal key to an order-preserving 64-bit ordinal, with nulls last. Other keys are hashed."""
    value = column(key.name).cast(key.dataType)
    if isinstance(key.dataType, (NumericType, TimestampType)):
        ordinal = value.try_cast("bigint")
    elif isinstance(key.dataType, (DateType, TimestampNTZType)):
        ordinal = F.unix_date(value.cast("date")).cast("bigint")
    else:
        ordinal = F.xxhash64(value)
    return F.coalesce(ordinal, F.lit(HIGHEST))


def range_lower_bound(ordinal: Column, bounds: Sequence[int]) -> Column:
    """Return the largest bound less than or equal to ``ordinal``. ``bounds`` must be sorted in ascending order."""
    if len(bounds) == 1:
        return F.lit(bounds[0])
    lower_bounds = np.array(bounds, np.int64)

    @F.arrow_udf("bigint")
    def find_lower_bound(ordinals: pa.Array) -> pa.Array:
        return pa.array(
            lower_bounds[
                np.searchsorted(lower_bounds, ordinals.to_numpy(), side="right") - 1
            ]
        )

    return find_lower_bound(ordinal)


def split_ranges(
    ordinals_df: DataFrame, bounds: Sequence[int], rows_per_range: int
) -> list[int]:
    """Return ``bounds`` plus split points for ranges that sampling shows to hold at least twice ``rows_per_range``."""
    sample = sorted(
        ordinal
        for (ordinal,) in ordinals_df.sample(
            min(_SAMPLES_PER_RANGE / rows_per_range, 1.0), seed=0
        ).collect()
    )
    step = min(_SAMPLES_PER_RANGE, rows_per_range)
    new_bounds = set(bounds)
    for _, range_sample in groupby(
        sample, lambda ordinal: bisect_right(bounds, ordinal)
    ):
        range_sample = list(range_sample)
        new_bounds.update(range_sample[step : len(range_sample) - step + 1 : step])
    return sorted(new_bounds)


def estimate_rows_per_file(ordinals_df: DataFrame, bounds: Sequence[int]) -> float:
    """Estimate the mean rows per file if each task wrote one file per range without repartitioning."""
    assignments_df = ordinals_df.select(
        F.spark_partition_id().alias("task"),
        range_lower_bound(F.col("place"), bounds).alias("low"),
    )
    return (
        assignments_df.groupBy("task", "low").count().agg(F.avg("count")).first()[0]
        or 0
    )
