"""Regional sales aggregations shared by all dispensing reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions.periods import BOUNDS, Period, get_containing_period
from feedwright.functions.times import (
    compact_time_between,
    compact_time,
    hour_start,
    interval,
    seconds_between,
)
from feedwright.operators.cleaning import union_batches, with_pushdown_barrier
from feedwright.operators.ranking import top_groups

TOP_REGION_COUNT = 5
GROUP_COLUMNS = ["region", "product_category"]


def parse_order_time() -> Column:
    """Parse ``order_date`` as a timestamp, returning null if it is missing, malformed or not a valid time."""
    return compact_time(F.col("order_date"))


def with_valid_order_time(order_lines: DataFrame) -> DataFrame:
    """Add the parsed ``order_time`` column and drop rows where it is null."""
    return with_pushdown_barrier(order_lines, "order_time", parse_order_time()).where(
        F.col("order_time").isNotNull()
    )


def top_regions(order_lines: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Return sales by category for each period's top regions, ordered by rank.

    All periods are computed in a single scan. Because periods can overlap, lines are pre-aggregated by period
    membership, so only the aggregates are exploded to one row per period.
    """
    min_start = min(period.start for period in periods)
    max_end = max(period.end for period in periods)
    periods_by_flag = {
        f"in_period_{index}": period for index, period in enumerate(periods)
    }
    totals_df = (
        order_lines.where(compact_time_between(F.col("order_date"), min_start, max_end))
        .withColumn("order_time", parse_order_time())
        .groupBy(
            *(
                period.holds(F.col("order_time")).alias(flag)
                for flag, period in periods_by_flag.items()
            ),
            *GROUP_COLUMNS,
        )
        .agg(*_sales_aggregates())
    )
    matching_periods = F.array_compact(
        F.array(
            *(
                F.when(F.col(flag), period.as_column())
                for flag, period in periods_by_flag.items()
            )
        )
    )
    return _sort_by_rank(totals_df.select("*", F.inline(matching_periods)))


def top_regions_between(order_lines: DataFrame, periods: DataFrame) -> DataFrame:
    """Compute ``top_regions`` for a DataFrame of distinct period bounds, of any size and with any overlap.

    Fully covered hours use hourly aggregates. Per-second aggregates are used only for partially covered hours.
    """
    hour, (start, end) = F.col("hour_start"), map(F.col, BOUNDS)
    hour_offsets = F.explode(
        F.sequence(
            F.lit(0),
            F.floor(seconds_between(hour_start(start), end) / 3600).cast("int"),
        )
    )
    hours_df = periods.where(start <= end).withColumn("step", hour_offsets)
    hours_df = hours_df.select(
        *BOUNDS, F.timestamp_add("HOUR", "step", hour_start(start)).alias("hour_start")
    )
    is_full_hour = (hour >= start) & (hour + interval("3599 seconds") <= end)
    partial_hours_df = hours_df.where(~is_full_hour)
    lines_df = with_valid_order_time(order_lines).withColumn(
        "hour_start", hour_start(F.col("order_time"))
    )
    per_second_df = (
        lines_df.join(partial_hours_df, "hour_start", "left_semi")
        .groupBy(hour, "order_time", *GROUP_COLUMNS)
        .agg(*_sales_aggregates())
    )
    partial_sales_df = per_second_df.join(partial_hours_df, "hour_start").where(
        F.col("order_time").between(start, end)
    )
    return _sort_by_rank(
        union_batches(
            [
                hourly_sales(order_lines).join(
                    hours_df.where(is_full_hour), "hour_start"
                ),
                partial_sales_df,
            ]
        )
    )


def top_regions_by_calendar(
    order_lines: DataFrame, frequencies: Sequence[str]
) -> DataFrame:
    """Return sales by category for the top regions of every period with orders, at each given frequency.

    All calendar periods consist of whole hours, so they are rolled up from hourly aggregates.
    """
    hour = F.col("hour_start")
    periods = (
        get_containing_period(frequency, hour).withField("frequency", F.lit(frequency))
        for frequency in frequencies
    )
    return _select_top_regions(
        hourly_sales(order_lines).select("*", F.inline(F.array(*periods))),
        ["frequency", *BOUNDS],
    )


def hourly_sales(order_lines: DataFrame) -> DataFrame:
    """Aggregate sales by hour, region and category. Supports batch and streaming DataFrames."""
    hour = hour_start(F.col("order_time")).alias("hour_start")
    return (
        with_valid_order_time(order_lines)
        .groupBy(hour, *GROUP_COLUMNS)
        .agg(*_sales_aggregates())
    )


def _sales_aggregates() -> list[Column]:
    return [
        F.sum("sales_amount").alias("total_sales"),
        F.count("order_id").alias("total_orders"),
    ]


def _sort_by_rank(totals_df: DataFrame) -> DataFrame:
    ranked_df = _select_top_regions(totals_df, BOUNDS)
    return ranked_df.orderBy(
        *BOUNDS,
        "region_rank",
        F.desc_nulls_last("total_sales"),
        *map(F.asc_nulls_last, GROUP_COLUMNS),
    )


def _select_top_regions(totals_df: DataFrame, period_cols: Sequence[str]) -> DataFrame:
    sales_df = totals_df.groupBy(*period_cols, *GROUP_COLUMNS).agg(
        F.sum("total_sales").cast("decimal(28,2)").alias("total_sales"),
        F.sum("total_orders").alias("total_orders"),
    )
    return top_groups(
        sales_df,
        within=period_cols,
        group="region",
        measure="total_sales",
        keep=TOP_REGION_COUNT,
        rank="region_rank",
    )
