"""Dispensing-specific streaming aggregations and readers for the streaming jobs' output tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedwright.dispensing.sales import GROUP_COLUMNS, hourly_sales
from feedwright.dispensing.tables import ORDER_COLUMNS
from feedwright.operators.cleaning import union_batches_with_label
from feedwright.sinks.staging import StagedBatch
from feedwright.storage.tables import Table
from feedwright.streaming.loading import FEED_POSITION
from feedwright.streaming.progress import StreamConfig
from feedwright.streaming.totals import upsert_streaming_totals


def start_hourly_sales_stream(
    order_lines: DataFrame, table: Table, config: StreamConfig
) -> StreamingQuery:
    """Start a streaming query that upserts sales totals by hour, region and category into ``table``."""
    return upsert_streaming_totals(
        hourly_sales(order_lines), ["hour_start", *GROUP_COLUMNS], table, config
    )


def summarize_staged_files(staged: StagedBatch) -> DataFrame:
    """Return the staged and quarantined row counts and the staged sales amount for each streamed order file."""
    dfs_by_label = {
        "clean": staged.clean.read(),
        "quarantined": staged.quarantined.read().select("file_name"),
    }
    by_file = union_batches_with_label(dfs_by_label, "side").groupBy("file_name")
    return by_file.agg(
        F.count_if(F.col("side") == "clean").alias("rows_staged"),
        F.count_if(F.col("side") == "quarantined").alias("rows_quarantined"),
        F.coalesce(F.sum("sales_amount"), F.lit(0)).alias("staged_amount"),
    )


def select_streamed_orders(orders: Table) -> DataFrame:
    """Read a stream-loaded order table, adding a ``from_feed`` flag for rows whose values came from the feed."""
    from_feed = (
        F.col(FEED_POSITION).isNotNull()
        if FEED_POSITION in orders.schema.names
        else F.lit(False)
    )
    return orders.read().select(*ORDER_COLUMNS, from_feed.alias("from_feed"))
