"""Monitoring jobs that detect silent failures and anomalies in the feeds and the order table."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.dispensing.order_loads import FEED_ORDER
from feedwright.dispensing.sales import parse_order_time, with_valid_order_time
from feedwright.dispensing.tables import (
    CLOCK,
    ORDER_COLUMNS,
    clean_branch_rows,
    create_provider_drop,
    read_datasets,
    read_table,
)
from feedwright.functions.times import compact_time_between
from feedwright.operators import audits, ledger, pairing
from feedwright.operators.cleaning import union_batches_with_label
from feedwright.operators.expectations import forecast_daily_counts
from feedwright.operators.loads import Upsert
from feedwright.operators.ordering import get_latest_records
from feedwright.operators.profiling import count_distinct_by_period
from feedwright.storage.scratch import checkpoint


def ledger_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's pending file counts and highest sequence number."""
    return ledger.summarize_backlog(
        read_table(spark, data_dir, "file_ledger"), read_datasets(spark, data_dir)
    )


def resolve_load_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each dataset's unloaded files and load modes in load order, to give advance notice of a full refresh."""
    return ledger.build_load_queue(
        read_table(spark, data_dir, "file_ledger"), read_datasets(spark, data_dir)
    )


def feed_run_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find extract runs missing from the ledger, based on gaps in the trigger files' run numbers."""
    return ledger.find_run_gaps(read_table(spark, data_dir, "file_ledger"))


def unpaired_feed_files(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Return the unmatched files that ingestion skips in paired feeds, with how long each has been waiting."""
    drop_zone = create_provider_drop(spark, data_dir)
    paired_datasets = (
        dataset
        for dataset in read_datasets(spark, data_dir)
        if dataset.enabled and dataset.paired
    )
    unpaired_by_dataset = {
        dataset.dataset: pairing.find_unpaired_files(drop_zone.listing(dataset), clock)
        for dataset in paired_datasets
    }
    return union_batches_with_label(unpaired_by_dataset, "dataset")


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union landed files, exported files and correction requests into a single audit trail."""
    ledger_df, exports_df, requests_df = (
        read_table(spark, data_dir, name)
        for name in ("file_ledger", "export_log", "approval_requests")
    )
    batches = {
        "landed": ledger_df.selectExpr(
            "file_name", "landed_at AS event_at", "provider"
        ),
        "exported": exports_df.selectExpr(
            "exported_at AS event_at", "report_run_id", "file_name"
        ),
        "requested": requests_df.selectExpr(
            "submitted_by",
            "report_run_id",
            "original_file_name AS file_name",
            "submitted_on AS event_at",
        ),
    }
    return union_batches_with_label(batches, "batch_name")


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate line IDs in the order table, since loads do not enforce uniqueness."""
    return audits.find_duplicate_keys(
        read_table(spark, data_dir, "order_lines"), "line_id", ORDER_COLUMNS
    )


def reconcile_feed_with_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest branch feed record for each line with the order table, and report the differences."""
    keyed_df = clean_branch_rows(spark, data_dir).where(F.col("line_id").isNotNull())
    expected_df = get_latest_records(keyed_df, ["line_id"], FEED_ORDER).select(
        "file_name", *ORDER_COLUMNS
    )
    return audits.reconcile(
        expected_df,
        read_table(spark, data_dir, "order_lines"),
        "line_id",
        ORDER_COLUMNS,
    )


def late_data_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly regional totals that loading the branch feed would change and that may need restating."""
    columns = ["line_id", "region", "order_date", "sales_amount"]
    target_df = read_table(spark, data_dir, "order_lines").select(columns)
    upsert = Upsert.of_batch(
        clean_branch_rows(spark, data_dir).select(*columns, *FEED_ORDER),
        ["line_id"],
        FEED_ORDER,
    )
    matched_df = checkpoint(upsert.matched(target_df))
    combined_df = union_batches_with_label(
        {"stored": target_df, "gone": matched_df, "new": upsert.merged(matched_df)},
        "part",
    )

    part = F.col("part")
    amount = F.coalesce("sales_amount", F.lit(0))
    return (
        with_valid_order_time(combined_df)
        .groupBy(
            F.trunc(F.col("order_time").cast("date"), "month").alias("order_month"),
            "region",
        )
        .agg(
            F.count_if(part == "stored").alias("lines_before"),
            F.sum(F.when(part == "gone", -1).otherwise(1)).alias("lines_after"),
            F.sum(F.when(part == "stored", amount).otherwise(0)).alias("sales_before"),
            F.sum(F.when(part == "gone", -amount).otherwise(amount)).alias(
                "sales_after"
            ),
        )
        .where("lines_before <> lines_after OR sales_before <> sales_after")
    )


def approx_patient_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct patient count per region for each month, quarter and year."""
    lines_df = with_valid_order_time(read_table(spark, data_dir, "order_lines"))
    return count_distinct_by_period(
        lines_df, ["region"], "order_time", "patient_id", "patient_estimate"
    )


def forecast_daily_volume(
    spark: SparkSession,
    data_dir: str,
    training: tuple[date, date] = (date(2023, 4, 1), date(2024, 5, 31)),
    horizon: tuple[date, date] = (date(2024, 6, 1), date(2024, 6, 30)),
) -> DataFrame:
    """Return actual and forecast daily line counts per region, to help detect missing or duplicate file deliveries."""
    boundary_dates = *training, *horizon
    start_time = datetime.combine(min(boundary_dates), time.min)
    end_time = datetime.combine(max(boundary_dates), time.max)
    in_date_range = compact_time_between(F.col("order_date"), start_time, end_time)
    lines_df = read_table(spark, data_dir, "order_lines").where(
        F.col("region").isNotNull() & in_date_range
    )
    forecast_df = forecast_daily_counts(
        lines_df, "region", parse_order_time().cast("date"), training, horizon
    )
    return forecast_df.toDF("region", "order_day", "actual_lines", "expected_lines")
