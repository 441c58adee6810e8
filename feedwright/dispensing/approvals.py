"""Correction and approval jobs for regional sales reports that have already been exported."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.dispensing.tables import CLOCK, read_table, create_report_store
from feedwright.operators import corrections, snapshots
from feedwright.operators.export_log import get_latest_file_runs
from feedwright.operators.lineage import build_request_lineage
from feedwright.plans import corrections as cycle
from feedwright.plans.report_store import ReportStore
from feedwright.storage.lake import Lake

RECORD_URL = "https://portal.example/record/"
KEY_ACCOUNTS = ("quillovex", "brindlovex", "thornovex")


def correction_cycle(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Run the submit, review and publish steps, and return the resulting status of every request."""
    store = _create_full_report_store(spark, data_dir)
    definitions, actions = (
        read_table(spark, data_dir, name) for name in ("report_defs", "review_actions")
    )
    result = cycle.run_cycle(store, definitions, actions, clock)
    fix_files = result.fix_files.select(
        "report_run_id", F.col("file_name").alias("fix_file_name")
    )
    return (
        store.requests.read()
        .select(
            "report_run_id",
            "restatement",
            corrections.request_state().alias("request_state"),
        )
        .join(
            corrections.count_rows_by_run(store.corrections.read(), "correction_rows"),
            "report_run_id",
            "left",
        )
        .join(
            corrections.count_rows_by_run(result.appended_rows, "appended_rows"),
            "report_run_id",
            "left",
        )
        .join(fix_files, "report_run_id", "left")
        .fillna(0, ["correction_rows", "appended_rows"])
    )


def submit_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create correction rows and pending requests from edits and restatements, and return all correction rows."""
    store = _create_full_report_store(spark, data_dir)
    cycle.submit(
        store,
        read_table(spark, data_dir, "report_defs"),
        read_table(spark, data_dir, "review_actions"),
    )
    return store.corrections.read()


def decide_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record approvals and rejections on the pending requests, and return all requests."""
    store = create_report_store(Lake.in_scratch(spark), data_dir, "approval_requests")
    cycle.process_decisions(store, read_table(spark, data_dir, "review_actions"))
    return store.requests.read()


def apply_approved_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process decisions on pending requests, append approved rows to the snapshot table, and return the full table."""
    store = create_report_store(
        Lake.in_scratch(spark), data_dir, "approval_requests", "report_rows"
    )
    cycle.process_decisions(store, read_table(spark, data_dir, "review_actions"))
    return store.snapshots.read()


def publish_fix_files(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Write a versioned fix file for every approved request, and return each file's metadata."""
    return cycle.publish_corrections(
        _create_full_report_store(spark, data_dir),
        read_table(spark, data_dir, "report_defs"),
        clock,
    ).select(
        "report_run_id",
        "report_id",
        F.col("file_name").alias("fix_file_name"),
        "file_key",
        "file_format",
        "row_count",
        F.col("total").alias("total_sales"),
        "completed_on",
    )


def review_exported_files(
    spark: SparkSession, data_dir: str, record_url: str = RECORD_URL
) -> DataFrame:
    """Return the snapshot rows for every exported file, with values formatted as strings for editing."""
    definitions = read_table(spark, data_dir, "report_defs")
    latest_runs = get_latest_file_runs(
        read_table(spark, data_dir, "export_log"), definitions
    )
    return corrections.get_exported_rows(
        latest_runs, definitions, _read_report_rows(spark, data_dir, False), record_url
    )


def approval_queue(
    spark: SparkSession, data_dir: str, recipients: Sequence[str] = KEY_ACCOUNTS
) -> DataFrame:
    """Return all non-rejected requests, newest first, as shown to the approver for ``recipients``."""
    requests, definitions = (
        read_table(spark, data_dir, name)
        for name in ("approval_requests", "report_defs")
    )
    return corrections.build_approval_queue(
        requests, definitions, _read_report_rows(spark, data_dir, True), recipients
    )


def correction_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old value, new value and author of every change made by an approved correction."""
    return snapshots.build_audit_trail(_read_report_rows(spark, data_dir, False))


def fix_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each request's lineage through earlier fix files to the original report run."""
    return build_request_lineage(
        read_table(spark, data_dir, "approval_requests"),
        read_table(spark, data_dir, "export_log"),
    )


def _create_full_report_store(spark: SparkSession, data_dir: str) -> ReportStore:
    return create_report_store(
        Lake.in_scratch(spark),
        data_dir,
        "report_rows",
        "export_log",
        "approval_requests",
    )


def _read_report_rows(
    spark: SparkSession, data_dir: str, is_correction: bool
) -> DataFrame:
    rows = read_table(spark, data_dir, "report_rows")
    return rows.where(F.col("is_correction") == is_correction).drop("is_correction")
