"""Corrections to exported reports: edits become requests, and approved requests produce fix files.

An action is a user operation: ``correct`` or ``restate`` a file, or ``approve`` or ``reject`` a request.
It has one row for each record it references.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.definitions.datasets import AUDIT_COLUMNS
from feedwright.functions import names
from feedwright.functions.columns import column
from feedwright.functions.periods import BOUNDS
from feedwright.functions.values import format_value
from feedwright.operators.cleaning import normalize_nulls
from feedwright.operators.export_log import (
    REPORT_NAME_COLUMNS,
    explode_destinations,
    join_report_definitions,
)
from feedwright.operators.joins import Lookup
from feedwright.operators.loads import set_where
from feedwright.operators.ordering import (
    get_latest_records,
    with_window_columns,
    with_row_number,
)
from feedwright.operators.snapshots import REPORT_RUN_KEY, get_value_columns
from feedwright.storage.scratch import checkpoint

REQUESTS_SCHEMA = """
    report_run_id string, report_database string, report_schema string, report_table string,
    original_file_name string, submitted_by string, submitted_on timestamp_ntz, restatement boolean,
    approved_by string, approved_on timestamp_ntz, completed_on timestamp_ntz, deleted boolean
"""
ACTION_ORDER = ("acted_at", "action_id")

_SUBMISSION_COLUMNS = [
    *ACTION_ORDER,
    *REPORT_RUN_KEY,
    "new_run_id",
    "file_name",
    "submitted_by",
    "submitted_on",
    "restatement",
]


class Submissions(NamedTuple):
    """Corrected rows, each with its ``action_id``, and a pending request for each submission that matched any rows."""

    rows: DataFrame
    requests: DataFrame


def request_state() -> Column:
    return (
        F.when(F.col("deleted"), "rejected")
        .when(F.col("approved_on").isNull(), "pending")
        .when(F.col("completed_on").isNull(), "approved")
        .otherwise("completed")
    )


def get_exported_rows(
    file_runs_df: DataFrame,
    definitions_df: DataFrame,
    snapshots_df: DataFrame,
    record_url: str,
) -> DataFrame:
    """Return the rows of every exported file as strings, each with a row number, reference ID and record link."""
    value_cols = get_value_columns(snapshots_df)
    formatted_cols = {
        name: format_value(column(name), snapshots_df.schema[name].dataType)
        for name in value_cols
    }
    formatted_df = normalize_nulls(
        snapshots_df.drop(*BOUNDS, *AUDIT_COLUMNS).withColumns(formatted_cols),
        value_cols,
    )
    numbered_df = with_window_columns(
        formatted_df, REPORT_RUN_KEY, ["report_record_id"], number="row_no"
    )

    reference_column = F.col("reference_column")
    reference_id = F.when(reference_column.isNull(), F.col("row_no").cast("string"))
    for name in value_cols:
        reference_id = reference_id.when(
            F.lower(reference_column) == name.lower(), column(name)
        )
    files_lookup = Lookup(
        file_runs_df.join(
            definitions_df.select("report_id", "reference_column"), "report_id"
        )
    )
    return files_lookup.attach(numbered_df, REPORT_RUN_KEY, "inner").select(
        "report_id",
        "file_name",
        "row_no",
        "report_run_id",
        reference_id.alias("reference_id"),
        names.build_record_url(record_url, F.col("report_record_id")).alias("link"),
        *map(column, value_cols),
    )


def apply_submissions(
    actions_df: DataFrame,
    file_runs_df: DataFrame,
    definitions_df: DataFrame,
    snapshots_df: DataFrame,
) -> Submissions:
    """Apply ``correct`` and ``restate`` actions to the snapshot rows of the run that produced their file.

    A correction includes only the records it references, while a restatement includes all of the run's records.
    Referenced records are updated with the action's values. Unknown files and records are ignored.
    """
    edits_lookup = Lookup(
        _extract_edits(actions_df, file_runs_df, get_value_columns(snapshots_df))
    )
    restatements_df = (
        edits_lookup.rows.where("restatement").select(_SUBMISSION_COLUMNS).distinct()
    )
    submitted_df = checkpoint(
        _get_submitted_rows(snapshots_df, edits_lookup, restatements_df)
    )
    audit_values = {
        "report_run_id": F.col("new_run_id"),
        "source_data": F.col("file_name"),
        "updated_on": F.col("acted_at"),
        "updated_by": F.col("submitted_by"),
    }
    corrected_df = submitted_df.withColumns(audit_values).select(
        *map(column, snapshots_df.columns), "action_id"
    )

    matched_restatements_df = restatements_df.join(
        submitted_df.select(REPORT_RUN_KEY).distinct(), REPORT_RUN_KEY
    )
    submissions_df = (
        submitted_df.select(_SUBMISSION_COLUMNS)
        .unionByName(matched_restatements_df)
        .distinct()
    )
    requests_df = submissions_df.join(
        definitions_df.select("report_id", *REPORT_NAME_COLUMNS), "report_id"
    ).select(
        F.col("new_run_id").alias("report_run_id"),
        *REPORT_NAME_COLUMNS,
        F.col("file_name").alias("original_file_name"),
        "submitted_by",
        "submitted_on",
        "restatement",
        F.lit(False).alias("deleted"),
    )
    return Submissions(corrected_df, requests_df)


def get_first_decisions(requests_df: DataFrame, actions_df: DataFrame) -> DataFrame:
    """Return the earliest approval or rejection for each pending request.

    A rejection must also match the request's exact submission time, so it cannot apply to a resubmission.
    """
    pending_df = requests_df.where(request_state() == "pending").select(
        "report_run_id", "restatement", F.col("submitted_on").alias("requested_on")
    )
    is_approval = F.col("action_kind") == "approve"
    decision = F.struct(
        *ACTION_ORDER,
        is_approval.alias("approves"),
        F.lower("user_name").alias("decided_by"),
    )
    return (
        actions_df.where(F.col("action_kind").isin("approve", "reject"))
        .groupBy(
            "report_run_id",
            F.when(~is_approval, F.col("submitted_on")).alias("rejects_time"),
        )
        .agg(F.min(decision).alias("decision"))
        .join(pending_df, "report_run_id")
        .where(
            F.col("decision.approves")
            | (F.col("rejects_time") == F.col("requested_on"))
        )
        .groupBy("report_run_id", "restatement")
        .agg(F.min("decision").alias("decision"))
        .select("report_run_id", "restatement", "decision.*")
    )


def apply_decisions(requests_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Set the approver and approval time on approved requests, and soft-delete rejected ones."""
    joined_df = requests_df.join(
        decisions_df.drop("restatement"), "report_run_id", "left"
    )
    approval_values = {
        "approved_by": F.col("decided_by"),
        "approved_on": F.col("acted_at"),
    }
    joined_df = set_where(joined_df, F.col("approves"), approval_values)
    return set_where(joined_df, ~F.col("approves"), {"deleted": F.lit(True)}).select(
        requests_df.columns
    )


def get_approved_rows(
    corrections_df: DataFrame, decisions_df: DataFrame, actions_df: DataFrame
) -> DataFrame:
    """Return the correction rows selected by the approvals in ``decisions_df``.

    Restatements are excluded because they do not modify the snapshot.
    """
    approvals_df = decisions_df.where(F.col("approves") & ~F.col("restatement")).select(
        "action_id"
    )
    record_key = ["report_run_id", "report_record_id"]
    approved_keys_df = actions_df.join(approvals_df, "action_id", "left_semi").select(
        record_key
    )
    return corrections_df.join(approved_keys_df, record_key, "left_semi")


def fix_files(requests_df: DataFrame, definitions_df: DataFrame) -> DataFrame:
    """Return the next file version for each approved request of an enabled report, at its first destination."""
    first_destinations_df = explode_destinations(definitions_df.where("enabled")).where(
        F.col("destination_no") == 1
    )
    return (
        join_report_definitions(
            requests_df.where(request_state() == "approved"), first_destinations_df
        )
        .withColumn("file_name", names.next_version_name(F.col("original_file_name")))
        .withColumn(
            "file_key",
            names.build_archive_key(F.col("archive_path"), F.col("file_name")),
        )
    )


def count_rows_by_run(df: DataFrame, count_col: str) -> DataFrame:
    return df.groupBy("report_run_id").agg(F.count("*").alias(count_col))


def build_approval_queue(
    requests_df: DataFrame,
    definitions_df: DataFrame,
    corrections_df: DataFrame,
    recipients: Sequence[str],
) -> DataFrame:
    """Return the non-rejected requests, numbered newest first, with their state and correction row count.

    ``report_id`` is populated only for the enabled reports of ``recipients``, which the approver is responsible for.
    """
    allowed_reports_df = definitions_df.where(
        F.col("enabled")
        & F.lower("recipient").isin([name.lower() for name in recipients])
    )
    entries_df = (
        join_report_definitions(
            requests_df.where(~F.col("deleted")),
            allowed_reports_df.select(*REPORT_NAME_COLUMNS, "report_id"),
            "left",
        )
        .join(
            count_rows_by_run(corrections_df, "correction_rows"),
            "report_run_id",
            "left",
        )
        .select(
            "report_run_id",
            "original_file_name",
            "submitted_by",
            "submitted_on",
            request_state().alias("request_state"),
            "report_id",
            F.coalesce("correction_rows", F.lit(0)).alias("correction_rows"),
        )
    )
    queue_df = with_row_number(
        entries_df, "queue_no", [F.desc("submitted_on"), "report_run_id"]
    )
    return queue_df.select("report_run_id", "queue_no", *entries_df.columns[1:])


def _extract_edits(
    actions_df: DataFrame, file_runs_df: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Return the ``correct`` and ``restate`` action rows with their target run and ``edited`` values."""
    edits_df = actions_df.where(F.col("action_kind").isin("correct", "restate")).select(
        *ACTION_ORDER,
        "report_id",
        "file_name",
        "submitted_on",
        "report_record_id",
        F.col("report_run_id").alias("new_run_id"),
        F.lower("user_name").alias("submitted_by"),
        (F.col("action_kind") == "restate").alias("restatement"),
        F.struct(*map(column, value_cols)).alias("edited"),
    )
    return edits_df.join(
        file_runs_df.select(*REPORT_RUN_KEY, "file_name"), ["report_id", "file_name"]
    )


def _get_submitted_rows(
    snapshots_df: DataFrame, edits_lookup: Lookup, restatements_df: DataFrame
) -> DataFrame:
    """Return the snapshot rows included in submissions, with edits applied and submission columns added."""
    matched_df = edits_lookup.attach(
        snapshots_df, [*REPORT_RUN_KEY, "report_record_id"], "inner"
    )
    edited_df = matched_df.withColumns(
        {name: F.col("edited")[name] for name in get_value_columns(snapshots_df)}
    ).drop("edited")
    # A run's latest restatement supersedes the earlier ones, so only it needs to be joined to the run's rows.
    restated_df = snapshots_df.join(
        get_latest_records(restatements_df, REPORT_RUN_KEY, ACTION_ORDER),
        REPORT_RUN_KEY,
    )
    return edited_df.unionByName(
        edits_lookup.not_matching(restated_df, ["action_id", "report_record_id"])
    )
