"""The correction cycle: submit edits, approve or reject the requests, and publish fix files."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions.times import moment
from feedwright.operators import corrections
from feedwright.operators.export_log import get_latest_file_runs
from feedwright.operators.loads import Upsert, set_where, align_to_schema
from feedwright.operators.snapshots import RECORD_KEY
from feedwright.plans.loading import merge
from feedwright.plans.report_store import ReportStore

# Table metadata key for the version of the decisions table that was last applied to a table.
_DECISIONS_VERSION_KEY = "decisions"


class CycleResult(NamedTuple):
    """The rows that a cycle appended to the snapshots, and the fix files that it published."""

    appended_rows: DataFrame
    fix_files: DataFrame


def run_cycle(
    store: ReportStore,
    definitions_df: DataFrame,
    actions_df: DataFrame,
    clock: datetime,
) -> CycleResult:
    """Process submissions, apply decisions and publish fix files. Reruns do not create duplicates."""
    submit(store, definitions_df, actions_df)
    return CycleResult(
        process_decisions(store, actions_df),
        publish_corrections(store, definitions_df, clock),
    )


def submit(
    store: ReportStore, definitions_df: DataFrame, actions_df: DataFrame
) -> None:
    """Upsert the corrected rows from new submissions and open a request for each submission.

    A record has one correction at a time, so a later submission overwrites an earlier one. Requests are written
    last, so a rerun idempotently reprocesses any submission that does not have a request yet.
    """
    _recover_pending_decisions(store)
    snapshots_df = store.snapshots.read()
    requests_df = store.read_requests()
    new_actions_df = actions_df.join(requests_df, "report_run_id", "left_anti")
    runs_df = get_latest_file_runs(store.read_export_log(), definitions_df)
    submissions = corrections.apply_submissions(
        new_actions_df, runs_df, definitions_df, snapshots_df
    )
    upsert = Upsert.of_batch(
        submissions.rows,
        RECORD_KEY,
        order_by=["updated_on", "action_id"],
        keep_order=True,
    )
    merge(store.corrections.create(store.snapshots.schema), upsert)
    store.requests.append(align_to_schema(submissions.requests, requests_df.schema))


def process_decisions(store: ReportStore, actions_df: DataFrame) -> DataFrame | None:
    """Approve or reject pending requests, and append the approved corrections to the snapshots.

    Superseded rows are retained as history. Returns the appended rows, or None if the corrections table
    does not exist.
    """
    _recover_pending_decisions(store)
    decisions_df = store.decisions.replace(
        corrections.get_first_decisions(store.read_requests(), actions_df)
    ).read()
    appended_df = None
    if store.corrections.exists:
        approved_df = corrections.get_approved_rows(
            store.corrections.read(), decisions_df, actions_df
        )
        appended_df = store.snapshots.append(
            approved_df, {_DECISIONS_VERSION_KEY: store.decisions.version}
        )
    _update_request_status(store)
    return appended_df


def publish_corrections(
    store: ReportStore, definitions_df: DataFrame, clock: datetime
) -> DataFrame:
    """Write a fix file for each approved request, and return the files with ``completed_on``.

    For a correction, the file is logged and queued, and the request is marked as completed. For a restatement,
    the file is only written, because it is sent manually.
    """
    _recover_pending_decisions(store)
    requests_df = store.read_requests()
    fix_files_df = corrections.fix_files(requests_df, definitions_df)
    outbox_df = store.read_outbox().join(
        requests_df.select("report_run_id", "submitted_on"), "report_run_id"
    )
    corrections_df = store.corrections.read()
    written_df = store.render(
        corrections_df,
        fix_files_df,
        ["report_run_id"],
        clock,
        precedence=["submitted_on"],
        stored=outbox_df,
    )
    completed_df = written_df.where(~F.col("restatement"))
    store.log_exports(completed_df, clock, submitted=F.lit(True), once=True)
    flagged_df = requests_df.join(
        completed_df.select("report_run_id", F.lit(True).alias("done")),
        "report_run_id",
        "left",
    )
    store.requests.replace(
        set_where(flagged_df, F.col("done"), {"completed_on": moment(clock)}).drop(
            "done"
        )
    )
    return set_where(written_df, ~F.col("restatement"), {"completed_on": moment(clock)})


def _update_request_status(store: ReportStore) -> None:
    updated_df = corrections.apply_decisions(
        store.read_requests(), store.decisions.read()
    )
    store.requests.replace(
        updated_df, {_DECISIONS_VERSION_KEY: store.decisions.version}
    )


def _recover_pending_decisions(store: ReportStore) -> None:
    """If a run stopped after appending approved rows, close their requests so they are not appended again."""
    if store.snapshots.mark(_DECISIONS_VERSION_KEY, 0) > store.requests.mark(
        _DECISIONS_VERSION_KEY, 0
    ):
        _update_request_status(store)
