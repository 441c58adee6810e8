"""Tests for the review and monitoring jobs using small inputs and hand-computed expected results."""

from datetime import date, timedelta
from decimal import Decimal

from feedwright.dispensing import monitoring
from feedwright.operators import corrections, export_log
from feedwright.operators.corrections import REQUESTS_SCHEMA
from feedwright.operators.export_log import EXPORT_LOG_SCHEMA
from feedwright.plans.corrections import process_decisions, submit
from tests.support import NOW, assert_same_rows, frame

DEFINITIONS_SCHEMA = """
    report_id bigint, enabled boolean, recipient string,
    report_database string, report_schema string, report_table string
"""
ACTIONS_SCHEMA = """
    action_id bigint, action_kind string, user_name string, acted_at timestamp_ntz, report_run_id string,
    report_id bigint, file_name string, submitted_on timestamp_ntz, report_record_id bigint, region string
"""
SALES = {"report_database": "DB", "report_schema": "ACME", "report_table": "SALES"}
ACME = (1, True, "Acme", "DB", "ACME", "SALES")
ONE, TWO, THREE = (NOW + timedelta(hours=hours) for hours in (1, 2, 3))


def request(run_id, **overrides):
    return {
        **SALES,
        "report_run_id": run_id,
        "submitted_on": NOW,
        "restatement": False,
        "deleted": False,
        **overrides,
    }


def export(run_id, file_name, exported_at, **overrides):
    return {
        **SALES,
        "report_run_id": run_id,
        "file_name": file_name,
        "exported_at": exported_at,
        **overrides,
    }


def test_approval_queue_excludes_rejected_requests_and_sorts_newest_first(spark):
    requests = [
        request("b", submitted_on=ONE, report_table="SALES_CORRECTIONS"),
        request("a", submitted_on=ONE, approved_on=TWO),
        request(
            "c",
            submitted_on=TWO,
            approved_on=TWO,
            completed_on=THREE,
            report_schema="OTHER",
        ),
        request("rejected", submitted_on=THREE, deleted=True),
    ]
    queue_df = corrections.build_approval_queue(
        frame(spark, REQUESTS_SCHEMA, requests),
        frame(
            spark,
            DEFINITIONS_SCHEMA,
            [ACME, (2, True, "Other", "DB", "OTHER", "SALES")],
        ),
        frame(spark, "report_run_id string", [("b",), ("b",), ("c",), ("rejected",)]),
        ["ACME"],
    )
    assert_same_rows(
        queue_df.select(
            "queue_no", "report_run_id", "request_state", "report_id", "correction_rows"
        ),
        [
            (1, "c", "completed", None, 1),
            (2, "a", "approved", 1, 0),
            (3, "b", "pending", 1, 2),
        ],
    )


def test_export_history_keeps_duplicates_and_flags_latest_export_per_file(spark):
    log_rows = [
        export("r1", "f", ONE),
        export("r2", "g", TWO, report_database="ELSEWHERE", report_schema="acme_east"),
        export("r3", "f", TWO),
        export("r3", "f", TWO),
        export("r4", "f", THREE, report_table="SALES_CORRECTIONS"),
        export("r5", "f", THREE, report_schema="OTHER"),
    ]
    definitions_df = frame(
        spark, DEFINITIONS_SCHEMA, [ACME, (2, False, "Other", "DB", "OTHER", "SALES")]
    )
    history_df = export_log.build_export_history(
        frame(spark, EXPORT_LOG_SCHEMA, log_rows), definitions_df
    )
    assert_same_rows(
        history_df.select("history_no", "file_name", "report_run_id", "is_latest"),
        [
            (1, "f", "r3", True),
            (2, "f", "r3", False),
            (3, "g", "r2", True),
            (4, "f", "r1", False),
        ],
    )


def test_late_update_to_order_month_affects_both_months(spark, monkeypatch):
    schema = (
        "line_id bigint, region string, order_date string, sales_amount decimal(18,2)"
    )
    may, june = "20240531235959", "20240601000000"
    existing_rows = [
        (1, "North", may, Decimal(10)),
        (1, "North", may, Decimal(10)),
        (2, "South", may, Decimal(5)),
    ]
    incoming_rows = [
        (1, "North", june, Decimal(7), TWO, "b", 1),
        (1, "West", may, Decimal(99), ONE, "a", 9),
        (2, "South", may, Decimal(5), ONE, "a", 1),
        (None, None, june, Decimal(3), ONE, "a", 2),
    ]
    feed_df = frame(
        spark,
        f"{schema}, modified_at timestamp_ntz, file_name string, row_no bigint",
        incoming_rows,
    )
    monkeypatch.setattr(
        monitoring, "read_table", lambda *_: frame(spark, schema, existing_rows)
    )
    monkeypatch.setattr(monitoring, "clean_branch_rows", lambda *_: feed_df)
    expected = [
        (date(2024, 5, 1), "North", 2, 0, 20, 0),
        (date(2024, 6, 1), "North", 0, 2, 0, 14),
        (date(2024, 6, 1), None, 0, 1, 0, 3),
    ]
    assert_same_rows(monitoring.late_data_impact(spark, "unused"), expected)
