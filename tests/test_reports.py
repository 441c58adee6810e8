"""Tests for reports, SQL execution and corrections across multiple runs."""

from datetime import datetime
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from feedwright.dispensing.sales import top_regions
from feedwright.dispensing.tables import CLOCK, read_table, create_report_store
from feedwright.functions.periods import Period
from feedwright.operators.corrections import REQUESTS_SCHEMA
from feedwright.operators.crosswalk import CROSSWALK_SCHEMA
from feedwright.operators.export_log import EXPORT_LOG_SCHEMA
from feedwright.operators.lineage import build_request_lineage
from feedwright.operators.sql import run_sql, run_statements, run_template, views
from feedwright.plans import corrections
from feedwright.plans.lookups import assign_obfuscated_ids
from feedwright.storage.lake import Lake
from feedwright.storage.tables import Table
from feedwright.storage.tasks import run_concurrently
from tests.support import NOW, assert_same_rows, to_multiset, frame

SALES = "region string, product_category string, sales_amount decimal(18,2), order_id bigint, order_date string"
FEBRUARY = Period(datetime(2024, 2, 1), datetime(2024, 2, 29, 23, 59, 59, 999999))


def make_populated_store(lake, data_dir):
    return create_report_store(
        lake, data_dir, "report_rows", "export_log", "approval_requests"
    )


def test_period_bounds_are_inclusive(spark):
    dates = [
        "20240131235959",
        "20240201000000",
        "20240229235959",
        "20240301000000",
        "20240230000000",
        "20240215",
    ]
    sales_df = frame(
        spark,
        SALES,
        [
            ("North", None, Decimal(10**power), None, date)
            for power, date in enumerate(dates)
        ],
    )
    assert_same_rows(
        top_regions(sales_df, [FEBRUARY]),
        [(*FEBRUARY, "North", None, Decimal(110), 0, 1)],
    )


def test_custom_tokens_expand_as_sql_and_builtin_tokens_bind_as_values(spark):
    tokens = [
        ("%A%", "1"),
        ("%DATE", "oops"),
        ("%B%", "%DATEEND%"),
        ("%A%", "1 + 1"),
        ("%DATESTART%", "NULL"),
    ]
    result_df = run_template(
        spark,
        "SELECT %A%, %DATESTART%, %B%, %REPORT_RUN_ID%, '{x}:y'",
        tokens,
        FEBRUARY,
        "'; --",
    )
    assert_same_rows(result_df, [(2, *FEBRUARY, "'; --", "{x}:y")])
    assert run_sql(spark, "SELECT ? AS at", [NOW], upper_case=True).dtypes == [
        ("AT", "timestamp_ntz")
    ]


def test_run_statements_stops_at_first_failure(spark):
    with views(numbers=spark.range(3)), pytest.raises(
        Exception, match="in statement 2"
    ):
        failing_sql = "SELECT raise_error('no') FROM numbers"
        run_statements(
            spark, ["SELECT 1", failing_sql, "CREATE TEMP VIEW later AS SELECT 1"]
        )
    assert not spark.catalog.tableExists("later") and not spark.catalog.tableExists(
        "numbers"
    )


def test_correction_cycle_is_idempotent(spark, lake, data_dir):
    store = make_populated_store(lake, data_dir)
    inputs = (
        read_table(spark, data_dir, "report_defs"),
        read_table(spark, data_dir, "review_actions"),
        CLOCK,
    )
    first_run = corrections.run_cycle(store, *inputs)
    tables = (
        store.snapshots,
        store.corrections,
        store.requests,
        store.export_log,
        store.outbox,
    )
    before = [to_multiset(table.read()) for table in tables]
    assert corrections.run_cycle(store, *inputs).appended_rows.isEmpty()
    assert [to_multiset(table.read()) for table in tables] == before

    latest_by_key = {
        file.file_key: file
        for file in first_run.fix_files.orderBy(
            "submitted_on", "report_run_id"
        ).collect()
    }
    assert all(
        Path(lake.exports, key).stat().st_size == file.size_bytes
        for key, file in latest_by_key.items()
    )


def test_correction_cycle_recovers_from_interruption_after_any_commit(
    spark, tmp_path, small_data_dir, monkeypatch
):
    inputs = (
        *(
            read_table(spark, small_data_dir, name)
            for name in ("report_defs", "review_actions")
        ),
        CLOCK,
    )
    original_commit = Table._switch
    remaining_commits = {}

    def commit_or_interrupt(table, *args, **kwargs):
        root = table.path.split("/tables/")[0]
        remaining_commits[root] = remaining_commits.get(root, -1) - 1
        if remaining_commits[root] == -1:
            raise InterruptedError
        original_commit(table, *args, **kwargs)

    def run_to_completion(interrupt_after):
        store = make_populated_store(
            Lake(spark, str(tmp_path / str(interrupt_after))), small_data_dir
        )
        if interrupt_after:
            remaining_commits[store.lake.root] = interrupt_after
            with pytest.raises(InterruptedError):
                corrections.run_cycle(store, *inputs)
        corrections.run_cycle(store, *inputs)
        tables = (
            store.snapshots,
            store.corrections,
            store.requests,
            store.outbox,
            store.export_log,
        )
        return [to_multiset(table.read()) for table in tables]

    monkeypatch.setattr(Table, "_switch", commit_or_interrupt)
    baseline, *recovered = run_concurrently(
        spark, (partial(run_to_completion, commit_count) for commit_count in range(9))
    )
    assert all(tables == baseline for tables in recovered)


def test_lineage_resolves_long_chains_and_stops_at_cycles(spark, as_if_large):
    report = {"report_database": "DB", "report_schema": "S", "report_table": "T"}
    timestamps = [datetime(2024, 1, 1 + hour // 24, hour % 24) for hour in range(41)]
    export_log = [
        {
            **report,
            "report_run_id": f"run{n}",
            "file_name": "same.csv",
            "exported_at": timestamps[n],
        }
        for n in range(40)
    ]
    export_log.append(
        {
            **report,
            "report_run_id": "own",
            "file_name": "own.csv",
            "exported_at": timestamps[0],
        }
    )
    submissions = [
        (f"run{n}", "same.csv", timestamps[n - 1].replace(minute=30))
        for n in range(1, 41)
    ]
    submissions += [
        ("own", "own.csv", timestamps[0]),
        ("orphan", "unknown.csv", timestamps[5]),
    ]
    columns = ("report_run_id", "original_file_name", "submitted_on")
    requests = [
        {**report, "report_table": "T_CORRECTIONS", **dict(zip(columns, row))}
        for row in submissions
    ]

    lineage_df = build_request_lineage(
        frame(spark, REQUESTS_SCHEMA, requests),
        frame(spark, EXPORT_LOG_SCHEMA, export_log),
    )
    expected_chain = [(f"run{n}", f"run{n - 1}", "run0", n) for n in range(1, 41)]
    assert_same_rows(
        lineage_df,
        [*expected_chain, ("own", "own", "own", 1), ("orphan", None, None, 1)],
    )


def test_obfuscated_ids_are_assigned_once_and_differ_by_recipient(spark, lake):
    required_ids_df = frame(
        spark,
        CROSSWALK_SCHEMA,
        [(recipient, "patient_id", None, "1") for recipient in "AAB"],
    )
    table = lake.table("crosswalk")
    table.append(required_ids_df.where(F.col("recipient_id") == "B"))
    assert (
        len(to_multiset(assign_obfuscated_ids(table, required_ids_df), "obfuscated_id"))
        == 2
    )
    assert (
        assign_obfuscated_ids(table, required_ids_df).isEmpty()
        and table.read().count() == 3
    )
