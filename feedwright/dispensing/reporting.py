"""Regional sales reporting jobs for manufacturers."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.definitions.datasets import FileFormat
from feedwright.definitions.reports import Destination, Report
from feedwright.dispensing.ingestion import run_dataset
from feedwright.dispensing.sales import (
    parse_order_time,
    top_regions,
    top_regions_between,
    top_regions_by_calendar,
)
from feedwright.dispensing.tables import (
    CLOCK,
    REPORT_VALUE_COLUMNS,
    read_table,
    create_report_store,
)
from feedwright.functions.columns import switch_case
from feedwright.functions.names import restatement_name
from feedwright.functions.periods import BOUNDS, END, START, get_due_period, target_date
from feedwright.functions.times import hour_start, moment
from feedwright.operators import export_log
from feedwright.operators.cleaning import union_batches
from feedwright.operators.joins import Lookup
from feedwright.operators.ordering import with_window_columns
from feedwright.operators.snapshots import (
    REPORT_PERIOD_KEY,
    find_missing_periods,
    get_stored_periods,
)
from feedwright.plans import reports
from feedwright.plans.reports import ReportQuery, Run
from feedwright.sources.readers import read_records
from feedwright.storage.lake import Lake

SAMPLE_RUN_TIMES = (
    datetime(2024, 2, 29, 9, 20, 30),
    datetime(2024, 4, 15, 8, 20),
    datetime(2025, 1, 1, 20, 20),
)

MONTHLY_REGIONS = Report(
    recipient="Finance",
    report_database="REPORTS",
    report_schema="FINANCE",
    report_table="REGION_SALES_MONTH",
    frequency="month",
    boundary_date="beginning",
    destinations=(
        Destination(
            "csv", name_template="regions_%Y%m%d.csv", archive_path="Finance/Regions/"
        ),
    ),
)


def top_regions_report(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Return sales by category for the top five regions in the due quarter, ordered by rank."""
    quarter = reports.period_at(spark, "quarter", clock)
    return top_regions(read_table(spark, data_dir, "order_lines"), [quarter]).select(
        REPORT_VALUE_COLUMNS
    )


def run_scheduled_reports(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Snapshot, render, log and queue each enabled report for its due period, and return one summary row per file."""
    return _run_reports(spark, data_dir, Run(clock)).select(
        "report_id",
        "destination_no",
        F.col(START).alias("period_start"),
        F.col(END).alias("period_end"),
        "extracted",
        "file_key",
        "row_count",
        "total_sales",
        "submitted_at",
    )


def restate_reports(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = CLOCK,
    start: datetime = datetime(2024, 5, 1),
    end: datetime = datetime(2024, 5, 31, 23, 59, 59, 999999),
    file_date: datetime = datetime(2024, 7, 5),
) -> DataFrame:
    """Rerun all enabled reports as restatements for the given period, without submitting the files."""
    files_df = _run_reports(
        spark,
        data_dir,
        Run(clock, start, end, file_date, restatement=True, submit=False),
    )
    return files_df.select(
        "report_id",
        "destination_no",
        "extracted",
        "file_name",
        "row_count",
        "total_sales",
    )


def extract_report_snapshots(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Snapshot each enabled report's due period unless it is already stored, and return the new snapshot rows."""
    store = create_report_store(Lake.in_scratch(spark), data_dir, "report_rows")
    extraction = reports.extract(
        store,
        read_table(spark, data_dir, "report_defs"),
        _build_report_query(spark, data_dir),
        Run(clock),
    )
    return extraction.new_rows.select(
        "report_id",
        *REPORT_VALUE_COLUMNS,
        "report_run_id",
        "report_record_id",
        *BOUNDS,
        "inserted_on"
    )


def ingest_then_report(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Run the nightly pipeline: ingest the hub's order files, run all reports and return the new snapshot rows."""
    ingestion = run_dataset(spark, data_dir, "hub_orders", clock)
    store = create_report_store(ingestion.lake, data_dir, "report_rows", "export_log")
    query = partial(top_regions, ingestion.target.read())
    result = reports.run_reports(
        store, read_table(spark, data_dir, "report_defs"), query, Run(clock)
    )
    return result.new_rows.select("report_id", *REPORT_VALUE_COLUMNS, *BOUNDS)


def export_stored_snapshots(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Re-export every stored period with corrections applied, and return the rows of each file."""
    store = create_report_store(Lake.in_scratch(spark), data_dir, "report_rows")
    rows_df, files_df = reports.export_stored(
        store, read_table(spark, data_dir, "report_defs"), clock
    )
    rows_df = rows_df.select(
        *REPORT_PERIOD_KEY, "report_record_id", *REPORT_VALUE_COLUMNS
    )
    numbered_df = with_window_columns(
        rows_df, REPORT_PERIOD_KEY, ["report_record_id"], number="row_no"
    )
    file_rows_df = Lookup(files_df.select(*REPORT_PERIOD_KEY, "destination_no")).attach(
        numbered_df, REPORT_PERIOD_KEY, "inner"
    )
    return file_rows_df.select(
        *REPORT_PERIOD_KEY, "destination_no", "row_no", *REPORT_VALUE_COLUMNS
    )


def export_report_direct(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Export last month's top regions to CSV without a snapshot or log entry, and return the file's lines."""
    store = create_report_store(Lake.in_scratch(spark), data_dir)
    files_df = reports.export_direct(
        store,
        MONTHLY_REGIONS.as_frame(spark),
        _build_report_query(spark, data_dir),
        Run(clock),
    )
    file_paths_df = files_df.withColumn(
        "source", F.concat_ws("/", F.lit(store.lake.exports), "file_key")
    )
    return read_records(file_paths_df, FileFormat(skip_rows=0)).toDF(
        "file_name", "line_no", "line"
    )


def submit_pending_exports(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Queue eligible exports that have not been submitted, and return the log with their submission timestamps."""
    store = create_report_store(Lake.in_scratch(spark), data_dir, "export_log")
    reports.submit_pending(
        store, read_table(spark, data_dir, "report_defs"), Run(clock)
    )
    return store.export_log.read()


def export_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exports per recipient and report table, numbered newest first, flagging each file's latest export."""
    log_df, report_defs_df = (
        read_table(spark, data_dir, name) for name in ("export_log", "report_defs")
    )
    return export_log.build_export_history(log_df, report_defs_df)


def latest_export_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest export and its run ID per report and file name, i.e. the recipient's current version."""
    log_df, report_defs_df = (
        read_table(spark, data_dir, name) for name in ("export_log", "report_defs")
    )
    return export_log.get_latest_file_runs(log_df, report_defs_df)


def period_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and first run ID of each stored report period. Stored periods are not re-extracted."""
    return get_stored_periods(
        read_table(spark, data_dir, "report_rows").where(~F.col("is_correction"))
    )


def missing_report_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods missing between each report's first and last snapshot, counting archived snapshots."""
    rows_df = union_batches(
        read_table(spark, data_dir, name) for name in ("report_rows", "report_archive")
    )
    missing_df = find_missing_periods(
        rows_df.where(~F.col("is_correction")),
        read_table(spark, data_dir, "report_defs"),
    )
    return missing_df.withColumnsRenamed({START: "period_start", END: "period_end"})


def reissue_stale_reports(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = CLOCK,
    file_name: Column | None = None,
) -> DataFrame:
    """Recompute all stored periods from current orders, re-export those that changed, and return the row diff."""
    store = create_report_store(Lake.in_scratch(spark), data_dir, "report_rows")
    query = partial(top_regions_between, read_table(spark, data_dir, "order_lines"))
    file_name = _build_late_file_name() if file_name is None else file_name
    changes_df = reports.reissue_stale(
        store, read_table(spark, data_dir, "report_defs"), query, file_name, clock
    )
    return changes_df.select(
        *REPORT_PERIOD_KEY, "row_side", *REPORT_VALUE_COLUMNS, "file_key"
    )


def backfill_hourly_report(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Backfill top-region snapshots for every business hour and overnight period that has orders."""
    return _backfill(spark, data_dir, ["hour"], clock).select(
        *BOUNDS, *REPORT_VALUE_COLUMNS
    )


def backfill_calendar_reports(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Backfill top-region snapshots for every day, week, month, quarter, half-year and year that has orders."""
    frequencies = ["day", "week", "month", "quarter", "half_year", "year"]
    return _backfill(spark, data_dir, frequencies, clock).select(
        "frequency", *BOUNDS, *REPORT_VALUE_COLUMNS
    )


def report_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the due period and target date per configured calendar, using each hour with orders as a run time."""
    # Safe to collect: there are at most seven frequencies times seven weekdays.
    calendar_rows = (
        read_table(spark, data_dir, "report_defs")
        .select("frequency", "start_of_week")
        .distinct()
        .collect()
    )
    calendars = F.array(
        *(F.struct(*map(F.lit, calendar)) for calendar in calendar_rows)
    )
    calendars = calendars.cast("array<struct<frequency string, start_of_week string>>")
    as_of = F.col("as_of")
    frequency = F.col("frequency")
    return (
        read_table(spark, data_dir, "order_lines")
        .select(hour_start(parse_order_time()).alias("as_of"))
        .distinct()
        .select(as_of, F.inline(F.when(as_of.isNotNull(), calendars)))
        .withColumn("period", get_due_period(frequency, as_of, F.col("start_of_week")))
        .select(
            as_of,
            frequency,
            "start_of_week",
            target_date(frequency, as_of, F.col("period")[START]).alias("target_date"),
            F.col("period")[START].alias("period_start"),
            F.col("period")[END].alias("period_end"),
        )
    )


def report_file_names(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = SAMPLE_RUN_TIMES
) -> DataFrame:
    """Preview each destination's file name, restatement name and archive key at the given run times."""
    as_of = F.col("as_of")
    runs_df = (
        read_table(spark, data_dir, "report_defs")
        .withColumn("as_of", F.explode(F.array(*map(moment, run_times))))
        .select(
            "*",
            F.inline(
                F.array(
                    get_due_period(F.col("frequency"), as_of, F.col("start_of_week"))
                )
            ),
        )
    )
    restated_name = restatement_name(F.col("file_name")).alias("restatement_name")
    files_df = export_log.build_export_files(runs_df, as_of)
    return files_df.select(
        "report_id", "destination_no", as_of, "file_name", restated_name, "file_key"
    )


def _build_late_file_name() -> Column:
    bounds = (
        F.rpad(F.regexp_replace(F.col(bound).cast("string"), r"\D", ""), 20, "0")
        for bound in BOUNDS
    )
    extensions = {
        "csv": F.lit(".csv"),
        "excel": F.lit(".xlsx"),
        "control": F.lit(".txt"),
    }
    extension = switch_case(F.col("file_format"), extensions, "file format")
    return F.concat(F.concat_ws("_", F.lit("late"), "report_id", *bounds), extension)


def _build_report_query(spark: SparkSession, data_dir: str) -> ReportQuery:
    return partial(top_regions, read_table(spark, data_dir, "order_lines"))


def _run_reports(spark: SparkSession, data_dir: str, run: Run) -> DataFrame:
    store = create_report_store(
        Lake.in_scratch(spark), data_dir, "report_rows", "export_log"
    )
    result = reports.run_reports(
        store,
        read_table(spark, data_dir, "report_defs"),
        _build_report_query(spark, data_dir),
        run,
    )
    return result.files.withColumnRenamed("total", "total_sales")


def _backfill(
    spark: SparkSession, data_dir: str, frequencies: Sequence[str], clock: datetime
) -> DataFrame:
    results_df = top_regions_by_calendar(
        read_table(spark, data_dir, "order_lines"), frequencies
    )
    table = Lake.in_scratch(spark).table("reporting", "region_sales_history")
    return reports.backfill(table, results_df, Run(clock), series=["frequency"])
