"""Command-line interface for scheduled and manual runs."""

import argparse
import pkgutil
from collections.abc import Sequence
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from feedwright.definitions.documents import load_dataset, load_report
from feedwright.operators.cleaning import union_batches
from feedwright.operators.ledger import summarize_backlog
from feedwright.plans import reports
from feedwright.plans.corrections import run_cycle
from feedwright.plans.dataset_ledger import DatasetLedger
from feedwright.plans.ingest import ingest_datasets
from feedwright.plans.report_store import ReportStore
from feedwright.session import build_session
from feedwright.sources.drops import FolderDropZone
from feedwright.storage.lake import Lake
from feedwright.storage.tables import empty_dataframe

_FILE_SUMMARY_COLUMNS = ["report_table", "file_key", "row_count", "size_bytes"]
_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.clock = options.clock or datetime.now(ZoneInfo(options.time_zone)).replace(
        tzinfo=None, microsecond=0
    )
    result = options.command(
        SparkSession.getActiveSession() or build_session(options.master), options
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Land, check and load the datasets' pending files."""
    datasets = [load_dataset(path) for path in options.definitions]
    drop_zone = FolderDropZone(spark, options.drop, options.time_zone)
    return ingest_datasets(
        Lake(spark, options.lake),
        datasets,
        drop_zone,
        options.clock,
        options.start,
        options.end,
    )


def _backlog(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show the datasets' pending work."""
    lake = Lake(spark, options.lake)
    datasets = [load_dataset(path) for path in options.definitions]
    return summarize_backlog(
        union_batches(DatasetLedger(lake, dataset).entries() for dataset in datasets),
        datasets,
    )


def _quarantine(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show the rows that the datasets' last runs quarantined, with their reasons."""
    ledgers = (
        DatasetLedger(Lake(spark, options.lake), load_dataset(path))
        for path in options.definitions
    )
    batches = [
        batch.quarantined.read()
        for ledger in ledgers
        for batch in ledger.batches()[-options.runs :]
    ]
    return union_batches(
        [
            empty_dataframe(
                spark, "file_name string, row_no bigint, failed_checks array<string>"
            ),
            *batches,
        ]
    )


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Snapshot, render, log and queue reports."""
    lake = Lake(spark, options.lake)
    definitions = [load_report(path) for path in options.definitions]
    run = reports.Run(
        options.clock,
        options.start,
        options.end,
        options.file_date,
        options.restatement,
        not options.hold,
    )
    run_report = reports.run_report_direct if options.direct else reports.run_report
    return union_batches(
        run_report(lake, report, run).select(_FILE_SUMMARY_COLUMNS)
        for report in definitions
    )


def _submit(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Queue the reports' files that were held back."""
    lake = Lake(spark, options.lake)
    definitions = [load_report(path) for path in options.definitions]
    definitions_df = union_batches(report.as_frame(spark) for report in definitions)
    return reports.submit_pending(
        ReportStore.of(lake, definitions[0]), definitions_df, reports.Run(options.clock)
    )


def _correct(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Apply users' edits and decisions to reports, and publish the fix files."""
    lake = Lake(spark, options.lake)
    actions = spark.read.parquet(options.actions)
    return union_batches(
        run_cycle(
            ReportStore.of(lake, report), report.as_frame(spark), actions, options.clock
        ).fix_files
        for report in map(load_report, options.definitions)
    ).select(_FILE_SUMMARY_COLUMNS)


def _job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one of the ready-made dispensing jobs."""
    return pkgutil.resolve_name(f"feedwright.dispensing.{options.name}")(
        spark, options.data_dir
    )


def _build_parser() -> argparse.ArgumentParser:
    time_kwargs = {"type": datetime.fromisoformat, "metavar": "TIME"}
    parser = argparse.ArgumentParser(prog="feedwright")
    parser.set_defaults(clock=None, time_zone="UTC")
    subparsers = parser.add_subparsers(required=True)

    def add_command(command, uses_lake: bool = True) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit gives it"
        )
        subparser.add_argument(
            "--output",
            help="write the whole result to this new Parquet folder instead of showing it",
        )
        if uses_lake:
            subparser.add_argument(
                "definitions", nargs="+", metavar="DEFINITION", help="a YAML definition"
            )
            subparser.add_argument(
                "--lake", required=True, help="the root folder of all stored state"
            )
            subparser.add_argument(
                "--clock", **time_kwargs, help="the time to take as now"
            )
            subparser.add_argument(
                "--time-zone",
                default="UTC",
                help="the zone of the clock and of file times",
            )
        return subparser

    ingest_parser = add_command(_ingest)
    ingest_parser.add_argument(
        "--drop", required=True, help="the folder that source paths are relative to"
    )
    ingest_parser.add_argument(
        "--start", **time_kwargs, help="take only files modified since then"
    )
    ingest_parser.add_argument(
        "--end", **time_kwargs, help="take only files modified until then"
    )
    add_command(_backlog)
    add_command(_quarantine).add_argument(
        "--runs", type=int, default=1, help="how many runs to look back"
    )

    report_parser = add_command(_report)
    report_parser.add_argument(
        "--start",
        **time_kwargs,
        help="the first moment of a period to use instead of the calendar's",
    )
    report_parser.add_argument(
        "--end", **time_kwargs, help="the last moment of that period"
    )
    report_parser.add_argument(
        "--file-date",
        **time_kwargs,
        help="the time to use in file names instead of the clock",
    )
    report_parser.add_argument(
        "--restatement", action="store_true", help="mark the file names as restated"
    )
    report_parser.add_argument(
        "--hold",
        action="store_true",
        help="write and log the files, but do not queue them",
    )
    report_parser.add_argument(
        "--direct",
        action="store_true",
        help="only write the files, without snapshot or log",
    )
    add_command(_submit)
    add_command(_correct).add_argument(
        "--actions", required=True, help="a Parquet table of users' actions"
    )

    job_parser = add_command(_job, uses_lake=False)
    job_parser.add_argument(
        "name", help="module and function, such as reporting.top_regions_report"
    )
    job_parser.add_argument("data_dir", help="the folder with the business's tables")
    return parser
