"""Schemas and readers for the dispensing tables, and helpers that seed a lake from them."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedwright.definitions.datasets import Dataset
from feedwright.operators import quality
from feedwright.operators.corrections import REQUESTS_SCHEMA
from feedwright.operators.crosswalk import CROSSWALK_SCHEMA
from feedwright.operators.export_log import EXPORT_LOG_SCHEMA
from feedwright.operators.ledger import LEDGER_SCHEMA
from feedwright.operators.loads import AUDIT_SCHEMA
from feedwright.plans.dataset_ledger import DatasetLedger
from feedwright.plans.report_store import ReportStore
from feedwright.sources.drops import TableDropZone
from feedwright.storage.lake import Lake
from feedwright.storage.tables import Table

# Snapshot timestamp of the source tables. Jobs use it as the current time by default.
CLOCK = datetime(2024, 7, 1, 8, 15)

ORDER_COLUMN_TYPES = {
    "line_id": "bigint",
    "order_id": "bigint",
    "line_no": "bigint",
    "patient_id": "bigint",
    "referral_id": "bigint",
    "rx_number": "string",
    "region": "string",
    "product_category": "string",
    "product_code": "string",
    "quantity": "double",
    "sales_amount": "decimal(18,2)",
    "order_date": "string",
    "line_status": "string",
    "is_refill": "boolean",
    "note": "string",
}
ORDER_COLUMNS = list(ORDER_COLUMN_TYPES)
REPORT_VALUE_COLUMNS = [
    "region",
    "product_category",
    "total_sales",
    "total_orders",
    "region_rank",
]

_REPORT_VALUES_SCHEMA = "region string, product_category string, total_sales decimal(28,2), total_orders bigint, region_rank bigint"
SCHEMAS = {
    "dataset_defs": """
        dataset string, enabled boolean, provider string, target_schema string, target_table string,
        source_kind string, source_path string, file_prefix string, paired boolean, cadence string,
        file_type string, member_prefix string, field_sep string, escape_char string, skip_rows int,
        load_mode string, primary_key string,
        column_defs array<struct<
            col_name string, data_type string,
            checks array<struct<rule_name string, min_value string, max_value string, regex string>>
        >>
    """,
    "drop_files": "file_path string, modified_at timestamp_ntz, size_bytes bigint, file_bytes binary",
    "file_ledger": LEDGER_SCHEMA,
    "feed_rows": "file_name string, row_no bigint, modified_at timestamp_ntz, "
    + ", ".join(f"{name} string" for name in ORDER_COLUMNS),
    "order_lines": ", ".join(
        [
            *(f"{name} {data_type}" for name, data_type in ORDER_COLUMN_TYPES.items()),
            AUDIT_SCHEMA,
        ]
    ),
    "report_defs": """
        report_id bigint, enabled boolean, recipient string,
        report_database string, report_schema string, report_table string,
        frequency string, start_of_week string, boundary_date string, reference_column string,
        destinations array<struct<
            file_format string, name_template string, archive_path string, field_sep string,
            include_header boolean, include_count boolean, submit_enabled boolean
        >>
    """,
    "report_rows": f"""
        report_id bigint, is_correction boolean, report_run_id string, report_record_id bigint,
        {_REPORT_VALUES_SCHEMA}, report_start_date timestamp_ntz, report_end_date timestamp_ntz, {AUDIT_SCHEMA}
    """,
    "export_log": EXPORT_LOG_SCHEMA,
    "approval_requests": REQUESTS_SCHEMA,
    "review_actions": f"""
        action_id bigint, action_kind string, user_name string, acted_at timestamp_ntz, report_run_id string,
        report_id bigint, file_name string, submitted_on timestamp_ntz, report_record_id bigint,
        {_REPORT_VALUES_SCHEMA}
    """,
    "id_crosswalk": CROSSWALK_SCHEMA,
    "product_codes": "manufacturer string, product_code string, row_state string",
}
# Maps additional tables to the table whose schema they share.
SCHEMA_ALIASES = {
    "intake_defs": "dataset_defs",
    "intake_files": "drop_files",
    "report_archive": "report_rows",
}

# Columns that target tables store with a more precise type than dataset definitions can declare.
_STORED_TYPES = {"sales_amount": "decimal(18,2)", "paid_at": "timestamp_ntz"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[SCHEMA_ALIASES.get(name, name)]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def seed_table(table: Table, data_dir: str, name: str, **filters: object) -> Table:
    """Seed a new table from the named table in ``data_dir``, optionally filtered by column values."""
    return table.adopt(f"{data_dir}/{name}.parquet", SCHEMAS[name], filters)


def read_datasets(
    spark: SparkSession, data_dir: str, table: str = "dataset_defs"
) -> list[Dataset]:
    """Read all dataset definitions. Safe to collect: there is one config row per feed, regardless of data volume."""
    definitions = read_table(spark, data_dir, table).collect()
    datasets = (Dataset.from_dict(row.asDict(recursive=True)) for row in definitions)
    return sorted(
        map(_with_stored_types, datasets), key=lambda dataset: dataset.dataset
    )


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> Dataset:
    return {dataset.dataset: dataset for dataset in read_datasets(spark, data_dir)}[
        name
    ]


def create_provider_drop(
    spark: SparkSession, data_dir: str, table: str = "drop_files"
) -> TableDropZone:
    return TableDropZone(read_table(spark, data_dir, table))


def read_branch_feed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Dataset]:
    """Return the raw rows of the branch order files and the dataset definition used to validate them."""
    return read_table(spark, data_dir, "feed_rows"), read_dataset(
        spark, data_dir, "branch_orders"
    )


def clean_branch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the branch rows that pass validation, with ``file_name``, ``modified_at`` and ``row_no``."""
    raw_df, dataset = read_branch_feed(spark, data_dir)
    file_columns = ["file_name", "modified_at"]
    return quality.get_valid_rows(
        quality.validate_rows(raw_df, dataset, file_columns), dataset, file_columns
    )


def seed_order_table(lake: Lake, data_dir: str) -> Table:
    """Seed the lake's order table from ``data_dir`` and return it."""
    return seed_table(lake.table("dispensing", "order_lines"), data_dir, "order_lines")


def create_ingest_lake(
    spark: SparkSession, data_dir: str, datasets: list[Dataset]
) -> Lake:
    """Create a scratch lake seeded with the order table and the datasets' existing file ledgers."""
    lake = Lake.in_scratch(spark)
    seed_order_table(lake, data_dir)
    for ledger in {DatasetLedger(lake, dataset).table for dataset in datasets}:
        seed_table(ledger, data_dir, "file_ledger")
    return lake


def create_report_store(lake: Lake, data_dir: str, *tables: str) -> ReportStore:
    """Create the regional sales report store, seeded from the named tables in ``data_dir``."""
    store = ReportStore(
        lake, ("reporting", "region_sales"), amount_column="total_sales"
    )
    if "report_rows" in tables:
        seed_table(store.snapshots, data_dir, "report_rows", is_correction=False)
        seed_table(store.corrections, data_dir, "report_rows", is_correction=True)
    if "export_log" in tables:
        seed_table(store.export_log, data_dir, "export_log")
    if "approval_requests" in tables:
        seed_table(store.requests, data_dir, "approval_requests")
    return store


def _with_stored_types(dataset: Dataset) -> Dataset:
    fields = (
        replace(field, stored_as=_STORED_TYPES.get(field.col_name))
        for field in dataset.column_defs
    )
    return replace(dataset, column_defs=tuple(fields))
