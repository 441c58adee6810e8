"""Jobs that inspect raw provider files without landing, validating or loading them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.definitions.datasets import Field, FileFormat
from feedwright.dispensing.tables import (
    create_provider_drop,
    read_dataset,
    read_datasets,
    read_table,
)
from feedwright.functions import names
from feedwright.operators import audits, pairing
from feedwright.operators.cleaning import union_batches_with_label
from feedwright.sources.readers import read_files
from feedwright.sources.triggers import parse_trigger_fields

PRICE_LIST_COLUMNS = (
    "product_code",
    "pack_size",
    "unit_price",
    "on_contract",
    "remark",
)


def classify_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each file name in the drop zone and classify the file as data or trigger."""
    return pairing.classify_files(read_table(spark, data_dir, "drop_files"))


def scan_pipe_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hub's pipe-delimited data files as strings, whether or not their trigger files have arrived."""
    return _read_source_rows(spark, data_dir, "hub_orders")


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the depots' stock counts as strings, skipping the preamble."""
    return _read_source_rows(spark, data_dir, "stock_counts")


def scan_csv_gzip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the help desk's gzipped service events as strings."""
    return _read_source_rows(spark, data_dir, "service_events")


def scan_tar_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the shipment lists in the courier's tar archives as strings."""
    return _read_source_rows(spark, data_dir, "shipments")


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the payer's claims, preserving the Parquet column types."""
    return _read_source_rows(spark, data_dir, "copay_claims")


def read_workbooks(
    spark: SparkSession, data_dir: str, folder: str = "buying/prices/"
) -> DataFrame:
    """Read raw cell values from all price list workbooks, skipping the two title rows."""
    path = F.col("file_path")
    files = read_table(spark, data_dir, "drop_files").withColumnRenamed(
        "file_bytes", "source"
    )
    workbooks = files.where(path.startswith(folder) & path.endswith(".xlsx"))
    fields = [Field(name) for name in PRICE_LIST_COLUMNS]
    rows = read_files(workbooks, FileFormat("xlsx", skip_rows=2), fields, "file_path")
    return rows.withColumnRenamed("row_no", "sheet_row")


def scan_trigger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the extract metadata in each of the hub's trigger files. Malformed values become null."""
    files = create_provider_drop(spark, data_dir).contents(
        read_dataset(spark, data_dir, "hub_orders")
    )
    trigger_fields = parse_trigger_fields(F.col("source").cast("string"))
    return (
        files.where(names.is_trigger(F.col("file_name")))
        .withColumns(trigger_fields)
        .select("file_name", *trigger_fields)
    )


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find data files that are byte-identical to an earlier file but have a new name, and so would be loaded again."""
    drop_zone = create_provider_drop(spark, data_dir)
    files_by_dataset = {
        dataset.dataset: drop_zone.data_files(dataset)
        for dataset in read_datasets(spark, data_dir)
        if dataset.enabled
    }
    return audits.find_duplicate_files(
        union_batches_with_label(files_by_dataset, "dataset")
    )


def _read_source_rows(
    spark: SparkSession, data_dir: str, dataset_name: str
) -> DataFrame:
    dataset = read_dataset(spark, data_dir, dataset_name)
    return read_files(
        create_provider_drop(spark, data_dir).data_files(dataset),
        dataset.file_format,
        dataset.column_defs,
    )
