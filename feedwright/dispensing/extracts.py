"""Jobs that export order lines to files for partners and other departments."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.definitions.datasets import Field, FileFormat
from feedwright.dispensing.identifiers import PATIENT_ID_TYPE, lines_by_manufacturer
from feedwright.dispensing.sales import parse_order_time, with_valid_order_time
from feedwright.dispensing.tables import CLOCK, read_table
from feedwright.operators.crosswalk import with_obfuscated_id
from feedwright.operators.ordering import with_row_number
from feedwright.plans import lookups
from feedwright.sinks.exports import write_file, write_files
from feedwright.sinks.layouts import CRLF, control_layout, csv_layout, workbook_layout
from feedwright.sources.readers import read_files
from feedwright.storage.lake import Lake
from feedwright.storage.scratch import checkpoint


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all order lines to a single ``order_lines.csv``, sorted by line ID, and return its numbered records."""
    columns = [
        "line_id",
        "order_id",
        "region",
        "product_category",
        "sales_amount",
        "note",
    ]
    lines = read_table(spark, data_dir, "order_lines").select(columns)
    layout = csv_layout(lines.schema)
    unterminated_layout = csv_layout(lines.schema, line_end="")
    records = lines.select("line_id", unterminated_layout.record.alias("record_text"))
    numbered_records = with_row_number(
        records, "position", [F.asc_nulls_last("line_id"), "record_text"]
    )
    manifest = write_file(
        numbered_records,
        Lake.in_scratch(spark).exports,
        "order_lines.csv",
        layout.with_record(F.concat("record_text", F.lit(CRLF))),
        in_order=True,
    )
    header = manifest.select(
        F.lit(1).cast("bigint").alias("record_no"),
        _first_line("head").alias("record_text"),
    )
    return header.union(numbered_records.select(F.col("position") + 1, "record_text"))


def export_counted_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one pipe-delimited file per month, starting with its record count, and return each file's metadata."""
    columns = ["line_id", "region", "sales_amount", "note"]
    lines = _with_monthly_file_key(
        read_table(spark, data_dir, "order_lines"), "lines_", ".csv"
    )
    layout = csv_layout(lines.select(columns).schema, sep="|", counted=True)
    manifest = write_files(lines, Lake.in_scratch(spark).exports, layout)
    return manifest.select(
        F.col("file_key").alias("file_name"),
        _first_line("head").alias("first_line"),
        "size_bytes",
    )


def export_control_files(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Write one file of sales amounts per month, with a header and control trailer, and return each file's metadata."""
    columns = ["line_id", "product_code", "sales_amount"]
    lines = _with_monthly_file_key(
        read_table(spark, data_dir, "order_lines"), "paid_", ".txt"
    )
    layout = control_layout(lines.select(columns).schema, clock.date())
    return write_files(
        lines, Lake.in_scratch(spark).exports, layout, amount="sales_amount"
    ).select(
        F.col("file_key").alias("file_name"),
        _first_line("head").alias("header_line"),
        _first_line("tail").alias("trailer_line"),
        "size_bytes",
    )


def export_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one workbook per order date, and return the rows read back from the workbooks."""
    columns = ["line_id", "product_code", "sales_amount", "note"]
    lines = with_valid_order_time(read_table(spark, data_dir, "order_lines"))
    schema = lines.select(columns).schema
    export_dir = Lake.in_scratch(spark).exports
    order_date = F.date_format(F.col("order_time").cast("date"), "yyyyMMdd")
    keyed_lines = lines.withColumn(
        "file_key", F.concat(F.lit("lines_"), order_date, F.lit(".xlsx"))
    )
    manifest = write_files(keyed_lines, export_dir, workbook_layout(schema))
    workbook_files = manifest.withColumn(
        "source", F.concat_ws("/", F.lit(export_dir), "file_key")
    )
    raw_rows = read_files(
        workbook_files,
        FileFormat("xlsx"),
        [Field(name) for name in columns],
        "file_key",
    )
    typed_columns = (F.col(field.name).cast(field.dataType) for field in schema)
    return raw_rows.select(F.col("file_key").alias("file_name"), *typed_columns)


def manufacturer_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one CSV file of order lines per manufacturer, identifying patients only by obfuscated ID."""
    columns = [
        "manufacturer",
        "obfuscated_id",
        "product_code",
        "order_date",
        "quantity",
        "sales_amount",
    ]
    crosswalk = read_table(spark, data_dir, "id_crosswalk")
    obfuscated_lines = with_obfuscated_id(
        lines_by_manufacturer(spark, data_dir), crosswalk, PATIENT_ID_TYPE
    )
    lines = checkpoint(
        obfuscated_lines.select(columns).withColumnRenamed(
            "obfuscated_id", "patient_ref"
        )
    )
    keyed_lines = lines.withColumn(
        "file_key", F.concat(F.url_encode("manufacturer"), F.lit("_order_lines.csv"))
    )
    write_files(keyed_lines, Lake.in_scratch(spark).exports, csv_layout(lines.schema))
    return lines


def export_contact_lists(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Write the call centre's three contact lists, and return the history of who was added to them."""
    lines = read_table(spark, data_dir, "order_lines").withColumnRenamed(
        "patient_id", "person_id"
    )

    def select_contacts(condition: Column, *extra_columns: str) -> DataFrame:
        return (
            lines.where(F.col("person_id").isNotNull() & condition)
            .select("person_id", *extra_columns)
            .distinct()
        )

    status = F.col("line_status")
    contact_lists = {
        "refills_due": select_contacts(
            (status == "OPEN") & F.col("is_refill"),
            "referral_id",
            "order_id",
            "rx_number",
        ),
        "on_hold": select_contacts(status == "ON_HOLD", "order_id", "region"),
        "recalled": select_contacts(status == "RECALLED"),
    }
    lake = Lake.in_scratch(spark)
    return lookups.export_contact_lists(
        contact_lists, lake.exports, lake.table("support", "contact_history"), clock
    )


def _with_monthly_file_key(lines: DataFrame, prefix: str, extension: str) -> DataFrame:
    month = F.coalesce(
        F.date_format(parse_order_time().cast("date"), "yyyyMM"), F.lit("undated")
    )
    return lines.withColumn(
        "file_key", F.concat(F.lit(prefix), month, F.lit(extension))
    )


def _first_line(col_name: str) -> Column:
    return F.regexp_extract(col_name, r"^[^\r\n]*", 0)
