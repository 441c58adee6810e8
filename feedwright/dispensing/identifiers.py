"""Jobs for the crosswalk of obfuscated patient IDs sent to manufacturers and the manufacturer-to-product mapping."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.dispensing.tables import read_table, seed_table
from feedwright.functions.names import build_record_url
from feedwright.operators import crosswalk
from feedwright.operators.cleaning import union_batches_with_label
from feedwright.operators.joins import Lookup
from feedwright.plans import lookups
from feedwright.storage.lake import Lake

PATIENT_ID_TYPE = "patient_id"
PATIENT_URL = "https://portal.example/patient/"
# Each search is raw form input: (recipient pattern, comma-separated original IDs, comma-separated obfuscated IDs).
SAVED_SEARCHES = (
    ("quill", "", ""),
    ("Any", "9000000001,16000000000, 16000000001", ""),
    ("brindl|thorn", ",9000000001", "A00000000002,a00000000003"),
)


def crosswalk_search(
    spark: SparkSession,
    data_dir: str,
    searches: Sequence[tuple[str, str, str]] = SAVED_SEARCHES,
) -> DataFrame:
    """Return the crosswalk rows matching each search, with a portal link for patient IDs."""
    crosswalk_df = read_table(spark, data_dir, "id_crosswalk")
    results = {
        search_no: crosswalk.search(crosswalk_df, *search)
        for search_no, search in enumerate(searches, start=1)
    }
    patient_link = F.when(
        F.col("id_type") == PATIENT_ID_TYPE,
        build_record_url(PATIENT_URL, F.col("original_id")),
    )
    return union_batches_with_label(results, "search_no").withColumn(
        "link", patient_link
    )


def crosswalk_bulk_lookup(
    spark: SparkSession, data_dir: str, line_status: str = "ON_HOLD"
) -> DataFrame:
    """Return the crosswalk rows for all patients with an order line in the given status."""
    lines_df = read_table(spark, data_dir, "order_lines").where(
        F.col("line_status") == line_status
    )
    patient_ids_df = lines_df.select(
        F.col(PATIENT_ID_TYPE).cast("string").alias("original_id")
    )
    return crosswalk.bulk_lookup(
        read_table(spark, data_dir, "id_crosswalk"), patient_ids_df, PATIENT_ID_TYPE
    )


def crosswalk_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crosswalk entries that make a lookup ambiguous in either direction."""
    return crosswalk.find_conflicts(read_table(spark, data_dir, "id_crosswalk"))


def obfuscate_new_ids(
    spark: SparkSession, data_dir: str, secret: str | None = None
) -> DataFrame:
    """Assign an obfuscated ID to each manufacturer-patient pair without one, and return the new crosswalk rows."""
    table = seed_table(
        Lake.in_scratch(spark).table("lookups", "id_crosswalk"),
        data_dir,
        "id_crosswalk",
    )
    patient_lines_df = lines_by_manufacturer(spark, data_dir).where(
        F.col(PATIENT_ID_TYPE).isNotNull()
    )
    return lookups.assign_obfuscated_ids(
        table, patient_lines_df.withColumn("id_type", F.lit(PATIENT_ID_TYPE)), secret
    )


def edit_product_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending inserts and deletes to the manufacturer-to-product mapping, and return the updated table."""
    table = Lake.in_scratch(spark).table("lookups", "product_codes")
    seed_table(table, data_dir, "product_codes", row_state="stored")
    return lookups.update_mapping_table(
        table,
        _read_product_codes(spark, data_dir, "add"),
        _read_product_codes(spark, data_dir, "remove"),
    )


def lines_by_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order line and manufacturer of its product, with the patient's crosswalk join key."""
    manufacturer_lookup = Lookup(
        _read_product_codes(spark, data_dir, "stored").dropna().distinct()
    )
    columns = [
        PATIENT_ID_TYPE,
        "product_code",
        "order_date",
        "quantity",
        "sales_amount",
    ]
    lines_df = manufacturer_lookup.attach(
        read_table(spark, data_dir, "order_lines").select(columns),
        ["product_code"],
        "inner",
    )
    return lines_df.withColumns(
        {
            "recipient_id": F.upper("manufacturer"),
            "original_id": F.col(PATIENT_ID_TYPE).cast("string"),
        }
    )


def _read_product_codes(
    spark: SparkSession, data_dir: str, row_state: str
) -> DataFrame:
    return (
        read_table(spark, data_dir, "product_codes")
        .where(F.col("row_state") == row_state)
        .drop("row_state")
    )
