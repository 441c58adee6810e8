"""The ID crosswalk, which maps internal IDs to the obfuscated IDs that each recipient sees."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions.columns import all_of
from feedwright.operators.joins import Lookup

CROSSWALK_SCHEMA = (
    "recipient_id string, id_type string, obfuscated_id string, original_id string"
)
ANY_RECIPIENT = "Any"

_ORIGINAL_KEY = ["recipient_id", "id_type", "original_id"]


def search(
    crosswalk_df: DataFrame,
    recipient: str = ANY_RECIPIENT,
    original_ids: str = "",
    obfuscated_ids: str = "",
) -> DataFrame:
    """Return the crosswalk rows that match all three search form filters.

    ``recipient`` is a regular expression that is upper-cased and matched against the start of the recipient ID. The
    ID lists are comma-separated and not trimmed; a list whose first item is empty is ignored.
    """
    filters = (
        []
        if recipient == ANY_RECIPIENT
        else [F.col("recipient_id").rlike(f"^(?:{recipient.upper()})")]
    )
    for col_name, ids in (
        ("original_id", original_ids.split(",")),
        ("obfuscated_id", obfuscated_ids.split(",")),
    ):
        if ids[0]:
            filters.append(F.col(col_name).isin(ids))
    return crosswalk_df.where(all_of(filters))


def bulk_lookup(crosswalk_df: DataFrame, ids_df: DataFrame, id_type: str) -> DataFrame:
    """Return the crosswalk rows of ``id_type`` whose ``original_id`` appears in ``ids_df``."""
    filtered_df = crosswalk_df.where(F.col("id_type") == id_type)
    return Lookup(ids_df.select("original_id").distinct()).matching(
        filtered_df, ["original_id"]
    )


def find_conflicts(crosswalk_df: DataFrame) -> DataFrame:
    """Return IDs that map to multiple distinct ``partners`` for the same recipient and ID type, in either direction."""

    def build_mapping(from_side: str, to_side: str):
        id_cols = F.col(f"{from_side}_id").alias("id_value"), F.col(
            f"{to_side}_id"
        ).alias("partner")
        return F.struct(F.lit(from_side).alias("id_side"), *id_cols)

    both_directions = F.inline(
        F.array(
            build_mapping("original", "obfuscated"),
            build_mapping("obfuscated", "original"),
        )
    )
    mappings_df = crosswalk_df.dropna().select(
        "recipient_id", "id_type", both_directions
    )
    key_cols = ["recipient_id", "id_type", "id_side", "id_value"]
    conflicts_df = (
        mappings_df.groupBy(key_cols)
        .agg((F.min("partner") != F.max("partner")).alias("differ"))
        .where("differ")
    )
    partners = F.sort_array(F.collect_set("partner")).alias("partners")
    return (
        mappings_df.join(conflicts_df, key_cols, "left_semi")
        .groupBy(key_cols)
        .agg(partners)
    )


def with_obfuscated_id(
    df: DataFrame, crosswalk_df: DataFrame, id_type: str
) -> DataFrame:
    """Replace ``original_id`` with the smallest ``obfuscated_id`` mapped to it for the row's ``recipient_id``.

    Unmapped IDs become null. Duplicates in the crosswalk never cause join fan-out.
    """
    join_keys = ["recipient_id", "original_id"]
    mappings_df = (
        crosswalk_df.where(F.col("id_type") == id_type)
        .groupBy(join_keys)
        .agg(F.min("obfuscated_id").alias("obfuscated_id"))
    )
    return Lookup(mappings_df).attach(df, join_keys).drop("original_id")


def generate_missing_entries(
    required_df: DataFrame, crosswalk_df: DataFrame, secret: str
) -> DataFrame:
    """Generate a crosswalk row for each recipient, ID type and original ID in ``required_df`` with no obfuscated ID.

    A new ID is 128 bits of a hash keyed with ``secret``. It is unique without any coordination between tasks,
    differs between recipients, and cannot be traced back without the crosswalk or the secret. It is encoded using
    only letters, so it never contains a numeric ID by chance.
    """
    digest = F.sha2(
        F.sha2(F.to_json(F.struct(F.lit(secret).alias("secret"), *_ORIGINAL_KEY)), 256),
        256,
    )
    obfuscated_id = F.upper(
        F.translate(F.substring(digest, 1, 32), "0123456789", "ghjkmnpqrs")
    )
    existing_keys_df = (
        crosswalk_df.where(F.col("obfuscated_id").isNotNull())
        .select(_ORIGINAL_KEY)
        .distinct()
    )
    missing_keys_df = (
        required_df.select(_ORIGINAL_KEY)
        .distinct()
        .join(existing_keys_df, _ORIGINAL_KEY, "left_anti")
    )
    return missing_keys_df.withColumn("obfuscated_id", obfuscated_id).select(
        crosswalk_df.columns
    )
