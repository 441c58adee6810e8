"""Maintaining the lookup tables: small mapping tables, the ID crosswalk and the contact history."""

import secrets
from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions.times import moment
from feedwright.operators import crosswalk
from feedwright.operators.cleaning import rename_columns, union_batches
from feedwright.operators.joins import join_on
from feedwright.operators.loads import bind_by_name, align_to_schema
from feedwright.sinks.exports import write_file
from feedwright.sinks.layouts import LF, csv_layout
from feedwright.storage.scratch import checkpoint
from feedwright.storage.tables import Table
from feedwright.storage.tasks import run_concurrently

CONTACT_HISTORY_SCHEMA = """
    patient_id bigint, referral_id bigint, order_id bigint, rx_number string,
    list_name string, date_added timestamp_ntz
"""
# These form a prescription's composite key, so the history stores all of them or none.
_PRESCRIPTION_IDS = ("referral_id", "order_id", "rx_number")


def update_mapping_table(
    table: Table, additions: DataFrame, removals: DataFrame
) -> DataFrame:
    """Delete rows matching ``removals`` (null-safe), insert ``additions``, and return the updated table.

    An update is a removal plus an addition. Both inputs are cast to the table's types, so codes remain strings.
    """
    schema = table.schema
    retained_df = join_on(
        table.read(),
        bind_by_name(removals, schema).distinct(),
        schema.names,
        "left_anti",
        null_safe=True,
    )
    return table.replace(
        retained_df.unionByName(bind_by_name(additions, schema))
    ).read()


def assign_obfuscated_ids(
    table: Table, requested_ids: DataFrame, secret: str | None = None
) -> DataFrame:
    """Assign an obfuscated ID to each requested (recipient, type, original ID) that lacks one. Returns the new rows.

    Without a ``secret``, a random one is used and discarded, so the IDs can only be reversed through the crosswalk.
    """
    existing_df = table.create(crosswalk.CROSSWALK_SCHEMA).read()
    return table.append(
        crosswalk.generate_missing_entries(
            requested_ids, existing_df, secret or secrets.token_hex(32)
        )
    )


def export_contact_lists(
    contact_lists: Mapping[str, DataFrame], folder: str, history: Table, clock: datetime
) -> DataFrame:
    """Write each contact list to ``<name>.csv``, even if it is empty, and append its contacts to the history table.

    Every list must have a ``person_id`` column. Returns the new history rows.
    """

    def export_list(name: str, contacts: DataFrame) -> DataFrame:
        contacts = checkpoint(rename_columns(contacts, str.lower))
        write_file(
            contacts,
            folder,
            f"{name}.csv",
            csv_layout(contacts.schema, line_end=LF),
            in_order=True,
        )
        id_columns = (
            _PRESCRIPTION_IDS if set(_PRESCRIPTION_IDS) <= set(contacts.columns) else ()
        )
        return contacts.select(
            F.col("person_id").alias("patient_id"),
            *id_columns,
            F.lit(name).alias("list_name"),
        )

    exported_df = union_batches(
        run_concurrently(
            history.spark,
            (partial(export_list, *entry) for entry in contact_lists.items()),
        )
    )
    schema = history.create(CONTACT_HISTORY_SCHEMA).schema
    return history.append(
        align_to_schema(
            bind_by_name(exported_df.withColumn("date_added", moment(clock)), schema),
            schema,
        )
    )
