"""Lineage of chained correction requests, traced back to the original report run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.operators.cleaning import union_batches
from feedwright.operators.export_log import REPORT_NAME_COLUMNS, snapshot_table_name
from feedwright.operators.joins import Lookup
from feedwright.operators.ordering import with_window_columns


def build_request_lineage(requests: DataFrame, export_log: DataFrame) -> DataFrame:
    """Return each request's ``parent_run_id``, and the ``root_run_id`` and ``chain_length`` of its chain.

    The parent is the run that last exported the request's file as of submission. If that run is itself an earlier
    request, the chain continues from there. Pointer jumping doubles the distance covered in each iteration, so
    even very long chains take only a few joins.
    """
    parents = requests.select(
        F.col("report_run_id").alias("parent_run_id"),
        F.col("submitted_on").alias("since"),
    )
    links = (
        _with_parent_run_ids(requests, export_log)
        .join(parents, "parent_run_id", "left")
        .select(
            "report_run_id",
            "parent_run_id",
            F.col("parent_run_id").alias("root_run_id"),
            F.lit(1).cast("bigint").alias("chain_length"),
            F.when(
                F.col("since") < F.col("submitted_on"), F.col("parent_run_id")
            ).alias("goes_on_at"),
        )
    )
    while True:
        link_lookup = Lookup(
            links.select(
                F.col("report_run_id").alias("goes_on_at"), F.struct("*").alias("link")
            )
        )
        links = link_lookup.rows.select("link.*")
        unresolved = links.where(F.col("goes_on_at").isNotNull())
        if unresolved.isEmpty():
            return links.drop("goes_on_at")
        extended = link_lookup.attach(unresolved, ["goes_on_at"], "inner").select(
            "report_run_id",
            "parent_run_id",
            "link.root_run_id",
            (F.col("chain_length") + F.col("link.chain_length")).alias("chain_length"),
            "link.goes_on_at",
        )
        links = (
            links.where(F.col("goes_on_at").isNull())
            .unionByName(extended)
            .hint("rebalance", "report_run_id")
        )


def _with_parent_run_ids(requests: DataFrame, export_log: DataFrame) -> DataFrame:
    """As-of join each request to the run of its file's latest export at or before the submission time.

    Exports and requests are unioned into one timeline per file, avoiding a many-to-many join on reused file names.
    """
    exports = export_log.select(
        *REPORT_NAME_COLUMNS,
        "file_name",
        F.col("exported_at").alias("time"),
        F.col("report_run_id").alias("exported_run"),
    )
    submissions = requests.select(
        *REPORT_NAME_COLUMNS,
        F.col("original_file_name").alias("file_name"),
        F.col("submitted_on").alias("time"),
        "report_run_id",
    )
    is_request = F.col("report_run_id").isNotNull()
    timeline = with_window_columns(
        union_batches([exports, submissions]).withColumn(
            "report_table", snapshot_table_name()
        ),
        [*REPORT_NAME_COLUMNS, "file_name"],
        ["time", is_request, "exported_run", "report_run_id"],
        previous={"parent_run_id": F.col("exported_run")},
    )
    return timeline.where(is_request).select(
        "report_run_id", F.col("time").alias("submitted_on"), "parent_run_id"
    )
