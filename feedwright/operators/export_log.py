"""Operations on the export log (one row per rendered file) and its joins to the report definitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.definitions.reports import Destination
from feedwright.functions import names
from feedwright.functions.periods import END, START
from feedwright.operators.joins import Lookup
from feedwright.operators.ordering import with_window_columns

EXPORT_LOG_SCHEMA = """
    report_database string, report_schema string, report_table string, report_run_id string,
    file_name string, destination_no int, exported_at timestamp_ntz, submitted_at timestamp_ntz,
    corrected_at timestamp_ntz, corrected_by string
"""
REPORT_NAME_COLUMNS = ["report_database", "report_schema", "report_table"]
EXPORTED_FILE_KEY = ["report_run_id", "file_name"]
# Appended to a report's snapshot table name to form its corrections table name.
CORRECTIONS_SUFFIX = "_CORRECTIONS"


def snapshot_table_name() -> Column:
    return F.replace("report_table", F.lit(CORRECTIONS_SUFFIX), F.lit(""))


def join_report_definitions(
    df: DataFrame, definitions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join log rows or requests to their report definition on database, schema and table."""
    return df.withColumn("report_table", snapshot_table_name()).join(
        definitions, REPORT_NAME_COLUMNS, how
    )


def explode_destinations(definitions: DataFrame) -> DataFrame:
    """Return one row per definition and destination, with a 1-based ``destination_no`` and flattened settings."""
    exploded = definitions.select(
        "*", F.posexplode("destinations").alias("destination_no", "destination")
    )
    flat = exploded.select("*", "destination.*").drop("destinations", "destination")
    defaults = {
        name: F.lit(getattr(Destination, name))
        for name in ("line_end", "single_row")
        if name not in flat.columns
    }
    return flat.withColumns({"destination_no": F.col("destination_no") + 1, **defaults})


def build_export_files(
    runs: DataFrame, as_of: Column, restatement: bool = False
) -> DataFrame:
    """Apply ``explode_destinations`` to definitions with period bounds, and add ``file_name`` and ``file_key``."""
    start, end = F.col(START), F.col(END)
    file_time = names.get_file_name_time(
        F.col("frequency"), F.col("boundary_date"), start, end, as_of
    )
    file_name = names.render_file_name(F.col("name_template"), F.col("_time"), start)
    return (
        explode_destinations(runs.withColumn("_time", file_time))
        .withColumn("file_name", file_name)
        .withColumn(
            "file_name",
            (
                names.restatement_name(F.col("file_name"))
                if restatement
                else F.col("file_name")
            ),
        )
        .withColumn(
            "file_key",
            names.build_archive_key(F.col("archive_path"), F.col("file_name")),
        )
        .drop("_time")
    )


def get_latest_file_runs(export_log: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return the run of the latest export for each report and file name, breaking ties by greatest run ID."""
    latest = F.max(F.struct("exported_at", "report_run_id")).alias("newest")
    exports = join_report_definitions(
        export_log, definitions.select(*REPORT_NAME_COLUMNS, "report_id")
    )
    return (
        exports.groupBy("report_id", "file_name")
        .agg(latest)
        .select("report_id", "file_name", "newest.*")
    )


def get_pending_submissions(export_log: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return unsubmitted files whose report and destination are both enabled, deduplicated by run and file name."""
    enabled_destinations = explode_destinations(definitions.where("enabled")).where(
        "submit_enabled"
    )
    unsubmitted = export_log.where(F.col("submitted_at").isNull()).withColumn(
        "report_table", snapshot_table_name()
    )
    file_key = names.build_archive_key(F.col("archive_path"), F.col("file_name")).alias(
        "file_key"
    )
    # The log does not record file contents, so each export is treated as new content.
    content_hash = F.xxhash64("report_run_id", F.max("exported_at")).alias(
        "content_hash"
    )
    return (
        unsubmitted.join(enabled_destinations, [*REPORT_NAME_COLUMNS, "destination_no"])
        .groupBy(EXPORTED_FILE_KEY)
        .agg(
            F.min(F.struct("report_id", "destination_no", file_key)).alias("first"),
            content_hash,
        )
        .select(*EXPORTED_FILE_KEY, "first.*", "content_hash")
    )


def build_export_history(export_log: DataFrame, definitions: DataFrame) -> DataFrame:
    """Number exports newest first per recipient and enabled report table, and flag the latest export of each file.

    An export belongs to a recipient if its schema name starts with the recipient's name, ignoring case. An
    equi-join on the schema name's few prefixes avoids comparing every recipient with every export of a table.
    """
    schema_name = F.lower("report_schema")
    prefixes = F.transform(
        F.sequence(F.lit(0), F.length(schema_name)),
        lambda length: F.left(schema_name, length),
    )
    recipients = (
        definitions.where("enabled").select("recipient", "report_table").distinct()
    )
    schema_recipients = (
        export_log.select("report_schema", "report_table")
        .distinct()
        .withColumn("prefix", F.explode(prefixes))
        .join(
            recipients.withColumn("prefix", F.lower("recipient")),
            ["prefix", "report_table"],
        )
        .drop("prefix")
    )
    exports = export_log.select(
        "report_schema", "report_table", "file_name", "report_run_id", "exported_at"
    )
    partition_cols = ["recipient", "report_table"]
    file_cols = ["recipient", "report_table", "file_name"]
    ranked = with_window_columns(
        Lookup(schema_recipients).attach(
            exports, ["report_schema", "report_table"], "inner"
        ),
        partition_cols,
        [F.desc("exported_at"), F.desc("report_run_id"), "file_name"],
        number="history_no",
    )
    latest_per_file = Lookup(
        ranked.groupBy(file_cols).agg(F.min("history_no").alias("newest_no"))
    )
    is_latest = (F.col("history_no") == F.col("newest_no")).alias("is_latest")
    return latest_per_file.attach(ranked, file_cols).select(
        *partition_cols,
        "history_no",
        "file_name",
        "report_run_id",
        "exported_at",
        is_latest
    )
