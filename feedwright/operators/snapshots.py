"""Operators for report snapshots, which store a report's rows for each period along with all later corrections."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.definitions.datasets import AUDIT_COLUMNS
from feedwright.functions.columns import switch_case, column, without_codegen
from feedwright.functions.periods import (
    BOUNDS,
    END,
    FREQUENCIES,
    START,
    Period,
    get_containing_period,
)
from feedwright.functions.times import day_start, moment
from feedwright.functions.values import format_value
from feedwright.operators.cleaning import drop_columns, union_batches_with_label
from feedwright.operators.joins import Lookup
from feedwright.operators.loads import AUDIT_SCHEMA
from feedwright.operators.ordering import get_latest_records, with_window_columns
from feedwright.storage.scratch import checkpoint

METADATA_SCHEMA = f"""
    report_id bigint, report_run_id string, report_record_id bigint,
    {START} timestamp_ntz, {END} timestamp_ntz, {AUDIT_SCHEMA}
"""
METADATA_COLUMNS = (
    "report_id",
    "report_run_id",
    "report_record_id",
    *BOUNDS,
    *AUDIT_COLUMNS,
)
REPORT_PERIOD_KEY = ["report_id", *BOUNDS]
REPORT_RUN_KEY = ["report_id", "report_run_id"]
RECORD_KEY = ["report_id", "report_record_id"]
# Sort order for a record's versions. The original has never been updated, so it sorts first.
VERSION_ORDER = ("updated_on", "report_run_id")


def get_value_columns(
    snapshots_df: DataFrame, hidden_prefixes: Sequence[str] = ()
) -> list[str]:
    """Return the columns visible to report recipients, excluding metadata and hidden columns."""
    return drop_columns(snapshots_df, METADATA_COLUMNS, hidden_prefixes).columns


def in_periods(periods: Iterable[Period]) -> Column:
    """Build a predicate for rows whose bounds exactly match one of the periods. Supports Parquet pushdown."""
    predicate = F.lit(False)
    for period in periods:
        predicate |= (F.col(START) == moment(period.start)) & (
            F.col(END) == moment(period.end)
        )
    return predicate


def get_stored_periods(snapshots_df: DataFrame) -> DataFrame:
    """Return the ``stored_rows`` count and the original extraction's run ID for each report and period."""
    first_run_id = F.min(F.struct(*VERSION_ORDER))["report_run_id"]
    return snapshots_df.groupBy(REPORT_PERIOD_KEY).agg(
        F.count("*").alias("stored_rows"), first_run_id.alias("report_run_id")
    )


def find_missing_periods(
    snapshots_df: DataFrame, definitions_df: DataFrame
) -> DataFrame:
    """Return the calendar periods between each report's first and last snapshot that no row's bounds match exactly."""
    stored_df = checkpoint(snapshots_df.select(REPORT_PERIOD_KEY).distinct())
    date_ranges_df = stored_df.groupBy("report_id").agg(
        F.min(START).alias("first"), F.max(END).alias("last")
    )
    min_start, max_end, frequency, start = map(
        F.col, ("first", "last", "frequency", "start")
    )
    day_offset = F.explode(
        F.sequence(F.lit(0), F.date_diff(max_end.cast("date"), min_start.cast("date")))
    )
    hour_offset = F.explode(
        F.sequence(F.lit(0), F.when(frequency == "hour", 23).otherwise(0))
    )
    period_by_frequency = {
        name: get_containing_period(name, start, F.col("start_of_week"))
        for name in FREQUENCIES
    }
    return (
        date_ranges_df.join(
            definitions_df.select("report_id", "frequency", "start_of_week"),
            "report_id",
        )
        .repartition(
            snapshots_df.sparkSession.sparkContext.defaultParallelism, "report_id"
        )
        .withColumn("day", day_offset)
        .withColumn("hour", hour_offset)
        .withColumn(
            "start",
            F.timestamp_add(
                "HOUR", 24 * F.col("day") + F.col("hour"), day_start(min_start)
            ),
        )
        .select(
            "*",
            F.inline(
                F.array(
                    without_codegen(
                        switch_case(frequency, period_by_frequency, "frequency")
                    )
                )
            ),
        )
        .where((F.col(START) == start) & (start >= min_start) & (F.col(END) <= max_end))
        .join(stored_df, REPORT_PERIOD_KEY, "left_anti")
        .select("report_id", "frequency", *BOUNDS)
    )


def diff_snapshots(stored_df: DataFrame, fresh_df: DataFrame) -> DataFrame:
    """Return the multiset symmetric difference, with ``row_side`` marking each row as ``stored`` or ``fresh``."""
    combined_df = union_batches_with_label({1: stored_df, -1: fresh_df}, "_surplus")
    net_counts_df = combined_df.groupBy(*map(column, stored_df.columns)).agg(
        F.sum("_surplus").cast("int").alias("_surplus")
    )
    side = F.when(F.col("_surplus") > 0, "stored").otherwise("fresh")
    return net_counts_df.withColumn(
        "row_side", F.explode(F.array_repeat(side, F.abs("_surplus")))
    ).drop("_surplus")


def get_current_rows(snapshots_df: DataFrame) -> DataFrame:
    """Return the latest version of each record, so approved corrections supersede the rows they correct."""
    return get_latest_records(
        snapshots_df, [*REPORT_PERIOD_KEY, "report_record_id"], VERSION_ORDER
    )


def build_audit_trail(snapshots_df: DataFrame) -> DataFrame:
    """Return one row per changed column in each record version, with the old and new values as strings."""
    value_columns = get_value_columns(snapshots_df)
    corrected_keys = Lookup(
        snapshots_df.groupBy(RECORD_KEY)
        .count()
        .where(F.col("count") > 1)
        .select(RECORD_KEY)
    )
    versions_df = with_window_columns(
        corrected_keys.matching(snapshots_df, RECORD_KEY).select(
            *RECORD_KEY, *VERSION_ORDER, "updated_by", *value_columns
        ),
        RECORD_KEY,
        VERSION_ORDER,
        number="version_no",
        previous={"before": F.struct(*map(column, value_columns))},
    )

    def diff_column(name: str) -> Column:
        old = F.col("before")[name]
        new = column(name)
        data_type = snapshots_df.schema[name].dataType
        formatted = format_value(old, data_type).alias("old_value"), format_value(
            new, data_type
        ).alias("new_value")
        return F.when(
            ~old.eqNullSafe(new), F.struct(F.lit(name).alias("col_name"), *formatted)
        )

    changes = F.inline(F.array_compact(F.array(*map(diff_column, value_columns))))
    return versions_df.where(F.col("version_no") > 1).select(
        *RECORD_KEY, "version_no", changes, "report_run_id", "updated_by", "updated_on"
    )
