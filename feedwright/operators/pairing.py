"""Operators for paired feeds, where a data file is ingested only if a trigger file with the same stem exists."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions import names
from feedwright.functions.periods import ingest_window
from feedwright.functions.times import interval, moment, seconds_between
from feedwright.operators.joins import Lookup


def pair_with_triggers(listing_df: DataFrame) -> DataFrame:
    """Return the data files that have a trigger file, adding ``trigger_name`` and ``trigger_modified_at``.

    If several triggers match, such as a file and its backup copy, the one whose name sorts first is used.
    """
    file_name = F.col("file_name")
    files_df = listing_df.withColumn("stem", names.stem(file_name))
    triggers_df = (
        files_df.where(names.is_trigger(file_name)).groupBy("stem").agg(_min_trigger())
    )
    paired_df = Lookup(triggers_df).attach(
        files_df.where(names.is_data_file(file_name)), ["stem"], "inner"
    )
    return paired_df.select(*listing_df.columns, "trigger.*")


def assign_first_window(listing_df: DataFrame, cadence: str, paired: bool) -> DataFrame:
    """Return the eligible files, each with the ``window`` of the first scheduled run that would have ingested it.

    Window bounds are inclusive, so a file exactly on a boundary is assigned to the earlier run. A paired file is
    matched to the first trigger by name in the same window. If no run would have ingested it, its window is null
    and it gets the same trigger as in ``pair_with_triggers``.
    """
    file_name = F.col("file_name")
    modified_at = F.col("modified_at")
    windows = [
        ingest_window(cadence, ts)
        for ts in (modified_at - interval("1 microsecond"), modified_at)
    ]
    if not paired:
        return listing_df.withColumn("window", windows[0])
    candidate_window = F.explode(F.array_distinct(F.array(*windows, F.lit(None))))
    stem = names.stem(file_name)
    files_df = listing_df.select(
        "*", candidate_window.alias("window"), stem.alias("stem")
    )
    triggers_df = (
        files_df.where(names.is_trigger(file_name))
        .groupBy("stem", "window")
        .agg(_min_trigger())
    )
    paired_df = Lookup(triggers_df).attach(
        files_df.where(names.is_data_file(file_name)),
        ["stem", "window"],
        "inner",
        null_safe=True,
    )
    first_match = F.min(F.struct(F.col("window").isNull(), "window", "trigger")).alias(
        "first"
    )
    return (
        paired_df.groupBy(listing_df.columns)
        .agg(first_match)
        .select(*listing_df.columns, "first.trigger.*", "first.window")
    )


def find_unpaired_files(listing_df: DataFrame, clock: datetime) -> DataFrame:
    """Return the files that ingestion would skip, with their ``problem`` and ``waiting_hours`` (rounded down)."""
    file_name = F.col("file_name")
    classified_df = listing_df.withColumns(
        {
            "stem": names.stem(file_name),
            "is_data": names.is_data_file(file_name),
            "is_trigger": names.is_trigger(file_name),
        }
    )
    pair_status_df = classified_df.groupBy("stem").agg(
        (F.bool_or("is_data") & F.bool_or("is_trigger")).alias("is_complete")
    )
    problem = (
        F.when(~F.col("is_data") & ~F.col("is_trigger"), "unknown_kind")
        .when(~F.col("is_complete") & F.col("is_data"), "no_trigger")
        .when(~F.col("is_complete"), "no_data")
    )
    waiting_hours = F.floor(
        seconds_between(F.col("modified_at"), moment(clock)) / 3600
    ).cast("bigint")
    return (
        Lookup(pair_status_df)
        .attach(classified_df, ["stem"], "inner")
        .select(
            "file_name",
            problem.alias("problem"),
            "modified_at",
            waiting_hours.alias("waiting_hours"),
        )
        .where(F.col("problem").isNotNull())
    )


def classify_files(files_df: DataFrame) -> DataFrame:
    """Parse each ``file_path`` into its stem, extension, role in a paired feed, and feed, kind and timestamp."""
    file_name = names.base_name(F.col("file_path"))
    return (
        files_df.where(~F.col("file_path").endswith("/"))
        .select(
            "file_path",
            names.stem(file_name).alias("stem"),
            names.extension(file_name).alias("extension"),
            names.file_kind(file_name).alias("file_kind"),
            names.parse_file_name(file_name).alias("parts"),
        )
        .select("file_path", "stem", "extension", "file_kind", "parts.*")
    )


def _min_trigger() -> Column:
    trigger = F.struct(
        F.col("file_name").alias("trigger_name"),
        F.col("modified_at").alias("trigger_modified_at"),
    )
    return F.min(trigger).alias("trigger")
