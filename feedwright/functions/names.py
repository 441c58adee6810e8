"""Column expressions for parsing inbound file names and building storage keys and outbound file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedwright.functions.times import compact_time, day_start

# File kinds in a paired (data + trigger) feed, in order of match precedence.
FEED_KINDS = ("DATA", "ADHOC", "RECON")
TRIGGER_EXTENSION = ".trg"
DATA_EXTENSION = ".dat"
FULL_REFRESH_KIND = "ADHOC"

QUARTER_TOKEN = "%QUARTERNUM%"
RESTATEMENT_SUFFIX = "_RESTATE"

# strftime codes supported in file name templates, mapped to Spark datetime patterns and functions.
DATE_CODES = {
    "%Y": "yyyy",
    "%y": "yy",
    "%m": "MM",
    "%d": "dd",
    "%j": "DDD",
    "%b": "MMM",
    "%B": "MMMM",
    "%a": "EEE",
    "%A": "EEEE",
}
TIME_CODES = {"%H": F.hour, "%M": F.minute, "%S": F.second}

_FEED_FILE_PATTERN = r"(?s)^(.*)_([^_]*)_([^_]*)\z"
_EXTENSION_PATTERN = r"\.[^.]*\z"
_VERSION_PATTERN = r"_V([0-9]+)\z"


def base_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def stem(name: Column) -> Column:
    """Return the file name up to its first dot. A data file and its trigger file share the same stem."""
    return F.substring_index(name, ".", 1)


def extension(name: Column) -> Column:
    """Return the text after the last dot, or null if there is no dot."""
    return F.when(name.contains("."), F.substring_index(name, ".", -1))


def feed_kind(name: Column) -> Column:
    """Return the first of ``FEED_KINDS`` that follows an underscore in the name (case-insensitive), or null."""
    lower_name = F.lower(name)
    return F.coalesce(
        *(F.when(lower_name.contains(f"_{kind.lower()}"), kind) for kind in FEED_KINDS)
    )


def is_trigger(name: Column) -> Column:
    return feed_kind(name).isNotNull() & F.lower(name).contains(TRIGGER_EXTENSION)


def is_data_file(name: Column) -> Column:
    lower_name = F.lower(name)
    return (
        feed_kind(name).isNotNull()
        & lower_name.contains(DATA_EXTENSION)
        & ~lower_name.contains(TRIGGER_EXTENSION)
    )


def file_kind(name: Column) -> Column:
    """Return the feed kind for a data file, ``<kind>_TRG`` for a trigger file, and UNKNOWN otherwise."""
    kind = feed_kind(name)
    trigger_kind = F.concat(kind, F.lit("_TRG"))
    return (
        F.when(is_trigger(name), trigger_kind)
        .when(is_data_file(name), kind)
        .otherwise("UNKNOWN")
    )


def is_full_refresh(name: Column) -> Column:
    """Check whether the stem's second-to-last segment marks the file as a full refresh of the feed."""
    return F.upper(stem(name)).rlike(rf"(^|_){FULL_REFRESH_KIND}_[^_]*\z")


def feed_name(name: Column) -> Column:
    """Return the stem without its last two segments (kind and timestamp), or null if it has fewer than three."""
    return F.when(
        stem(name).rlike(_FEED_FILE_PATTERN),
        F.regexp_extract(stem(name), _FEED_FILE_PATTERN, 1),
    )


def parse_file_name(name: Column) -> Column:
    """Parse ``<feed>_<kind>_<yyyyMMddHHmmss>`` into ``feed_name``, ``name_kind`` and ``name_time``; null if invalid."""
    feed, kind, timestamp_str = (
        F.regexp_extract(stem(name), _FEED_FILE_PATTERN, group) for group in (1, 2, 3)
    )
    timestamp = compact_time(timestamp_str)
    parsed = F.struct(
        feed.alias("feed_name"), kind.alias("name_kind"), timestamp.alias("name_time")
    )
    return F.when(timestamp.isNotNull(), parsed)


def build_dated_key(prefix: str, timestamp: Column, name: Column) -> Column:
    """Build the storage key ``prefix/year/month/day/name``, without zero padding."""
    date_parts = (
        extract(timestamp).cast("string") for extract in (F.year, F.month, F.dayofmonth)
    )
    return F.concat_ws("/", F.lit(prefix), *date_parts, name)


def get_file_name_time(
    frequency: Column, boundary_date: Column, start: Column, end: Column, as_of: Column
) -> Column:
    """Return the timestamp used to render the date codes in a report's file name."""
    return (
        F.when(frequency.isin("month", "week") & (boundary_date == "beginning"), start)
        .when(frequency == "week", end)
        .when(frequency == "hour", as_of)
        .otherwise(day_start(as_of))
    )


def render_file_name(
    template: Column, timestamp: Column, period_start: Column
) -> Column:
    """Render a file name template: substitute the period's quarter, then the strftime codes from ``timestamp``."""
    percent_placeholder = F.lit("\0")
    name = F.replace(
        template, F.lit(QUARTER_TOKEN), F.quarter(period_start).cast("string")
    )
    name = F.replace(name, F.lit("%%"), percent_placeholder)
    for code, pattern in DATE_CODES.items():
        name = F.replace(
            name, F.lit(code), F.date_format(timestamp.cast("date"), pattern)
        )
    for code, extract in TIME_CODES.items():
        name = F.replace(
            name, F.lit(code), F.lpad(extract(timestamp).cast("string"), 2, "0")
        )
    return F.replace(name, percent_placeholder, F.lit("%"))


def with_suffix(name: Column, suffix: Column | str) -> Column:
    """Insert ``suffix`` before the last dot in the name, or append it if there is no dot."""
    base, ext = _split_extension(name)
    return F.concat(base, F.lit(suffix), ext)


def restatement_name(name: Column) -> Column:
    return with_suffix(name, RESTATEMENT_SUFFIX)


def next_version_name(name: Column) -> Column:
    """``sales.csv`` becomes ``sales_V1.csv``, and ``sales_V9.csv`` becomes ``sales_V10.csv``."""
    base, ext = _split_extension(name)
    version = F.regexp_extract(base, _VERSION_PATTERN, 1).try_cast("decimal(37,0)")
    unversioned = F.when(version.isNull(), base).otherwise(
        F.regexp_replace(base, _VERSION_PATTERN, "")
    )
    return F.concat(
        unversioned,
        F.lit("_V"),
        (F.coalesce(version, F.lit(0)) + 1).cast("string"),
        ext,
    )


def build_archive_key(archive_path: Column, name: Column) -> Column:
    """Build an exported file's archive key: the lowercased archive path followed by the unchanged file name."""
    return F.concat(F.lower(archive_path), name)


def build_record_url(base_url: str, record_id: Column) -> Column:
    """Build a record's portal URL. Returns null if the ID is null."""
    return F.concat(F.lit(base_url), record_id.cast("string"))


def _split_extension(name: Column) -> tuple[Column, Column]:
    return F.regexp_replace(name, _EXTENSION_PATTERN, ""), F.regexp_extract(
        name, _EXTENSION_PATTERN, 0
    )
