"""Wall-clock timestamp helpers. All timestamps are ``TIMESTAMP_NTZ``, so results are independent of session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reject year 0 and second 60 explicitly, because Spark would accept both.
_COMPACT_TIMESTAMP_PATTERN = r"^(?!0000)[0-9]{12}[0-5][0-9]\z"
_SPACED_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_COMPACT_FIELD_SLICES = ((1, 4), (5, 2), (7, 2), (9, 2), (11, 2), (13, 2))


def moment(value: datetime) -> Column:
    """Convert a datetime to a ``TIMESTAMP_NTZ`` literal. ``F.lit`` would interpret it in the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{value.replace(tzinfo=None).isoformat(sep=' ')}'")


def interval(duration: str) -> Column:
    """Build an interval literal from a duration such as ``"2 hours"``."""
    return F.expr(f"INTERVAL {duration}")


def compact_time(text: Column) -> Column:
    """Parse a 14-digit yyyyMMddHHmmss string. Returns null for other formats and invalid timestamps."""
    fields = (
        F.substring(text, start, length).cast("int")
        for start, length in _COMPACT_FIELD_SLICES
    )
    return F.when(
        text.rlike(_COMPACT_TIMESTAMP_PATTERN), F.try_make_timestamp_ntz(*fields)
    )


def parse_compact_or_spaced_time(text: Column) -> Column:
    """Parse a yyyyMMddHHmmss or yyyy-MM-dd HH:mm:ss string. Returns null for anything else."""
    return compact_time(
        F.when(
            text.rlike(_SPACED_TIMESTAMP_PATTERN), F.translate(text, "-: ", "")
        ).otherwise(text)
    )


def compact_time_between(text: Column, start: datetime, end: datetime) -> Column:
    """Build a coarse range filter on unparsed yyyyMMddHHmmss strings, which sort in chronological order.

    Unlike a filter on the parsed timestamp, this predicate is pushed down to the Parquet scan and prunes row groups.
    """
    lower_bound, upper_bound = (
        f"{bound.year:04d}{bound:%m%d%H%M%S}" for bound in (start, end)
    )
    return text.between(lower_bound, upper_bound)


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss, dropping fractional seconds."""
    return F.substring_index(timestamp.cast("string"), ".", 1)


def format_timestamp_label(timestamp: Column) -> Column:
    """Format a timestamp for safe use in names and IDs, e.g. 20240229T235959."""
    return F.translate(timestamp.cast("string"), " :-", "T")


def truncate_to_seconds(timestamp: Column) -> Column:
    return format_timestamp(timestamp).cast("timestamp_ntz")


def day_start(day: Column) -> Column:
    """Return midnight at the start of the day for a date or timestamp."""
    return day.cast("date").cast("timestamp_ntz")


def hour_start(timestamp: Column) -> Column:
    return F.timestamp_add("HOUR", F.hour(timestamp), day_start(timestamp))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (end - start).cast("decimal(20,6)")
