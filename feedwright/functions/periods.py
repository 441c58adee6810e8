"""Business calendars as column expressions, so one job can assign periods to a whole table of runs or orders.

A period is a struct of ``report_start_date`` and ``report_end_date``, both inclusive, with microsecond precision.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedwright.functions.columns import switch_case, without_codegen
from feedwright.functions.times import hour_start, interval, day_start, moment

FREQUENCIES = (
    "hour",
    "day",
    "week",
    "month",
    "quarter",
    "half_year",
    "year",
    "decade",
    "century",
)
WEEKDAYS = (
    "MONDAY",
    "TUESDAY",
    "WEDNESDAY",
    "THURSDAY",
    "FRIDAY",
    "SATURDAY",
    "SUNDAY",
)
START, END = BOUNDS = ("report_start_date", "report_end_date")

# Business hours. Hourly reports treat the time between closing and opening as a single overnight period.
OPENING_HOUR = 7
CLOSING_HOUR = 19
# Half-years begin in this month and six months later.
HALF_YEAR_MONTH = 4

_MONDAY = WEEKDAYS.index("MONDAY")
_FRIDAY = WEEKDAYS.index("FRIDAY")
_MONTHS_PER_PERIOD = {"month": 1, "quarter": 3, "half_year": 6, "year": 12}
# Frequency -> (length in years, anchor year in which one of its periods begins).
_MULTI_YEAR_PERIODS = {"decade": (10, 2000), "century": (100, 2001)}


class Period(NamedTuple):
    """A period whose bounds are known before the job starts. Both bounds are inclusive."""

    start: datetime
    end: datetime

    def as_column(self) -> Column:
        return F.struct(moment(self.start).alias(START), moment(self.end).alias(END))

    def holds(self, timestamp: Column) -> Column:
        return timestamp.between(moment(self.start), moment(self.end))


def explicit_period(start: datetime | None, end: datetime | None) -> Period | None:
    """Validate and return a period that overrides the calendar period, or None if neither bound is given."""
    if start is None and end is None:
        return None
    if start is None or end is None:
        raise ValueError("Give both bounds of the period or neither")
    if end < start:
        raise ValueError(f"The period ends ({end}) before it starts ({start})")
    return Period(start, end)


def get_containing_period(
    frequency: str, timestamp: Column, start_of_week: Column | str = "MONDAY"
) -> Column:
    """Return the period of the given frequency that contains ``timestamp``.

    Overnight hours form a single hourly period, and Friday to Sunday forms a single daily period.
    """
    day = timestamp.cast("date")
    if frequency == "hour":
        is_business_hour = F.hour(timestamp).between(OPENING_HOUR, CLOSING_HOUR - 1)
        return F.when(is_business_hour, _hour_period(timestamp)).otherwise(
            _overnight_period(timestamp)
        )
    if frequency == "day":
        days_since_friday = F.weekday(day) - _FRIDAY
        return F.when(
            days_since_friday >= 0,
            _period_of_days(F.date_sub(day, days_since_friday), 3),
        ).otherwise(_period_of_days(day, 1))
    if frequency == "week":
        weekday_indices = {name: F.lit(index) for index, name in enumerate(WEEKDAYS)}
        first_weekday = switch_case(
            F.upper(F.lit(start_of_week)), weekday_indices, "weekday"
        )
        return _period_of_days(
            F.date_sub(day, F.pmod(F.weekday(day) - first_weekday, F.lit(7))), 7
        )
    if frequency in _MULTI_YEAR_PERIODS:
        years, anchor_year = _MULTI_YEAR_PERIODS[frequency]
        start = F.add_months(
            F.trunc(day, "year"), -12 * F.pmod(F.year(day) - anchor_year, F.lit(years))
        )
        return _period_of_months(start, 12 * years)
    if frequency not in _MONTHS_PER_PERIOD:
        raise ValueError(f"Unknown frequency {frequency!r}; choose from {FREQUENCIES}")
    months = _MONTHS_PER_PERIOD[frequency]
    anchor_month = HALF_YEAR_MONTH if frequency == "half_year" else 1
    start = F.add_months(
        F.trunc(day, "month"), -F.pmod(F.month(day) - anchor_month, F.lit(months))
    )
    return _period_of_months(start, months)


def get_due_period(
    frequency: Column | str, as_of: Column, start_of_week: Column | str = "MONDAY"
) -> Column:
    """Return the reporting period for a run at ``as_of``.

    - hour: the clock hour two hours earlier, or the overnight period for runs in the hour after the opening hour.
    - day: the previous day, or Friday to Sunday for Monday runs.
    - week, month, half_year: the last completed period.
    - quarter: the quarter containing the date one month earlier, which may be incomplete.
    - year, decade, century: the current period.
    """
    if isinstance(frequency, Column):
        cases = {
            name: get_due_period(name, as_of, start_of_week) for name in FREQUENCIES
        }
        return without_codegen(switch_case(frequency, cases, "frequency"))
    run_date = as_of.cast("date")
    if frequency == "hour":
        lookback_time = as_of - interval("2 hours")
        return F.when(
            _is_overnight_report_run(as_of), _overnight_period(lookback_time)
        ).otherwise(_hour_period(lookback_time))
    if frequency == "day":
        num_days = F.when(F.weekday(run_date) == _MONDAY, 3).otherwise(1)
        return _period_of_days(F.date_sub(run_date, num_days), num_days)
    if frequency == "week":
        return get_containing_period(frequency, F.date_sub(run_date, 7), start_of_week)
    lookback_months = {"month": 1, "quarter": 1, "half_year": 6}.get(frequency, 0)
    return get_containing_period(frequency, F.add_months(run_date, -lookback_months))


def target_date(frequency: Column, as_of: Column, period_start: Column) -> Column:
    """Return the logical date of a run at ``as_of``."""
    run_date = as_of.cast("date")
    return (
        F.when(
            (frequency == "hour") & ~_is_overnight_report_run(as_of), hour_start(as_of)
        )
        .when(
            (frequency == "day") & (F.weekday(run_date) == _MONDAY), day_start(run_date)
        )
        .when(frequency == "week", day_start(F.date_sub(run_date, 7)))
        .when(frequency.isin("month", "quarter"), day_start(F.add_months(run_date, -1)))
        .otherwise(period_start)
    )


def ingest_window(cadence: str, timestamp: Column) -> Column:
    """Return ``window_start`` and ``window_end`` of the daily or hourly ingest window containing ``timestamp``.

    The end is exclusive and equals the start of the next window.
    """
    start, duration = {
        "daily": (day_start(timestamp), "1 day"),
        "hourly": (hour_start(timestamp), "1 hour"),
    }[cadence]
    return F.struct(
        start.alias("window_start"), (start + interval(duration)).alias("window_end")
    )


def _is_overnight_report_run(as_of: Column) -> Column:
    return F.hour(as_of) == OPENING_HOUR + 1


def _period_until(start: Column, next_start: Column) -> Column:
    return F.struct(
        start.alias(START), (next_start - interval("1 microsecond")).alias(END)
    )


def _period_of_days(start_date: Column, num_days: Column | int) -> Column:
    return _period_until(
        day_start(start_date), day_start(F.date_add(start_date, num_days))
    )


def _period_of_months(start_date: Column, num_months: int) -> Column:
    return _period_until(
        day_start(start_date), day_start(F.add_months(start_date, num_months))
    )


def _hour_period(timestamp: Column) -> Column:
    start = hour_start(timestamp)
    return _period_until(start, start + interval("1 hour"))


def _overnight_period(timestamp: Column) -> Column:
    """Return the overnight period that starts at the latest closing time at or before ``timestamp``."""
    closing_offset = interval(f"{CLOSING_HOUR} hours")
    closing_day = day_start(timestamp - closing_offset)
    return _period_until(
        closing_day + closing_offset,
        closing_day + interval(f"{24 + OPENING_HOUR} hours"),
    )
