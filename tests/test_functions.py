"""Edge-case tests for the timestamp, reporting period, file name and value functions."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from feedwright.functions import names, periods, times, values
from feedwright.sources.triggers import parse_trigger_fields
from tests.support import frame

parse_datetime = datetime.fromisoformat
MICROSECOND = timedelta(microseconds=1)


def evaluate(spark, column_fn, inputs, data_type="string"):
    """Apply ``column_fn`` to each input and return a dict mapping inputs to results."""
    df = frame(spark, f"value {data_type}", [(value,) for value in inputs])
    return dict(df.select("value", column_fn(F.col("value"))).collect())


@pytest.mark.parametrize(
    ("frequency", "weekday", "as_of", "start", "next_start"),
    [
        ("half_year", "MONDAY", "2024-05-10", "2023-10-01", "2024-04-01"),
        ("half_year", "MONDAY", "2024-11-10", "2024-04-01", "2024-10-01"),
        ("half_year", "MONDAY", "2024-02-10", "2023-04-01", "2023-10-01"),
        ("quarter", "MONDAY", "2024-04-15", "2024-01-01", "2024-04-01"),
        ("quarter", "MONDAY", "2024-05-15", "2024-04-01", "2024-07-01"),
        ("month", "MONDAY", "2024-03-31", "2024-02-01", "2024-03-01"),
        ("week", "MONDAY", "2024-03-13", "2024-03-04", "2024-03-11"),
        ("week", "SUNDAY", "2024-03-13", "2024-03-03", "2024-03-10"),
        ("day", "MONDAY", "2024-03-11", "2024-03-08", "2024-03-11"),
        ("day", "MONDAY", "2024-03-12", "2024-03-11", "2024-03-12"),
        ("hour", "MONDAY", "2024-03-12 08:15", "2024-03-11 19:00", "2024-03-12 07:00"),
        ("hour", "MONDAY", "2024-03-12 09:15", "2024-03-12 07:00", "2024-03-12 08:00"),
        ("hour", "MONDAY", "2024-03-10 04:15", "2024-03-10 02:00", "2024-03-10 03:00"),
        ("year", "MONDAY", "2024-03-12", "2024-01-01", "2025-01-01"),
        ("decade", "MONDAY", "2029-12-31 23:59", "2020-01-01", "2030-01-01"),
        ("decade", "MONDAY", "2030-01-01", "2030-01-01", "2040-01-01"),
        ("century", "MONDAY", "2024-03-12", "2001-01-01", "2101-01-01"),
    ],
)
def test_due_period_bounds(spark, frequency, weekday, as_of, start, next_start):
    due_period = periods.get_due_period(
        F.lit(frequency), times.moment(parse_datetime(as_of)), F.lit(weekday)
    )
    assert tuple(spark.range(1).select(due_period).first()[0]) == (
        parse_datetime(start),
        parse_datetime(next_start) - MICROSECOND,
    )


def test_hourly_runs_cover_24_hours_without_overlap(spark):
    run_times = [datetime(2024, 3, 12, hour, 15) for hour in range(8, 21)]
    due_periods = sorted(
        evaluate(
            spark,
            lambda as_of: periods.get_due_period("hour", as_of),
            run_times,
            "timestamp_ntz",
        ).values()
    )
    assert all(
        later[0] - earlier[1] == MICROSECOND
        for earlier, later in zip(due_periods, due_periods[1:])
    )
    assert due_periods[-1][1] - due_periods[0][0] == timedelta(hours=24) - MICROSECOND


@pytest.mark.parametrize("frequency", periods.FREQUENCIES)
def test_containing_periods_have_no_gaps_or_overlaps(spark, frequency):
    timestamps = [
        datetime(2023, 12, 20) + timedelta(hours=hour) for hour in range(24 * 400)
    ]
    period_by_timestamp = evaluate(
        spark,
        lambda timestamp: periods.get_containing_period(frequency, timestamp),
        timestamps,
        "timestamp_ntz",
    )
    assert all(
        start <= timestamp <= end
        for timestamp, (start, end) in period_by_timestamp.items()
    )
    distinct_periods = sorted(set(period_by_timestamp.values()))
    assert all(
        later[0] - earlier[1] == MICROSECOND
        for earlier, later in zip(distinct_periods, distinct_periods[1:])
    )


def test_rejects_unknown_frequency_and_missing_period_bound(spark):
    with pytest.raises(SparkRuntimeException, match="Unknown frequency: fortnight"):
        evaluate(
            spark,
            lambda frequency: periods.get_due_period(
                frequency, times.moment(parse_datetime("2024-01-01"))
            ),
            ["fortnight"],
        )
    with pytest.raises(ValueError, match="both bounds"):
        periods.explicit_period(parse_datetime("2024-01-01"), None)


def test_parses_only_valid_14_digit_timestamps(spark):
    valid_cases = {
        "20240229235959": parse_datetime("2024-02-29 23:59:59"),
        "20240310023000": parse_datetime("2024-03-10 02:30"),
    }
    invalid_inputs = [
        "20230229000000",
        "20240101240000",
        "20240101000060",
        "00000101000000",
        "20240101",
        "20240101000000\n",
    ]
    expected = valid_cases | dict.fromkeys(
        [*invalid_inputs, " 20240101000000", "2024-01-01 00:00:00", "", None]
    )
    assert evaluate(spark, times.compact_time, expected) == expected


def test_file_kind_is_derived_from_file_name(spark):
    expected = {
        "ORDER_LINES_DATA_20240301123045.dat": "DATA",
        "ORDER_LINES_adhoc_20240302010000.TRG": "ADHOC_TRG",
        "ORDER_LINES_RECON_1.dat.trg.bak": "RECON_TRG",
        "ORDER_LINES_DATAFIX_RECON_1.dat": "DATA",
        "ORDER_LINES_DATA_notes.txt": "UNKNOWN",
        "ORDERS.dat": "UNKNOWN",
    }
    assert evaluate(spark, names.file_kind, expected) == expected


def test_full_refresh_is_detected_from_second_to_last_name_segment(spark):
    expected = {
        "A_ADHOC_1.dat": True,
        "adhoc_1.dat": True,
        "A_ADHOC_DATA_1.dat": False,
        "A_DATA_1.b_adhoc_2": False,
    }
    assert evaluate(spark, names.is_full_refresh, expected) == expected


def test_version_and_restatement_names(spark):
    expected_versions = {
        "sales.csv": "sales_V1.csv",
        "sales_V9.csv": "sales_V10.csv",
        "sales_V007": "sales_V8",
        "sales_NOV2024.csv": "sales_NOV2024_V1.csv",
        "a_V1.2024.csv": "a_V1.2024_V1.csv",
    }
    assert (
        evaluate(spark, names.next_version_name, expected_versions) == expected_versions
    )
    expected_restatements = {
        "sales.csv": "sales_RESTATE.csv",
        "a.b.csv": "a.b_RESTATE.csv",
        "sales": "sales_RESTATE",
    }
    assert (
        evaluate(spark, names.restatement_name, expected_restatements)
        == expected_restatements
    )


def test_file_name_templates_match_strftime(spark):
    timestamp = parse_datetime("2024-03-10 02:05:09")
    template = "%Y%y%m%d_%j_%b_%B_%a_%A_%H%M%S_100%%_%%Y"
    rendered = evaluate(
        spark,
        lambda template_col: names.render_file_name(
            template_col,
            times.moment(timestamp),
            times.moment(parse_datetime("2023-10-01")),
        ),
        [template, "Q%QUARTERNUM%d"],
    )
    assert rendered == {template: timestamp.strftime(template), "Q%QUARTERNUM%d": "Q4d"}


def test_parses_only_valid_numeric_strings(spark):
    valid_cases = {
        ".5": 0.5,
        "1.": 1.0,
        "1e1": 10.0,
        " +3 ": 3.0,
        "-INF": float("-inf"),
        "Infinity": float("inf"),
    }
    expected = valid_cases | dict.fromkeys(
        ["NaN", "1d", "1f", "0x1p3", "1,000", "1\n", "\t1", "٣", ".", "", None]
    )
    assert evaluate(spark, values.number, expected) == expected


def test_floats_are_formatted_without_unnecessary_scientific_notation(spark):
    expected = {
        value: repr(value) for value in (12345678.9, 1e7, -2.5e15, 0.0005, 30.0, 0.1)
    }
    assert (
        evaluate(
            spark,
            lambda value: values.format_value(value, DoubleType()),
            expected,
            "double",
        )
        == expected
    )


def test_trigger_fields_are_parsed_by_header_name(spark):
    # The malformed trigger files are synthetic test data.
    expected = {
        "﻿Extract_End_DateTime|Run_Number\r\n20240229000000|42\r\n0|43": (
            42,
            None,
            parse_datetime("2024-02-29"),
        ),
        "Run_Number|Extract_Begin_DateTime\n\nn/a|20240229000000\n": (
            None,
            parse_datetime("2024-02-29"),
            None,
        ),
        "Run_Number|Extract_Begin_DateTime\n7": (7, None, None),
        "Run_Number\n": (None, None, None),
        "": (None, None, None),
    }
    parsed = evaluate(
        spark, lambda text: F.struct(*parse_trigger_fields(text).values()), expected
    )
    assert {text: tuple(fields) for text, fields in parsed.items()} == expected
