"""Tests for revising loaded or reported data: history, released rows, skipped periods and stale reports."""

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from feedwright.definitions.datasets import Field
from feedwright.dispensing.sales import top_regions, top_regions_between
from feedwright.functions.periods import END, START, Period
from feedwright.plans.loading import load
from feedwright.storage.tables import Table
from tests.support import assert_same_rows, dataset, frame

SALES = "region string, product_category string, sales_amount decimal(18,2), order_id bigint, order_date string"
BOUNDS_SCHEMA = f"{START} timestamp_ntz, {END} timestamp_ntz"


def period_until(start, next_start):
    return Period(start, next_start - timedelta(microseconds=1))


def test_period_bounds_need_not_align_to_hours(spark):
    timestamps = [
        datetime(2024, 3, 10) + timedelta(seconds=599.9 * step) for step in range(40)
    ]
    sales_df = frame(
        spark,
        SALES,
        [
            ("North", "Tea", Decimal(2**n), n, f"{t:%Y%m%d%H%M%S}")
            for n, t in enumerate(timestamps)
        ],
    )
    periods = [
        Period(timestamps[start], timestamps[end])
        for start, end in ((0, 39), (1, 2), (3, 30), (10, 10), (6, 12))
    ]
    assert_same_rows(
        top_regions_between(sales_df, frame(spark, BOUNDS_SCHEMA, periods)),
        top_regions(sales_df, periods),
    )
