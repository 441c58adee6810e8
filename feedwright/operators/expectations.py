"""Models fitted on loaded data to detect anomalies that static rules miss."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.operators.joins import Lookup
from feedwright.storage.scratch import checkpoint

# Half-life of the exponential decay that weights each day when estimating a group's share.
_HALF_LIFE_DAYS = 180


def forecast_daily_counts(
    df: DataFrame,
    group_col: str,
    day: Column,
    training: tuple[date, date],
    horizon: tuple[date, date],
) -> DataFrame:
    """Return the ``actual`` and ``expected`` row counts for each group and ``day`` of the forecast horizon.

    All groups share one model, a linear trend times weekday seasonality, since most are too small to fit their
    own. Each group scales it by its recency-weighted share of rows. The model is fitted on the training period
    only, and only groups with rows in that period are forecast. Both date ranges include their end date.
    """
    start_date = training[0]
    train_days = (training[1] - start_date).days + 1
    last_offset = (horizon[1] - start_date).days
    counts = checkpoint(
        df.groupBy(
            group_col, F.date_diff(day, F.lit(start_date)).alias("offset")
        ).count()
    )
    history = counts.where(F.col("offset").between(0, train_days - 1))

    daily_totals = np.zeros(train_days)
    for offset, total in history.groupBy("offset").sum("count").collect():
        daily_totals[offset] = total
    baseline = _fit_weekday_trend(daily_totals, max(train_days, last_offset + 1))
    decay_weights = 0.5 ** ((train_days - np.arange(train_days)) / _HALF_LIFE_DAYS)

    weight = F.pow(0.5, (train_days - F.col("offset")) / _HALF_LIFE_DAYS)
    share = F.try_divide(
        F.sum(weight * F.col("count")), F.lit(float(decay_weights @ daily_totals))
    ).alias("share")
    calendar = (
        F.struct(
            F.lit(offset).alias("offset"),
            F.lit(start_date + timedelta(offset)).alias("day"),
            F.lit(float(baseline[offset])).alias("shape"),
        )
        for offset in range((horizon[0] - start_date).days, last_offset + 1)
    )
    return (
        history.groupBy(group_col)
        .agg(share)
        .select("*", F.inline(F.array(*calendar)))
        .join(counts, [group_col, "offset"], "left")
        .select(
            group_col,
            "day",
            F.coalesce("count", F.lit(0)).alias("actual"),
            (F.col("share") * F.col("shape")).alias("expected"),
        )
    )


def with_expected_amount(
    df: DataFrame, history: DataFrame, *, product: str, quantity: str, amount: str
) -> DataFrame:
    """Add ``expected_amount``: the row's quantity times the median unit price of its product in ``history``.

    Unseen products fall back to the median price across all products. Medians are robust to historical errors.
    """
    unit_price = F.try_divide(F.col(amount).cast("double"), F.col(quantity))
    valid_df = history.where(
        (F.col(amount) > 0) & (unit_price > 0) & (unit_price < float("inf"))
    )
    prices = Lookup(
        valid_df.groupBy(product).agg(
            F.percentile_approx(unit_price, 0.5, 1000).alias("_price")
        )
    )
    fallback_price = (
        prices.rows.agg(F.percentile_approx("_price", 0.5)).first()[0] or 1.0
    )
    expected = F.coalesce("_price", F.lit(fallback_price)) * F.col(quantity)
    return (
        prices.attach(df, [product])
        .withColumn("expected_amount", expected)
        .drop("_price")
    )


def _fit_weekday_trend(daily_totals: np.ndarray, num_days: int) -> np.ndarray:
    """Fit ``(intercept + slope * day) * weekday factor`` to daily totals and extrapolate to ``num_days`` days."""
    days = np.arange(num_days)
    observed_days = days[: len(daily_totals)]
    trend = np.ones(num_days)
    for _ in range(3):
        expected = np.bincount(observed_days % 7, trend[observed_days], minlength=7)
        weekday_factors = np.bincount(
            observed_days % 7, daily_totals, minlength=7
        ) / np.maximum(expected, 1e-9)
        scale = weekday_factors[observed_days % 7]
        (intercept, slope), *_ = np.linalg.lstsq(
            np.column_stack([scale, scale * observed_days]), daily_totals
        )
        trend = np.maximum(intercept + slope * days, 0.0)
    return trend * weekday_factors[days % 7]
