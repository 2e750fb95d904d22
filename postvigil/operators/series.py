"""Time series helpers. Inputs have one row per key and period, so the date range bounds every window's size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def fill_missing_periods(
    series: DataFrame,
    keys: Sequence[str],
    period_col: str,
    step_days: int,
    first_period: Column | None = None,
    last_period: Column | None = None,
) -> DataFrame:
    """Add a row of nulls for each missing period per key, by default between that key's first and last period."""
    window = Window.partitionBy(*keys).orderBy(period_col)
    period = F.col(period_col)
    start = (
        period
        if first_period is None
        else F.when(F.row_number().over(window) == 1, first_period).otherwise(period)
    )
    end = F.coalesce(
        F.date_sub(F.lead(period).over(window), step_days),
        period if last_period is None else last_period,
    )
    spans = series.withColumns({"_start": F.unix_date(start), "_end": F.unix_date(end)})
    days = spans.withColumn(
        "_day", F.explode(F.sequence("_start", "_end", F.lit(step_days)))
    )
    date = F.date_from_unix_date("_day")
    value_cols = [name for name in series.columns if name not in (*keys, period_col)]
    return days.select(
        *keys,
        date.alias(period_col),
        *(F.when(date == period, F.col(c)).alias(c) for c in value_cols),
    )


def days_window(
    keys: Sequence[str], period_col: str, start: int, end: int
) -> WindowSpec:
    """Return a per-key range window from ``start`` to ``end`` calendar days relative to the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date(period_col))
        .rangeBetween(start, end)
    )


def rolling_ratio(numerator: str, denominator: str, window: WindowSpec) -> Column:
    """Divide the sum of ``numerator`` by the sum of ``denominator`` over ``window``; null if the latter is 0."""
    return F.try_divide(F.sum(numerator).over(window), F.sum(denominator).over(window))
