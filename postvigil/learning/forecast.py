"""Daily post volume forecasting per community."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postvigil.functions import utc
from postvigil.functions.columns import zero_if_null
from postvigil.operators.groups import sum_per_key
from postvigil.operators.series import fill_missing_periods
from postvigil.operators.sizing import materialize

# Pseudocount, in posts per weekday, that shrinks the weekday seasonality factors towards 1.
SEASONALITY_PRIOR = 20

# Volume spikes are not predictive, so cap daily counts at this multiple of a busy day's count (the percentile + 1).
MAX_BUSY_DAYS, BUSY_PERCENTILE = 3, 0.9


def backtest(
    posts: DataFrame, test_days: int = 14, half_life_days: float = 28
) -> DataFrame:
    """Hold out the archive's last ``test_days`` and return their forecasts alongside the ``actual`` counts.

    The ``forecast`` is a community's recent level times a weekday seasonality factor. The level is an exponentially
    weighted mean with half-life ``half_life_days``. Seasonality is pooled across communities, as most are too small
    to estimate their own. The seasonal naive ``baseline`` is the same weekday's count in the last training week.
    """
    daily_counts = materialize(
        posts.groupBy("subreddit", utc.day().alias("day")).agg(
            F.count("*").alias("posts")
        )
    )
    start, end = (
        F.lit(day).cast("date")
        for day in daily_counts.agg(F.min("day"), F.max("day")).first()
    )
    train_end = F.date_sub(end, test_days)
    # Include the test days in the calendar, without their counts, so that every weekday has a row.
    calendar = fill_missing_periods(
        daily_counts.filter(F.col("day") <= train_end),
        ["subreddit"],
        "day",
        1,
        start,
        end,
    )
    weekday_stats = _aggregate_by_weekday(
        calendar.fillna(0), F.datediff(train_end, "day"), half_life_days
    )

    factor = F.col("factor")
    level = _sum_over("recent_posts", "subreddit") / _sum_over(
        F.col("recent_days") * factor, "subreddit"
    )
    forecasts = (
        weekday_stats.join(_weekday_seasonality(weekday_stats), "weekday")
        .withColumn("forecast", level * factor)
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(test_days))))
        .withColumn("day", F.date_add(train_end, "ahead"))
        .filter(F.weekday("day") == F.col("weekday"))
    )
    return (
        forecasts.select("subreddit", "day", "baseline", "forecast")
        .join(daily_counts, ["subreddit", "day"], "left")
        .select(
            "subreddit",
            "day",
            zero_if_null("posts").alias("actual"),
            "baseline",
            "forecast",
        )
    )


def _aggregate_by_weekday(
    calendar: DataFrame, age_days: Column, half_life_days: float
) -> DataFrame:
    """Aggregate training posts and days per community and weekday: totals, time-decayed totals and the baseline."""
    train_posts = F.when(age_days >= 0, F.col("posts"))
    busy_day_posts = (
        F.percentile(train_posts, BUSY_PERCENTILE).over(Window.partitionBy("subreddit"))
        + 1
    )
    decay_weight = F.when(age_days >= 0, F.pow(0.5, age_days / half_life_days))
    capped_counts = calendar.withColumn(
        "usual", F.least("posts", MAX_BUSY_DAYS * busy_day_posts)
    )
    return capped_counts.groupBy("subreddit", F.weekday("day").alias("weekday")).agg(
        F.sum("usual").alias("posts"),
        F.count(train_posts).alias("days"),
        F.sum(F.col("usual") * decay_weight).alias("recent_posts"),
        F.sum(decay_weight).alias("recent_days"),
        zero_if_null(F.sum(F.when(age_days < 7, train_posts))).alias("baseline"),
    )


def _weekday_seasonality(weekday_stats: DataFrame) -> DataFrame:
    """Return one row per weekday with its seasonality ``factor`` relative to an average day."""
    expected = F.col("days") * _sum_over("posts") / _sum_over("days")
    factor = (F.col("posts") + SEASONALITY_PRIOR) / (expected + SEASONALITY_PRIOR)
    totals = sum_per_key(weekday_stats.select("weekday", "posts", "days"), ["weekday"])
    return totals.select("weekday", factor.alias("factor"))


def _sum_over(value: Column | str, *partition_cols: str) -> Column:
    return F.sum(value).over(Window.partitionBy(*partition_cols))
