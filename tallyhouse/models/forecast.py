"""Forecast one week of hourly purchase counts per currency."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    pmod,
    sqrt,
    timestamp_add,
    try_divide,
    when,
)

from tallyhouse import period
from tallyhouse.functions import rules
from tallyhouse.functions.times import count_hour_boundaries
from tallyhouse.sources.dataset import open_dataset

HOURS_PER_WEEK = 7 * 24

# Exponential decay factor per week of age, used to weight history in the seasonal profile.
WEEKLY_DECAY = 0.8


def _aggregate_by_hour_of_week(transactions: DataFrame, start: datetime) -> DataFrame:
    """Count purchases by currency and hour of week: weighted history, last two weeks and actuals."""
    hour_offset = count_hour_boundaries(lit(start), "created_at")
    weeks_back = -floor(hour_offset / HOURS_PER_WEEK)
    observed = (
        transactions.filter(
            rules.is_purchase() & col("currency").isin(*rules.CURRENCIES)
        )
        .groupBy("currency", pmod(hour_offset, lit(HOURS_PER_WEEK)).alias("hour"))
        .agg(
            F.sum(when(weeks_back > 0, WEEKLY_DECAY**weeks_back)).alias("history"),
            count_if(weeks_back == 2).alias("week_before"),
            count_if(weeks_back == 1).alias("last_week"),
            count_if(weeks_back == 0).alias("actual_count"),
        )
    )
    grid = transactions.sparkSession.range(HOURS_PER_WEEK, numPartitions=1).select(
        explode(lit(list(rules.CURRENCIES))).alias("currency"), col("id").alias("hour")
    )
    return grid.join(observed, ["currency", "hour"], "left").fillna(0)


def forecast_week(transactions: DataFrame, start: datetime) -> DataFrame:
    """Forecast the weekly total and distribute it across hours. ``start`` must be on the hour.

    Each hour's share averages two estimates: its historical hour-of-week share, which is specific
    but noisy, and the product of its day-of-week and hour-of-day shares, which is smooth but misses
    interactions between day and hour.
    """

    def window_sum(column: str, *partition_cols: Column) -> Column:
        return F.sum(column).over(Window.partitionBy("currency", *partition_cols))

    def historical_share(*partition_cols: Column) -> Column:
        return try_divide(window_sum("history", *partition_cols), window_sum("history"))

    hour = col("hour")
    hour_of_week_share = try_divide("history", window_sum("history"))
    seasonality = (
        hour_of_week_share
        + historical_share(floor(hour / 24)) * historical_share(hour % 24)
    ) / 2
    # Damp the trend: assume last week's growth continues at about half the rate.
    growth = coalesce(
        sqrt(try_divide(window_sum("last_week"), window_sum("week_before"))), lit(1)
    )
    forecast = window_sum("last_week") * growth * seasonality
    return (
        _aggregate_by_hour_of_week(transactions, start)
        .repartition("currency")
        .select(
            timestamp_add("HOUR", hour, lit(start)).alias("dt"),
            "currency",
            "actual_count",
            coalesce(forecast, lit(0.0)).alias("forecast_count"),
        )
    )


def hourly_volume_forecast(
    spark: SparkSession, data_dir: str, start: datetime = period.TRAINING_CUTOFF
) -> DataFrame:
    """Return forecast and actual hourly purchase counts per currency for the week from ``start``."""
    return forecast_week(open_dataset(spark, data_dir).clean, start)
