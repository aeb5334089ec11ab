"""Sums over a trailing time window within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    sequence,
    unix_micros,
)

from tallyhouse.functions.times import MICROS_PER_SECOND

_WINDOWS_PER_BUCKET = 12


def trailing_sums(
    rows: DataFrame, key: Sequence[str], time_col: str, seconds: int, **values: Column
) -> DataFrame:
    """Sum each value over the trailing ``seconds`` (inclusive), per key and distinct timestamp.

    Rows are pre-aggregated by timestamp, then split into time buckets so one key can span several
    tasks. Rows near the end of a bucket are replicated into the next to cover its lookback window.
    """
    window_micros = seconds * MICROS_PER_SECOND
    micros = col("_micros")
    bucket_width = window_micros * _WINDOWS_PER_BUCKET
    source_bucket = floor(micros / bucket_width)
    last_bucket = floor((micros + window_micros) / bucket_width)
    window = Window.partitionBy(*key, "_slice").orderBy("_micros")

    def cumulative_sum(name: str, offset: int) -> Column:
        frame = window.rangeBetween(Window.unboundedPreceding, offset)
        return coalesce(F.sum(name).over(frame), lit(0))

    # Spark recomputes a sliding frame for each row, but evaluates two cumulative sums in one pass.
    sums = {
        name: cumulative_sum(name, 0) - cumulative_sum(name, -window_micros - 1)
        for name in values
    }
    return (
        rows.groupBy(*key, time_col)
        .agg(*[F.sum(value).alias(name) for name, value in values.items()])
        .withColumn("_micros", unix_micros(time_col))
        .withColumn("_slice", explode(sequence(source_bucket, last_bucket)))
        .withColumns(sums)
        .filter(col("_slice") == source_bucket)
        .drop("_micros", "_slice")
    )
