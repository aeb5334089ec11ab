"""As-of joins: match each row to the latest series entry at or before its timestamp.

``series`` holds entries for each ``by`` key, each effective from its ``since`` timestamp. The
lookback is unbounded. Rows that precede their key's first entry get nulls.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lead,
    least,
    sequence,
    struct,
    to_date,
    xxhash64,
)

from tallyhouse.operators.ordered import previous_non_null, scan_groups


def asof_by_day(
    rows: DataFrame, at: Column, series: DataFrame, by: str, since: str
) -> DataFrame:
    """As-of join to a series with a few entries per day and unique timestamps per key.

    Each entry is exploded to every day on which it is effective. This turns the lookup into a hash
    join on the day and avoids shuffling and sorting ``rows``.
    """
    window = Window.partitionBy(by).orderBy(since)
    last_day = series.agg(F.max(to_date(since))).scalar()
    intervals = (
        series.withColumn("_until", lead(since).over(window))
        .withColumn("_last_day", coalesce(to_date("_until"), last_day))
        .withColumn("_span_day", explode(sequence(to_date(since), "_last_day")))
        .withColumnRenamed(by, "_series")
    )
    dated_rows = rows.withColumns({"_at": at, "_day": least(to_date(at), last_day)})
    join_condition = expr(
        f"{by} = _series AND _day = _span_day "
        f"AND {since} <= _at AND (_until IS NULL OR _at < _until)"
    )
    return dated_rows.join(intervals, join_condition, "left").drop(
        "_at", "_day", "_series", "_span_day", "_until", "_last_day"
    )


def asof_by_merge(
    rows: DataFrame, at: Column, series: DataFrame, by: str, since: str
) -> DataFrame:
    """As-of join to a series of any size, breaking ties by the greatest entry in column order.

    Both sides are unioned and sorted in balanced range partitions, so each row is matched against
    only one entry even when a ``by`` key is skewed on both sides.
    """
    entry = struct(*[name for name in series.columns if name != by])
    entries = series.select(by, col(since).alias("_time"), entry.alias("_entry"))
    timeline = (
        rows.withColumn("_time", at)
        .unionByName(entries, allowMissingColumns=True)
        .withColumn("_is_row", col("_entry").isNull())
        # Add a salt so rows with the same timestamp can be split across partitions.
        .withColumn("_salt", xxhash64(*rows.columns))
    )
    order = ["_time", "_is_row", "_entry", "_salt"]
    matched = scan_groups(
        timeline, [by], order, _found=previous_non_null(col("_entry"))
    )
    return matched.filter("_is_row").select(*rows.columns, "_found.*")
