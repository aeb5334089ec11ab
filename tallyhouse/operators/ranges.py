"""Cover a batch's keys with a few ranges to enable Parquet data skipping.

Tables are sorted by key and new rows mostly have new keys, so a scan filtered by these ranges reads
about as much data as the batch contains, regardless of history size. Old keys are covered as well.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_trunc, expr, unix_micros

Ranges = list[tuple[int, int]]

MAX_RANGES = 64

# Ids that share this many leading bits are bucketed together before collecting to the driver.
_LEADING_BITS = 10

# The last microsecond of the year 9999.
_MAX_TIMESTAMP_MICROS = 253_402_300_799_999_999


def _covering_ranges(rows: DataFrame, value: Column, bucket: Column) -> Ranges:
    """Compute each bucket's min/max range and merge ranges across all but the widest gaps."""
    bounds = (
        rows.filter(value.isNotNull()).groupBy(bucket).agg(F.min(value), F.max(value))
    )
    ranges = sorted(row[1:] for row in bounds.collect())
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    split_points = sorted(indices_by_gap[: MAX_RANGES - 1])
    runs = zip([0, *split_points], [*split_points, len(ranges)], strict=True)
    return [(ranges[start][0], ranges[end - 1][1]) for start, end in runs if ranges]


def id_ranges(rows: DataFrame, column: str) -> Ranges:
    """Return ranges covering every value of an integer column."""
    bucket_width = f"pow(2, floor(log2(abs(double({column})) + 1)) - {_LEADING_BITS})"
    return _covering_ranges(
        rows, col(column), expr(f"floor({column} / {bucket_width}) * {bucket_width}")
    )


def time_ranges(rows: DataFrame, column: str) -> Ranges:
    """Return ranges in epoch microseconds covering every value of a timestamp column."""
    return _covering_ranges(rows, unix_micros(column), date_trunc("hour", column))


def time_ranges_from(start_micros: int) -> Ranges:
    """Return a single range covering all timestamps from ``start_micros`` onwards."""
    return [(start_micros, _MAX_TIMESTAMP_MICROS)]


def in_ranges(column: str, ranges: Ranges, literal_format: str = "{}L") -> Column:
    """Build a predicate matching any of the ranges. ``literal_format`` renders a bound as SQL."""
    template = f"{column} BETWEEN {literal_format} AND {literal_format}"
    return expr(" OR ".join(template.format(*bounds) for bounds in ranges) or "false")
