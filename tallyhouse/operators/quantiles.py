"""Exact quantiles for groups of any size."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyhouse.operators.ordered import remaining_sum, running_sum, scan_groups


def exact_quantiles(
    rows: DataFrame, key: Sequence[str], value_col: str, **fractions: Fraction
) -> DataFrame:
    """Compute nearest-rank quantiles per key: rank ceil(q * n) of n values for each fraction q.

    Spark's built-in ``percentile`` collects a group's distinct values in one task. This builds a
    histogram instead and computes its cumulative counts across balanced range partitions.
    """
    count = col("count")
    histogram = scan_groups(
        rows.groupBy(*key, value_col).count(),
        key,
        [value_col],
        _reached=running_sum(count),
        _remaining=remaining_sum(count),
    )
    cumulative_count = col("_reached")
    group_size = cumulative_count + col("_remaining") - count
    quantiles = [
        F.min(
            when(
                cumulative_count * q.denominator >= group_size * q.numerator,
                col(value_col),
            )
        ).alias(name)
        for name, q in fractions.items()
    ]
    return histogram.groupBy(*key).agg(*quantiles)
