"""Cube aggregation with sums and exact distinct counts."""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnotnull,
    lag,
    lit,
    row_number,
    struct,
    when,
)


def _rollups(dimensions: Sequence[str]) -> list[tuple[list[str], int]]:
    """Return (sort order, minimum prefix length) pairs covering each grouping set exactly once."""
    rollups = [([], 0)]
    for name in dimensions:
        appended = [([*order, name], min_length) for order, min_length in rollups]
        prepended = [
            ([name, *order[:-1]], min_length + 1)
            for order, min_length in rollups
            if len(order) > min_length
        ]
        rollups = appended + prepended
    return rollups


def cube_with_distinct(
    rows: DataFrame, dimensions: Sequence[str], distinct_col: str, **measures: Column
) -> DataFrame:
    """Build a cube with the sum of each measure and the ``distinct_count`` of ``distinct_col``.

    Rolled-up dimensions are null. Spark's ``cube`` would buffer and shuffle every distinct value
    once per cell it belongs to. Instead, the finest-grained cells, of which each value has few, are
    partitioned by that value and sorted. A value is then counted towards a coarser cell at the row
    where that cell's dimensions change. Six sort orders cover the sixteen grouping sets of four
    dimensions; they reuse one shuffle, and each task holds only one sort and the per-cell totals.
    """
    totals = [F.sum(name).alias(name) for name in measures]
    base_cells = (
        rows.withColumns(measures).groupBy(distinct_col, *dimensions).agg(*totals)
    )

    def build_rollup(order: list[str], min_length: int) -> DataFrame:
        window = Window.partitionBy(distinct_col).orderBy(*order or [distinct_col])
        changes = [~lag(name).over(window).eqNullSafe(col(name)) for name in order]
        is_first = list(
            accumulate(changes, or_, initial=row_number().over(window) == 1)
        )
        # A null dimension maps to the rolled-up cell, where the value is already counted.
        is_non_null = list(accumulate(map(isnotnull, order), and_, initial=lit(True)))
        prefix_lengths = {
            f"_first_{length}": length for length in range(min_length, len(order) + 1)
        }

        def build_cell(count_col: str) -> Column:
            grouping_set = order[: prefix_lengths[count_col]]
            dimension_cols = [
                when(lit(name in grouping_set), col(name)).alias(name)
                for name in dimensions
            ]
            return struct(*dimension_cols, col(count_col).alias("distinct_count"))

        return (
            base_cells.withColumns(
                {
                    name: is_first[n] & is_non_null[n]
                    for name, n in prefix_lengths.items()
                }
            )
            .groupBy(*dimensions)
            .agg(*totals, *[count_if(name).alias(name) for name in prefix_lengths])
            .select(*measures, inline(array(*map(build_cell, prefix_lengths))))
        )

    partial_totals = reduce(
        DataFrame.union, [build_rollup(*rollup) for rollup in _rollups(dimensions)]
    )
    return partial_totals.groupBy(*dimensions).agg(
        *totals, F.sum("distinct_count").alias("distinct_count")
    )
