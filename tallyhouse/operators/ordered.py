"""Running sums and previous/next value lookups within groups of any size.

A window partitioned by key sorts all rows of a hot key in one task. Instead, rows are first range
partitioned by ``(key, order)`` into blocks of similar size, so a hot key spans many blocks. Windows
run per key within each block, and the carry from that key's other blocks is applied afterwards.

Only the key of a block's first row can have started in an earlier block. The number of carry rows
is therefore at most twice the number of blocks for any input, so they are safe to broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from tallyhouse.scratch import materialize

# ``monotonically_increasing_id`` stores the row index within a partition in its low 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


@dataclass(frozen=True)
class Scan:
    """A prefix scan over an ordered group. Create one with the four factory functions below."""

    value: Column
    is_sum: bool
    backward: bool

    def accumulate(
        self,
        value: Column,
        partition_cols: Sequence[str],
        order: Sequence[str],
        end: int,
    ) -> Column:
        """Return a cumulative window expression whose frame ends at row offset ``end``."""
        direction = desc if self.backward else asc
        window = Window.partitionBy(*partition_cols).orderBy(*map(direction, order))
        aggregate = F.sum(value) if self.is_sum else last(value, ignorenulls=True)
        return aggregate.over(window.rowsBetween(Window.unboundedPreceding, end))

    def summarize(self, order: Sequence[str]) -> Column:
        """Return the aggregate that a block carries over to subsequent blocks in scan order."""
        if self.is_sum:
            return F.sum(self.value)
        last_by = min_by if self.backward else max_by
        return last_by(self.value, when(self.value.isNotNull(), struct(*order)))

    def combine(self, local: Column, carry: Column) -> Column:
        return (
            local + coalesce(carry, lit(0)) if self.is_sum else coalesce(local, carry)
        )


def running_sum(value: Column) -> Scan:
    """Sum a non-null value from the group's first row through the current row."""
    return Scan(value, is_sum=True, backward=False)


def remaining_sum(value: Column) -> Scan:
    """Sum a non-null value from the current row through the group's last row."""
    return Scan(value, is_sum=True, backward=True)


def previous_non_null(value: Column) -> Scan:
    """Look up the nearest non-null value before the current row in the group."""
    return Scan(value, is_sum=False, backward=False)


def next_non_null(value: Column) -> Scan:
    """Look up the nearest non-null value after the current row in the group."""
    return Scan(value, is_sum=False, backward=True)


def _range_partition(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range partition and materialize rows so the sampled boundaries stay fixed across passes."""
    return materialize(
        rows.repartitionByRange(*key, *order)
        .sortWithinPartitions(*key)
        .withColumn("_block", spark_partition_id())
        .withColumn(
            "_opens", monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) == 0
        )
    )


def scan_groups(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add a column per scan. ``key`` must be non-null and ``order`` unique within each key."""
    blocks = _range_partition(rows, key, order)
    partition_cols = ["_block", *key]
    carry_cols = [
        scan.accumulate(col(name), key, ["_block"], end=-1).alias(name)
        for name, scan in scans.items()
    ]
    carries = (
        blocks.join(
            broadcast(blocks.filter("_opens").select(*key)), list(key), "left_semi"
        )
        .groupBy(*partition_cols)
        .agg(*[scan.summarize(order).alias(name) for name, scan in scans.items()])
        .select(*partition_cols, struct(*carry_cols).alias("_carried"))
    )
    local_cols = {
        name: scan.accumulate(
            scan.value, partition_cols, order, end=0 if scan.is_sum else -1
        )
        for name, scan in scans.items()
    }
    combined_cols = [
        scan.combine(col(name), col(f"_carried.{name}")).alias(name)
        for name, scan in scans.items()
    ]
    joined = blocks.withColumns(local_cols).join(
        broadcast(carries), partition_cols, "left"
    )
    return joined.select(*rows.columns, *combined_cols)
