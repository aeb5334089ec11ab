"""Set membership tests that avoid shuffling the input rows where possible.

Integer ids are packed into bitmaps of 64-bit words. Sequential ids take about one bit each per set,
so tens of millions still fit under Spark's broadcast threshold. Larger sets fall back to a shuffle
join whose skewed partitions are split.

Spark estimates an uncomputed set to be as large as its source column, and may shuffle all the rows
before runtime statistics are available. Materializing the set to scratch storage first (``settle``)
makes its actual size known when the join is planned.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, expr, lit, shiftright, when

from tallyhouse.operators.joins import lookup_join, skew_join_key
from tallyhouse.scratch import materialize


def _word(column: str) -> Column:
    return shiftright(column, 6)


def _bit_mask(column: str) -> Column:
    return expr(f"shiftleft(1L, int({column} & 63))")


def _build_bitmaps(entries: DataFrame, column: str, **conditions: Column) -> DataFrame:
    """Build a bitmap of matching ids for each named condition, with one row per ``_word``."""
    aggregates = [
        bit_or(when(condition, _bit_mask(column))).alias(name)
        for name, condition in conditions.items()
    ]
    return entries.groupBy(_word(column).alias("_word")).agg(*aggregates)


def _is_bit_set(bitmap_col: str, column: str) -> Column:
    return coalesce(_bit_mask(column).bitwiseAND(col(bitmap_col)), lit(0)) != 0


def with_membership_flags(
    rows: DataFrame,
    entries: DataFrame,
    column: str,
    how: str = "left",
    **conditions: Column,
) -> DataFrame:
    """Add a flag per named condition indicating whether the row's id has a matching entry.

    An inner join may drop rows that match no condition. The bitmaps are materialized eagerly.
    """
    bitmaps = materialize(_build_bitmaps(entries, column, **conditions))
    joined = lookup_join(rows.withColumn("_word", _word(column)), bitmaps, "_word", how)
    return joined.withColumns(
        {name: _is_bit_set(name, column) for name in conditions}
    ).drop("_word")


def with_label(
    rows: DataFrame, entries: DataFrame, column: str, label: str, settle: bool = False
) -> DataFrame:
    """Return the rows whose id occurs in ``entries``, adding the maximum ``label`` for that id.

    Each label value gets its own bitmap, so this is best suited to low-cardinality labels.
    """
    partitioned = entries.withColumn("_word", _word(column)).repartition("_word")
    max_labels = partitioned.groupBy("_word", column).agg(F.max(label).alias(label))
    bitmaps = max_labels.groupBy("_word", label).agg(
        bit_or(_bit_mask(column)).alias("_bits")
    )
    bitmaps = materialize(bitmaps) if settle else bitmaps
    return filter_by_bitmap(rows, bitmaps, column, "inner").drop("_word", "_bits")


def build_id_bitmap(entries: DataFrame, column: str) -> DataFrame:
    """Build a bitmap of a column's ids. Once materialized, its size is known for join planning."""
    return _build_bitmaps(entries, column, _bits=lit(True))


def filter_by_bitmap(
    rows: DataFrame, bitmap: DataFrame, column: str, how: str = "left_semi"
) -> DataFrame:
    """Keep ``rows`` whose id is in a :func:`build_id_bitmap` result; ``left_anti`` inverts this."""
    return rows.join(
        bitmap,
        (_word(column) == skew_join_key("_word")) & _is_bit_set("_bits", column),
        how,
    )


def build_key_filter(
    other: DataFrame, *key: str, settle: bool = False
) -> Callable[[DataFrame, str], DataFrame]:
    """Build a semi-/anti-join function over the keys of ``other``, materialized if ``settle``."""
    keys = other.select(*key)
    is_bigint_key = [dtype for _, dtype in keys.dtypes] == ["bigint"]
    key_set = build_id_bitmap(keys, *key) if is_bigint_key else keys.distinct()
    key_set = materialize(key_set) if settle else key_set
    if is_bigint_key:
        return lambda rows, how: filter_by_bitmap(rows, key_set, *key, how)
    return lambda rows, how: lookup_join(rows, key_set, key, how)


def semi_join(rows: DataFrame, other: DataFrame, *key: str) -> DataFrame:
    """Return the ``rows`` whose key occurs in ``other``. The key may be skewed on both sides."""
    return build_key_filter(other, *key)(rows, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, *key: str) -> DataFrame:
    """Return the ``rows`` with no matching key in ``other``, the inverse of :func:`semi_join`."""
    return build_key_filter(other, *key)(rows, "left_anti")
