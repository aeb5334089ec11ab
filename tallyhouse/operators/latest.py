"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number


def latest_by_key(
    rows: DataFrame, key: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Return the top row per key by the ``precedence`` SQL expressions, descending, nulls last.

    Spark rewrites the row number filter as a group limit that also runs before the shuffle. Each
    input task therefore shuffles one row per key regardless of the number of duplicates, and
    columns that the caller does not use are pruned from the scan.
    """
    window = Window.partitionBy(*key).orderBy(
        *[F.expr(expr).desc() for expr in precedence]
    )
    ranked = rows.withColumn("_place", row_number().over(window))
    return ranked.filter("_place = 1").drop("_place")
