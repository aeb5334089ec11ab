"""Join a large, skewed DataFrame to a lookup table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest


def skew_join_key(key: str) -> Column:
    """Wrap a join key in a no-op expression so Spark can split skewed join partitions.

    Skew join optimisation applies only when a join reads two shuffles directly, and a table just
    grouped by the key would not be shuffled again. This expression hides the existing partitioning
    from the planner, forcing that shuffle. It adds no cost to a broadcast join.
    """
    return greatest(key, key)


def lookup_join(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup ``table`` with one row per key.

    Spark broadcasts the table if it is small enough, and otherwise splits the skewed partitions
    of the shuffle join.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return rows.join(
        table.withColumns({name: skew_join_key(name) for name in join_keys}),
        join_keys,
        how,
    )
