"""Validate and deduplicate raw records to produce clean transactions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyhouse.core.directories import filter_real_users
from tallyhouse.functions import rules
from tallyhouse.operators.latest import latest_by_key
from tallyhouse.warehouse.tables import EXPORT_ORDER


def is_complete() -> Column:
    """Check that the row has a user id, all required text fields and a non-zero amount."""
    return col("user_id").isNotNull() & rules.has_required_text() & (col("amount") != 0)


def filter_valid_transactions(raw_df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Keep complete records from real users. Failed and negative transactions are valid."""
    return filter_real_users(raw_df.filter(is_complete()), users_df)


def clean_rows(
    raw_df: DataFrame, users_df: DataFrame, order_by: Sequence[str] = EXPORT_ORDER
) -> DataFrame:
    """Return the most recently loaded valid record for each transaction id.

    Validation runs before deduplication, so a later invalid record never replaces a valid one.
    Apply report filters after this step; filtering earlier would reintroduce superseded records.
    """
    return latest_by_key(
        filter_valid_transactions(raw_df, users_df), ["transaction_id"], order_by
    )
