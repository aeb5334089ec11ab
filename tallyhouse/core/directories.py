"""Deduplicate the user and promo dimension tables and join them to transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallyhouse.operators.latest import latest_by_key
from tallyhouse.operators.membership import with_label, with_membership_flags
from tallyhouse.warehouse.tables import PROMO_CODES


def deduplicate_users(users_df: DataFrame) -> DataFrame:
    """Return one row per user, preferring rows flagged as a test user."""
    return latest_by_key(users_df, ["user_id"], ["is_test_user", "user_uuid"])


def deduplicate_promos(promo_codes_df: DataFrame) -> DataFrame:
    """Return one row per promo id."""
    return latest_by_key(promo_codes_df, PROMO_CODES.key, PROMO_CODES.precedence)


def user_flags(users_df: DataFrame) -> DataFrame:
    """Return the maximum ``is_test_user`` per ``user_id`` as ``is_test``."""
    return users_df.groupBy("user_id").agg(F.max("is_test_user").alias("is_test"))


def with_test_flag(
    df: DataFrame, users_df: DataFrame, materialize: bool = False
) -> DataFrame:
    """Keep rows for known users and add ``is_test``.

    If ``materialize`` is set, the packed flags are written to storage first.
    """
    flags_df = users_df.selectExpr("user_id", "is_test_user AS is_test")
    return with_label(df, flags_df, "user_id", "is_test", materialize)


def with_user_kind(df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Add a ``user_kind`` column that classifies each row's user.

    Known users are 'real' if their maximum ``is_test_user`` is 0 and 'test' otherwise. Null ids
    are 'guest' and unmatched ids are 'unknown'.
    """
    flag = col("is_test_user")
    conditions = {"_above_0": flag > 0, "_at_0": flag == 0, "_below_0": flag < 0}
    user_kind = expr(
        """CASE WHEN _above_0 THEN 'test' WHEN _at_0 THEN 'real' WHEN _below_0 THEN 'test'
        WHEN user_id IS NULL THEN 'guest' ELSE 'unknown' END"""
    )
    flagged_df = with_membership_flags(df, users_df, "user_id", **conditions)
    return flagged_df.withColumn("user_kind", user_kind).drop(*conditions)


def filter_real_users(df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Keep rows whose user exists in ``users_df`` and is not a test user."""
    flag = col("is_test_user")
    matched_df = with_membership_flags(
        df, users_df, "user_id", "inner", _above_0=flag > 0, _at_0=flag == 0
    )
    return matched_df.filter("_at_0 AND NOT _above_0").drop("_above_0", "_at_0")
