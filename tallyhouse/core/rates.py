"""Exchange rates and conversion to the base currency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    date_trunc,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from tallyhouse.functions.rules import RATE_COLUMNS
from tallyhouse.operators.asof import asof_by_day
from tallyhouse.operators.latest import latest_by_key

# Ordering columns for deduplicating rate updates; the highest values take precedence.
RATE_PRECEDENCE = ("rate_timestamp", "update_id", *RATE_COLUMNS.values())


def _get_effective_rates(rates_df: DataFrame, effective: Column) -> DataFrame:
    """Return the latest rate for each currency and ``effective`` timestamp."""
    latest_df = latest_by_key(
        rates_df.withColumn("_since", effective), ["_since"], RATE_PRECEDENCE
    )
    rate_structs = [
        struct(lit(currency).alias("currency"), col(column).alias("rate"))
        for currency, column in RATE_COLUMNS.items()
    ]
    return latest_df.select("_since", "rate_timestamp", inline(array(*rate_structs)))


def _default_unquoted_rate_to_one(df: DataFrame) -> DataFrame:
    is_quoted = col("currency").isin(*RATE_COLUMNS)
    return df.withColumn("rate", when(is_quoted, col("rate")).otherwise(1.0)).drop(
        "_since"
    )


def with_closing_rate(df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Add the end-of-day ``rate`` and ``rate_timestamp`` for each row's ``currency`` and ``date``.

    Rates are forward-filled on days without an update and are null before the first update.
    Unquoted currencies get a rate of 1.
    """
    day_start = col("date").cast("timestamp")
    closing_df = _get_effective_rates(
        rates_df, effective=date_trunc("day", "rate_timestamp")
    )
    return _default_unquoted_rate_to_one(
        asof_by_day(df, day_start, closing_df, "currency", "_since")
    )


def with_spot_rate(df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Like :func:`with_closing_rate`, but add the rate as of ``created_at``."""
    spot_df = _get_effective_rates(rates_df, effective=col("rate_timestamp"))
    return _default_unquoted_rate_to_one(
        asof_by_day(df, col("created_at"), spot_df, "currency", "_since")
    )


def to_base_currency(amount: Column | str) -> Column:
    """Divide ``amount`` by the row's ``rate``, returning null if the rate is null or zero."""
    return try_divide(amount, "rate")
