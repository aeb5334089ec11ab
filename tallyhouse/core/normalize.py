"""Normalize parsed JSON fields into table rows. Shared by file and stream ingestion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, timestamp_seconds

from tallyhouse.functions.numbers import to_id
from tallyhouse.functions.rules import FILE_CHANNEL, STREAM_CHANNEL
from tallyhouse.functions.times import read_time

# Reason codes for the rejects table.
UNREADABLE_TIME = "unreadable_time"
BROKEN_MESSAGE = "broken_message"
BROKEN_LINE = "broken_line"

_CHANNEL_RANKS = {STREAM_CHANNEL: 1, FILE_CHANNEL: 2}


def fill_defaults(df: DataFrame, **defaults: str | float) -> DataFrame:
    """Replace nulls in the given columns with their default values."""
    return df.withColumns(
        {name: coalesce(name, lit(v)) for name, v in defaults.items()}
    )


def normalize_transactions(fields: DataFrame) -> DataFrame:
    """Set invalid user and promo ids to null, missing text to '' and missing times to epoch 0."""
    filled_df = fill_defaults(
        fields,
        user_uuid="",
        amount=0,
        currency="",
        transaction_type="",
        status="",
        created_at=0,
    )
    id_cols = {
        name: to_id(col(name).cast("string")) for name in ("user_id", "promo_code_id")
    }
    return filled_df.withColumns(
        id_cols | {"created_at": timestamp_seconds("created_at")}
    )


def normalize_cancellations(fields: DataFrame) -> DataFrame:
    """Fill defaults and parse ``cancelled_at``, leaving invalid times null for the caller to reject."""
    filled_df = fill_defaults(
        fields, original_transaction_id=0, reason="", refund_amount=0
    )
    return filled_df.withColumn("cancelled_at", read_time(col("cancelled_at")))


def normalize_rates(fields: DataFrame) -> DataFrame:
    """Default missing rates to 0 and missing timestamps to epoch 0."""
    filled_df = fill_defaults(
        fields, timestamp=0, rate_tgrk_punk=0.0, rate_tgrk_rub=0.0
    )
    return filled_df.withColumn("rate_timestamp", timestamp_seconds("timestamp"))


def normalize_users(fields: DataFrame) -> DataFrame:
    """Fill defaults for the initial load, leaving the update time and sequence number null."""
    update_cols = {"inserted_at": lit(None).cast("timestamp"), "update_seq": lit(None)}
    return fill_defaults(fields, user_id=0, user_uuid="", is_test_user=0).withColumns(
        update_cols
    )


def normalize_test_users(fields: DataFrame) -> DataFrame:
    """Default a missing UUID to ''."""
    return fill_defaults(fields, test_user_uuid="")


def normalize_promo_codes(fields: DataFrame) -> DataFrame:
    """Default a missing code to '' and a missing id or usage limit to 0."""
    return fill_defaults(fields, promo_code_id=0, code="", max_uses=0)


def add_lineage_columns(
    df: DataFrame, channel: str, loaded_at: Column, position: Column
) -> DataFrame:
    """Add the source channel, load time, channel rank and ``position`` within the channel."""
    return df.withColumns(
        {
            "_source": lit(channel),
            "_loaded_at": loaded_at,
            "_channel_rank": lit(_CHANNEL_RANKS[channel]),
            "_position": position,
        }
    )
