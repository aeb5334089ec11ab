"""Business rules for classifying transactions. All string comparisons are exact."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, hour, to_date, when

# Currency codes. Rates are in units of the quote currency per unit of the base currency.
BASE_CURRENCY = "TGRK"
RATE_COLUMNS = {"PUNK": "rate_tgrk_punk", "RUB": "rate_tgrk_rub"}
CURRENCIES = (BASE_CURRENCY, *RATE_COLUMNS)

# Values of ``_source``, which records a row's ingestion channel.
FILE_CHANNEL = "batch_s3"
STREAM_CHANNEL = "stream_kafka"


def is_from_file() -> Column:
    return col("_source") == FILE_CHANNEL


def is_from_stream() -> Column:
    return col("_source") == STREAM_CHANNEL


def has_required_text() -> Column:
    """Check that all required text fields are non-empty."""
    return expr(
        "user_uuid != '' AND currency != '' AND transaction_type != '' AND status != ''"
    )


def has_created_at() -> Column:
    """Check that ``created_at`` is set. Missing values are stored as epoch 0."""
    return expr("created_at > timestamp_seconds(0)")


def created_date() -> Column:
    """Return the UTC date of ``created_at``, aliased as ``date``."""
    return to_date("created_at").alias("date")


def day_part_conditions() -> dict[str, Column]:
    """Return a predicate on ``created_at`` for each six-hour bucket of the UTC day."""
    bucket = floor(hour("created_at") / 6)
    names = ("night", "morning", "afternoon", "evening")
    return {name: bucket == index for index, name in enumerate(names)}


def is_completed() -> Column:
    return col("status") == "completed"


def is_failed() -> Column:
    return col("status") == "failed"


def is_transfer() -> Column:
    return col("transaction_type") == "transfer"


def is_refund() -> Column:
    return col("transaction_type") == "refund"


def has_allowed_sign() -> Column:
    """Check that the amount is non-negative, unless the transaction is a transfer."""
    return (col("amount") >= 0) | is_transfer()


def is_purchase_attempt() -> Column:
    """Match purchases with a positive amount, regardless of status."""
    return (col("transaction_type") == "purchase") & (col("amount") > 0)


def is_purchase() -> Column:
    """Match completed purchases with a positive amount."""
    return is_purchase_attempt() & is_completed()


def is_revenue() -> Column:
    """Match completed purchases with a positive amount and completed refunds of either sign."""
    return is_completed() & (is_purchase_attempt() | is_refund())


def has_promo() -> Column:
    return col("promo_code_id").isNotNull()


def is_promo_use() -> Column:
    """Match completed transactions with a promo id, regardless of type or sign."""
    return is_completed() & has_promo()


def signed_amount() -> Column:
    """Return the row's revenue contribution. Refunds are negated, so negative ones add revenue."""
    amount = col("amount").cast("long")
    return when(is_refund(), -amount).otherwise(amount)


def absolute_amount() -> Column:
    """Return the absolute amount as a long, to avoid overflow on the minimum 32-bit integer."""
    return F.abs(col("amount").cast("long"))
