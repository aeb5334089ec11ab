"""Route decoded events to their target tables. Routes are stateless and mutually exclusive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, to_date, when

from tallyhouse.core import normalize
from tallyhouse.functions.rules import STREAM_CHANNEL
from tallyhouse.functions.times import read_time
from tallyhouse.sources.topic import decode_events

_IS_CANCELLATION = (
    "event_kind = 'cancellation' AND original_transaction_id IS NOT NULL"
    " AND cancelled_at IS NOT NULL"
)


def _with_load_metadata(events: DataFrame) -> DataFrame:
    """Add lineage columns. The load time is the broker timestamp, so replays do not change it."""
    loaded_at = col("received_at")
    position = col("message_id")
    return normalize.add_lineage_columns(events, STREAM_CHANNEL, loaded_at, position)


def route_transactions(events: DataFrame) -> DataFrame:
    """Normalize transaction events that have an id, deriving the batch id from the creation date."""
    transactions = events.filter(
        "event_kind = 'transaction' AND transaction_id IS NOT NULL"
    )
    normalized_df = normalize.normalize_transactions(_with_load_metadata(transactions))
    return normalized_df.withColumn(
        "_batch_id", expr("concat('stream_', to_date(created_at))")
    )


def route_cancellations(events: DataFrame) -> DataFrame:
    """Normalize cancellations with a transaction id and a valid timestamp. Their own id is null."""
    normalized_df = normalize.normalize_cancellations(
        _with_load_metadata(events.filter(_IS_CANCELLATION))
    )
    return normalized_df.filter("cancelled_at IS NOT NULL").withColumns(
        {
            "cancellation_id": lit(None).cast("long"),
            "_batch_date": to_date("cancelled_at"),
        }
    )


def route_rates(events: DataFrame) -> DataFrame:
    """Normalize all exchange rate events, including empty ones."""
    normalized_df = normalize.normalize_rates(
        _with_load_metadata(events.filter("event_kind = 'exchange_rate'"))
    )
    return normalized_df.withColumn("_batch_date", to_date("rate_timestamp"))


def route_rejects(events: DataFrame) -> DataFrame:
    """Return malformed messages and cancellations with unparseable timestamps, with payloads."""
    is_malformed = col("is_broken")
    has_invalid_time = expr(_IS_CANCELLATION) & read_time(col("cancelled_at")).isNull()
    reason = when(is_malformed, normalize.BROKEN_MESSAGE).otherwise(
        normalize.UNREADABLE_TIME
    )
    rejected_df = _with_load_metadata(events.filter(is_malformed | has_invalid_time))
    return rejected_df.withColumns(
        {"origin": col("message_id").cast("string"), "reason": reason}
    )


def streamed_transactions(messages: DataFrame) -> DataFrame:
    """Decode topic messages into raw transaction rows with ``message_id`` and ``received_at``."""
    return route_transactions(decode_events(messages)).drop("payload")
