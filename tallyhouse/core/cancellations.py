"""Deduplicate and aggregate cancellations, and flag cancelled transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

# Deduplicate on content, because streamed records have no ``cancellation_id`` and ids are reused.
CANCELLATION_KEY = (
    "original_transaction_id",
    "reason",
    "cancelled_at",
    "refund_amount",
)


def aggregate_refunds_by_transaction(cancellations_df: DataFrame) -> DataFrame:
    """Return the count, total refund and first time of distinct cancellations per transaction."""
    return (
        cancellations_df.select(*CANCELLATION_KEY)
        .distinct()
        .groupBy(col("original_transaction_id").alias("transaction_id"))
        .agg(
            count("*").alias("cancel_count"),
            F.sum("refund_amount").alias("total_refund"),
            F.min("cancelled_at").alias("first_cancelled_at"),
        )
    )


def with_cancelled_flag(
    df: DataFrame, cancellations_df: DataFrame, name: str = "was_cancelled"
) -> DataFrame:
    """Flag transactions that have a cancellation. The join key is unique on both sides."""
    ids_df = cancellations_df.select(
        col("original_transaction_id").alias("transaction_id")
    )
    flags_df = ids_df.distinct().withColumn(name, lit(True))
    return df.join(flags_df, "transaction_id", "left").withColumn(
        name, col(name).isNotNull()
    )
