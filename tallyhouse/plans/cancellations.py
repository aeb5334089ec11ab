"""Cancellation deduplication, daily rates and consistency checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from tallyhouse.core.cancellations import (
    CANCELLATION_KEY,
    aggregate_refunds_by_transaction,
    with_cancelled_flag,
)
from tallyhouse.functions import rules
from tallyhouse.operators.membership import semi_join
from tallyhouse.plans.marts import cancellations_by_reason
from tallyhouse.sources.dataset import open_dataset


def deduplicate_deliveries(cancellations: DataFrame) -> DataFrame:
    """Return each distinct cancellation's minimum id, per-channel counts and first load time."""
    return cancellations.groupBy(*CANCELLATION_KEY).agg(
        F.min("cancellation_id").alias("cancellation_id"),
        count("*").alias("deliveries"),
        count_if(rules.is_from_file()).alias("file_deliveries"),
        count_if(rules.is_from_stream()).alias("stream_deliveries"),
        F.min("_loaded_at").alias("first_loaded_at"),
    )


def compute_cancellation_rate(clean: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Return the transaction count, cancelled count and cancelled percentage per creation date."""
    return (
        with_cancelled_flag(clean, cancellations)
        .groupBy(rules.created_date())
        .agg(
            count("*").alias("tx_count"),
            count_if("was_cancelled").alias("cancelled_count"),
        )
        .withColumn("cancel_pct", col("cancelled_count") * 100 / col("tx_count"))
    )


def audit_cancellations(
    cancellations: DataFrame, raw: DataFrame, clean: DataFrame
) -> DataFrame:
    """Reconcile each cancelled id's distinct cancellations with the original transaction.

    The match state is 'clean', 'raw_only' if cleaning removed all of the id's rows, or 'orphan'.
    Only clean matches can be checked for over-refunds or cancellation before creation. All three
    join inputs are reduced to one row per cancelled id, so the joins reuse that partitioning.
    """
    cancelled_ids = cancellations.selectExpr(
        "original_transaction_id AS transaction_id"
    )
    delivered_ids = semi_join(
        raw.select("transaction_id"), cancelled_ids, "transaction_id"
    )
    delivered_ids = delivered_ids.distinct().withColumn("was_delivered", lit(True))
    match_state = (
        when(col("created_at").isNotNull(), "clean")
        .when(col("was_delivered"), "raw_only")
        .otherwise("orphan")
    )
    return (
        aggregate_refunds_by_transaction(cancellations)
        .join(delivered_ids, "transaction_id", "left")
        .join(clean, "transaction_id", "left")
        .select(
            col("transaction_id").alias("original_transaction_id"),
            "cancel_count",
            "total_refund",
            "first_cancelled_at",
            match_state.alias("match_state"),
            "amount",
            "status",
            (col("total_refund") > rules.absolute_amount()).alias("is_over_refunded"),
            (col("first_cancelled_at") < col("created_at")).alias("is_early"),
        )
    )


def dedup_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate cancellations across file and stream, even though stream records have no id."""
    return deduplicate_deliveries(open_dataset(spark, data_dir).cancellations)


def cancellations_counted_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cancellations mart without double counting records delivered by both channels."""
    dataset = open_dataset(spark, data_dir)
    return cancellations_by_reason(
        deduplicate_deliveries(dataset.cancellations), dataset.cancelled
    )


def cancellation_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of each day's clean transactions that were cancelled at least once."""
    dataset = open_dataset(spark, data_dir)
    return compute_cancellation_rate(dataset.clean, dataset.cancellations)


def cancellation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag cancelled ids that are orphaned, over-refunded or cancelled before creation."""
    dataset = open_dataset(spark, data_dir)
    return audit_cancellations(dataset.cancellations, dataset.raw, dataset.cancelled)
