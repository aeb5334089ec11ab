"""Predict which purchases will be cancelled."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, log

from tallyhouse import period
from tallyhouse.core.cancellations import with_cancelled_flag
from tallyhouse.functions import rules
from tallyhouse.models.logistic import fit_logistic_regression
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize
from tallyhouse.sources.dataset import open_dataset

# Number of purchases beyond which a user's own cancellation rate outweighs the global prior.
PRIOR_PURCHASES = 20


def _with_user_cancellation_rate(purchases: DataFrame) -> DataFrame:
    """Add the user's smoothed past cancellation rate, leave-one-out to avoid target leakage."""
    history = purchases.filter("is_past")
    global_rate = history.selectExpr(
        "(count_if(seen_cancelled) + 1) / (count(*) + 2)"
    ).first()[0]
    user_counts = history.groupBy("user_id").agg(
        count("*").alias("made"), count_if("seen_cancelled").alias("lost")
    )
    other_purchases = expr("coalesce(made, 0) - int(is_past)")
    other_cancellations = expr("coalesce(lost, 0) - int(is_past AND seen_cancelled)")
    rate = (other_cancellations + PRIOR_PURCHASES * global_rate) / (
        other_purchases + PRIOR_PURCHASES
    )
    return lookup_join(purchases, user_counts, "user_id").withColumn("user_rate", rate)


def score_purchases(
    transactions: DataFrame, cancellations: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on purchases and cancellations before ``cutoff``, and score the later purchases."""
    known_cancellations = cancellations.filter(col("cancelled_at") < cutoff)
    unlabelled = transactions.filter(rules.is_purchase()).select(
        "transaction_id", "user_id", "amount", "currency", "promo_code_id", "created_at"
    )
    with_training_label = with_cancelled_flag(
        unlabelled, known_cancellations, "seen_cancelled"
    )
    labelled = with_cancelled_flag(with_training_label, cancellations)
    purchases = _with_user_cancellation_rate(
        materialize(labelled.withColumn("is_past", col("created_at") < cutoff))
    )
    features = {
        "size": log("amount"),
        "has_promo": rules.has_promo(),
        "user_log_odds": expr("ln(user_rate / (1 - user_rate))"),
        **{currency: col("currency") == currency for currency in rules.CURRENCIES},
        **rules.day_part_conditions(),
    }
    probability = fit_logistic_regression(
        purchases.filter("is_past"), col("seen_cancelled"), features
    )
    return purchases.filter("NOT is_past").select(
        "transaction_id", "was_cancelled", probability.alias("cancel_probability")
    )


def cancellation_risk_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = period.TRAINING_CUTOFF
) -> DataFrame:
    """Return the cancellation probability and actual outcome of purchases from ``cutoff`` on."""
    dataset = open_dataset(spark, data_dir)
    return score_purchases(dataset.clean, dataset.cancellations, cutoff)
