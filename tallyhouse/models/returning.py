"""Predict which users will return in the next week."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    least,
    lit,
    log1p,
    struct,
    unix_seconds,
    when,
)

from tallyhouse import period
from tallyhouse.models.logistic import fit_logistic_regression
from tallyhouse.scratch import materialize
from tallyhouse.sources.dataset import open_dataset

HORIZON = timedelta(days=7)

# Exponential decay keeps the activity features largely independent of the history length.
HALF_LIVES_DAYS = (2, 14)


def _activity_features_and_label(cutoff: datetime) -> Column:
    """Aggregate a user's activity features before ``cutoff`` and the ``did_return`` label."""
    created = col("created_at")
    age_days = when(
        created < cutoff, (cutoff.timestamp() - unix_seconds(created)) / 86_400
    )
    return struct(
        count(age_days).alias("past_count"),
        bool_or((created >= cutoff) & (created < cutoff + HORIZON)).alias("did_return"),
        F.min(age_days).alias("days_silent"),
        (F.max(age_days) - F.min(age_days)).alias("days_spanned"),
        *[
            F.sum(0.5 ** (age_days / days)).alias(f"activity_{days}")
            for days in HALF_LIVES_DAYS
        ],
    )


def score_returns(transactions: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on who returned in the week before ``cutoff`` and score users for the week after."""
    users = materialize(
        transactions.groupBy("user_id").agg(
            _activity_features_and_label(cutoff - HORIZON).alias("then"),
            _activity_features_and_label(cutoff).alias("now"),
        )
    )
    features = {
        "silence": log1p(least("days_silent", lit(28))),
        "loyalty": log1p(least("days_spanned", lit(14))),
        **{f"activity_{days}": log1p(f"activity_{days}") for days in HALF_LIVES_DAYS},
    }
    training = users.select("then.*").filter("past_count > 0")
    probability = fit_logistic_regression(training, col("did_return"), features)
    return (
        users.select("user_id", "now.*")
        .filter("past_count > 0")
        .select(
            "user_id",
            "past_count",
            "did_return",
            probability.alias("return_probability"),
        )
    )


def user_return_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = period.TRAINING_CUTOFF
) -> DataFrame:
    """Report each known user's return probability and actual outcome in the week after a cutoff."""
    return score_returns(open_dataset(spark, data_dir).clean, cutoff)
