"""Classify accounts as test or real from behaviour alone, to detect mislabelled accounts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    log1p,
    pmod,
    weekday,
    when,
)

from tallyhouse.concurrency import map_concurrently
from tallyhouse.core.directories import user_flags
from tallyhouse.functions import rules
from tallyhouse.models.logistic import fit_logistic_regression
from tallyhouse.scratch import materialize
from tallyhouse.sources.dataset import open_dataset

NUM_FOLDS = 5


def _behavior_features() -> dict[str, Column]:
    """Return boolean transaction features that distinguish testers from customers."""
    return {
        "on_weekend": weekday("created_at") >= 5,
        "token_amount": rules.absolute_amount() == 1,
        "round_amount": (col("amount") % 100 == 0) & (col("amount") != 0),
        "refund": rules.is_refund(),
        "failed": rules.is_failed(),
        **rules.day_part_conditions(),
    }


def score_accounts(raw_transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Return each user's out-of-fold probability of being a test account.

    Each indicator is included as both a share and a count, since a share is unreliable for users
    with few transactions.
    """
    indicators = _behavior_features()
    profiles = materialize(
        raw_transactions.groupBy("user_id")
        .agg(
            count("*").alias("rows"),
            *[
                count_if(condition).alias(name)
                for name, condition in indicators.items()
            ],
        )
        .join(user_flags(users), "user_id")
        .withColumn("is_test", col("is_test") != 0)
        .withColumn("fold", pmod("user_id", lit(NUM_FOLDS)).cast("int"))
    )
    features = {f"{name}_share": col(name) / col("rows") for name in indicators}
    features |= {f"{name}_count": log1p(name) for name in ("rows", *indicators)}

    def predict_out_of_fold(fold: int) -> Column:
        train_df = profiles.filter(col("fold") != fold)
        probability = fit_logistic_regression(
            train_df, col("is_test"), features, ridge=0.01
        )
        return when(col("fold") == fold, probability)

    fold_predictions = map_concurrently(
        raw_transactions.sparkSession, predict_out_of_fold, range(NUM_FOLDS)
    )
    probability = coalesce(*fold_predictions).alias("test_probability")
    return profiles.select("user_id", "is_test", "fold", probability)


def classify_test_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active user's ``is_test`` flag and behaviour-based test account probability."""
    dataset = open_dataset(spark, data_dir)
    return score_accounts(dataset.raw, dataset.users)
