"""Unsupervised anomaly scoring of transactions against per-user baselines.

Each score component is a surprisal in nats, relative to the user's most typical transaction, so
components can be compared and summed. Baselines are leave-one-out, which keeps an outlier from
masking itself, and are smoothed towards the global mean for users with few transactions.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    log,
    sqrt,
    struct,
    try_divide,
    when,
)

from tallyhouse.core.rates import to_base_currency, with_spot_rate
from tallyhouse.functions import rules
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.trailing import trailing_sums
from tallyhouse.scratch import materialize
from tallyhouse.sources.dataset import open_dataset

# Weight of the global prior, as an equivalent number of the user's own transactions.
PRIOR_ROWS = 5
VELOCITY_WINDOW_SECONDS = 600

# Variance floor, so a small change cannot give an infinite score for a user with constant values.
_MIN_VARIANCE = 0.05


def _build_log_features(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute log base-currency amount (``size``) and log velocity (``pace``), null if unknown."""
    columns = ["transaction_id", "user_id", "created_at", "currency"]
    log_amount = log(to_base_currency(rules.absolute_amount())).alias("size")
    with_rates = with_spot_rate(transactions.select(*columns, "amount"), rates)
    base_df = materialize(with_rates.select(*columns, log_amount))
    timestamped = base_df.filter(rules.has_created_at())
    trailing_counts = trailing_sums(
        timestamped, ["user_id"], "created_at", VELOCITY_WINDOW_SECONDS, recent=lit(1)
    )
    with_counts = lookup_join(
        base_df, trailing_counts.filter("recent > 1"), ["user_id", "created_at"]
    )
    log_velocity = when(rules.has_created_at(), log(coalesce("recent", lit(1)))).alias(
        "pace"
    )
    return materialize(with_counts.select(*base_df.columns, log_velocity))


def _with_user_baseline(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Add the ``usual`` struct with each feature's smoothed leave-one-out mean for the user."""
    values = struct(
        *[feature.cast("double").alias(name) for name, feature in features.items()]
    )
    with_features = df.withColumn("own", values)
    global_means = with_features.selectExpr(
        *[f"avg(own.{name}) AS {name}" for name in features]
    ).first()
    user_totals = with_features.groupBy("user_id").agg(
        *[F.sum(f"own.{name}").alias(f"{name}_sum") for name in features],
        *[count(f"own.{name}").alias(f"{name}_count") for name in features],
    )
    means = [
        (expr(f"{name}_sum - own.{name}") + PRIOR_ROWS * (global_means[name] or 0.0))
        / expr(f"{name}_count - 1 + {PRIOR_ROWS}")
        for name in features
    ]
    baseline = struct(
        *[mean.alias(name) for name, mean in zip(features, means, strict=True)]
    )
    return lookup_join(with_features, user_totals, "user_id").select(
        *df.columns, baseline.alias("usual")
    )


def _z_score(name: str) -> Column:
    """Return a feature's z-score relative to the user's baseline."""
    mean = col(f"usual.{name}")
    variance = greatest(col(f"usual.{name}_squared") - mean**2, lit(_MIN_VARIANCE))
    return (col(name) - mean) / sqrt(variance)


def _categorical_surprisal(categories: Mapping[str, Column]) -> Column:
    probability = coalesce(
        *[
            when(condition, col(f"usual.{name}"))
            for name, condition in categories.items()
        ]
    )
    return log(
        try_divide(greatest(*[f"usual.{name}" for name in categories]), probability)
    )


def score_anomalies(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Return four component scores per row, their sum as ``anomaly_score``, and ``main_reason``.

    ``main_reason`` names the largest component. A component that cannot be computed because of a
    missing timestamp or exchange rate is zero.
    """
    day_parts = {
        name: when(rules.has_created_at(), condition)
        for name, condition in rules.day_part_conditions().items()
    }
    currencies = {f"in_{code}": col("currency") == code for code in rules.CURRENCIES}
    currencies["in_other"] = ~col("currency").isin(*rules.CURRENCIES)
    moments = {name: col(name) for name in ("size", "pace")}
    moments |= {f"{name}_squared": value**2 for name, value in moments.items()}
    surprisals = {
        "amount": _z_score("size") ** 2 / 2,
        "hour": _categorical_surprisal(day_parts),
        "currency": _categorical_surprisal(currencies),
        "pace": greatest(_z_score("pace"), lit(0)) ** 2 / 2,
    }
    scores = {
        f"{name}_score": coalesce(value, lit(0.0)) for name, value in surprisals.items()
    }
    max_score = greatest(*scores)
    main_reason = coalesce(
        *[when(col(f"{name}_score") == max_score, name) for name in surprisals]
    )
    return (
        _with_user_baseline(
            _build_log_features(transactions, rates), moments | day_parts | currencies
        )
        .withColumns(scores)
        .select(
            "transaction_id",
            "user_id",
            "created_at",
            *scores,
            sum(map(col, scores)).alias("anomaly_score"),
            main_reason.alias("main_reason"),
        )
    )


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score clean transactions for per-user anomalies in amount, hour, currency and velocity."""
    dataset = open_dataset(spark, data_dir)
    return score_anomalies(dataset.clean, dataset.rates)
