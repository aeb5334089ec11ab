"""Per-user analytics: sessions, running spend and RFM scores."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    rint,
    unix_micros,
    when,
)

from tallyhouse.core.rates import to_base_currency, with_closing_rate
from tallyhouse.functions import rules
from tallyhouse.functions.times import follows_within, time_bucket_index
from tallyhouse.operators.ordered import running_sum, scan_groups
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.scratch import materialize
from tallyhouse.sources.dataset import open_dataset

SCORE_BUCKETS = 5


def sessionize(clean: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Return one row per user session, splitting on inactivity longer than ``gap_seconds``.

    Rows in the same ``gap_seconds`` time bucket always share a session, so they are pre-aggregated
    per bucket. With the default gap, the window processes at most 48 rows per user per day.
    """
    count_exprs = {
        "tx_count": count("*"),
        "failed_count": count_if(rules.is_failed()),
        "purchase_count": count_if(rules.is_purchase()),
    }
    buckets = (
        clean.filter(rules.has_created_at())
        .groupBy("user_id", time_bucket_index("created_at", gap_seconds))
        .agg(
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            *[expr.alias(name) for name, expr in count_exprs.items()],
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("first_at")
    is_same_session = follows_within(
        lag("last_at").over(user_window), "first_at", gap_seconds
    )
    return (
        buckets.withColumn(
            "opening", when(is_same_session, None).otherwise(col("first_at"))
        )
        .withColumn("session_start", F.max("opening").over(user_window))
        .groupBy("user_id", "session_start")
        .agg(
            F.max("last_at").alias("session_end"),
            *[F.sum(name).alias(name) for name in count_exprs],
        )
    )


def running_spend(clean: DataFrame) -> DataFrame:
    """Number purchases and refunds chronologically per user and currency, with a running total."""
    columns = ["transaction_id", "user_id", "currency", "created_at", "signed_amount"]
    entries = clean.filter(rules.is_revenue()).withColumn(
        "signed_amount", rules.signed_amount()
    )
    return scan_groups(
        entries.select(*columns),
        key=["user_id", "currency"],
        order=["created_at", "transaction_id"],
        entry_no=running_sum(lit(1)),
        running_spend=running_sum(col("signed_amount")),
    )


def compute_rfm_scores(clean: DataFrame, rates: DataFrame) -> DataFrame:
    """Score each buyer's last purchase time, purchase count and rounded spend by quintile.

    A score is one plus the number of quintile cutoffs the value exceeds. This is equivalent to
    scoring by rank, but needs only four cutoffs per metric and avoids ranking all users. Tied
    values get the same score.
    """
    purchases = clean.filter(rules.is_purchase()).withColumn(
        "date", rules.created_date()
    )
    buyers = materialize(
        with_closing_rate(purchases, rates)
        .groupBy("user_id")
        .agg(
            F.max("created_at").alias("last_purchase_at"),
            count("*").alias("purchases"),
            rint(coalesce(F.sum(to_base_currency("amount")), lit(0))).alias(
                "spend_tgrk"
            ),
        )
    )
    metrics = {
        "recency_score": unix_micros("last_purchase_at").cast("double"),
        "frequency_score": col("purchases").cast("double"),
        "spend_score": col("spend_tgrk"),
    }
    metric_values = buyers.withColumns(metrics).unpivot(
        [], list(metrics), "measure", "value"
    )
    probabilities = {
        f"border_{n}": Fraction(n, SCORE_BUCKETS) for n in range(1, SCORE_BUCKETS)
    }
    quintiles = exact_quantiles(metric_values, ["measure"], "value", **probabilities)
    cutoffs = {metric: values for metric, *values in quintiles.take(len(metrics))}

    def compute_score(name: str) -> Column:
        return sum(
            ((metrics[name] > cutoff).cast("int") for cutoff in cutoffs.get(name, ())),
            lit(1),
        )

    return buyers.withColumns({name: compute_score(name) for name in metrics})


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's transactions into sessions using a 30-minute inactivity timeout."""
    return sessionize(open_dataset(spark, data_dir).clean)


def user_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative net spend per user and currency after each purchase or refund."""
    return running_spend(open_dataset(spark, data_dir).clean)


def user_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's recency, frequency and monetary (RFM) scores, from 1 to 5."""
    dataset = open_dataset(spark, data_dir)
    return compute_rfm_scores(dataset.clean, dataset.rates)
