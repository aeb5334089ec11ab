"""Risk reports: velocity alerts, double charges, outliers, failure spikes and fraud propagation."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_add,
    when,
    xxhash64,
)

from tallyhouse.core.cancellations import with_cancelled_flag
from tallyhouse.functions import rules
from tallyhouse.functions.times import follows_within, hour_bucket, seconds_between
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.membership import semi_join
from tallyhouse.operators.ordered import next_non_null, previous_non_null, scan_groups
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.operators.trailing import trailing_sums
from tallyhouse.scratch import cached, materialize
from tallyhouse.sources.dataset import open_dataset

LINKS_PER_PART = 100_000

_PROMO_KEY = "promo_code_id"


def detect_bursts(
    clean_df: DataFrame, seconds: int = 600, min_count: int = 5
) -> DataFrame:
    """Return rows whose user has at least ``min_count`` transactions in the trailing ``seconds``.

    The count includes the current row.
    """
    columns = ["transaction_id", "user_id", "created_at"]
    transactions = clean_df.filter(rules.has_created_at())
    counts = {"recent_count": lit(1), "recent_failed": rules.is_failed().cast("int")}
    trailing_counts = trailing_sums(
        transactions, ["user_id"], "created_at", seconds, **counts
    )
    bursts = trailing_counts.filter(col("recent_count") >= min_count)
    return lookup_join(transactions, bursts, ["user_id", "created_at"], "inner").select(
        *columns, *counts
    )


def find_payment_recoveries(clean_df: DataFrame, seconds: int = 3600) -> DataFrame:
    """Return each failed payment with its first successful retry within ``seconds``, or nulls.

    Failures sort before completions with the same timestamp, so only the next completion needs
    to be checked.
    """
    payment_keys = ["user_id", "amount", "currency", "transaction_type"]
    order_cols = ["created_at", "completed", "transaction_id"]
    attempts = (
        clean_df.filter(
            rules.has_created_at() & (rules.is_failed() | rules.is_completed())
        )
        .withColumn("completed", rules.is_completed())
        .select(*payment_keys, *order_cols)
    )
    candidates = semi_join(attempts, attempts.filter("NOT completed"), *payment_keys)
    completion = when(col("completed"), struct("created_at", "transaction_id"))
    with_retry = scan_groups(
        candidates, payment_keys, order_cols, retry=next_non_null(completion)
    )
    is_recovered = follows_within("created_at", "retry.created_at", seconds)
    recovery_seconds = seconds_between("created_at", "retry.created_at")
    return with_retry.filter("NOT completed").select(
        "transaction_id",
        "user_id",
        "created_at",
        when(is_recovered, col("retry.transaction_id")).alias("recovered_by"),
        when(is_recovered, recovery_seconds).alias("seconds_to_recover"),
    )


def detect_double_charges(clean_df: DataFrame, seconds: int = 60) -> DataFrame:
    """Return purchases repeated within ``seconds`` with the same user, amount and currency."""
    charge_keys = ["user_id", "amount", "currency"]
    order_cols = ["created_at", "transaction_id"]
    purchases = clean_df.filter(rules.is_purchase() & rules.has_created_at()).select(
        *charge_keys, *order_cols
    )
    with_previous = scan_groups(
        purchases, charge_keys, order_cols, last=previous_non_null(struct(*order_cols))
    )
    return with_previous.filter(
        follows_within("last.created_at", "created_at", seconds)
    ).select(
        "transaction_id",
        *charge_keys,
        col("last.transaction_id").alias("previous_transaction_id"),
        seconds_between("last.created_at", "created_at").alias("gap_seconds"),
    )


def detect_iqr_outliers(clean_df: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return rows whose absolute amount exceeds ``Q3 + iqr_multiplier * IQR``."""
    group_keys = ["currency", "transaction_type"]
    transactions = clean_df.select("transaction_id", "user_id", *group_keys, "amount")
    with_abs_amount = transactions.withColumn("size", rules.absolute_amount())
    quartiles = exact_quantiles(
        with_abs_amount,
        group_keys,
        "size",
        lower_quartile=Fraction(1, 4),
        upper_quartile=Fraction(3, 4),
    )
    q1 = col("lower_quartile")
    q3 = col("upper_quartile")
    is_outlier = col("size") > q3 + (q3 - q1) * iqr_multiplier
    outliers = lookup_join(
        with_abs_amount, materialize(quartiles), group_keys, "inner"
    ).filter(is_outlier)
    return outliers.select(*transactions.columns, q1, q3)


def detect_failure_spikes(
    clean_df: DataFrame, min_failures: int = 5, factor: int = 2
) -> DataFrame:
    """Compute hourly failure rates and flag spikes.

    A spike has at least ``min_failures`` failures and a rate above ``factor`` times the baseline.
    """
    hourly_counts = (
        clean_df.filter(rules.is_failed() | rules.is_completed())
        .groupBy(hour_bucket("created_at").alias("dt"))
        .agg(
            count("*").alias("attempts"), count_if(rules.is_failed()).alias("failures")
        )
    )
    exceeds_threshold = col("failure_rate") > col("baseline_rate") * factor
    # Each hour contributes to its own totals (age 0) and to the baselines of the next 24 hours.
    return (
        hourly_counts.withColumn("age", explode(sequence(lit(0), lit(24))))
        .groupBy(timestamp_add("HOUR", "age", "dt").alias("dt"))
        .agg(
            expr("sum(attempts) FILTER (WHERE age = 0) AS attempts"),
            expr("sum(failures) FILTER (WHERE age = 0) AS failures"),
            expr("sum(attempts) FILTER (WHERE age > 0) AS earlier_attempts"),
            expr("sum(failures) FILTER (WHERE age > 0) AS earlier_failures"),
        )
        .filter("attempts > 0")
        .withColumn("failure_rate", expr("failures / attempts"))
        .withColumn("baseline_rate", expr("earlier_failures / earlier_attempts"))
        .withColumn(
            "is_spike",
            (col("failures") >= min_failures) & exceeds_threshold.eqNullSafe(True),
        )
        .drop("earlier_attempts", "earlier_failures")
    )


def _partition_edges(edges: DataFrame, node_key: str) -> DataFrame:
    """Partition edges by ``node_key``, salting high-degree nodes to limit skew."""
    salt_counts = edges.groupBy(node_key).agg(
        ceil(count("*") / LINKS_PER_PART).alias("parts")
    )
    salt = pmod(xxhash64("user_id", _PROMO_KEY), col("parts"))
    salted_edges = lookup_join(edges, salt_counts, node_key).select(
        *edges.columns, salt.alias("part")
    )
    return salted_edges.repartition(node_key, "part").sortWithinPartitions(
        node_key, "part"
    )


def _with_scores(
    salted_edges: DataFrame, scores: DataFrame, node_key: str
) -> DataFrame:
    salts = sequence(lit(0), ceil(col("link_count") / LINKS_PER_PART) - 1)
    return salted_edges.join(
        scores.select(node_key, "score", explode(salts).alias("part")),
        [node_key, "part"],
    )


def propagate_fraud_scores(
    clean_df: DataFrame, cancellations: DataFrame, iterations: int = 10
) -> DataFrame:
    """Compute a risk score from 0 to 1 for each user and code in the promo redemption graph.

    Users with a transaction cancelled for fraud get a seed label of 1. Each iteration scores a code
    as the mean of its users, then a user as the average of their label and their codes' mean score.
    Edges are partitioned once by code and once by user, so an iteration shuffles only scores and
    partial aggregates. Code scores are materialized in each iteration to truncate the lineage.
    """
    flagged = with_cancelled_flag(clean_df, cancellations.filter("reason = 'fraud'"))
    user_promos = materialize(
        flagged.groupBy("user_id", "promo_code_id").agg(
            F.max(col("was_cancelled").cast("double")).alias("mark")
        )
    )
    seed_labels = user_promos.groupBy("user_id").agg(F.max("mark").alias("mark"))
    edges = materialize(
        lookup_join(
            user_promos.filter(rules.has_promo()).drop("mark"), seed_labels, "user_id"
        )
    )
    degree = count("*").alias("link_count")
    blended_score = (F.max("mark") + avg("score")) / 2

    with cached(_partition_edges(edges, _PROMO_KEY)) as by_code, cached(
        _partition_edges(edges, "user_id")
    ) as by_user:
        user_scored_edges = by_user.withColumn("score", col("mark"))
        for _ in range(iterations):
            mean_score = avg("score").alias("score")
            code_scores = materialize(
                user_scored_edges.groupBy(_PROMO_KEY).agg(degree, mean_score)
            )
            code_scored_edges = _with_scores(by_code, code_scores, _PROMO_KEY)
            user_scores = code_scored_edges.groupBy("user_id").agg(
                degree, blended_score.alias("score")
            )
            user_scored_edges = _with_scores(by_user, user_scores, "user_id")
        user_scores = materialize(user_scores)

    nodes = user_scores.select(lit("user"), "*").union(
        code_scores.select(lit("promo"), "*")
    )
    return nodes.toDF("node_kind", "node_id", "link_count", "risk_score")


def velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transactions that are at least their user's fifth within ten minutes."""
    columns = "transaction_id", "user_id", "created_at", "status"
    return detect_bursts(open_dataset(spark, data_dir).stored_clean(*columns))


def failed_payment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every failed payment with the same user's successful retry within an hour, if any."""
    return find_payment_recoveries(open_dataset(spark, data_dir).clean)


def double_charge_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report purchases repeated within a minute under a new id, which deduplication misses."""
    return detect_double_charges(open_dataset(spark, data_dir).clean)


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unusually large transactions per currency and type, using exact quartiles."""
    columns = "transaction_id", "user_id", "currency", "transaction_type", "amount"
    return detect_iqr_outliers(open_dataset(spark, data_dir).stored_clean(*columns))


def failure_rate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly failure rates against the preceding 24-hour baseline, flagging spikes."""
    return detect_failure_spikes(open_dataset(spark, data_dir).clean)


def fraud_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report user and promo code risk scores, propagated from users with fraud cancellations."""
    dataset = open_dataset(spark, data_dir)
    return propagate_fraud_scores(dataset.clean, dataset.cancellations)
