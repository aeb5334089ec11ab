"""Promo code usage validation, performance metrics and audience overlap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    to_date,
    when,
)

from tallyhouse.core.cancellations import with_cancelled_flag
from tallyhouse.core.directories import deduplicate_promos
from tallyhouse.core.rates import to_base_currency, with_closing_rate
from tallyhouse.functions import rules
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import running_sum, scan_groups
from tallyhouse.operators.overlap import find_overlapping_sets
from tallyhouse.scratch import materialize
from tallyhouse.sources.dataset import open_dataset


def validate_promo_uses(clean: DataFrame, promo_codes: DataFrame) -> DataFrame:
    """Number each code's uses chronologically and check them against its expiry date and limit.

    ``after_expiry`` and ``over_limit`` are null for unknown codes.
    """
    columns = ["transaction_id", "promo_code_id", "user_id", "created_at"]
    uses = clean.filter(rules.is_promo_use()).select(*columns)
    order_by = ["created_at", "transaction_id"]
    numbered = scan_groups(
        uses, ["promo_code_id"], order_by, use_number=running_sum(lit(1))
    )
    return lookup_join(
        numbered, deduplicate_promos(promo_codes), "promo_code_id"
    ).select(
        *columns,
        "use_number",
        col("max_uses").isNotNull().alias("is_known"),
        (to_date("created_at") > col("expiry_date")).alias("after_expiry"),
        (col("use_number") > col("max_uses")).alias("over_limit"),
    )


def code_performance(
    clean: DataFrame, cancellations: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compute purchase metrics for every code used in a purchase attempt, including unknown codes.

    A user is a first-time buyer for the code used on their first completed purchase. Attempts are
    pre-aggregated by user and code, and that result is reused to find each user's first purchase.
    """
    attempts = clean.filter(rules.is_purchase_attempt()).withColumn(
        "date", rules.created_date()
    )
    enriched_attempts = with_closing_rate(
        with_cancelled_flag(attempts, cancellations), rates
    )
    is_completed = rules.is_completed()
    user_code_stats = materialize(
        enriched_attempts.groupBy("user_id", "promo_code_id").agg(
            count("*").alias("attempts"),
            count_if(is_completed).alias("purchases"),
            count_if(is_completed & col("was_cancelled")).alias("cancelled"),
            F.sum(when(is_completed, to_base_currency("amount"))).alias("gross"),
            F.min(when(is_completed, struct("created_at", "transaction_id"))).alias(
                "first_purchase"
            ),
        )
    )
    first_purchase_codes = (
        user_code_stats.filter("purchases > 0")
        .groupBy("user_id")
        .agg(min_by("promo_code_id", "first_purchase").alias("promo_code_id"))
    )
    code_stats = (
        user_code_stats.filter(rules.has_promo())
        .groupBy("promo_code_id")
        .agg(
            F.sum("attempts").alias("attempts"),
            F.sum("purchases").alias("purchases"),
            count_if(col("purchases") > 0).alias("buyers"),
            F.sum("cancelled").alias("cancelled_purchases"),
            F.sum("gross").alias("gross_tgrk"),
        )
    )
    new_buyer_counts = first_purchase_codes.groupBy("promo_code_id").count()
    return code_stats.join(new_buyer_counts, "promo_code_id", "left").select(
        "promo_code_id",
        "attempts",
        "purchases",
        "buyers",
        coalesce("count", lit(0)).alias("first_time_buyers"),
        "cancelled_purchases",
        "gross_tgrk",
    )


def find_overlapping_codes(clean: DataFrame, min_shared_users: int = 3) -> DataFrame:
    """Find code pairs sharing at least ``min_shared_users`` users, with Jaccard similarity."""
    uses = clean.filter(rules.is_promo_use())
    audiences = uses.selectExpr("promo_code_id AS set_id", "user_id AS member")
    return find_overlapping_sets(audiences, min_shared_users).selectExpr(
        "set_a AS promo_a",
        "set_b AS promo_b",
        "shared AS shared_users",
        "size_a AS users_a",
        "size_b AS users_b",
        "shared / (size_a + size_b - shared) AS overlap_share",
    )


def promo_use_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number promo uses chronologically and flag uses of unknown, expired or over-limit codes."""
    dataset = open_dataset(spark, data_dir)
    return validate_promo_uses(dataset.clean, dataset.promo_codes)


def promo_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases, buyers, new buyers, cancellations and base-currency gross sales by code."""
    dataset = open_dataset(spark, data_dir)
    return code_performance(dataset.clean, dataset.cancellations, dataset.rates)


def promo_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find code pairs with at least three users in common to identify overlapping campaigns."""
    return find_overlapping_codes(open_dataset(spark, data_dir).clean)
