"""The seven dashboard data marts, each with a deterministic sort order."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    current_date,
    desc,
    lit,
    signum,
    to_date,
    try_divide,
    when,
)

from tallyhouse import period
from tallyhouse.core.directories import deduplicate_promos, with_test_flag
from tallyhouse.core.rates import to_base_currency, with_closing_rate
from tallyhouse.functions import rules
from tallyhouse.functions.numbers import round_half_even
from tallyhouse.functions.times import count_hour_boundaries, hour_bucket
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize
from tallyhouse.sources.dataset import Dataset, open_dataset

# Column holding the number of transactions aggregated into each ``hourly_subtotals`` row.
_WEIGHT_COLUMN = "_transactions"


def hourly_subtotals(clean: DataFrame) -> DataFrame:
    """Pre-aggregate transactions by hour, type, currency, status and amount sign.

    The summed ``amount`` keeps its group's sign, so the rules evaluate the same on a subtotal as
    on its source rows. The hourly and revenue marts can therefore use this in place of ``clean``.
    """
    hour = hour_bucket("created_at").alias("created_at")
    sign = signum("amount").alias("_sign")
    grouped = clean.groupBy(hour, "transaction_type", "currency", "status", sign)
    return grouped.agg(
        count("*").alias(_WEIGHT_COLUMN), F.sum("amount").alias("amount")
    ).drop("_sign")


def _tx_count(df: DataFrame) -> Column:
    return (
        F.sum(_WEIGHT_COLUMN) if _WEIGHT_COLUMN in df.columns else count("*")
    ).alias("tx_count")


def count_and_total(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Return ``tx_count`` and the signed, unconverted ``total_amount`` per group."""
    agg_exprs = _tx_count(df), F.sum("amount").alias("total_amount")
    return df.groupBy(*keys).agg(*agg_exprs)


def hourly_distribution(clean: DataFrame) -> DataFrame:
    """Aggregate by hour, type and currency across all statuses. Only transfers may be negative."""
    hour = hour_bucket("created_at").alias("dt")
    valid = clean.filter(rules.has_allowed_sign())
    totals = count_and_total(valid, hour, "transaction_type", "currency")
    return totals.orderBy("dt", "transaction_type", "currency")


def purchase_totals(clean: DataFrame) -> DataFrame:
    """Return unsorted purchase totals per hour and currency."""
    hour = hour_bucket("created_at").alias("dt")
    return count_and_total(clean.filter(rules.is_purchase()), hour, "currency")


def purchases_hourly(clean: DataFrame) -> DataFrame:
    """Return :func:`purchase_totals` sorted by hour and currency."""
    return purchase_totals(clean).orderBy("dt", "currency")


def native_revenue(clean: DataFrame, *more: Column) -> DataFrame:
    """Return purchases minus refunds per day and currency, without currency conversion.

    Additional aggregate expressions can be passed as ``more``.
    """
    signed_native = F.sum(rules.signed_amount()).alias("signed_native")
    return (
        clean.filter(rules.is_revenue())
        .groupBy(rules.created_date(), "currency")
        .agg(_tx_count(clean), signed_native, *more)
    )


def converted_revenue(native_totals: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert :func:`native_revenue` to the base currency and sum it per day.

    Currencies without a usable rate are excluded from revenue but still included in the count.
    """
    revenue = round_half_even(F.sum(to_base_currency("signed_native")), 2)
    return (
        with_closing_rate(native_totals, rates)
        .groupBy("date")
        .agg(F.sum("tx_count").alias("tx_count"), revenue.alias("revenue_tgrk"))
    )


def revenue_daily(clean: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the daily count of purchases and refunds and net revenue in the base currency."""
    return converted_revenue(native_revenue(clean), rates).orderBy("date")


def promo_usage(clean: DataFrame, promo_codes: DataFrame) -> DataFrame:
    """Return ``actual_uses`` for every known code, aggregating before the join to avoid skew."""
    use_counts = clean.filter(rules.is_promo_use()).groupBy("promo_code_id").count()
    return (
        deduplicate_promos(promo_codes)
        .join(use_counts, "promo_code_id", "left")
        .withColumn("actual_uses", coalesce("count", lit(0)))
        .drop("count")
    )


def promo_analysis(
    clean: DataFrame, promo_codes: DataFrame, as_of: date | None
) -> DataFrame:
    """Return each known code's usage as a percentage of its limit, most used first.

    Expiry is evaluated on ``as_of``, or today if it is ``None``. Uses after expiry still count. A
    code is valid through its expiry date, and a limit of 0 gives a null percentage.
    """
    actual_uses = col("actual_uses")
    metrics = {
        "usage_pct": round_half_even(try_divide(actual_uses * 100, "max_uses"), 1),
        "is_expired": col("expiry_date") < (lit(as_of) if as_of else current_date()),
        "is_over_limit": actual_uses > col("max_uses"),
    }
    usage_stats = promo_usage(clean, promo_codes).withColumns(metrics)
    return usage_stats.orderBy(actual_uses.desc(), "promo_code_id")


def cancellations_by_reason(cancellations: DataFrame, clean: DataFrame) -> DataFrame:
    """Return cancellation counts, refund totals and mean hours to cancel per day and reason.

    Counts include duplicate deliveries. The mean counts hour boundaries crossed and covers only
    cancellations at or after the creation of a matching clean transaction. ``clean`` only needs
    to contain the cancelled ids.
    """
    originals = clean.selectExpr(
        "transaction_id AS original_transaction_id", "created_at"
    )
    has_valid_times = rules.has_created_at() & (
        col("created_at") <= col("cancelled_at")
    )
    avg_hours = avg(
        when(has_valid_times, count_hour_boundaries("created_at", "cancelled_at"))
    )
    return (
        lookup_join(cancellations, originals, "original_transaction_id")
        .groupBy(to_date("cancelled_at").alias("date"), "reason")
        .agg(
            count("*").alias("cancel_count"),
            F.sum("refund_amount").alias("total_refund"),
            round_half_even(avg_hours, 1).alias("avg_hours_to_cancel"),
        )
        .orderBy("date", desc("cancel_count"), "reason")
    )


def traffic_by_test_flag(
    raw: DataFrame, users: DataFrame, settle: bool = False
) -> DataFrame:
    """Aggregate known users' raw records by day, test flag, type and status.

    Duplicates are included, and amounts are summed across currencies without conversion.
    """
    keys = ["is_test", "transaction_type", "status"]
    known_user_rows = with_test_flag(raw, users, settle)
    return count_and_total(known_user_rows, rules.created_date(), *keys).orderBy(
        "date", *keys
    )


def user_days(clean: DataFrame) -> DataFrame:
    """Return ``tx_count`` per user and active ``date``, with ``is_first`` marking their first day.

    Rows are pre-aggregated, so the window processes one row per day even for the busiest user.
    """
    first_day = F.min("date").over(Window.partitionBy("user_id"))
    daily_counts = clean.groupBy("user_id", rules.created_date()).agg(
        count("*").alias("tx_count")
    )
    return daily_counts.withColumn("is_first", col("date") == first_day)


def cohort_users(clean: DataFrame) -> DataFrame:
    """Count daily transactions from new users (on their first day) and from returning users."""
    new_tx_count = F.sum(when(col("is_first"), col("tx_count")).otherwise(0))
    returning_tx_count = F.sum("tx_count") - new_tx_count
    return (
        user_days(clean)
        .groupBy("date")
        .agg(
            new_tx_count.alias("new_users"), returning_tx_count.alias("returning_users")
        )
        .orderBy("date")
    )


def get_mart_builders(
    dataset: Dataset, clean: DataFrame, as_of: date | None = None, settle: bool = False
) -> dict[str, Callable[[], DataFrame]]:
    """Map each mart's published name to a function that builds it.

    If ``settle`` is true, :func:`hourly_subtotals` is eagerly materialized to scratch storage so
    that three marts share one scan.
    """
    source_df = materialize(hourly_subtotals(clean)) if settle else clean
    return {
        "mart_hourly_distribution": lambda: hourly_distribution(source_df),
        "mart_purchases_hourly": lambda: purchases_hourly(source_df),
        "mart_revenue_daily": lambda: revenue_daily(source_df, dataset.rates),
        "mart_promo_analysis": lambda: promo_analysis(
            clean, dataset.promo_codes, as_of
        ),
        "mart_cancellations": lambda: cancellations_by_reason(
            dataset.cancellations, dataset.cancelled
        ),
        "mart_test_vs_real": lambda: traffic_by_test_flag(
            dataset.raw, dataset.users, settle=True
        ),
        "mart_cohort_users": lambda: cohort_users(clean),
    }


def mart_hourly_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count and amount per calendar hour, type and currency, including failures."""
    return hourly_distribution(open_dataset(spark, data_dir).clean)


def mart_purchases_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and amount of completed purchases per calendar hour and currency."""
    return purchases_hourly(open_dataset(spark, data_dir).clean)


def mart_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily purchases minus refunds in the base currency at each day's closing rates."""
    dataset = open_dataset(spark, data_dir)
    return revenue_daily(dataset.clean, dataset.rates)


def mart_promo_analysis(
    spark: SparkSession, data_dir: str, as_of: date | None = period.AS_OF
) -> DataFrame:
    """Compare each promo code's usage with its limit and flag expired or over-limit codes."""
    dataset = open_dataset(spark, data_dir)
    return promo_analysis(dataset.clean, dataset.promo_codes, as_of)


def mart_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancellation counts, refund totals and mean hours to cancel per day and reason."""
    dataset = open_dataset(spark, data_dir)
    return cancellations_by_reason(dataset.cancellations, dataset.cancelled)


def mart_test_vs_real(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily raw traffic from test and real users by transaction type and status."""
    dataset = open_dataset(spark, data_dir)
    return traffic_by_test_flag(dataset.raw, dataset.users)


def mart_cohort_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily transaction counts (not user counts) for first-day and returning users."""
    return cohort_users(open_dataset(spark, data_dir).clean)
