"""Revenue reports: exchange rates, net revenue, trends, restatements and top spenders."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    lead,
    lit,
    make_dt_interval,
    min_by,
    row_number,
    sequence,
    to_date,
    trunc,
    when,
)

from tallyhouse.core.cancellations import aggregate_refunds_by_transaction
from tallyhouse.core.cleaning import filter_valid_transactions
from tallyhouse.core.rates import to_base_currency, with_closing_rate, with_spot_rate
from tallyhouse.functions import rules
from tallyhouse.operators.latest import latest_by_key
from tallyhouse.plans.marts import converted_revenue, count_and_total, native_revenue
from tallyhouse.sources.dataset import open_dataset


def closing_rates(clean_df: DataFrame, rates: DataFrame) -> DataFrame:
    """Return both closing rates and their age in days for each day with a transaction."""
    dates = clean_df.select(rules.created_date()).distinct()
    rate_keys = dates.withColumn("currency", explode(lit(list(rules.RATE_COLUMNS))))
    rate_aggs = [
        expr(
            f"max(rate) FILTER (WHERE currency = '{currency}') AS rate_{currency.lower()}"
        )
        for currency in rules.RATE_COLUMNS
    ]
    return (
        with_closing_rate(rate_keys, rates)
        .groupBy(col("date").alias("rate_date"))
        .agg(F.max("rate_timestamp").alias("rate_timestamp"), *rate_aggs)
        .withColumn("age_days", datediff("rate_date", to_date("rate_timestamp")))
    )


def revenue_per_currency(clean_df: DataFrame, rates: DataFrame) -> DataFrame:
    """Return daily revenue per currency with its closing rate and unrounded base currency value."""
    revenue = with_closing_rate(native_revenue(clean_df), rates).drop("rate_timestamp")
    return revenue.withColumn("revenue_tgrk", to_base_currency("signed_native"))


def spot_values(clean_df: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert each transaction to the base currency at the latest rate as of its creation time."""
    transactions = clean_df.select("transaction_id", "created_at", "currency", "amount")
    return with_spot_rate(transactions, rates).withColumn(
        "amount_tgrk", to_base_currency("amount")
    )


def net_revenue(
    clean_df: DataFrame, cancellations: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return revenue per day and currency, net of refunds attributed to the purchase date.

    Refunds from distinct cancellations are deducted in full, even beyond the purchase amount.
    """
    with_refunds = clean_df.join(
        aggregate_refunds_by_transaction(cancellations), "transaction_id", "left"
    )
    refund_total = F.sum(when(rules.is_purchase(), col("total_refund")))
    revenue = native_revenue(
        with_refunds, coalesce(refund_total, lit(0)).alias("cancelled_native")
    )
    net_amount = col("signed_native") - col("cancelled_native")
    return with_closing_rate(revenue, rates).select(
        "date",
        "currency",
        "signed_native",
        "cancelled_native",
        net_amount.alias("net_native"),
        to_base_currency(net_amount).alias("net_tgrk"),
    )


def compute_revenue_trend(daily_revenue: DataFrame) -> DataFrame:
    """Compute trailing-week, month-to-date and same-day-last-week revenue.

    Windows use calendar days, so missing dates add nothing and do not shift the boundaries.
    """
    month_window = Window.partitionBy(trunc("date", "month")).orderBy("date")
    day_offset = col("age")

    def sum_revenue_if(condition: Column) -> Column:
        return F.sum(when(condition, col("revenue_tgrk")))

    return (
        daily_revenue.withColumn(
            "month_so_far", F.sum("revenue_tgrk").over(month_window)
        )
        .withColumn("age", explode(sequence(lit(0), lit(7))))
        .groupBy(date_add("date", day_offset).alias("date"))
        .agg(
            sum_revenue_if(day_offset == 0).alias("revenue_tgrk"),
            sum_revenue_if(day_offset < 7).alias("trailing_week_tgrk"),
            min_by("month_so_far", day_offset).alias("month_to_date_tgrk"),
            sum_revenue_if(day_offset == 7).alias("week_before_tgrk"),
            bool_or(day_offset == 0).alias("is_active"),
        )
        .filter("is_active")
        .drop("is_active")
    )


def compute_restatement(
    valid_df: DataFrame, order_cols: Sequence[str], report_hour: int = 1
) -> DataFrame:
    """Compare daily revenue as reported at ``report_hour`` the next day with its current value.

    To avoid rebuilding the clean table for every report, keep only the latest version of each id
    between consecutive reports. That version applies to every report until the next supersedes it.
    """
    first_report_date = to_date(
        col("_loaded_at") - make_dt_interval(hours=lit(report_hour))
    )
    latest_versions = latest_by_key(
        valid_df.withColumn("shown_from", first_report_date),
        ["transaction_id", "shown_from"],
        order_cols,
    )
    version_window = Window.partitionBy("transaction_id").orderBy("shown_from")
    version_history = latest_versions.withColumns(
        {
            "shown_until": lead("shown_from").over(version_window),
            "date": rules.created_date(),
        }
    )
    day = col("date")
    is_final = col("shown_until").isNull()
    in_first_report = (col("shown_from") <= day) & (
        is_final | (day < col("shown_until"))
    )

    def build_aggs(prefix: str, condition: Column) -> list[Column]:
        native_total = F.sum(when(condition, rules.signed_amount()).otherwise(0))
        return [
            count_if(condition).alias(f"{prefix}_count"),
            native_total.alias(f"{prefix}_native"),
        ]

    return (
        version_history.filter(rules.is_revenue() & (in_first_report | is_final))
        .groupBy("date", "currency")
        .agg(*build_aggs("first", in_first_report), *build_aggs("final", is_final))
        .withColumn("change_native", col("final_native") - col("first_native"))
    )


def top_spenders(clean_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` buyers per day and currency, breaking ties by lowest user id.

    The rank filter is also applied before the shuffle, so no task sees all of a day's buyers.
    """
    purchases = clean_df.filter(rules.is_purchase())
    user_spend = count_and_total(purchases, rules.created_date(), "currency", "user_id")
    turnover = user_spend.groupBy("date", "currency").agg(
        F.sum("total_amount").alias("turnover")
    )
    rank_window = Window.partitionBy("date", "currency").orderBy(
        desc("total_amount"), "user_id"
    )
    share = (col("total_amount") / col("turnover")).alias("amount_share")
    return (
        user_spend.withColumn("spend_rank", row_number().over(rank_window))
        .filter(col("spend_rank") <= top_n)
        .join(turnover, ["date", "currency"])
        .select(
            "date",
            "currency",
            "spend_rank",
            "user_id",
            "tx_count",
            "total_amount",
            share,
        )
    )


def daily_closing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report closing rates for each active day, forward-filled over days without an update."""
    dataset = open_dataset(spark, data_dir)
    return closing_rates(dataset.clean, dataset.rates)


def revenue_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily revenue per currency with the rate used, including unconverted amounts."""
    dataset = open_dataset(spark, data_dir)
    return revenue_per_currency(dataset.clean, dataset.rates)


def transactions_at_spot_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every clean transaction in the base currency, at the spot rate when it was created."""
    dataset = open_dataset(spark, data_dir)
    return spot_values(dataset.clean, dataset.rates)


def net_revenue_after_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily revenue per currency, net of refunds for that day's cancelled purchases."""
    dataset = open_dataset(spark, data_dir)
    return net_revenue(dataset.clean, dataset.cancellations, dataset.rates)


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily revenue with trailing-week, month-to-date and same-day-last-week totals."""
    dataset = open_dataset(spark, data_dir)
    return compute_revenue_trend(
        converted_revenue(native_revenue(dataset.clean), dataset.rates)
    )


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving and updated records changed daily revenue after its first report."""
    dataset = open_dataset(spark, data_dir)
    return compute_restatement(
        filter_valid_transactions(dataset.raw, dataset.users), dataset.load_order
    )


def top_spenders_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten buyers per day and currency, with their share of total spend."""
    return top_spenders(open_dataset(spark, data_dir).clean)
