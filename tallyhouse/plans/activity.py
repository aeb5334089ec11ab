"""Active user, traffic and retention metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    hour,
    lead,
    least,
    lit,
    sequence,
    to_date,
    trunc,
    weekday,
    when,
)

from tallyhouse.core.directories import with_user_kind
from tallyhouse.functions import rules
from tallyhouse.operators.cube import cube_with_distinct
from tallyhouse.plans.marts import user_days
from tallyhouse.sources.dataset import open_dataset

ROLLING_WINDOW_DAYS = (1, 7, 28)
USER_KINDS = ("guest", "unknown", "real", "test")


def count_new_and_returning_users(transactions: DataFrame) -> DataFrame:
    """Count new, returning and cumulative distinct users per day.

    The running total is computed after aggregation, over just one row per day.
    """
    is_first = col("is_first")
    return (
        user_days(transactions)
        .groupBy("date")
        .agg(
            count_if(is_first).alias("new_users"),
            count_if(~is_first).alias("returning_users"),
        )
        .withColumn("users_to_date", F.sum("new_users").over(Window.orderBy("date")))
    )


def weekly_retention(transactions: DataFrame) -> DataFrame:
    """Compute active users and retention rate per cohort and week offset.

    Weeks begin on Monday. Rows without a timestamp are excluded, and inactive weeks have no row.
    """
    week = trunc(to_date("created_at"), "week").alias("week")
    offset = (datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    # Every user is active in their first week, so the maximum weekly count is the cohort size.
    cohort_size = (
        F.max("active_users")
        .over(Window.partitionBy("cohort_week"))
        .alias("cohort_size")
    )
    return (
        transactions.filter(rules.has_created_at())
        .groupBy("user_id", week)
        .count()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", offset)
        .agg(count("*").alias("active_users"), F.sum("count").alias("tx_count"))
        .select("cohort_week", "week_offset", cohort_size, "active_users", "tx_count")
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def count_rolling_users(transactions: DataFrame) -> DataFrame:
    """Count users in each rolling window per active day; ``stickiness`` is the DAU/MAU ratio.

    On any date, a user is counted only via their most recent active day. It is therefore enough to
    count users by date and gap until their next activity. Only those aggregates are exploded over
    the following days, never individual users.
    """
    max_window_days = max(ROLLING_WINDOW_DAYS)
    next_active = lead("date").over(Window.partitionBy("user_id").orderBy("date"))
    counts = [
        F.sum(when(col("age") < days, col("count"))).alias(f"users_{days}d")
        for days in ROLLING_WINDOW_DAYS
    ]
    return (
        transactions.select("user_id", rules.created_date())
        .distinct()
        .withColumn(
            "latest_for", least(datediff(next_active, "date"), lit(max_window_days))
        )
        .groupBy("date", "latest_for")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("latest_for") - 1)))
        .groupBy(date_add("date", "age").alias("date"))
        .agg(*counts)
        .filter("users_1d > 0")
        .withColumn("stickiness", col("users_1d") / col(f"users_{max_window_days}d"))
    )


def build_dashboard_cube(transactions: DataFrame) -> DataFrame:
    """Build a cube of row counts, exact user counts and amounts by day, type, currency and status.

    Amounts are null when currency is rolled up, because different currencies cannot be summed.
    """
    dimensions = ["date", "transaction_type", "currency", "status"]
    valid_transactions = transactions.filter(rules.has_allowed_sign()).withColumn(
        "date", rules.created_date()
    )
    cells = cube_with_distinct(
        valid_transactions,
        dimensions,
        "user_id",
        tx_count=lit(1),
        total_amount=col("amount"),
    )
    return cells.selectExpr(
        *dimensions,
        "tx_count",
        "distinct_count AS user_count",
        "if(currency IS NULL, NULL, total_amount) AS total_amount",
    )


def count_by_weekday_hour(raw_transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Count rows per user kind for all 168 hours of the week, starting on Monday."""
    hour_of_week = (weekday("created_at") * 24 + hour("created_at")).alias("id")
    kind = col("user_kind")
    counts = {f"{name}_rows": count_if(kind == name) for name in USER_KINDS}
    measures = counts | {"test_share": counts["test_rows"] / count("*")}
    traffic = (
        with_user_kind(raw_transactions.filter(rules.has_created_at()), users)
        .groupBy(hour_of_week)
        .agg(*[measure.alias(name) for name, measure in measures.items()])
    )
    hour_spine = raw_transactions.sparkSession.range(7 * 24, numPartitions=1)
    return (
        hour_spine.join(traffic, "id", "left")
        .selectExpr(
            "int(id / 24) + 1 AS iso_weekday", "int(id % 24) AS hour_of_day", *measures
        )
        .fillna(0, list(counts))
    )


def distinct_new_returning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new, returning and cumulative distinct users per day."""
    return count_new_and_returning_users(open_dataset(spark, data_dir).clean)


def cohort_retention_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly retention for user cohorts defined by first active week."""
    return weekly_retention(open_dataset(spark, data_dir).clean)


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact active user counts over trailing 1-, 7- and 28-day windows."""
    return count_rolling_users(open_dataset(spark, data_dir).clean)


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts, users and amounts cubed by day, type, currency and status; null means all."""
    return build_dashboard_cube(open_dataset(spark, data_dir).clean)


def traffic_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw row counts for guest, unknown, real and test users per hour of the week."""
    data = open_dataset(spark, data_dir)
    return count_by_weekday_hour(data.raw, data.users)
