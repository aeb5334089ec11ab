"""Bounded-memory approximations using sketches and sampling."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    to_date,
    unix_seconds,
)

from tallyhouse.functions import rules
from tallyhouse.operators.sampling import stratified_sample
from tallyhouse.scratch import scratch_path
from tallyhouse.sources.dataset import open_dataset

# 2**15 registers give distinct counts a standard error of about 0.6%.
USER_SKETCH_BITS = 15

# The relative rank error of an approximate percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 5_000

# This many counters bounds a frequent key's count error at 3.5 / 16384 (0.022%) of all rows.
HEAVY_KEY_COUNTERS = 12_000
HEAVY_KEY_SHARE = 0.00075
HEAVY_KEY_COLUMNS = ("user_id", "promo_code_id", "transaction_id")
_TASKS_PER_MERGE = 512


def daily_user_sketches(clean: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of user ids for each day."""
    return clean.groupBy(rules.created_date()).agg(
        count("*").alias("tx_count"),
        hll_sketch_agg("user_id", USER_SKETCH_BITS).alias("users"),
    )


def roll_up_user_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate active users per day, week, month and overall."""
    periods = expr(
        "explode(map('day', date, 'week', trunc(date, 'week'), 'month', trunc(date, 'month'),"
        " 'all', NULL))"
    )
    return (
        daily_sketches.select("*", periods.alias("grain", "period"))
        .groupBy("grain", "period")
        .agg(
            coalesce("period", F.min("date")).alias("period_start"),
            F.sum("tx_count").alias("tx_count"),
            hll_sketch_estimate(hll_union_agg("users")).alias("active_users"),
        )
        .drop("period")
    )


def _percentiles(
    column: str, percents: tuple[int, ...], suffix: str = ""
) -> list[Column]:
    """Build percentile columns such as ``p50``. They share one sketch, so they are monotonic."""
    estimates = percentile_approx(
        column, [percent / 100 for percent in percents], RANK_ACCURACY
    )
    return [
        estimates[i].alias(f"p{percent}{suffix}") for i, percent in enumerate(percents)
    ]


def amount_percentiles(clean: DataFrame) -> DataFrame:
    """Return exact count, min and max, and approximate percentiles, of signed completed amounts."""
    completed = clean.filter(rules.is_completed())
    return completed.groupBy("currency", "transaction_type").agg(
        count("*").alias("tx_count"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        *_percentiles("amount", (50, 90, 99)),
    )


def load_delays(raw: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Return early and late row counts and load latency in seconds per channel and load date."""
    return (
        raw.filter(rules.has_created_at())
        .withColumn("delay", unix_seconds("_loaded_at") - unix_seconds("created_at"))
        .groupBy("_source", to_date("_loaded_at").alias("load_date"))
        .agg(
            count("*").alias("row_count"),
            count_if(col("delay") < 0).alias("early_rows"),
            count_if(col("delay") > late_after_seconds).alias("late_rows"),
            F.max("delay").alias("max_delay"),
            *_percentiles("delay", (50, 95, 99), "_delay"),
        )
    )


def estimate_heavy_keys(df: DataFrame, column: str) -> DataFrame:
    """Find the heavy hitters in ``column`` and estimate their row counts.

    The result includes every value in at least 0.1% of non-null rows, and none below 0.05%.

    Each task builds a frequent-items sketch, which avoids shuffling by key. Sketches are merged in
    two stages so that no single task has to read all of them on a very large scan.
    """
    top_k = int(1 / HEAVY_KEY_SHARE) * 2
    return (
        df.filter(col(column).isNotNull())
        .groupBy(floor(spark_partition_id() / _TASKS_PER_MERGE))
        .agg(
            count("*").alias("row_count"),
            expr(f"approx_top_k_accumulate({column}, {HEAVY_KEY_COUNTERS})").alias(
                "sketch"
            ),
        )
        .groupBy(lit(column).alias("key_name"))
        .agg(
            F.sum("row_count").alias("total_rows"),
            expr(f"approx_top_k_combine(sketch, {HEAVY_KEY_COUNTERS})").alias("sketch"),
        )
        .selectExpr(
            "key_name", "total_rows", f"inline(approx_top_k_estimate(sketch, {top_k}))"
        )
        .filter(col("count") >= col("total_rows") * HEAVY_KEY_SHARE)
        .selectExpr(
            "key_name", "item AS key_value", "total_rows", "count AS estimated_rows"
        )
    )


def sample_for_audit(
    clean: DataFrame, sampling_interval: int = 100, seed: int = 0
) -> DataFrame:
    """Sample one in ``sampling_interval`` rows by day and currency, at least one per stratum."""
    df = clean.select(
        "transaction_id", rules.created_date(), "currency", "user_id", "amount"
    )
    return stratified_sample(
        df, ["date", "currency"], "transaction_id", sampling_interval, seed
    )


def approx_active_users(
    spark: SparkSession, data_dir: str, keep_at: str | None = None
) -> DataFrame:
    """Estimate active users per day, week, month and overall from persisted daily sketches.

    Sketches are written to the new directory ``keep_at`` for later rollups, or to scratch storage
    if no path is given.
    """
    sketches = daily_user_sketches(open_dataset(spark, data_dir).clean)
    path = keep_at or scratch_path(spark)
    sketches.write.parquet(path)
    return roll_up_user_sketches(spark.read.schema(sketches.schema).parquet(path))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of completed amounts per currency and transaction type."""
    return amount_percentiles(open_dataset(spark, data_dir).clean)


def approx_load_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report percentile and max creation-to-load latency in seconds per channel and load date."""
    return load_delays(open_dataset(spark, data_dir).raw)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate raw row counts for the most frequent users, promo codes and transaction ids."""
    raw = open_dataset(spark, data_dir).raw
    return reduce(
        DataFrame.union,
        [estimate_heavy_keys(raw, column) for column in HEAVY_KEY_COLUMNS],
    )


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a reproducible, weighted 1% sample of clean transactions per day and currency."""
    columns = "transaction_id", "created_at", "currency", "user_id", "amount"
    return sample_for_audit(
        open_dataset(spark, data_dir).stored_clean(*columns), seed=seed
    )
