"""Data quality reports: defect counts, channel reconciliation, outages and referential integrity."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    lead,
    least,
    lit,
    struct,
    timestamp_seconds,
    to_date,
    try_divide,
    unix_micros,
    when,
)

from tallyhouse.core.directories import deduplicate_promos, with_user_kind
from tallyhouse.core.rates import RATE_PRECEDENCE
from tallyhouse.functions import rules
from tallyhouse.functions.times import (
    MICROS_PER_SECOND,
    follows_within,
    time_bucket_index,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.dataset import open_dataset
from tallyhouse.warehouse.tables import CONTENT_COLUMNS


def _count_non_duplicate_ids(raw_df: DataFrame) -> DataFrame:
    """Return the ``count`` of rows whose id is unique within its channel, per day and channel.

    Subtracting this from the total avoids joining duplicate counts back to every row.
    """
    return (
        raw_df.groupBy("transaction_id", "_source")
        .agg(count("*").alias("copies"), F.min("created_at").alias("created_at"))
        .filter("copies = 1")
        .groupBy(rules.created_date(), "_source")
        .count()
    )


def defect_counts(
    raw_df: DataFrame, users: DataFrame, promo_codes: DataFrame
) -> DataFrame:
    """Count rows with each defect per creation date and channel. A row can have several defects.

    An id counts as a duplicate if it appears in another row of the same channel on any date.
    """
    enriched = lookup_join(
        with_user_kind(raw_df, users), deduplicate_promos(promo_codes), "promo_code_id"
    )
    user_kind = col("user_kind")
    row_defects = {
        "no_user": user_kind == "guest",
        "unknown_user": user_kind == "unknown",
        "test_user": user_kind == "test",
        "empty_text": ~rules.has_required_text(),
        "odd_currency": ~col("currency").isin("", *rules.CURRENCIES),
        "zero_amount": col("amount") == 0,
        "negative_amount": col("amount") < 0,
    }
    promo_defects = {
        "unknown_promo": rules.has_promo() & col("expiry_date").isNull(),
        "expired_promo": to_date("created_at") > col("expiry_date"),
    }
    counts = [
        count_if(check).alias(name)
        for name, check in (row_defects | promo_defects).items()
    ]
    duplicate_count = (col("row_count") - coalesce("count", lit(0))).alias(
        "repeated_id"
    )
    return (
        enriched.groupBy(rules.created_date(), "_source")
        .agg(count("*").alias("row_count"), *counts)
        .join(_count_non_duplicate_ids(raw_df), ["date", "_source"], "left")
        .select(
            "date",
            "_source",
            "row_count",
            *row_defects,
            duplicate_count,
            *promo_defects,
        )
    )


def reconcile_channels(raw_df: DataFrame) -> DataFrame:
    """Count distinct transactions per creation date by the channels that delivered them.

    Records are the same transaction if their id and content match. Lead time is the number of
    seconds from the first stream load to the first file load.
    """

    def first_load_micros(channel_filter: Column) -> Column:
        return F.min(when(channel_filter, unix_micros("_loaded_at")))

    transactions = (
        raw_df.filter(rules.is_from_file() | rules.is_from_stream())
        .groupBy("transaction_id", *CONTENT_COLUMNS)
        .agg(
            count("*").alias("copies"),
            first_load_micros(rules.is_from_file()).alias("by_file"),
            first_load_micros(rules.is_from_stream()).alias("by_stream"),
        )
    )
    lead_micros = col("by_file") - col("by_stream")
    return transactions.groupBy(rules.created_date()).agg(
        count(lead_micros).alias("in_both"),
        count_if(col("by_stream").isNull()).alias("file_only"),
        count_if(col("by_file").isNull()).alias("stream_only"),
        (F.sum("copies") - count("by_file") - count("by_stream")).alias("extra_copies"),
        avg(lead_micros / MICROS_PER_SECOND).alias("mean_lead_seconds"),
    )


def find_outages(raw_df: DataFrame, slot_seconds: int = 600) -> DataFrame:
    """Find consecutive creation-time slots in which one channel had no rows but the other did.

    A slot with no traffic neither starts nor ends an outage. Each window partition holds only one
    row per slot.
    """
    slots = (
        raw_df.filter(
            rules.has_created_at() & (rules.is_from_file() | rules.is_from_stream())
        )
        .groupBy(time_bucket_index("created_at", slot_seconds).alias("slot"))
        .agg(count("*").alias("rows"), collect_set("_source").alias("heard"))
        .withColumn(
            "silent_channel", explode(lit([rules.FILE_CHANNEL, rules.STREAM_CHANNEL]))
        )
    )
    is_active = array_contains("heard", col("silent_channel"))
    channel_window = Window.partitionBy("silent_channel").orderBy("slot")
    return (
        slots.withColumn(
            "last_heard", F.max(when(is_active, col("slot"))).over(channel_window)
        )
        .filter(~is_active)
        .groupBy("silent_channel", "last_heard")
        .agg(
            timestamp_seconds(F.min("slot") * slot_seconds).alias("silent_from"),
            timestamp_seconds((F.max("slot") + 1) * slot_seconds).alias("silent_until"),
            F.sum("rows").alias("missed_rows"),
        )
        .drop("last_heard")
    )


def find_missing_ids(
    raw_df: DataFrame,
    cancellations: DataFrame,
    users: DataFrame,
    promo_codes: DataFrame,
) -> DataFrame:
    """Return the row count and load time range for each orphaned foreign key, by reference kind."""

    def find_orphans(
        kind: str, child_df: DataFrame, foreign_key: str, parent_ids: DataFrame
    ) -> DataFrame:
        return (
            child_df.filter(col(foreign_key).isNotNull())
            .groupBy(col(foreign_key).alias("missing_id"))
            .agg(
                count("*").alias("row_count"),
                F.min("_loaded_at").alias("first_loaded_at"),
                F.max("_loaded_at").alias("last_loaded_at"),
            )
            .join(parent_ids.distinct().toDF("missing_id"), "missing_id", "left_anti")
            .select(lit(kind).alias("reference_kind"), "*")
        )

    orphan_dfs = [
        find_orphans("user", raw_df, "user_id", users.select("user_id")),
        find_orphans(
            "promo", raw_df, "promo_code_id", promo_codes.select("promo_code_id")
        ),
        find_orphans(
            "transaction",
            cancellations,
            "original_transaction_id",
            raw_df.select("transaction_id"),
        ),
    ]
    return reduce(DataFrame.unionByName, orphan_dfs)


def rate_history(rates: DataFrame, gap_hours: int = 24) -> DataFrame:
    """Return each update's effective rates, version count and ratios to the previous update."""
    effective_rates = F.max(struct(*RATE_PRECEDENCE))
    updates = rates.groupBy("rate_timestamp").agg(
        effective_rates["rate_tgrk_punk"].alias("rate_punk"),
        effective_rates["rate_tgrk_rub"].alias("rate_rub"),
        count("*").alias("deliveries"),
        count_distinct(*rules.RATE_COLUMNS.values()).alias("versions"),
    )
    # A single partition is safe: there are only a few updates a day, regardless of traffic.
    update_window = Window.partitionBy(lit(0)).orderBy("rate_timestamp")
    previous_update = lag(struct("rate_timestamp", "rate_punk", "rate_rub")).over(
        update_window
    )
    valid_to = lead("rate_timestamp").over(update_window)
    history = updates.withColumns({"last": previous_update, "valid_to": valid_to})
    is_timely = follows_within(
        "last.rate_timestamp", "rate_timestamp", gap_hours * 3600
    )
    return history.select(
        *updates.columns,
        "valid_to",
        try_divide("rate_punk", "last.rate_punk").alias("punk_ratio"),
        try_divide("rate_rub", "last.rate_rub").alias("rub_ratio"),
        is_timely.eqNullSafe(False).alias("after_gap"),
        (least("rate_punk", "rate_rub") <= 0).alias("has_bad_rate"),
    )


def data_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of raw records with each known defect, per day and channel."""
    dataset = open_dataset(spark, data_dir)
    return defect_counts(dataset.raw, dataset.users, dataset.promo_codes)


def channel_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily transaction counts by channel (file, stream or both) and stream lead time."""
    return reconcile_channels(open_dataset(spark, data_dir).raw)


def channel_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report intervals in which the file or stream channel had no traffic but the other did."""
    return find_outages(open_dataset(spark, data_dir).raw)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report user, promo and transaction ids that are referenced but do not exist."""
    dataset = open_dataset(spark, data_dir)
    return find_missing_ids(
        dataset.raw, dataset.cancellations, dataset.users, dataset.promo_codes
    )


def rate_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each rate update's validity interval, exposing gaps, conflicts, zeros and jumps."""
    return rate_history(open_dataset(spark, data_dir).rates)
