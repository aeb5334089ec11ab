"""Daily job: load the reference tables, then the cancellation and exchange rate files."""

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit, to_date

from tallyhouse import period
from tallyhouse.concurrency import map_concurrently
from tallyhouse.core.normalize import (
    UNREADABLE_TIME,
    normalize_cancellations,
    normalize_rates,
)
from tallyhouse.jobs.directories import load_directories
from tallyhouse.jobs.files import ParsedFiles, FileLoader, get_loaded_batches
from tallyhouse.jobs.importing import create_sandbox_warehouse
from tallyhouse.sources.dataset import Export
from tallyhouse.sources.landing import (
    CANCELLATION_FEED,
    RATE_FEED,
    LandingSource,
    BatchRange,
)
from tallyhouse.warehouse.snapshot import Snapshot
from tallyhouse.warehouse.store import Commit, Warehouse
from tallyhouse.warehouse.tables import (
    CANCELLATIONS_RAW,
    EXCHANGE_RATES_RAW,
    FILE_LOADS,
    REJECTS,
    Table,
)


def _append_batch(commit: Commit, table: Table, delivery: ParsedFiles) -> None:
    dfs_by_table = {table: delivery.rows.withColumn("_batch_date", to_date("batch"))}
    if table == CANCELLATIONS_RAW:
        rejected_df = delivery.rejected.withColumn("reason", lit(UNREADABLE_TIME))
        dfs_by_table[REJECTS] = rejected_df.withColumnsRenamed(
            {"file_path": "origin", "line_text": "payload"}
        )
    commit.append_all(dfs_by_table)


_LOADERS = {
    CANCELLATIONS_RAW: FileLoader(
        CANCELLATION_FEED,
        CANCELLATIONS_RAW,
        normalize_cancellations,
        _append_batch,
        reject_if="cancelled_at IS NULL",
    ),
    EXCHANGE_RATES_RAW: FileLoader(
        RATE_FEED, EXCHANGE_RATES_RAW, normalize_rates, _append_batch
    ),
}
DAILY_TABLES = tuple(_LOADERS)


def load_days(
    warehouse: Warehouse,
    landing: LandingSource,
    table: Table,
    first: date | None = None,
    last: date | None = None,
    clock: datetime | None = None,
) -> DataFrame:
    """Load a daily table's pending files from ``first`` through ``last``; return the new rows."""
    loader = _LOADERS[table]
    batch_range = BatchRange(first and str(first), last and str(last))
    return loader.load_outstanding(
        warehouse, f"load_{loader.feed.name}", landing, batch_range, clock
    )


def _build_load_report(
    before: Snapshot, after: Snapshot, table: Table, first: date, last: date
) -> DataFrame:
    feed = _LOADERS[table].feed
    attempts_df = after.added_since(before, FILE_LOADS).filter(col("feed") == feed.name)
    skipped_df = (
        get_loaded_batches(before, feed)
        .distinct()
        .withColumn("earlier", lit("skipped"))
    )
    in_range_df = after.read(table).filter(col("_batch_date").between(first, last))
    stored_counts_df = in_range_df.groupBy(
        col("_batch_date").alias("batch_date")
    ).count()
    dates_df = after.spark.range((last - first).days + 1, numPartitions=1).select(
        date_add(lit(first), col("id").cast("int")).alias("batch_date")
    )
    return (
        dates_df.withColumn("batch", col("batch_date").cast("string"))
        .join(attempts_df, "batch", "left")
        .join(skipped_df, "batch", "left")
        .join(stored_counts_df, "batch_date", "left")
        .selectExpr(
            "batch_date",
            f"'{feed.name}' AS feed",
            "coalesce(earlier, outcome, 'absent') AS outcome",
            "coalesce(appended_rows, 0) AS appended_rows",
            "coalesce(rejected_rows, 0) AS rejected_rows",
            "coalesce(count, 0) AS stored_rows",
        )
    )


def run_daily_load(
    warehouse: Warehouse,
    landing: LandingSource,
    first: date,
    last: date,
    clock: datetime | None = None,
) -> DataFrame:
    """Run the daily job for a date range and report the load outcome per day and feed.

    The outcome is 'loaded', 'failed', 'absent', or 'skipped' if the day was already loaded. A
    failed daily file does not block other files, but a failed reference table load marks every
    day as 'blocked'.
    """
    spark = warehouse.spark
    is_blocked = bool(load_directories(warehouse, landing, clock))
    before = warehouse.snapshot()
    if not is_blocked:
        map_concurrently(
            spark,
            lambda t: load_days(warehouse, landing, t, first, last, clock),
            DAILY_TABLES,
        )
    after = warehouse.snapshot()
    report_df = reduce(
        DataFrame.union,
        [_build_load_report(before, after, t, first, last) for t in DAILY_TABLES],
    )
    return report_df.withColumn("outcome", lit("blocked")) if is_blocked else report_df


def load_cancellations(
    spark: SparkSession, data_dir: str, clock: datetime = period.CLOSING_TIME
) -> DataFrame:
    """Load an export's pending cancellation files exactly once and return the appended rows."""
    export = Export(spark, data_dir)
    warehouse = create_sandbox_warehouse(export, CANCELLATIONS_RAW)
    return load_days(warehouse, export.landing, CANCELLATIONS_RAW, clock=clock)


def load_exchange_rates(
    spark: SparkSession, data_dir: str, clock: datetime = period.CLOSING_TIME
) -> DataFrame:
    """Load an export's pending exchange rate files exactly once and return the appended rows."""
    export = Export(spark, data_dir)
    warehouse = create_sandbox_warehouse(export, EXCHANGE_RATES_RAW)
    return load_days(warehouse, export.landing, EXCHANGE_RATES_RAW, clock=clock)


def daily_load_run(
    spark: SparkSession,
    data_dir: str,
    first: date = period.FIRST_DAY,
    last: date = period.LAST_DAY,
    clock: datetime = period.CLOSING_TIME,
) -> DataFrame:
    """Run the daily job on an export's files, and report the outcome for each day and feed."""
    export = Export(spark, data_dir)
    return run_daily_load(
        create_sandbox_warehouse(export, *DAILY_TABLES),
        export.landing,
        first,
        last,
        clock,
    )
