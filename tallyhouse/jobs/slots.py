"""Load transaction files, one per ten-minute slot, into the raw and clean tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse import period
from tallyhouse.core.normalize import fill_defaults, normalize_transactions
from tallyhouse.jobs.cleaning import append_transactions, read_clean
from tallyhouse.jobs.files import FILES_PER_COMMIT, FileLoader
from tallyhouse.jobs.importing import create_sandbox_warehouse
from tallyhouse.sources.dataset import Export
from tallyhouse.sources.landing import TRANSACTION_FEED, LandingSource, BatchRange
from tallyhouse.warehouse.store import Warehouse
from tallyhouse.warehouse.tables import (
    FILE_LOADS,
    TIE_BREAK_COLUMNS,
    TRANSACTIONS_CLEAN,
    TRANSACTIONS_RAW,
    USERS,
)


def _normalize(fields: DataFrame) -> DataFrame:
    normalized_df = normalize_transactions(fill_defaults(fields, transaction_id=0))
    return normalized_df.withColumn("_batch_id", col("batch"))


SLOT_LOADER = FileLoader(
    TRANSACTION_FEED,
    TRANSACTIONS_RAW,
    _normalize,
    store=lambda commit, table, delivery: append_transactions(commit, delivery.rows),
)


def slot_span(first: datetime | None, last: datetime | None) -> BatchRange:
    """Return the batch range of slots starting between ``first`` and ``last``, inclusive."""
    return BatchRange(
        *[
            start and f"{start.astimezone(UTC):%Y-%m-%d_%H-%M}"
            for start in (first, last)
        ]
    )


def load_slots(
    warehouse: Warehouse,
    landing: LandingSource,
    first: datetime | None = None,
    last: datetime | None = None,
    clock: datetime | None = None,
    files_per_commit: int = FILES_PER_COMMIT,
) -> DataFrame:
    """Load the pending slots that start from ``first`` through ``last``; return the new rows.

    Only the directories for those dates are listed, and a single slot is accessed directly by
    path. Without bounds, this is a full backfill that also picks up late or repaired files.
    """
    appended_df = SLOT_LOADER.load_outstanding(
        warehouse,
        "load_slots",
        landing,
        slot_span(first, last),
        clock,
        files_per_commit,
    )
    return appended_df.drop(*TIE_BREAK_COLUMNS)


def load_transaction_slots(
    spark: SparkSession, data_dir: str, clock: datetime = period.CLOSING_TIME
) -> DataFrame:
    """Load an export's pending transaction files exactly once and return the appended rows."""
    export = Export(spark, data_dir)
    return load_slots(
        create_sandbox_warehouse(export, TRANSACTIONS_RAW), export.landing, clock=clock
    )


def backfill_report(
    spark: SparkSession, data_dir: str, clock: datetime = period.CLOSING_TIME
) -> DataFrame:
    """Backfill an export's transaction files and report the outcome of each attempted slot."""
    export = Export(spark, data_dir)
    warehouse = create_sandbox_warehouse(export, TRANSACTIONS_RAW)
    before = warehouse.snapshot()
    load_slots(warehouse, export.landing, clock=clock)
    attempts_df = warehouse.snapshot().added_since(before, FILE_LOADS)
    return attempts_df.selectExpr(
        "batch AS batch_id", "outcome", "broken_lines", "appended_rows"
    )


def merge_slots_into_clean(
    spark: SparkSession, data_dir: str, clock: datetime = period.CLOSING_TIME
) -> DataFrame:
    """Load an export's pending transaction files and return the clean table after the upsert."""
    export = Export(spark, data_dir)
    warehouse = create_sandbox_warehouse(
        export, USERS, TRANSACTIONS_RAW, TRANSACTIONS_CLEAN
    )
    load_slots(warehouse, export.landing, clock=clock)
    return read_clean(warehouse)
