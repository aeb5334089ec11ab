"""End-to-end build: ingest landing files and topic messages, then publish the marts."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse import period
from tallyhouse.concurrency import map_concurrently
from tallyhouse.core.normalize import BROKEN_LINE
from tallyhouse.functions.rules import FILE_CHANNEL
from tallyhouse.jobs.daily import DAILY_TABLES, load_days
from tallyhouse.jobs.directories import load_directories
from tallyhouse.jobs.importing import create_sandbox_warehouse
from tallyhouse.jobs.slots import load_slots
from tallyhouse.plans.marts import get_mart_builders, mart_revenue_daily
from tallyhouse.scratch import scratch_scope
from tallyhouse.sources.dataset import Export, LiveTables
from tallyhouse.sources.landing import LandingSource
from tallyhouse.streaming.ingest import fan_out
from tallyhouse.warehouse.snapshot import Snapshot
from tallyhouse.warehouse.store import Warehouse
from tallyhouse.warehouse.tables import (
    BROKEN_LINES,
    PUBLISHED_TABLES,
    REJECTS,
    TRANSACTIONS_CLEAN,
)


def publish_marts(warehouse: Warehouse, as_of: date | None = None) -> None:
    """Compute all seven marts from a single snapshot and publish them atomically."""
    with scratch_scope(warehouse.spark), warehouse.commit("publish_marts") as commit:
        clean_df = commit.before.read(TRANSACTIONS_CLEAN, settle=True)
        builders = get_mart_builders(
            LiveTables(commit.before), clean_df, as_of, settle=True
        )
        map_concurrently(
            warehouse.spark,
            lambda m: commit.replace(PUBLISHED_TABLES[m], builders[m]()),
            builders,
        )


def load_files(
    warehouse: Warehouse, landing: LandingSource, clock: datetime | None = None
) -> None:
    """Load all pending transaction, cancellation and rate files, running the feeds concurrently."""
    loaders = [load_slots, *[partial(load_days, table=table) for table in DAILY_TABLES]]
    map_concurrently(
        warehouse.spark, lambda load: load(warehouse, landing, clock=clock), loaders
    )


def build_warehouse(
    warehouse: Warehouse,
    landing: LandingSource,
    messages_df: DataFrame,
    clock: datetime | None = None,
    as_of: date | None = None,
) -> bool:
    """Load the dimension tables, then all pending files and messages, then publish the marts.

    Deduplication does not depend on write order, so files and messages are loaded concurrently.
    If a dimension file fails to load, the marts would be incorrect, so publishing is skipped and
    False is returned.
    """
    failed_dimensions = load_directories(warehouse, landing, clock)
    loaders = [
        partial(load_files, warehouse, landing, clock),
        partial(fan_out().drain, warehouse, messages_df),
    ]
    map_concurrently(warehouse.spark, lambda load: load(), loaders)
    if not failed_dimensions:
        publish_marts(warehouse, as_of)
    return not failed_dimensions


def read_rejected(snapshot: Snapshot) -> DataFrame:
    """Return individually rejected lines and messages, plus lines that caused a file to fail."""
    malformed_df = snapshot.read(BROKEN_LINES).select(
        "file_path", lit(BROKEN_LINE), "line_text", lit(FILE_CHANNEL), "first_seen_at"
    )
    return snapshot.read(REJECTS).union(malformed_df)


def warehouse_end_to_end(
    spark: SparkSession, data_dir: str, clock: datetime = period.CLOSING_TIME
) -> DataFrame:
    """Build a warehouse using only an export's files and messages, and return its daily revenue."""
    export = Export(spark, data_dir)
    warehouse = create_sandbox_warehouse(export)
    if build_warehouse(
        warehouse, export.landing, export.message_stream, clock, clock.date()
    ):
        return warehouse.read(PUBLISHED_TABLES["mart_revenue_daily"]).orderBy("date")
    return mart_revenue_daily(spark, warehouse.root)


def rejected_records(
    spark: SparkSession, data_dir: str, clock: datetime = period.CLOSING_TIME
) -> DataFrame:
    """Return the file lines and messages a build rejects, with raw text for producers to review."""
    export = Export(spark, data_dir)
    warehouse = create_sandbox_warehouse(export)
    loaders = [
        partial(load_directories, warehouse, export.landing, clock),
        partial(load_files, warehouse, export.landing, clock),
        partial(fan_out([REJECTS]).drain, warehouse, export.message_stream),
    ]
    map_concurrently(spark, lambda load: load(), loaders)
    return read_rejected(warehouse.snapshot())
