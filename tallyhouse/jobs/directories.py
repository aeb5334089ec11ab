"""Initial load of the user, test user and promo code reference tables."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.concurrency import map_concurrently
from tallyhouse.core.normalize import (
    normalize_promo_codes,
    normalize_test_users,
    normalize_users,
)
from tallyhouse.jobs.cleaning import rebuild_clean_table
from tallyhouse.jobs.files import ParsedFiles, FileLoader
from tallyhouse.jobs.importing import create_sandbox_warehouse
from tallyhouse.jobs.user_lookup import refresh_user_lookup
from tallyhouse.operators.latest import latest_by_key
from tallyhouse.sources.dataset import Export
from tallyhouse.sources.landing import (
    PROMO_FEED,
    TEST_USER_FEED,
    USER_FEED,
    LandingSource,
)
from tallyhouse.warehouse.store import Commit, Warehouse
from tallyhouse.warehouse.tables import (
    REFERENCE_TABLES,
    PROMO_CODES,
    TEST_USERS,
    TRANSACTIONS_RAW,
    USERS,
    Table,
)


def _overwrite_reference_table(
    commit: Commit, table: Table, delivery: ParsedFiles
) -> None:
    commit.replace(table, latest_by_key(delivery.rows, table.key, table.precedence))


_LOADERS = (
    FileLoader(USER_FEED, USERS, normalize_users, _overwrite_reference_table),
    FileLoader(
        TEST_USER_FEED, TEST_USERS, normalize_test_users, _overwrite_reference_table
    ),
    FileLoader(
        PROMO_FEED, PROMO_CODES, normalize_promo_codes, _overwrite_reference_table
    ),
)


def load_directories(
    warehouse: Warehouse, landing: LandingSource, clock: datetime | None = None
) -> list[str]:
    """Load each empty reference table and return the names of those that failed to load.

    Transactions ingested before the users table was populated are cleaned in the same commit.
    """
    with warehouse.commit("load_directories") as commit:

        def run_loader(loader: FileLoader) -> list[str]:
            return loader.load(
                commit, landing, list(landing.batches(loader.feed)), clock
            )

        pending_loaders = [
            loader for loader in _LOADERS if not commit.before.folders(loader.table)
        ]
        failures = map_concurrently(warehouse.spark, run_loader, pending_loaders)
        refresh_user_lookup(commit)
        users_loaded = commit.after.folders(USERS) != commit.before.folders(USERS)
        if users_loaded and commit.before.folders(TRANSACTIONS_RAW):
            rebuild_clean_table(commit)
    return [
        loader.table.name
        for loader, failed in zip(pending_loaders, failures, strict=True)
        if failed
    ]


def load_reference_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an export's three reference files and return the union of the deduplicated tables."""
    export = Export(spark, data_dir)
    warehouse = create_sandbox_warehouse(export)
    load_directories(warehouse, export.landing)
    snapshot = warehouse.snapshot()

    def read_with_labels(table: Table) -> DataFrame:
        (key,) = table.key
        labels = lit(table.name).alias("table_name"), col(key).cast("string").alias(
            "row_key"
        )
        return (
            snapshot.read(table)
            .select(*labels, "*")
            .drop(key, "inserted_at", "update_seq")
        )

    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(union_by_name, map(read_with_labels, REFERENCE_TABLES))
