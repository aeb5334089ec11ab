"""Bootstrap a warehouse from an export so that jobs resume where the source system left off."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyhouse.concurrency import map_concurrently
from tallyhouse.functions import rules
from tallyhouse.jobs.user_lookup import refresh_user_lookup
from tallyhouse.operators.latest import latest_by_key
from tallyhouse.scratch import scratch_path
from tallyhouse.sources.dataset import Export
from tallyhouse.sources.landing import CANCELLATION_FEED, RATE_FEED, TRANSACTION_FEED
from tallyhouse.warehouse import tables
from tallyhouse.warehouse.store import Warehouse
from tallyhouse.warehouse.tables import FILE_LOADS, TRANSACTIONS_CLEAN, Table

_DAILY_FEEDS = {
    tables.CANCELLATIONS_RAW: CANCELLATION_FEED,
    tables.EXCHANGE_RATES_RAW: RATE_FEED,
}


def _infer_file_loads(table: Table, df: DataFrame) -> DataFrame:
    """Derive ``file_loads`` rows from the batches in an exported raw table.

    Streamed rows are excluded: they carry their event date, which does not imply that the file for
    that date was loaded.
    """
    if table in _DAILY_FEEDS:
        feed = _DAILY_FEEDS[table]
        batch_col = "_batch_date"
        df = df.filter(rules.is_from_file())
    else:
        feed, batch_col = TRANSACTION_FEED, "_batch_id"
        df = df.filter(~col(batch_col).startswith("stream_"))
    return df.groupBy(col(batch_col).cast("string").alias("batch")).agg(
        lit(feed.name).alias("feed"),
        lit("loaded").alias("outcome"),
        lit(0).alias("broken_lines"),
        count("*").alias("appended_rows"),
        lit(0).alias("rejected_rows"),
        F.max("_loaded_at").alias("attempted_at"),
    )


def import_tables(
    warehouse: Warehouse, export: Export, target_tables: Collection[Table]
) -> None:
    """Populate each empty table in ``target_tables`` from the export.

    Keyed tables are deduplicated by key. The large raw tables are attached in place rather than
    copied, so the export must be retained until they have been compacted.
    """
    with warehouse.commit("import") as commit:

        def import_table(table: Table) -> None:
            df = export.read(table)
            if table == TRANSACTIONS_CLEAN:
                commit.replace(table, df)
            elif table.key:
                commit.replace(table, latest_by_key(df, table.key, table.precedence))
            else:
                commit.attach(table, export.path(table.name))
                commit.append(FILE_LOADS, _infer_file_loads(table, df))

        empty_tables = [
            table for table in target_tables if not commit.before.folders(table)
        ]
        map_concurrently(warehouse.spark, import_table, empty_tables)
        refresh_user_lookup(commit)


def create_sandbox_warehouse(export: Export, *target_tables: Table) -> Warehouse:
    """Create a temporary warehouse from selected export tables, for running a job in isolation."""
    warehouse = Warehouse(export.spark, scratch_path(export.spark))
    import_tables(warehouse, export, target_tables)
    return warehouse
