"""Compact the small files written by loaders and streams into fewer large, sorted files."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, spark_partition_id

from tallyhouse.concurrency import map_concurrently
from tallyhouse.jobs.importing import create_sandbox_warehouse
from tallyhouse.operators.latest import latest_by_key
from tallyhouse.sources.dataset import Export
from tallyhouse.warehouse.manifest import MERGED
from tallyhouse.warehouse.snapshot import Snapshot
from tallyhouse.warehouse.store import Warehouse
from tallyhouse.warehouse.tables import (
    CANCELLATIONS_RAW,
    EXCHANGE_RATES_RAW,
    MONTH,
    RAW_TABLES,
    TRANSACTIONS_RAW,
    Table,
)

COMPACTION_JOB = "compact"

_TIME_AND_AMOUNT_COLUMNS = {
    TRANSACTIONS_RAW: ("created_at", "amount"),
    CANCELLATIONS_RAW: ("cancelled_at", "refund_amount"),
    EXCHANGE_RATES_RAW: ("rate_timestamp", "int(NULL)"),
}


def _cluster_by_sort_key(df: DataFrame, table: Table) -> DataFrame:
    """Range-partition by month and sort key, salting hot keys with the input partition id."""
    range_columns = [table.month, *map(expr, table.sort_by), "_task"]
    return df.withColumn("_task", spark_partition_id()).repartitionByRange(
        *range_columns
    )


def compact(warehouse: Warehouse, tables: Iterable[Table], whole: bool = False) -> None:
    """Rewrite each table's uncompacted data, or the entire table if ``whole`` is set.

    For keyed tables, superseded rows are dropped from the rewritten data only, so readers must
    still deduplicate unless the compaction is full. Loaders and streams may append concurrently.
    """
    with warehouse.commit(COMPACTION_JOB) as commit:
        snapshot = commit.before

        def compact_table(table: Table) -> None:
            folders = snapshot.uncompacted(table)
            if whole and snapshot.folders(table) and not table.keeps_history:
                commit.replace(table, _cluster_by_sort_key(snapshot.read(table), table))
            elif any(folder.kind != MERGED for folder in folders):
                df = snapshot.scan(table, folders)
                if table.key and not table.keeps_history:
                    df = latest_by_key(df, table.key, table.precedence)
                commit.replace_uncompacted(table, _cluster_by_sort_key(df, table))

        map_concurrently(warehouse.spark, compact_table, tables)


def compute_control_totals(snapshot: Snapshot, table: Table) -> DataFrame:
    """Return the row count, time range and total amount per month partition of a raw table.

    Data without a month is reported under month 0.
    """
    time_col, amount_expr = _TIME_AND_AMOUNT_COLUMNS[table]
    return (
        snapshot.scan(table, with_month=True)
        .select(
            lit(table.name).alias("table_name"),
            MONTH,
            time_col,
            expr(amount_expr).alias("amount"),
        )
        .groupBy("table_name", MONTH)
        .agg(
            count("*").alias("row_count"),
            F.min(time_col).alias("first_time"),
            F.max(time_col).alias("last_time"),
            F.sum("amount").alias("amount_sum"),
        )
    )


def compact_raw_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact an export's raw tables into sorted monthly partitions; return control totals."""
    warehouse = create_sandbox_warehouse(Export(spark, data_dir), *RAW_TABLES)
    compact(warehouse, RAW_TABLES, whole=True)
    snapshot = warehouse.snapshot()
    return reduce(
        DataFrame.union,
        [compute_control_totals(snapshot, table) for table in RAW_TABLES],
    )
