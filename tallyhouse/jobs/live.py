"""Run the warehouse end to end, with concurrent batch and streaming writers and a SQL reader."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import period
from tallyhouse.concurrency import map_concurrently
from tallyhouse.jobs.build import load_files
from tallyhouse.jobs.catalog import Catalog
from tallyhouse.jobs.importing import create_sandbox_warehouse
from tallyhouse.scratch import scratch_path
from tallyhouse.session import clone_session
from tallyhouse.sources.dataset import Export
from tallyhouse.streaming.ingest import fan_out
from tallyhouse.warehouse import tables
from tallyhouse.warehouse.store import Warehouse

# The column summed per table or mart to check completeness, alongside the row count.
CONTROL_COLUMNS = {
    "transactions_raw": "amount",
    "cancellations_raw": "refund_amount",
    "exchange_rates_raw": "int(NULL)",
    "transactions_clean": "amount",
    "mart_hourly_distribution": "total_amount",
    "mart_purchases_hourly": "total_amount",
    "mart_revenue_daily": "tx_count",
    "mart_promo_analysis": "actual_uses",
    "mart_cancellations": "total_refund",
    "mart_test_vs_real": "total_amount",
    "mart_cohort_users": "new_users",
}


def _save_control_totals(spark: SparkSession) -> str:
    """Write each view's current row count and control total to Parquet and return the path."""
    template = (
        "SELECT '{0}' AS object_name, count(*) AS row_count, sum({1}) AS total FROM {0}"
    )
    path = scratch_path(spark)
    query = " UNION ALL ".join(
        template.format(*control) for control in CONTROL_COLUMNS.items()
    )
    spark.sql(query).write.parquet(path)
    return path


def live_warehouse_run(
    spark: SparkSession, data_dir: str, clock: datetime = period.CLOSING_TIME
) -> DataFrame:
    """Load an export's files and messages concurrently; return control totals before and after.

    The two writers and the reader use separate sessions and share only storage, like the
    ``load-slots``, ``load-daily``, ``stream`` and ``sql`` commands.
    """
    initial_tables = (
        *tables.RAW_TABLES,
        tables.USERS,
        tables.PROMO_CODES,
        tables.TRANSACTIONS_CLEAN,
    )
    root = create_sandbox_warehouse(Export(spark, data_dir), *initial_tables).root
    reader_session = clone_session(spark)
    Catalog(Warehouse(reader_session, root), clock.date(), settle=True)
    before_df = spark.read.parquet(_save_control_totals(reader_session))

    def run_in_new_session(writer: Callable[[Warehouse, Export], object]) -> None:
        session = clone_session(spark)
        writer(Warehouse(session, root), Export(session, data_dir))

    writers = [
        lambda warehouse, export: load_files(warehouse, export.landing, clock),
        lambda warehouse, export: fan_out().drain(warehouse, export.message_stream),
    ]
    map_concurrently(spark, run_in_new_session, writers)
    after_df = spark.read.parquet(_save_control_totals(reader_session))
    comparison_df = before_df.drop("total").join(after_df, "object_name")
    return comparison_df.toDF("object_name", "rows_before", "rows_after", "total_after")
