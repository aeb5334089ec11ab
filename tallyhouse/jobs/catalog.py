"""Register a warehouse's tables and marts as Spark SQL temp views."""

import threading
from collections.abc import Callable
from datetime import date
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse import period
from tallyhouse.jobs.importing import create_sandbox_warehouse
from tallyhouse.plans.marts import get_mart_builders
from tallyhouse.scratch import lasting_scratch, scratch_path
from tallyhouse.sources.dataset import Export, LiveTables
from tallyhouse.warehouse.snapshot import Snapshot
from tallyhouse.warehouse.store import MANIFESTS, Warehouse
from tallyhouse.warehouse.tables import (
    MAIN_TABLES,
    MART_SCHEMAS,
    TIE_BREAK_COLUMNS,
    TRANSACTIONS_CLEAN,
    Table,
)


def create_tables(warehouse: Warehouse) -> None:
    """Create the main tables, preserving the data of any that already exist."""
    with warehouse.commit("create_tables") as commit:
        for table in MAIN_TABLES:
            commit.create(table)


def _build_table_view(snapshot: Snapshot, table: Table, settle: bool) -> DataFrame:
    """Build a table's view. Monthly raw tables also expose ``yyyymm`` for partition pruning."""
    is_monthly_raw = table.month_of and not table.key
    df = (
        snapshot.scan(table, with_month=True)
        if is_monthly_raw
        else snapshot.read(table, settle)
    )
    return df.drop(*TIE_BREAK_COLUMNS)


class Catalog:
    """Session-scoped temp views for a warehouse's tables and the seven marts.

    Marts are not stored; each read computes them from the tables. Spark fixes a view's file list
    when the view is created and has no pre-query hook, so the catalog wraps this session's ``sql``
    and ``table`` methods to check first for a newer commit from any writer. The check costs two
    storage requests. A session uses the catalog most recently opened in it.

    ``settle`` materializes the marts' shared intermediate results to scratch storage when the
    views are registered. Use it for readers that query most of the marts after each change.
    """

    def __init__(
        self, warehouse: Warehouse, as_of: date | None = None, settle: bool = False
    ):
        self._warehouse = warehouse
        self._as_of = as_of
        self._settle = settle
        self._version = None
        self._lock = threading.Lock()
        self.refresh()
        for name in ("sql", "table"):
            setattr(
                warehouse.spark,
                name,
                self._refreshing(getattr(type(warehouse.spark), name)),
            )

    def _refreshing(
        self, read_method: Callable[..., DataFrame]
    ) -> Callable[..., DataFrame]:
        @wraps(read_method)
        def refresh_and_read(*args: object, **kwargs: object) -> DataFrame:
            self.refresh()
            return read_method(self._warehouse.spark, *args, **kwargs)

        return refresh_and_read

    def refresh(self) -> None:
        """Re-register the views if there has been a commit since the last refresh.

        The views join to id bitmaps in scratch storage, which must live as long as the views do.
        """
        with self._lock, lasting_scratch():
            snapshot = self._warehouse.snapshot()
            if snapshot.manifest.version == self._version:
                return
            views = {
                name: _build_table_view(
                    snapshot, table, self._settle and table == TRANSACTIONS_CLEAN
                )
                for name, table in {
                    t.name: t for t in (*snapshot.tables, *MAIN_TABLES)
                }.items()
            }
            for name, df in views.items():
                df.createOrReplaceTempView(name)
            source = LiveTables(snapshot)
            clean_df = views[TRANSACTIONS_CLEAN.name]
            for name, build in get_mart_builders(
                source, clean_df, self._as_of, self._settle
            ).items():
                build().createOrReplaceTempView(name)
            self._version = snapshot.manifest.version

    def follow(self, interval: str = "1 second") -> StreamingQuery:
        """Poll for commits and refresh the views, for clients that bypass ``sql`` and ``table``."""
        manifests_path = f"{self._warehouse.root}/{MANIFESTS}"
        return (
            self._warehouse.spark.readStream.text(
                manifests_path, pathGlobFilter="*.json"
            )
            .writeStream.foreachBatch(lambda batch_df, batch_id: self.refresh())
            .option("checkpointLocation", scratch_path(self._warehouse.spark))
            .trigger(processingTime=interval)
            .start()
        )

    def sql(self, query: str, **parameters: object) -> DataFrame:
        """Run a query with ``:name`` parameters against the latest snapshot."""
        return self._warehouse.spark.sql(query, parameters)

    def row_counts(self) -> DataFrame:
        """Return the row count of each main table and mart, queried through its view."""
        template = "SELECT '{0}' AS object_name, '{1}' AS object_type, count(*) AS row_count FROM {0}"
        table_queries = [template.format(table.name, "table") for table in MAIN_TABLES]
        mart_queries = [template.format(mart, "view") for mart in MART_SCHEMAS]
        return self.sql(" UNION ALL ".join(table_queries + mart_queries))


def register_warehouse(
    spark: SparkSession, data_dir: str, as_of: date = period.AS_OF
) -> DataFrame:
    """Register an export's tables and the marts as SQL views and return their row counts."""
    warehouse = create_sandbox_warehouse(Export(spark, data_dir), *MAIN_TABLES)
    create_tables(warehouse)
    return Catalog(warehouse, as_of).row_counts()
