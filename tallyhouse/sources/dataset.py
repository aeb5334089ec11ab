"""Table access for reports, backed by an export or a live warehouse."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.core.cleaning import clean_rows
from tallyhouse.filesystem import SharedPath
from tallyhouse.operators.latest import latest_by_key
from tallyhouse.operators.membership import semi_join, build_key_filter
from tallyhouse.scratch import materialize
from tallyhouse.session import configure
from tallyhouse.sources.landing import LandingArchive
from tallyhouse.sources.topic import MESSAGE_SCHEMA, read_recorded_stream
from tallyhouse.warehouse import tables
from tallyhouse.warehouse.snapshot import Snapshot
from tallyhouse.warehouse.store import MANIFESTS, Warehouse


class Dataset(ABC):
    """Named access to tables. ``load_order`` ranks records that share a transaction id."""

    load_order: tuple[str, ...]

    @abstractmethod
    def read(self, table: tables.Table) -> DataFrame:
        """Read ``table`` as a DataFrame."""

    @abstractmethod
    def stored_clean(self, *columns: str) -> DataFrame:
        """Return columns of the clean table for a report that reads them more than once."""

    @abstractmethod
    def clean_among(self, ids: DataFrame) -> DataFrame:
        """Return clean rows with a ``transaction_id`` in ``ids``, filtered before deduplication."""

    @property
    def cancelled(self) -> DataFrame:
        """The clean rows referenced by a cancellation."""
        ids = self.cancellations.selectExpr("original_transaction_id AS transaction_id")
        return self.clean_among(ids)

    @property
    def raw(self) -> DataFrame:
        return self.read(tables.TRANSACTIONS_RAW)

    @property
    def clean(self) -> DataFrame:
        return self.read(tables.TRANSACTIONS_CLEAN)

    @property
    def cancellations(self) -> DataFrame:
        return self.read(tables.CANCELLATIONS_RAW)

    @property
    def rates(self) -> DataFrame:
        return self.read(tables.EXCHANGE_RATES_RAW)

    @property
    def users(self) -> DataFrame:
        return self.read(tables.USERS)

    @property
    def test_users(self) -> DataFrame:
        return self.read(tables.TEST_USERS)

    @property
    def promo_codes(self) -> DataFrame:
        return self.read(tables.PROMO_CODES)


class Export(Dataset):
    """A directory with one ``<name>.parquet`` per raw table and reference table.

    It may also contain data pending ingestion: landing file lines, ``topic_messages`` and
    ``user_updates``. The clean table is not stored, so it is derived on each read.
    """

    load_order = tables.EXPORT_ORDER

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = folder
        self.landing = LandingArchive(spark, folder)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, table: tables.Table) -> DataFrame:
        if table == tables.TRANSACTIONS_CLEAN:
            return clean_rows(self.raw, self.users, self.load_order)
        return self.spark.read.schema(table.schema).parquet(self.path(table.name))

    def stored_clean(self, *columns: str) -> DataFrame:
        return materialize(self.clean.select(*columns))

    def clean_among(self, ids: DataFrame) -> DataFrame:
        return clean_rows(
            semi_join(self.raw, ids, "transaction_id"), self.users, self.load_order
        )

    @property
    def user_updates(self) -> DataFrame:
        return self.spark.read.schema(tables.USERS.schema).parquet(
            self.path("user_updates")
        )

    @property
    def messages(self) -> DataFrame:
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.path("topic_messages")
        )

    @property
    def message_stream(self) -> DataFrame:
        return read_recorded_stream(self.spark, self.path("topic_messages"))


class LiveTables(Dataset):
    """A consistent snapshot of a warehouse's tables as of one commit."""

    load_order = tables.LOAD_ORDER

    def __init__(self, snapshot: Snapshot):
        self._snapshot = snapshot

    def read(self, table: tables.Table) -> DataFrame:
        return self._snapshot.read(table)

    def stored_clean(self, *columns: str) -> DataFrame:
        return self._snapshot.read(tables.TRANSACTIONS_CLEAN, settle=True).select(
            *columns
        )

    def clean_among(self, ids: DataFrame) -> DataFrame:
        table = tables.TRANSACTIONS_CLEAN
        matching_versions = build_key_filter(ids, *table.key, settle=True)(
            self._snapshot.scan(table), "left_semi"
        )
        return latest_by_key(matching_versions, table.key, table.precedence)


def open_dataset(spark: SparkSession, data_dir: str) -> Dataset:
    """Open the dataset at ``data_dir``, which is the root of a warehouse or an export."""
    if SharedPath(spark, f"{data_dir}/{MANIFESTS}").exists():
        return LiveTables(Warehouse(spark, data_dir).snapshot())
    return Export(spark, data_dir)
