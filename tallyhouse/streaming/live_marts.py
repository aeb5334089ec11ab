"""Incrementally maintain marts by adding new clean table rows and retracting removed ones.

A streaming aggregation cannot retract a purchase that a later delivery replaces. These marts
instead track the last processed commit and look up only the ids changed since. As a result they
also pick up changes from loaders and repairs, compaction causes no recomputation, and an
interrupted refresh is recovered by the next one.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import reduce
from itertools import chain, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.jobs.compaction import COMPACTION_JOB
from tallyhouse.plans.marts import converted_revenue, native_revenue, purchase_totals
from tallyhouse.streaming.ingest import fan_out, replay
from tallyhouse.warehouse import tables
from tallyhouse.warehouse.snapshot import Snapshot
from tallyhouse.warehouse.store import Commit, Warehouse
from tallyhouse.warehouse.tables import (
    EXCHANGE_RATES_RAW,
    TRANSACTIONS_RAW,
    USERS,
    Table,
)
from tallyhouse.warehouse.tables import TRANSACTIONS_CLEAN as CLEAN

LIVE_PURCHASES_HOURLY = Table(
    "live_purchases_hourly", tables.MART_SCHEMAS["mart_purchases_hourly"]
)
LIVE_REVENUE_DAILY = Table(
    "live_revenue_daily", tables.MART_SCHEMAS["mart_revenue_daily"]
)
LIVE_NATIVE_REVENUE = Table(
    "live_native_revenue",
    "date date, currency string, tx_count bigint, signed_native bigint",
)

_TRANSACTION_KEY = "transaction_id"


def _get_changes_since_refresh(
    commit: Commit,
) -> tuple[Snapshot | None, list[DataFrame]]:
    """Return the snapshot used by the last refresh and the ids upserted or deleted since.

    The snapshot is ``None`` on the first run, after a rebuild, or once its files are vacuumed.
    """
    if commit.progress is None:
        return None, []
    current = commit.before
    history = commit.warehouse.history(commit.progress, current.manifest.version)
    baseline = next(history)
    upserts = []
    deletions = set()
    for earlier, later in pairwise(chain([baseline], history)):
        if not (earlier and later):
            return None, []
        old_paths, new_paths = earlier.paths(CLEAN), later.paths(CLEAN)
        if later.manifest.was_made_by(COMPACTION_JOB):
            if not all(
                current.is_stored(CLEAN, path) for path in old_paths - new_paths
            ):
                return None, []
        elif old_paths - new_paths:
            return None, []
        else:
            added_folders = [
                folder
                for folder in later.folders(CLEAN)
                if folder.path not in old_paths
            ]
            upserts += added_folders
            deletions |= (
                new_paths - old_paths - {folder.path for folder in added_folders}
            )
    upserted_ids = (
        [current.scan(CLEAN, upserts).select(_TRANSACTION_KEY)] if upserts else []
    )
    return baseline, upserted_ids + (
        [current.deleted(CLEAN, deletions)] if deletions else []
    )


def _refresh_totals(
    warehouse: Warehouse,
    table: Table,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
) -> None:
    """Refresh ``table`` to match ``aggregate(clean)``. All measures must be counts or sums."""
    with warehouse.commit(f"count_{table.name}") as commit:
        current, (baseline, changes) = commit.before, _get_changes_since_refresh(commit)
        if baseline is None:
            commit.replace(table, aggregate(current.read(CLEAN)))
        elif changes:
            changed_ids = reduce(DataFrame.union, changes)
            old_totals, new_totals = (
                aggregate(snapshot.read_matching(CLEAN, changed_ids, _TRANSACTION_KEY))
                for snapshot in (baseline, current)
            )
            measures = [name for name in table.columns if name not in keys]
            retractions = old_totals.withColumns(
                {name: -col(name) for name in measures}
            )
            combined_df = (
                current.read(table).unionByName(new_totals).unionByName(retractions)
            )
            totals = combined_df.groupBy(*keys).agg(
                *[F.sum(name).alias(name) for name in measures]
            )
            commit.replace(table, totals.filter("tx_count > 0"))
        commit.progress = current.manifest.version


def refresh_purchases(warehouse: Warehouse) -> None:
    """Bring ``live_purchases_hourly`` up to date."""
    _refresh_totals(
        warehouse, LIVE_PURCHASES_HOURLY, ["dt", "currency"], purchase_totals
    )


def refresh_revenue(warehouse: Warehouse) -> None:
    """Bring ``live_revenue_daily`` up to date.

    Totals are stored in their native currency, so late rates apply without rereading transactions.
    """
    _refresh_totals(
        warehouse, LIVE_NATIVE_REVENUE, ["date", "currency"], native_revenue
    )
    with warehouse.commit(f"refresh_{LIVE_REVENUE_DAILY.name}") as commit:
        snapshot = commit.before
        inputs = (LIVE_NATIVE_REVENUE, EXCHANGE_RATES_RAW)
        input_paths = [
            folder.path for table in inputs for folder in snapshot.folders(table)
        ]
        if commit.progress != input_paths:
            commit.replace(
                LIVE_REVENUE_DAILY, converted_revenue(*map(snapshot.read, inputs))
            )
            commit.progress = input_paths


def stream_purchases_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly purchases from the topic; late or replaced purchases update past hours."""
    job = replace(fan_out([TRANSACTIONS_RAW]), upkeep=[refresh_purchases])
    return replay(spark, data_dir, job, USERS, CLEAN).read(LIVE_PURCHASES_HOURLY)


def stream_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily base-currency revenue as transactions and rates arrive on the topic."""
    job = replace(
        fan_out([TRANSACTIONS_RAW, EXCHANGE_RATES_RAW]), upkeep=[refresh_revenue]
    )
    return replay(spark, data_dir, job, USERS, CLEAN, EXCHANGE_RATES_RAW).read(
        LIVE_REVENUE_DAILY
    )
