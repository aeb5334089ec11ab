"""Repair partially loaded or duplicated slots by reloading their source files."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tallyhouse import period
from tallyhouse.functions import rules
from tallyhouse.jobs.cleaning import append_raw, read_clean, recompute_clean_records
from tallyhouse.jobs.files import FILES_PER_COMMIT, ParsedFiles
from tallyhouse.jobs.importing import create_sandbox_warehouse
from tallyhouse.jobs.slots import SLOT_LOADER, slot_span
from tallyhouse.scratch import scratch_scope
from tallyhouse.sources.dataset import Export
from tallyhouse.sources.landing import (
    TRANSACTION_FEED,
    LandingSource,
    BatchRange,
    is_blank_line,
)
from tallyhouse.warehouse.snapshot import Snapshot
from tallyhouse.warehouse.store import Commit, Warehouse
from tallyhouse.warehouse.tables import (
    TRANSACTIONS_CLEAN,
    TRANSACTIONS_RAW,
    USERS,
    Table,
)


def _find_mismatched_slots(
    snapshot: Snapshot, landing: LandingSource, slots: Sequence[str]
) -> list[str]:
    """Return loaded slots whose row count differs from their file's non-blank line count.

    ``slots`` must be sorted.
    """
    in_range = rules.is_from_file() & BatchRange(slots[0], slots[-1]).holds("_batch_id")
    row_counts = dict(
        snapshot.read(TRANSACTIONS_RAW)
        .filter(in_range)
        .groupBy("_batch_id")
        .count()
        .collect()
    )
    loaded_slots = [slot for slot in slots if slot in row_counts]
    non_blank_df = landing.lines(TRANSACTION_FEED, loaded_slots).filter(
        ~is_blank_line()
    )
    line_counts = dict(non_blank_df.groupBy("batch").count().collect())
    return [slot for slot in loaded_slots if line_counts.get(slot) != row_counts[slot]]


def _replace_slots(commit: Commit, raw: Table, delivery: ParsedFiles) -> None:
    if not delivery.batches:
        return
    is_replaced = rules.is_from_file() & col("_batch_id").isin(delivery.batches)
    old_df = commit.before.read(raw).filter(is_replaced)
    commit.delete(raw, old_df)
    new_df = append_raw(commit, delivery.rows)
    recompute_clean_records(
        commit, old_df.select("transaction_id").union(new_df.select("transaction_id"))
    )


def repair_mismatches(
    warehouse: Warehouse,
    landing: LandingSource,
    first: datetime | None = None,
    last: datetime | None = None,
    clock: datetime | None = None,
) -> list[str]:
    """Reload each slot from ``first`` through ``last`` whose row and file line counts differ.

    A slot's file-sourced rows are replaced and the clean records for its old and new transaction
    ids are recomputed in a single commit. Streamed rows are preserved. Returns the slots that
    could not be repaired because their file is malformed.
    """
    loader = replace(SLOT_LOADER, store=_replace_slots)
    clock = clock or datetime.now(UTC)
    available_slots = landing.batches(TRANSACTION_FEED, slot_span(first, last))
    failed_slots = []
    while slots := list(islice(available_slots, FILES_PER_COMMIT)):
        with scratch_scope(warehouse.spark), warehouse.commit("repair_slots") as commit:
            mismatched_slots = _find_mismatched_slots(commit.before, landing, slots)
            failed_slots += loader.load(commit, landing, mismatched_slots, clock)
    return failed_slots


def repair_slots(
    spark: SparkSession, data_dir: str, clock: datetime = period.CLOSING_TIME
) -> DataFrame:
    """Repair an export's mismatched slots; return the raw row count and clean row for each id."""
    export = Export(spark, data_dir)
    warehouse = create_sandbox_warehouse(
        export, USERS, TRANSACTIONS_RAW, TRANSACTIONS_CLEAN
    )
    repair_mismatches(warehouse, export.landing, clock=clock)
    raw_by_id = warehouse.read(TRANSACTIONS_RAW).groupBy("transaction_id")
    raw_counts_df = raw_by_id.agg(count("*").alias("raw_rows"))
    return raw_counts_df.join(read_clean(warehouse), "transaction_id", "left")
