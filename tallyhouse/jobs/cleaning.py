"""Maintain the clean transactions table and the users table it depends on."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    raise_error,
    shiftleft,
    spark_partition_id,
    struct,
    when,
)

from tallyhouse.jobs.importing import create_sandbox_warehouse
from tallyhouse.jobs.user_lookup import (
    refresh_user_lookup,
    filter_valid_with_user_lookup,
)
from tallyhouse.operators.latest import latest_by_key
from tallyhouse.operators.membership import semi_join
from tallyhouse.scratch import materialize
from tallyhouse.sources.dataset import Export
from tallyhouse.warehouse.snapshot import Snapshot
from tallyhouse.warehouse.store import Commit, Warehouse
from tallyhouse.warehouse.tables import (
    LOAD_ORDER,
    TIE_BREAK_COLUMNS,
    TRANSACTIONS_CLEAN,
    TRANSACTIONS_RAW,
    USERS,
)

# ``_ingest_seq`` encodes the write id, partition id and row index. It is negative to avoid
# collisions with the sequence numbers in an export.
_WRITE_BITS, _TASK_BITS, _ROW_BITS = 22, 16, 25


def _ingest_seq(write_id: int) -> Column:
    partition_id = spark_partition_id().cast("long")
    row_index = monotonically_increasing_id() - shiftleft(partition_id, 33)
    in_bounds = (
        (partition_id < 2**_TASK_BITS)
        & (row_index < 2**_ROW_BITS)
        & lit(write_id < 2**_WRITE_BITS)
    )
    seq = (partition_id - (write_id << _TASK_BITS)) * 2**_ROW_BITS + row_index
    return when(in_bounds, seq).otherwise(
        raise_error("Too many writes, tasks or rows to number")
    )


def _get_latest_valid_records(snapshot: Snapshot, raw_df: DataFrame) -> DataFrame:
    return latest_by_key(
        filter_valid_with_user_lookup(snapshot, raw_df),
        TRANSACTIONS_CLEAN.key,
        LOAD_ORDER,
    )


def append_raw(commit: Commit, df: DataFrame) -> DataFrame:
    """Append records to the raw table, assigning each a unique ``_ingest_seq``."""
    sequenced_df = df.withColumn(
        "_ingest_seq", _ingest_seq(commit.warehouse.draw_number())
    )
    return commit.append(TRANSACTIONS_RAW, sequenced_df)


def append_transactions(commit: Commit, df: DataFrame) -> None:
    """Append records to the raw table and upsert the valid ones into the clean table.

    Both writes share one commit, and neither reads earlier transactions. Records are validated
    against the current users table; :func:`reclean` applies later user changes.
    """
    appended_df = append_raw(commit, df)
    if commit.before.folders(USERS):
        commit.append(
            TRANSACTIONS_CLEAN, _get_latest_valid_records(commit.before, appended_df)
        )


def rebuild_clean_table(commit: Commit) -> None:
    """Recompute and overwrite the clean table from all raw records and the current users table."""
    snapshot = commit.after
    commit.replace(
        TRANSACTIONS_CLEAN,
        _get_latest_valid_records(snapshot, snapshot.read(TRANSACTIONS_RAW)),
    )


def recompute_clean_records(commit: Commit, affected_df: DataFrame) -> DataFrame:
    """Recompute clean rows for the ids in ``affected_df``; return changed ``old``/``new`` pairs.

    Only changed ids are written. Each is deleted first, as its replacement may be an older record.
    """
    snapshot = commit.after
    ids_df = materialize(affected_df.select("transaction_id").distinct())
    old_df = snapshot.read_matching(TRANSACTIONS_CLEAN, ids_df, "transaction_id")
    new_df = _get_latest_valid_records(
        snapshot, snapshot.scan_matching(TRANSACTIONS_RAW, ids_df, "transaction_id")
    )
    row_struct = struct(*TRANSACTIONS_CLEAN.columns)
    changes_df = materialize(
        old_df.select("transaction_id", row_struct.alias("old"))
        .join(
            new_df.select("transaction_id", row_struct.alias("new")),
            "transaction_id",
            "full",
        )
        .filter("old IS DISTINCT FROM new")
    )
    if not changes_df.isEmpty():
        commit.delete(TRANSACTIONS_CLEAN, changes_df)
        commit.append(
            TRANSACTIONS_CLEAN, changes_df.filter("new IS NOT NULL").select("new.*")
        )
    return changes_df


def rebuild_clean(warehouse: Warehouse) -> None:
    """Run a full refresh of the clean table, as required after the cleaning rules change."""
    with warehouse.commit("rebuild_clean") as commit:
        rebuild_clean_table(commit)


def update_users(warehouse: Warehouse, updates_df: DataFrame) -> DataFrame:
    """Upsert ``updates_df`` into the users table; return all users with their ``change_kind``."""
    with warehouse.commit("update_users") as commit:
        applied_df = commit.before.scan(USERS).filter("update_seq IS NOT NULL")
        commit.append(USERS, updates_df.select(*USERS.columns).subtract(applied_df))
        refresh_user_lookup(commit)
    user_attributes = struct("user_uuid", "is_test_user")
    old_df = commit.before.read(USERS).select("user_id", user_attributes.alias("old"))
    change_kind = (
        when(col("old").isNull(), "inserted")
        .when(col("old") != user_attributes, "updated")
        .otherwise("unchanged")
    )
    return (
        commit.after.read(USERS)
        .join(old_df, "user_id", "left")
        .select(
            "user_id",
            "user_uuid",
            "is_test_user",
            col("inserted_at").alias("updated_at"),
            change_kind.alias("change_kind"),
        )
    )


def _find_users_with_changed_status(
    snapshot: Snapshot, users_df: DataFrame
) -> DataFrame:
    """Return users in ``users_df`` whose status has switched between real and test or unknown."""
    was_real = expr("bool_or(is_test_user = 0)")
    was_test_or_unknown = expr(
        "bool_or(is_test_user != 0) OR bool_and(update_seq IS NOT NULL)"
    )
    history_by_user = semi_join(snapshot.scan(USERS), users_df, "user_id").groupBy(
        "user_id"
    )
    return materialize(
        history_by_user.agg((was_real & was_test_or_unknown).alias("changed")).filter(
            "changed"
        )
    )


def reclean(warehouse: Warehouse, updated_users_df: DataFrame) -> DataFrame:
    """Recompute clean transactions for updated users whose status changed; return the changes.

    A transaction id can resolve to another user's record, so all raw records for each affected id
    are read, regardless of user.
    """
    with warehouse.commit("reclean") as commit:
        changed_users_df = _find_users_with_changed_status(
            commit.before, updated_users_df
        )
        affected_df = commit.before.scan_matching(
            TRANSACTIONS_RAW, changed_users_df, "user_id"
        )
        changes_df = recompute_clean_records(commit, affected_df)
    return changes_df.selectExpr(
        "transaction_id",
        "if(old IS NULL, 'insert', if(new IS NULL, 'delete', 'update')) AS change_kind",
        *[
            f"{state}.{column} AS {state}_{column.lstrip('_')}"
            for state in ("old", "new")
            for column in ("_ingest_seq", "user_id", "amount")
        ],
    )


def read_clean(warehouse: Warehouse) -> DataFrame:
    """Read the clean table without its tie-break columns."""
    return warehouse.read(TRANSACTIONS_CLEAN).drop(*TIE_BREAK_COLUMNS)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the clean table: the last loaded complete record from a real user per id."""
    return read_clean(
        create_sandbox_warehouse(Export(spark, data_dir), TRANSACTIONS_CLEAN)
    )


def merge_user_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply an export's user updates and return all users with their ``change_kind``."""
    export = Export(spark, data_dir)
    return update_users(create_sandbox_warehouse(export, USERS), export.user_updates)


def reclean_after_user_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the clean table after user updates; return the inserted, deleted and updated rows."""
    export = Export(spark, data_dir)
    warehouse = create_sandbox_warehouse(
        export, USERS, TRANSACTIONS_RAW, TRANSACTIONS_CLEAN
    )
    update_users(warehouse, export.user_updates)
    return reclean(warehouse, export.user_updates)
