"""Maintain the stored lookup of real (non-test) users used to validate every insert."""

from pyspark.sql import DataFrame

from tallyhouse.core.cleaning import is_complete
from tallyhouse.operators.membership import filter_by_bitmap, build_id_bitmap
from tallyhouse.warehouse.snapshot import Snapshot
from tallyhouse.warehouse.store import Commit
from tallyhouse.warehouse.tables import REAL_USERS, USERS


def _pack_real_users(snapshot: Snapshot) -> DataFrame:
    return build_id_bitmap(snapshot.read(USERS).filter("is_test_user = 0"), "user_id")


def refresh_user_lookup(commit: Commit) -> None:
    """Rebuild the bitmap of real user ids if this commit changed the users table."""
    if commit.after.folders(USERS) != commit.before.folders(USERS):
        commit.replace(REAL_USERS, _pack_real_users(commit.after))


def filter_valid_with_user_lookup(snapshot: Snapshot, raw_df: DataFrame) -> DataFrame:
    """Return the complete records that belong to real users in ``snapshot``."""
    bitmap_df = (
        snapshot.read(REAL_USERS)
        if REAL_USERS in snapshot.tables
        else _pack_real_users(snapshot)
    )
    return filter_by_bitmap(raw_df.filter(is_complete()), bitmap_df, "user_id")
