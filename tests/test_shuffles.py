"""Check that joins avoid shuffling rows when the ID bitmap is small enough to broadcast."""

import pytest
from pyspark.sql.functions import col, expr, lit, timestamp_seconds

from tallyhouse.core.cleaning import filter_valid_transactions
from tallyhouse.jobs.catalog import Catalog
from tallyhouse.scratch import scratch_scope
from tallyhouse.session import clone_session
from tallyhouse.warehouse.store import Warehouse
from tallyhouse.warehouse.tables import (
    CANCELLATIONS_RAW,
    TRANSACTIONS_CLEAN,
    TRANSACTIONS_RAW,
    USERS,
)
from tests.compare import assert_rows

STORED, UPSERTED = 60_000, 15_000


def purchases(spark, num_rows, amount):
    """Build one purchase per user, including the columns of the users and cancellations tables."""
    id_cols = [
        "transaction_id",
        "user_id",
        "_ingest_seq",
        "cancellation_id",
        "original_transaction_id",
    ]
    zero_cols = [
        "promo_code_id",
        "_channel_rank",
        "_position",
        "is_test_user",
        "update_seq",
    ]
    timestamp_cols = ["created_at", "cancelled_at", "inserted_at", "_loaded_at"]
    string_values = {
        "currency": "TGRK",
        "transaction_type": "purchase",
        "status": "completed",
    }
    string_values |= {
        "reason": "fraud",
        "_source": "batch_s3",
        "_batch_id": "1970-01-01_00-00",
    }
    return spark.range(num_rows, numPartitions=1).withColumns(
        dict.fromkeys(id_cols, col("id"))
        | dict.fromkeys(zero_cols, lit(0))
        | dict.fromkeys(timestamp_cols, timestamp_seconds(lit(amount)))
        | dict.fromkeys(["amount", "refund_amount"], lit(amount))
        | {name: lit(value) for name, value in string_values.items()}
        | {
            "user_uuid": expr("md5(string(id))"),
            "_batch_date": expr("date'1970-01-01'"),
        }
    )


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Build a warehouse with pending upserts whose IDs can be broadcast only as bitmaps."""
    session = clone_session(spark)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    warehouse = Warehouse(session, str(tmp_path_factory.mktemp("warehouse")))
    base_df = purchases(session, STORED, amount=1)
    upserts_df = purchases(session, UPSERTED, amount=2)
    with warehouse.commit("fill") as commit:
        for table in (USERS, TRANSACTIONS_RAW, TRANSACTIONS_CLEAN):
            commit.replace(table, base_df)
    with warehouse.commit("load") as commit:
        commit.append_all(
            {TRANSACTIONS_CLEAN: upserts_df, CANCELLATIONS_RAW: upserts_df}
        )
    return warehouse


def count_shuffled_rows(tasks):
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )


def test_user_join_does_not_shuffle_transactions(stored, task_metrics):
    raw_df = stored.read(TRANSACTIONS_RAW)
    users_df = stored.read(USERS)
    tasks = task_metrics(
        lambda: assert_rows(
            filter_valid_transactions(raw_df, users_df).groupBy().count(), [(STORED,)]
        )
    )
    assert count_shuffled_rows(tasks) < STORED / 10


@pytest.mark.parametrize(
    ("view", "column", "total", "ranked_or_joined"),
    [
        ("transactions_clean", "amount", STORED + UPSERTED, 2 * UPSERTED),
        ("mart_test_vs_real", "tx_count", STORED, 0),
        ("mart_cancellations", "cancel_count", UPSERTED, 4 * UPSERTED),
    ],
)
def test_views_shuffle_only_ranked_or_joined_rows(
    stored, task_metrics, view, column, total, ranked_or_joined
):
    catalog = Catalog(stored)
    query = f"SELECT sum({column}) FROM {view}"
    tasks = task_metrics(lambda: assert_rows(catalog.sql(query), [(total,)]))
    assert count_shuffled_rows(tasks) < ranked_or_joined + STORED / 10


def test_view_registration_shuffles_few_rows_beyond_users_table(stored, task_metrics):
    tasks = task_metrics(lambda: Catalog(stored))
    assert count_shuffled_rows(tasks) < stored.read(USERS).count() + STORED / 10


def test_views_remain_queryable_after_scratch_scope_exits(stored):
    with scratch_scope(stored.spark):
        catalog = Catalog(stored)
    assert_rows(catalog.sql("SELECT count(*) FROM transactions_clean"), [(STORED,)])
