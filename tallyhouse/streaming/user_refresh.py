"""Clean the stream with a point-in-time lookup of the user directory as of message arrival.

The directory is treated as reloaded every five minutes. Reload times derive from ``received_at``
rather than the wall clock, so a replay accepts exactly the same messages as the live run.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_first, col, expr, last, timestamp_seconds

from tallyhouse.core.cleaning import is_complete
from tallyhouse.functions.times import time_bucket_index
from tallyhouse.jobs.cleaning import update_users
from tallyhouse.jobs.importing import create_sandbox_warehouse
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.latest import latest_by_key
from tallyhouse.operators.membership import semi_join
from tallyhouse.scratch import cached
from tallyhouse.sources.dataset import Export
from tallyhouse.streaming.job import StreamJob
from tallyhouse.streaming.routes import streamed_transactions
from tallyhouse.warehouse.store import Commit
from tallyhouse.warehouse.tables import TRANSACTION_COLUMNS, USERS, Table

CLEAN_LOG = Table(
    "clean_log",
    f"message_id bigint, lookup_time timestamp, {TRANSACTION_COLUMNS}",
    month_of="lookup_time",
    sort_by=("message_id",),
    key=("message_id",),
    precedence=("lookup_time",),
)


def filter_real_users_at_lookup(
    df: DataFrame, user_history: DataFrame, reload_seconds: int
) -> DataFrame:
    """Keep rows whose user was a known non-test user at ``lookup_time``, per the full history.

    Lookups and changes are each deduplicated to one per user and reload, which bounds the window
    that forward-fills a user's test flag to their lookups.
    """
    just_before_insert = col("inserted_at") - expr("INTERVAL 1 MICROSECOND")
    next_bucket = time_bucket_index(just_before_insert, reload_seconds) + 1
    next_reload = timestamp_seconds(next_bucket * reload_seconds)
    join_keys = ["user_id", "lookup_time"]
    lookups = df.select(*join_keys).distinct()
    user_versions = semi_join(user_history, lookups, "user_id").withColumn(
        "lookup_time", next_reload
    )
    changes = latest_by_key(user_versions, join_keys, USERS.precedence).select(
        *join_keys, "is_test_user"
    )
    is_lookup = col("is_test_user").isNull()
    user_window = Window.partitionBy("user_id").orderBy(
        asc_nulls_first("lookup_time"), is_lookup
    )
    valid_lookups = (
        changes.unionByName(lookups, allowMissingColumns=True)
        .withColumn("flag", last("is_test_user", ignorenulls=True).over(user_window))
        .filter(is_lookup & (col("flag") == 0))
    )
    return lookup_join(df, valid_lookups, join_keys, "left_semi")


def clean_log(reload_seconds: int = 300) -> StreamJob:
    """Build a job that appends each valid message to ``clean_log`` once."""

    def prepare(messages: DataFrame) -> DataFrame:
        bucket = time_bucket_index("received_at", reload_seconds)
        last_reload = timestamp_seconds(bucket * reload_seconds)
        transactions = streamed_transactions(messages).filter(is_complete())
        return transactions.withColumn("lookup_time", last_reload).select(
            *CLEAN_LOG.columns
        )

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        with cached(batch_df):
            user_history = commit.before.scan(USERS)
            commit.append(
                CLEAN_LOG,
                filter_real_users_at_lookup(batch_df, user_history, reload_seconds),
            )

    return StreamJob("clean_log", prepare, process_batch)


def stream_clean_user_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete streamed transactions whose user was a known non-test user on arrival."""
    export = Export(spark, data_dir)
    warehouse = create_sandbox_warehouse(export, USERS)
    update_users(warehouse, export.user_updates)
    return clean_log().drain(warehouse, export.message_stream).read(CLEAN_LOG)
