"""Detect streaks of consecutive payment failures per user.

Each user has one state row with their open run of failures, so a batch can continue it without
reading history. However, a late message can split a streak or extend a closed one. All outcomes are
therefore stored too, and a batch reprocesses them only for users with late messages.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    isnull,
    lit,
    min_by,
    struct,
    unix_micros,
    when,
)

from tallyhouse.functions import rules
from tallyhouse.functions.times import MICROS_PER_SECOND
from tallyhouse.jobs.user_lookup import filter_valid_with_user_lookup
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.membership import semi_join
from tallyhouse.operators.ordered import next_non_null, scan_groups
from tallyhouse.operators.ranges import time_ranges_from
from tallyhouse.scratch import materialize
from tallyhouse.streaming.ingest import replay
from tallyhouse.streaming.job import StreamJob
from tallyhouse.streaming.routes import streamed_transactions
from tallyhouse.warehouse.snapshot import Snapshot
from tallyhouse.warehouse.store import Commit
from tallyhouse.warehouse.tables import USERS, Table

MIN_FAILURES = 3

_ARRIVAL_ORDER = ("received_at", "message_id")
_LOOKBACK_MICROS = 3600 * MICROS_PER_SECOND

PAYMENT_OUTCOMES = Table(
    "payment_outcomes",
    "user_id bigint, received_at timestamp, message_id bigint, failed boolean",
    month_of="received_at",
    sort_by=("user_id", *_ARRIVAL_ORDER),
)

# Per-user state: the latest message and any failures since the last success.
OPEN_FAILURES = Table(
    "open_failures",
    """user_id bigint, last_received_at timestamp, last_message_id bigint, first_message_id bigint,
    started_at timestamp, ended_at timestamp, failures bigint, revision bigint""",
    sort_by=("user_id",),
    key=("user_id",),
    precedence=("revision",),
)

# A streak that no longer exists is retracted by a tombstone: a later revision with zero failures.
FAILURE_STREAKS = Table(
    "failure_streaks",
    """first_message_id bigint, user_id bigint, started_at timestamp, ended_at timestamp,
    failures bigint, is_open boolean, revision bigint""",
    sort_by=("user_id",),
    key=("first_message_id", "user_id"),
    precedence=("revision", "failures"),
)


def _find_failure_runs(segments: DataFrame) -> DataFrame:
    """Group each user's failures into runs by the next success, which is null for an open run.

    Each segment represents a count of ``failures`` up to ``ended_at``; zero denotes a success.
    """
    success_id = when(col("failures") == 0, col("message_id"))
    return (
        scan_groups(
            segments, ["user_id"], _ARRIVAL_ORDER, ended_by=next_non_null(success_id)
        )
        .filter("failures > 0")
        .groupBy("user_id", "ended_by")
        .agg(
            min_by("message_id", struct(*_ARRIVAL_ORDER)).alias("first_message_id"),
            F.min("received_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("failures").alias("failures"),
            col("ended_by").isNull().alias("is_open"),
        )
        .drop("ended_by")
    )


def _read_since_last_success(
    snapshot: Snapshot, late_users: DataFrame, since_micros: int
) -> tuple[DataFrame, DataFrame]:
    """Return the outcomes and streaks after each user's last success before their late messages.

    That success is searched for in a short lookback window before the late messages. Full history
    is read only for users with no success in that window, who are typically infrequent payers.
    """
    arrival = struct(*_ARRIVAL_ORDER)
    recent_outcomes = snapshot.scan_during(
        PAYMENT_OUTCOMES, time_ranges_from(since_micros - _LOOKBACK_MICROS)
    )
    is_earlier_success = ~col("failed") & (arrival < col("earliest"))
    cutoffs = materialize(
        lookup_join(
            recent_outcomes,
            late_users.select("user_id", "earliest"),
            "user_id",
            "inner",
        )
        .groupBy("user_id")
        .agg(F.max(when(is_earlier_success, arrival)).alias("border"))
    )

    def filter_after_cutoff(df: DataFrame, condition: Column) -> DataFrame:
        return (
            lookup_join(df, cutoffs, "user_id", "inner")
            .filter(condition)
            .select(df.columns)
        )

    full_history = snapshot.scan_matching(
        PAYMENT_OUTCOMES, cutoffs.filter("border IS NULL"), "user_id"
    )
    existing_streaks = snapshot.read_matching(
        FAILURE_STREAKS, cutoffs, "user_id"
    ).filter("failures > 0")
    streak_start = expr(
        "struct(started_at AS received_at, first_message_id AS message_id)"
    )
    return (
        filter_after_cutoff(recent_outcomes, arrival > col("border")).union(
            full_history
        ),
        filter_after_cutoff(
            existing_streaks, isnull("border") | (streak_start > col("border"))
        ),
    )


def _process_batch(commit: Commit, rows: DataFrame) -> None:
    snapshot = commit.before
    arrival = struct(*_ARRIVAL_ORDER)
    valid_df = filter_valid_with_user_lookup(snapshot, rows).withColumn(
        "failed", rules.is_failed()
    )
    new_outcomes = commit.append(PAYMENT_OUTCOMES, valid_df)
    last_seen = expr(
        "struct(last_received_at AS received_at, last_message_id AS message_id)"
    )
    users = materialize(
        new_outcomes.groupBy("user_id")
        .agg(F.min(arrival).alias("earliest"), F.max(arrival).alias("latest"))
        .join(
            snapshot.read_matching(OPEN_FAILURES, new_outcomes, "user_id"),
            "user_id",
            "left",
        )
        .withColumn("is_late", col("earliest") <= last_seen)
        .withColumn("latest", greatest("latest", last_seen))
    )
    late_users = users.filter("is_late")
    on_time_users = users.filter("NOT is_late")
    outcomes = semi_join(new_outcomes, on_time_users, "user_id")
    stale_streaks = snapshot.scan(FAILURE_STREAKS, [])
    (since_micros,) = late_users.agg(F.min(unix_micros("earliest.received_at"))).first()
    if since_micros is not None:
        replayed_outcomes, stale_streaks = _read_since_last_success(
            commit.after, late_users, since_micros
        )
        outcomes = outcomes.union(replayed_outcomes)

    segments = outcomes.distinct().selectExpr(
        "user_id",
        *_ARRIVAL_ORDER,
        "received_at AS ended_at",
        "bigint(failed) AS failures"
    )
    open_runs = on_time_users.filter("failures > 0").select(
        "user_id", "started_at", "first_message_id", "ended_at", "failures"
    )
    runs = materialize(_find_failure_runs(segments.union(open_runs)))
    tombstones = stale_streaks.withColumn("failures", lit(0)).drop("revision")
    latest_messages = users.select("user_id", "latest.*").toDF(
        *OPEN_FAILURES.columns[:3]
    )
    updates = {
        FAILURE_STREAKS: runs.filter(col("failures") >= MIN_FAILURES).unionByName(
            tombstones
        ),
        OPEN_FAILURES: latest_messages.join(runs.filter("is_open"), "user_id", "left"),
    }
    revision = lit(snapshot.manifest.version)
    commit.append_all(
        {table: df.withColumn("revision", revision) for table, df in updates.items()}
    )


def streak_watch() -> StreamJob:
    """Build a job that maintains ``failure_streaks``, the source for :func:`read_streaks`."""
    return StreamJob("streak_watch", streamed_transactions, _process_batch)


def read_streaks(snapshot: Snapshot) -> DataFrame:
    """Return the current streaks. A streak is open if its user has no later message."""
    return snapshot.read(FAILURE_STREAKS).filter("failures > 0").drop("revision")


def stream_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open and closed streaks of three or more streamed payment failures per real user."""
    return read_streaks(replay(spark, data_dir, streak_watch(), USERS))
