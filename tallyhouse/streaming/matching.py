"""Match streamed cancellations to streamed transactions, regardless of arrival order.

A transaction may arrive any time after its cancellation, so a watermarked stream-stream join would
lose matches. Both sides are persisted in tables instead, and each batch reprocesses only its own
ids, within the match window around its events.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unix_seconds, when, year

from tallyhouse.functions.times import follows_within, seconds_between
from tallyhouse.operators.asof import asof_by_merge
from tallyhouse.operators.membership import semi_join
from tallyhouse.scratch import cached, materialize
from tallyhouse.sources.topic import decode_events
from tallyhouse.streaming.ingest import replay
from tallyhouse.streaming.job import StreamJob
from tallyhouse.streaming.routes import route_cancellations, route_transactions
from tallyhouse.warehouse.store import Commit
from tallyhouse.warehouse.tables import Table

MATCH_HOURS = 72

_JOIN_KEY = "original_transaction_id"
_CANCELLATION_COLUMNS = ("message_id", _JOIN_KEY, "cancelled_at", "refund_amount")

MATCH_CANDIDATES = Table(
    "match_candidates",
    f"message_id bigint, {_JOIN_KEY} bigint, created_at timestamp, amount int, currency string",
    sort_by=("created_at",),
)

# New transactions can only produce a closer match, so the closest stored match takes precedence.
CANCELLATION_MATCHES = Table(
    "cancellation_matches",
    f"""message_id bigint, {_JOIN_KEY} bigint, cancelled_at timestamp, refund_amount int,
    matched_message_id bigint, amount int, currency string, seconds_to_cancel bigint""",
    sort_by=("cancelled_at",),
    key=("message_id",),
    precedence=("-seconds_to_cancel", "matched_message_id"),
)


def match_cancellations(cancellations: DataFrame, candidates: DataFrame) -> DataFrame:
    """As-of join cancellations to candidates by id, looking back at most ``MATCH_HOURS``."""
    match_cols = ["matched_message_id", "amount", "currency"]
    renamed_df = candidates.withColumnRenamed("message_id", "matched_message_id")
    transactions = renamed_df.select(_JOIN_KEY, "created_at", *match_cols)
    joined_df = asof_by_merge(
        cancellations, col("cancelled_at"), transactions, _JOIN_KEY, "created_at"
    )
    is_in_window = follows_within("created_at", "cancelled_at", MATCH_HOURS * 3600)
    seconds_to_cancel = seconds_between("created_at", "cancelled_at")
    return joined_df.select(
        *_CANCELLATION_COLUMNS,
        *[when(is_in_window, col(name)).alias(name) for name in match_cols],
        when(is_in_window, seconds_to_cancel).alias("seconds_to_cancel"),
    )


def _match_window_filter(
    time_col: str, events: DataFrame, event_time_col: str
) -> Column:
    """Build a Parquet pushdown filter on ``time_col`` covering the match windows of ``events``.

    It uses one range per year, so a missing timestamp, read as 1970, does not widen the others.
    Transaction timestamps are 32-bit Unix seconds, so there are fewer than 140 ranges.
    """
    window_seconds = MATCH_HOURS * 3600
    event_seconds = unix_seconds(event_time_col)
    yearly_bounds = (
        events.filter(event_seconds.between(0, 2**32 + window_seconds))
        .groupBy(year(event_time_col))
        .agg(
            F.min(event_seconds) - window_seconds, F.max(event_seconds) + window_seconds
        )
    )
    predicates = [
        f"{time_col} BETWEEN timestamp_seconds({start}) AND timestamp_seconds({end})"
        for _, start, end in yearly_bounds.collect()
    ]
    return expr(" OR ".join(predicates) or "false")


def _process_batch(commit: Commit, events: DataFrame) -> None:
    with cached(events):
        transactions = route_transactions(events).withColumn(
            _JOIN_KEY, col("transaction_id")
        )
        new_candidates = commit.append(MATCH_CANDIDATES, transactions)
        stored_cancellations = commit.before.scan(CANCELLATION_MATCHES)
        in_window_df = stored_cancellations.filter(
            _match_window_filter("cancelled_at", new_candidates, "created_at")
        )
        affected_cancellations = semi_join(
            in_window_df, new_candidates, _JOIN_KEY
        ).select(*_CANCELLATION_COLUMNS)
        new_cancellations = route_cancellations(events).select(*_CANCELLATION_COLUMNS)
        pending_df = materialize(
            affected_cancellations.union(new_cancellations).distinct()
        )
    all_candidates = commit.after.scan(MATCH_CANDIDATES)
    in_window_df = all_candidates.filter(
        _match_window_filter("created_at", pending_df, "cancelled_at")
    )
    candidates = semi_join(in_window_df, pending_df, _JOIN_KEY).distinct()
    commit.append(CANCELLATION_MATCHES, match_cancellations(pending_df, candidates))


def cancellation_matching() -> StreamJob:
    """Build a job that maintains ``cancellation_matches``, one row per cancellation message."""
    return StreamJob(
        "cancellation_matching",
        lambda df: decode_events(df).drop("payload"),
        _process_batch,
    )


def stream_cancellation_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streamed cancellation with its streamed transaction, if within 72 hours."""
    return replay(spark, data_dir, cancellation_matching()).read(CANCELLATION_MATCHES)
