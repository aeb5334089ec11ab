"""Live sliding-window counts of recently received transactions.

Streaming deduplication can evict message ids from state only by dropping late data. Duplicates of a
message share ``received_at``, so the ids are stored in a table by that timestamp instead, and each
batch scans only the time ranges it covers. The job is exact and keeps no state in Spark.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tallyhouse.functions import rules
from tallyhouse.functions.times import MICROS_PER_SECOND
from tallyhouse.operators.latest import latest_by_key
from tallyhouse.operators.ranges import time_ranges
from tallyhouse.scratch import materialize
from tallyhouse.streaming.ingest import replay
from tallyhouse.streaming.job import StreamJob
from tallyhouse.streaming.routes import streamed_transactions
from tallyhouse.warehouse.store import Commit
from tallyhouse.warehouse.tables import Table

# A window's count only increases, so the row with the highest count is the latest.
RECENT_VOLUME = Table(
    "recent_volume",
    """window_start timestamp, currency string, window_end timestamp, tx_count bigint,
    failed_count bigint, total_amount bigint""",
    month_of="window_start",
    sort_by=("window_start",),
    key=("window_start", "currency", "window_end"),
    precedence=("tx_count",),
)


def _counted_messages_table(window_minutes: int) -> Table:
    return Table(
        f"counted_messages_{window_minutes}",
        "received_at timestamp, message_id bigint",
        month_of="received_at",
        sort_by=("received_at",),
    )


def _process_batch(
    window_minutes: int, step_minutes: int, commit: Commit, rows: DataFrame
) -> None:
    dedup_table = _counted_messages_table(window_minutes)
    keys = RECENT_VOLUME.key
    batch_df = materialize(
        rows.select(*dedup_table.columns, "currency", "status", "amount").distinct()
    )
    batch_ranges = time_ranges(batch_df, "received_at")
    new_messages = materialize(
        batch_df.join(
            commit.before.scan_during(dedup_table, batch_ranges), "message_id", "anti"
        )
    )

    window = F.window(
        "received_at", f"{window_minutes} minutes", f"{step_minutes} minutes"
    )
    batch_totals = new_messages.groupBy(window, "currency").agg(
        count("*").alias("tx_count"),
        count_if(rules.is_failed()).alias("failed_count"),
        F.sum("amount").alias("total_amount"),
    )
    window_bounds = {
        "window_start": col("window.start"),
        "window_end": col("window.end"),
    }
    deltas = batch_totals.withColumns(window_bounds).select(*RECENT_VOLUME.columns)

    window_micros = window_minutes * 60 * MICROS_PER_SECOND
    overlapping_df = commit.before.scan_during(
        RECENT_VOLUME, [(start - window_micros, end) for start, end in batch_ranges]
    )
    previous_totals = latest_by_key(
        overlapping_df.join(deltas, list(keys), "semi"), keys, RECENT_VOLUME.precedence
    )
    totals = (
        deltas.union(previous_totals).groupBy(*keys).sum().toDF(*RECENT_VOLUME.columns)
    )
    commit.append_all({dedup_table: new_messages, RECENT_VOLUME: totals})


def recent_volume(window_minutes: int = 15, step_minutes: int = 5) -> StreamJob:
    """Build a job that counts distinct messages in sliding windows and upserts changed windows."""
    return StreamJob(
        f"recent_volume_{window_minutes}",
        streamed_transactions,
        partial(_process_batch, window_minutes, step_minutes),
        settings=f"a window every {step_minutes} minutes",
    )


def stream_recent_volume(
    spark: SparkSession, data_dir: str, window_minutes: int = 15
) -> DataFrame:
    """Return volume per currency in windows of ``window_minutes``, sliding every five minutes."""
    return replay(spark, data_dir, recent_volume(window_minutes)).read(RECENT_VOLUME)
