"""Ingest topic messages into the raw and clean tables."""

from collections.abc import Collection
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, to_date, when

from tallyhouse.concurrency import map_concurrently
from tallyhouse.jobs.cleaning import append_transactions
from tallyhouse.jobs.importing import create_sandbox_warehouse
from tallyhouse.scratch import cached
from tallyhouse.sources.dataset import Export
from tallyhouse.sources.topic import decode_events
from tallyhouse.streaming import routes
from tallyhouse.streaming.job import StreamJob
from tallyhouse.warehouse.snapshot import Snapshot
from tallyhouse.warehouse.store import Commit
from tallyhouse.warehouse.tables import (
    CANCELLATIONS_RAW,
    EXCHANGE_RATES_RAW,
    REJECTS,
    TIE_BREAK_COLUMNS,
    TRANSACTIONS_CLEAN,
    TRANSACTIONS_RAW,
    USERS,
    Table,
)

DECODED_EVENTS = Table(
    "decoded_events",
    """message_id bigint, is_broken boolean, event_kind string, transaction_id bigint,
    user_id string, user_uuid string, amount int, currency string, transaction_type string,
    promo_code_id bigint, status string, created_at bigint, original_transaction_id bigint,
    reason string, cancelled_at string, refund_amount int, update_id bigint, timestamp bigint,
    rate_tgrk_punk double, rate_tgrk_rub double""",
)

ROUTES = {
    TRANSACTIONS_RAW: routes.route_transactions,
    CANCELLATIONS_RAW: routes.route_cancellations,
    EXCHANGE_RATES_RAW: routes.route_rates,
    REJECTS: routes.route_rejects,
}


def fan_out(targets: Collection[Table] = tuple(ROUTES)) -> StreamJob:
    """Build a job that decodes each message once and routes it to its table in ``targets``.

    Transactions are also upserted into the clean table. There is no watermark, so late events are
    never dropped, and no streaming state, as the clean table's key deduplicates redeliveries. A
    warehouse tracks a single position in the topic, so its targets cannot be changed later.
    """

    def prepare(messages: DataFrame) -> DataFrame:
        may_be_rejected = col("is_broken") | (col("event_kind") == "cancellation")
        payload = when(may_be_rejected, col("payload"))
        return decode_events(messages).withColumn("payload", payload)

    def process_batch(commit: Commit, events: DataFrame) -> None:
        def write_table(table: Table) -> None:
            if table == TRANSACTIONS_RAW:
                append_transactions(commit, ROUTES[table](events))
            else:
                commit.append(table, ROUTES[table](events))

        with cached(events) if len(targets) > 1 else nullcontext():
            map_concurrently(commit.before.spark, write_table, targets)

    target_names = ", ".join(sorted(table.name for table in targets))
    return StreamJob(
        "fan_out", prepare, process_batch, settings=f"the targets {target_names}"
    )


def event_log() -> StreamJob:
    """Build a job that stores every decoded message unchanged, including malformed ones."""
    return StreamJob(
        "event_log", decode_events, lambda c, events: c.append(DECODED_EVENTS, events)
    )


def replay(
    spark: SparkSession, data_dir: str, job: StreamJob, *seed_tables: Table
) -> Snapshot:
    """Run a job over an export's messages in a temporary warehouse loaded with ``seed_tables``."""
    export = Export(spark, data_dir)
    return job.drain(
        create_sandbox_warehouse(export, *seed_tables), export.message_stream
    )


def summarize_daily_ingestion(snapshot: Snapshot) -> DataFrame:
    """Aggregate row counts and amounts by table and event date (received date for rejects)."""

    def aggregate_daily(
        table: Table, time_col: str, amount_expr: str = "int(NULL)"
    ) -> DataFrame:
        return (
            snapshot.read(table)
            .groupBy(
                lit(table.name).alias("target_table"), to_date(time_col).alias("date")
            )
            .agg(
                count("*").alias("row_count"),
                F.sum(expr(amount_expr)).alias("amount_sum"),
            )
        )

    return (
        aggregate_daily(TRANSACTIONS_RAW, "created_at", "amount")
        .union(aggregate_daily(CANCELLATIONS_RAW, "cancelled_at", "refund_amount"))
        .union(aggregate_daily(EXCHANGE_RATES_RAW, "rate_timestamp"))
        .union(aggregate_daily(REJECTS, "_loaded_at"))
    )


def stream_decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all messages into the declared fields, flagging malformed ones without failing."""
    return replay(spark, data_dir, event_log()).read(DECODED_EVENTS)


def stream_route_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table rows ingested from the topic's transaction events."""
    snapshot = replay(spark, data_dir, fan_out([TRANSACTIONS_RAW]))
    return snapshot.read(TRANSACTIONS_RAW).drop(*TIE_BREAK_COLUMNS)


def stream_route_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table rows ingested from cancellation events with a parseable timestamp."""
    return replay(spark, data_dir, fan_out([CANCELLATIONS_RAW, REJECTS])).read(
        CANCELLATIONS_RAW
    )


def stream_route_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table rows ingested from the topic's exchange rate updates."""
    return replay(spark, data_dir, fan_out([EXCHANGE_RATES_RAW])).read(
        EXCHANGE_RATES_RAW
    )


def stream_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw and reject tables in a single pass over the topic and return daily totals."""
    return summarize_daily_ingestion(replay(spark, data_dir, fan_out()))


def stream_clean_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's transactions into the existing clean table and return the result."""
    snapshot = replay(
        spark, data_dir, fan_out([TRANSACTIONS_RAW]), USERS, TRANSACTIONS_CLEAN
    )
    return snapshot.read(TRANSACTIONS_CLEAN).drop(*TIE_BREAK_COLUMNS)
