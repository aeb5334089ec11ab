"""Command-line interface for manual and scheduled runs.

If a file fails to load, the command commits everything else and exits with status 1, so that the
scheduler's retries and alerts apply.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse import jobs, models, plans, streaming
from tallyhouse.jobs.build import build_warehouse, publish_marts
from tallyhouse.jobs.catalog import Catalog, create_tables
from tallyhouse.jobs.cleaning import rebuild_clean, reclean, update_users
from tallyhouse.jobs.compaction import compact
from tallyhouse.jobs.daily import run_daily_load
from tallyhouse.jobs.files import FILES_PER_COMMIT
from tallyhouse.jobs.importing import import_tables
from tallyhouse.jobs.repair import repair_mismatches
from tallyhouse.jobs.slots import load_slots
from tallyhouse.plans.arrivals import validate_files
from tallyhouse.reports import discover_queries
from tallyhouse.session import build_session
from tallyhouse.sources.dataset import Export
from tallyhouse.sources.landing import FEEDS, LandingFolder
from tallyhouse.sources.topic import read_kafka, read_recorded_stream
from tallyhouse.streaming import (
    ingest,
    live_marts,
    matching,
    promo_alerts,
    streaks,
    user_refresh,
    volume,
)
from tallyhouse.streaming.job import StreamJob
from tallyhouse.warehouse import tables
from tallyhouse.warehouse.store import Warehouse

Arguments = argparse.Namespace

QUERIES = discover_queries(plans, models, jobs, streaming)

LIVE_MARTS = (live_marts.refresh_purchases, live_marts.refresh_revenue)
STREAM_JOBS: dict[str, Callable[[Arguments], StreamJob]] = {
    "ingest": lambda args: ingest.fan_out(),
    "ingest-live": lambda args: replace(ingest.fan_out(), upkeep=LIVE_MARTS),
    "event-log": lambda args: ingest.event_log(),
    "clean-log": lambda args: user_refresh.clean_log(),
    "volume": lambda args: volume.recent_volume(args.minutes),
    "cancellations": lambda args: matching.cancellation_matching(),
    "promo-limits": lambda args: promo_alerts.promo_watch(),
    "failure-streaks": lambda args: streaks.streak_watch(),
}


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _read_messages(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.recording:
        return read_recorded_stream(spark, args.recording)
    return read_kafka(spark, *args.kafka, **dict(args.kafka_option))


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _has_failures(warehouse: Warehouse, run_time: datetime) -> bool:
    attempts_df = warehouse.read(tables.FILE_LOADS).filter(
        col("attempted_at") == run_time
    )
    return not attempts_df.filter("outcome = 'failed'").isEmpty()


def _init(spark: SparkSession, args: Arguments) -> None:
    """Create the tables, optionally seeding them from an export."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.export:
        import_tables(warehouse, Export(spark, args.export), tables.MAIN_TABLES)
    create_tables(warehouse)


def _validate(spark: SparkSession, args: Arguments) -> None:
    """Validate all files in a landing folder without loading them."""
    results_df = validate_files(LandingFolder(spark, args.landing).all_lines(), FEEDS)
    _write_or_show(results_df.orderBy("verdict", "file_path"), args)


def _load_slots(spark: SparkSession, args: Arguments) -> bool:
    """Load pending transaction files. Intended to run every ten minutes."""
    warehouse = Warehouse(spark, args.warehouse)
    run_time = datetime.now(UTC)
    landing = LandingFolder(spark, args.landing)
    load_slots(
        warehouse, landing, args.first, args.last, run_time, args.files_per_commit
    )
    return _has_failures(warehouse, run_time)


def _repair_slots(spark: SparkSession, args: Arguments) -> bool:
    """Reload slots with partial or duplicate loads, and repair the clean table."""
    warehouse = Warehouse(spark, args.warehouse)
    landing = LandingFolder(spark, args.landing)
    return bool(repair_mismatches(warehouse, landing, args.first, args.last))


def _load_daily(spark: SparkSession, args: Arguments) -> bool:
    """Load the dimension tables, then pending cancellation and rate files."""
    warehouse = Warehouse(spark, args.warehouse)
    run_time = datetime.now(UTC)
    landing = LandingFolder(spark, args.landing)
    report_df = run_daily_load(
        warehouse, landing, args.first, args.last or args.first, run_time
    )
    _write_or_show(report_df.orderBy("batch_date", "feed"), args)
    return _has_failures(warehouse, run_time)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job until it catches up, or continuously with --every."""
    warehouse = Warehouse(spark, args.warehouse)
    job = STREAM_JOBS[args.job](args)
    job.start(warehouse, _read_messages(spark, args), args.every).awaitTermination()


def _build(spark: SparkSession, args: Arguments) -> bool:
    """Load all pending files and messages, then publish the marts."""
    warehouse = Warehouse(spark, args.warehouse)
    run_time = datetime.now(UTC)
    landing = LandingFolder(spark, args.landing)
    build_warehouse(
        warehouse, landing, _read_messages(spark, args), run_time, args.as_of
    )
    return _has_failures(warehouse, run_time)


def _update_users(spark: SparkSession, args: Arguments) -> None:
    """Upsert user updates from Parquet and propagate the changes to the clean table."""
    warehouse = Warehouse(spark, args.warehouse)
    updates_df = spark.read.schema(tables.USERS.schema).parquet(args.updates)
    update_users(warehouse, updates_df)
    if not args.keep_clean:
        reclean(warehouse, updates_df)


def _rebuild_clean(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the clean table from the raw table."""
    rebuild_clean(Warehouse(spark, args.warehouse))


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact small files into large sorted files."""
    warehouse = Warehouse(spark, args.warehouse)
    stored_tables = warehouse.snapshot().manifest.tables
    compact(
        warehouse,
        [stored_tables[name] for name in args.tables or stored_tables],
        args.whole,
    )


def _unused(spark: SparkSession, args: Arguments) -> None:
    """List data folders that are no longer referenced by any table."""
    for path in Warehouse(spark, args.warehouse).unused_folders():
        print(path)


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Compute and publish the seven marts."""
    publish_marts(Warehouse(spark, args.warehouse), args.as_of)


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run a SQL query against the tables and marts."""
    catalog = Catalog(Warehouse(spark, args.warehouse), args.as_of)
    _write_or_show(catalog.sql(args.query), args)


def _report(spark: SparkSession, args: Arguments) -> None:
    """Run a named query. Queries on landing files or messages require an export."""
    _write_or_show(QUERIES[args.name](spark, args.data), args)


def _parser() -> argparse.ArgumentParser:
    warehouse, landing, topic, as_of, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    warehouse.add_argument("warehouse", help="root folder of the warehouse")
    landing.add_argument("landing", help="root folder of the landing files")
    source = topic.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka", nargs=2, metavar=("SERVERS", "TOPIC"))
    source.add_argument(
        "--recording", help="Parquet file or folder of recorded messages"
    )
    topic.add_argument(
        "--kafka-option",
        nargs=2,
        metavar=("NAME", "VALUE"),
        action="append",
        default=[],
    )
    as_of.add_argument(
        "--as-of", type=date.fromisoformat, help="day for promo expiry (today)"
    )
    output.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output.add_argument(
        "--rows", type=int, default=50, help="rows to print without --output"
    )

    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="A payments warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(handler), parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("init", _init, warehouse).add_argument(
        "--export", help="folder of exported tables"
    )
    add_command("validate", _validate, landing, output)
    slots = add_command("load-slots", _load_slots, warehouse, landing)
    slots.add_argument("--files-per-commit", type=int, default=FILES_PER_COMMIT)
    for cmd in (slots, add_command("repair-slots", _repair_slots, warehouse, landing)):
        cmd.add_argument(
            "--first", type=_parse_timestamp, help="start of the first slot, in UTC"
        )
        cmd.add_argument(
            "--last", type=_parse_timestamp, help="start of the last slot, in UTC"
        )
    daily = add_command("load-daily", _load_daily, warehouse, landing, output)
    daily.add_argument("--first", type=date.fromisoformat, required=True)
    daily.add_argument("--last", type=date.fromisoformat)
    stream = add_command("stream", _stream, warehouse, topic)
    stream.add_argument("--job", choices=STREAM_JOBS, default="ingest")
    stream.add_argument("--every", help="interval between batches, such as '1 minute'")
    stream.add_argument(
        "--minutes", type=int, default=15, help="length of the volume windows"
    )
    add_command("build", _build, warehouse, landing, topic, as_of)
    users = add_command("update-users", _update_users, warehouse)
    users.add_argument("updates", help="Parquet file or folder of updates")
    users.add_argument(
        "--keep-clean", action="store_true", help="leave earlier rows as judged"
    )
    add_command("rebuild-clean", _rebuild_clean, warehouse)
    compaction = add_command("compact", _compact, warehouse)
    compaction.add_argument("tables", nargs="*", help="names of the tables (all)")
    compaction.add_argument(
        "--whole", action="store_true", help="rewrite compacted files too"
    )
    add_command("unused", _unused, warehouse)
    add_command("publish", _publish, warehouse, as_of)
    add_command("sql", _sql, warehouse, as_of, output).add_argument("query")
    report = add_command("report", _report, output)
    report.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of: %(choices)s"
    )
    report.add_argument(
        "data", help="root of a warehouse, or folder of exported tables"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _parser().parse_args(argv)
    return int(bool(args.run(build_session(), args)))
