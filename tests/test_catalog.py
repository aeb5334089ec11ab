"""Tests for the analyst-facing warehouse interfaces: SQL views, published marts and reports."""

from tallyhouse.jobs.build import build_warehouse
from tallyhouse.jobs.catalog import Catalog, create_tables
from tallyhouse.jobs.directories import load_directories
from tallyhouse.jobs.slots import load_slots
from tallyhouse.period import AS_OF, CLOSING_TIME
from tallyhouse.plans import lineage
from tallyhouse.sources.dataset import Export
from tallyhouse.warehouse.store import Warehouse
from tallyhouse.warehouse.tables import (
    MAIN_TABLES,
    PUBLISHED_TABLES,
    REJECTS,
    TRANSACTIONS_CLEAN,
)
from tests.builders import wait_for_stream, transaction
from tests.compare import assert_rows

REVENUE_QUERY = "SELECT revenue_tgrk FROM mart_revenue_daily"


def test_views_reflect_latest_commit(spark, warehouse, files):
    files.put_users(1)
    load_directories(warehouse, files.landing)
    create_tables(warehouse)
    catalog = Catalog(warehouse)
    assert_rows(spark.sql(REVENUE_QUERY), [])

    files.put_slot("10-00", transaction(1))
    load_slots(warehouse, files.landing)
    assert_rows(spark.sql(REVENUE_QUERY), [(100.0,)])

    files.put_slot("10-10", transaction(2))
    other_session_warehouse = Warehouse(spark.newSession(), warehouse.root)
    load_slots(other_session_warehouse, files.landing)
    create_tables(other_session_warehouse)
    assert_rows(spark.sql(REVENUE_QUERY), [(200.0,)])
    count_query = "SELECT count(*) FROM transactions_raw WHERE _batch_id = :batch"
    assert_rows(catalog.sql(count_query, batch="2026-05-01_10-10"), [(1,)])

    refresh_stream = catalog.follow("100 milliseconds")
    try:
        files.put_slot("10-20", transaction(3))
        load_slots(other_session_warehouse, files.landing)
        wait_for_stream(refresh_stream)
    finally:
        refresh_stream.stop()
    assert_rows(
        spark.read.table("mart_revenue_daily").select("revenue_tgrk"), [(300.0,)]
    )


def test_malformed_reference_file_blocks_mart_publishing(warehouse, files, topic):
    # Synthetic truncated JSON line.
    files.put("reference/users.jsonl", '{"user_id":')
    topic.send(transaction(1))
    assert not build_warehouse(warehouse, files.landing, topic.stream)
    assert not set(PUBLISHED_TABLES.values()) & set(warehouse.snapshot().tables)


def test_warehouse_build_is_complete_and_idempotent(spark, warehouse, awkward_export):
    export = Export(spark, awkward_export)
    snapshots = []
    for _ in range(2):
        build_warehouse(
            warehouse, export.landing, export.message_stream, CLOSING_TIME, AS_OF
        )
        snapshots.append(warehouse.snapshot())
    first, second = snapshots
    for table in (*MAIN_TABLES, REJECTS):
        assert first.folders(table) == second.folders(table) != []

    catalog = Catalog(warehouse, AS_OF)
    for mart, table in PUBLISHED_TABLES.items():
        published_rows = second.read(table).collect()
        assert published_rows
        assert_rows(catalog.sql(f"SELECT * FROM {mart}"), published_rows)

    clean_df = second.read(TRANSACTIONS_CLEAN)
    retained_df = lineage.cleaning_audit(spark, warehouse.root).filter(
        "verdict = 'kept'"
    )
    assert retained_df.count() == clean_df.count()
    latest_df = lineage.transaction_version_history(spark, warehouse.root).filter(
        "valid_to IS NULL"
    )
    columns = ["transaction_id", "user_id", "amount", "created_at"]
    assert_rows(latest_df.select(columns), clean_df.select(columns).collect())
