"""Test the file ingestion jobs against a real filesystem. The malformed lines are synthetic."""

from datetime import UTC

import pytest

from tallyhouse.filesystem import SharedPath
from tallyhouse.jobs.cleaning import read_clean, rebuild_clean, reclean, update_users
from tallyhouse.jobs.daily import load_days, run_daily_load
from tallyhouse.jobs.directories import load_directories
from tallyhouse.jobs.importing import import_tables
from tallyhouse.jobs.slots import load_slots
from tallyhouse.period import CLOSING_TIME
from tallyhouse.plans.arrivals import validate_files
from tallyhouse.sources.dataset import Export
from tallyhouse.sources.landing import FEEDS
from tallyhouse.streaming.ingest import fan_out
from tallyhouse.warehouse import tables
from tallyhouse.warehouse.tables import (
    CANCELLATIONS_RAW,
    REJECTS,
    TRANSACTIONS_RAW,
    USERS,
)
from tests.builders import utc_time, cancellation, day, rate, transaction
from tests.compare import assert_matches_spec, assert_rows


def ids(df):
    return sorted(row.transaction_id for row in df.collect())


def slot(time_of_day):
    return utc_time(f"05-01 {time_of_day}").replace(tzinfo=UTC)


def run_days(warehouse, files):
    report_df = run_daily_load(
        warehouse, files.landing, day("05-01"), day("05-03"), CLOSING_TIME
    )
    return {(row.feed, row.batch_date.day): row[2:] for row in report_df.collect()}


def test_slot_load_is_idempotent_and_picks_up_late_files(warehouse, files):
    assert ids(load_slots(warehouse, files.landing)) == []
    files.put_slot("10-10", transaction(1), "", transaction(1))
    files.put("day=2026-05-01/slot=10-20/transactions.jsonl.tmp", transaction(8))
    files.put("day=2026-02-30/slot=10-20/transactions.jsonl", transaction(9))
    assert ids(load_slots(warehouse, files.landing)) == [1, 1]

    version = warehouse.snapshot().manifest.version
    assert ids(load_slots(warehouse, files.landing)) == []
    assert warehouse.snapshot().manifest.version == version

    files.put_slot("10-00", transaction(2))
    assert ids(load_slots(warehouse, files.landing)) == [2]
    assert ids(warehouse.read(TRANSACTIONS_RAW)) == [1, 1, 2]


def test_range_load_lists_only_matching_day_partitions(warehouse, files, monkeypatch):
    for tx_id, date in enumerate(["04-30", "05-01", "05-02"]):
        files.put(f"day=2026-{date}/slot=10-00/transactions.jsonl", transaction(tx_id))
    files.put_slot("10-10", transaction(3))
    listed_paths = []
    original_child_names = SharedPath.child_names

    def spy_child_names(path):
        listed_paths.extend(str(path).split(files.root.name)[1:])
        return original_child_names(path)

    monkeypatch.setattr(SharedPath, "child_names", spy_child_names)
    assert ids(load_slots(warehouse, files.landing, slot("10:00"), slot("10:00"))) == [
        1
    ]
    assert listed_paths == []
    assert ids(load_slots(warehouse, files.landing, slot("09:00"), slot("11:00"))) == [
        3
    ]
    assert listed_paths == ["/day=2026-05-01"]
    assert ids(load_slots(warehouse, files.landing)) == [0, 2]


def test_backfill_commits_in_chunks_with_unique_ingest_seq(warehouse, files):
    for i in range(5):
        files.put_slot(f"10-{i}0", *["{" if i == 1 else transaction(i)] * 2)
    assert ids(load_slots(warehouse, files.landing, files_per_commit=2)) == [
        0,
        0,
        2,
        2,
        3,
        3,
        4,
        4,
    ]
    assert len(warehouse.snapshot().folders(TRANSACTIONS_RAW)) == 3
    assert (
        warehouse.read(TRANSACTIONS_RAW).select("_ingest_seq").distinct().count() == 8
    )


def test_malformed_file_is_reported_and_loads_after_fix(warehouse, files, caplog):
    files.put_slot("10-00", transaction(1), '{"transaction_id": 2')
    files.put_slot("10-10", transaction(3))
    assert ids(load_slots(warehouse, files.landing)) == [3]
    assert "2026-05-01_10-00" in caplog.text
    failed_loads_df = warehouse.read(tables.FILE_LOADS).filter("outcome = 'failed'")
    assert_rows(
        failed_loads_df.select("batch", "broken_lines"), [("2026-05-01_10-00", 1)]
    )
    assert ids(load_slots(warehouse, files.landing)) == []
    malformed_df = warehouse.read(tables.BROKEN_LINES).select("line_text")
    assert_rows(malformed_df, [('{"transaction_id": 2',)])

    files.put_slot("10-00", transaction(1), transaction(2))
    assert ids(load_slots(warehouse, files.landing)) == [1, 2]
    assert warehouse.read(tables.FILE_LOADS).filter("outcome = 'failed'").isEmpty()


def test_out_of_order_slot_upserts_match_full_rebuild(warehouse, files):
    files.put_users(1)
    files.put_slot("10-00", transaction(1, amount=9))
    moved_to_april = transaction(1, amount=5, created_at=utc_time("04-30"))
    files.put_slot("10-10", moved_to_april, transaction(1, amount=4))
    files.put_slot("10-20", transaction(1, amount=0))
    load_directories(warehouse, files.landing)
    for start, expected_count in [("10:10", 2), ("10:00", 1), ("10:20", 1)]:
        appended_df = load_slots(
            warehouse, files.landing, slot(start), slot(start), CLOSING_TIME
        )
        assert appended_df.count() == expected_count
    upserted_rows = read_clean(warehouse).collect()
    assert [(row.amount, row.created_at) for row in upserted_rows] == [
        (5, utc_time("04-30"))
    ]
    rebuild_clean(warehouse)
    assert read_clean(warehouse).collect() == upserted_rows


def test_crash_before_commit_leaves_raw_and_clean_tables_unchanged(
    warehouse, files, crash
):
    files.put_users(1)
    files.put_slot(
        "10-00", transaction(1), transaction(2, created_at=utc_time("04-30"))
    )
    load_directories(warehouse, files.landing)
    with crash("load_slots"):
        load_slots(warehouse, files.landing)
    assert ids(warehouse.read(TRANSACTIONS_RAW)) == ids(read_clean(warehouse)) == []
    load_slots(warehouse, files.landing)
    assert ids(warehouse.read(TRANSACTIONS_RAW)) == ids(read_clean(warehouse)) == [1, 2]


@pytest.mark.usefixtures("forgetful_cluster")
def test_loading_files_restored_from_archive_matches_spec(
    spark, warehouse, files, awkward_export
):
    export = Export(spark, awkward_export)
    lines = export.landing.all_lines("transaction_files").collect()
    for path in {line.file_path for line in lines}:
        files.put(path, *[line.line_text for line in lines if line.file_path == path])
    import_tables(warehouse, export, [TRANSACTIONS_RAW])
    appended_df = load_slots(warehouse, files.landing, clock=CLOSING_TIME)
    assert_matches_spec(appended_df, "load_transaction_slots", awkward_export)


def test_reference_table_loads_only_when_empty_and_backfills_clean_rows(
    warehouse, files
):
    files.put_slot("10-00", transaction(1))
    load_slots(warehouse, files.landing)
    files.put("reference/users.jsonl", '{"user_id": 1}', '{"user_id": -1}')
    assert load_directories(warehouse, files.landing) == ["users"]
    assert warehouse.read(USERS).isEmpty()

    for user_id in (1, 2):
        files.put_users(user_id)
        assert load_directories(warehouse, files.landing) == []
    assert_rows(warehouse.read(USERS).select("user_id"), [(1,)])
    assert ids(read_clean(warehouse)) == [1]


def test_daily_load_continues_after_failed_file_and_is_idempotent(warehouse, files):
    invalid_line = cancellation(2, "soon")
    files.put("cancellations/day=2026-05-01/cancellations.jsonl", "{")
    files.put(
        "cancellations/day=2026-05-02/cancellations.jsonl",
        cancellation(1),
        invalid_line,
    )
    files.put("cancellations/day=2026-05-03/cancellations.jsonl", invalid_line)
    files.put("cancellations/day=2026-05-04/cancellations.jsonl", cancellation(4))
    files.put(
        "exchange_rates/day=2026-05-01/rates.jsonl", rate(utc_time("05-01"), 2, 4)
    )
    files.put("exchange_rates/day=2026-05-02/rates.jsonl")
    assert run_days(warehouse, files) == {
        ("cancellations", 1): ("failed", 0, 0, 0),
        ("cancellations", 2): ("loaded", 1, 1, 1),
        ("cancellations", 3): ("loaded", 0, 1, 0),
        ("exchange_rates", 1): ("loaded", 1, 0, 1),
        ("exchange_rates", 2): ("loaded", 0, 0, 0),
        ("exchange_rates", 3): ("absent", 0, 0, 0),
    }
    rerun = run_days(warehouse, files)
    assert rerun["cancellations", 1] == ("failed", 0, 0, 0)
    assert (
        rerun["cancellations", 2] == rerun["exchange_rates", 1] == ("skipped", 0, 0, 1)
    )
    assert [row.payload for row in warehouse.read(REJECTS).collect()] == [
        invalid_line
    ] * 2


def test_failed_reference_load_blocks_both_daily_feeds(warehouse, files):
    files.put("reference/promo_codes.jsonl", '{"promo_code_id": 1}')
    files.put("cancellations/day=2026-05-01/cancellations.jsonl", cancellation(1))
    assert set(run_days(warehouse, files).values()) == {("blocked", 0, 0, 0)}


def test_streamed_row_does_not_block_batch_load_for_same_day(warehouse, files, topic):
    topic.send(cancellation(1))
    fan_out().drain(warehouse, topic.stream)
    files.put("cancellations/day=2026-05-01/cancellations.jsonl", cancellation(1))
    load_days(warehouse, files.landing, CANCELLATIONS_RAW)
    raw_df = warehouse.read(CANCELLATIONS_RAW).select("_batch_date", "_source")
    assert_rows(raw_df, [(day("05-01"), "batch_s3"), (day("05-01"), "stream_kafka")])


def test_validates_landing_files_without_loading(files):
    files.put_slot("10-00", transaction(1), " ")
    files.put("reference/users.jsonl", '{"is_test_user": 2}')
    files.put("notes.txt", "{")
    assert_rows(
        validate_files(files.landing.all_lines(), FEEDS),
        [
            ("day=2026-05-01/slot=10-00/transactions.jsonl", 2, 1, 0, "ok"),
            ("reference/users.jsonl", 1, 0, 1, "failed"),
            ("notes.txt", 1, 0, None, "ignored"),
        ],
    )


def test_reclean_matches_full_rebuild_and_is_idempotent(
    spark, warehouse, awkward_export
):
    export = Export(spark, awkward_export)
    import_tables(warehouse, export, tables.MAIN_TABLES)
    update_users(warehouse, export.user_updates)
    changes_df = reclean(warehouse, export.user_updates)
    assert {row.change_kind for row in changes_df.collect()} == {
        "insert",
        "update",
        "delete",
    }

    repaired_snapshot = warehouse.snapshot()
    update_users(warehouse, export.user_updates)
    assert reclean(warehouse, export.user_updates).isEmpty()
    assert warehouse.snapshot().manifest == repaired_snapshot.manifest
    rebuild_clean(warehouse)
    clean_table = tables.TRANSACTIONS_CLEAN
    assert_rows(
        repaired_snapshot.read(clean_table), warehouse.read(clean_table).collect()
    )
