"""Check that micro-batch and repair I/O scales with the change size, not the table history."""

from dataclasses import replace
from datetime import timedelta

import pytest

from tallyhouse.jobs.cleaning import rebuild_clean, reclean, update_users
from tallyhouse.jobs.compaction import compact
from tallyhouse.jobs.importing import import_tables
from tallyhouse.plans.marts import purchase_totals
from tallyhouse.sources.dataset import Export
from tallyhouse.streaming import ingest, live_marts, promo_alerts, streaks, volume
from tallyhouse.warehouse.tables import (
    PROMO_CODES,
    TRANSACTIONS_CLEAN,
    TRANSACTIONS_RAW,
    USERS,
)
from tests.builders import (
    utc_time,
    day,
    deliveries,
    real_users,
    transaction,
    write_export,
)
from tests.compare import assert_rows

JOBS = {
    "live_marts": replace(
        ingest.fan_out([TRANSACTIONS_RAW]),
        upkeep=[live_marts.refresh_purchases, live_marts.refresh_revenue],
    ),
    "promo_alerts": promo_alerts.promo_watch(),
    "failure_streaks": streaks.streak_watch(),
    "recent_volume": volume.recent_volume(),
}


def messages(first_id, count, start_time, promo_code_id):
    for n in range(first_id, first_id + count):
        status = "failed" if n % 3 == 0 else "completed"
        payload = transaction(
            n, user_id=n % 5, promo_code_id=promo_code_id, status=status
        )
        yield n, utc_time(start_time) + timedelta(milliseconds=n), payload


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_micro_batch_reads_stay_bounded_with_10x_history(
    spark, warehouse, topic, tmp_path, rows_read, job
):
    codes = [(code, "CODE", 10, day("12-31")) for code in range(3)]
    export = write_export(
        tmp_path / "export", users=real_users(range(5)), promo_codes=codes
    )
    import_tables(warehouse, Export(spark, export), [USERS, PROMO_CODES])
    read_counts = []
    for run, history_size in enumerate([2000, 18_000], start=1):
        topic.deliver(list(messages(run * 10**5, history_size, f"05-0{run} 01:00", 0)))
        job.drain(warehouse, topic.stream)
        topic.deliver(
            list(messages(run * 10**5 + history_size, 50, f"05-0{run} 12:00", run))
        )
        read_counts.append(rows_read(lambda: job.drain(warehouse, topic.stream)))
    assert 50 <= read_counts[0] and read_counts[1] <= 1.25 * read_counts[0] < 2000


def test_user_flag_update_writes_only_affected_rows_and_compaction_triggers_no_recompute(
    spark, warehouse, tmp_path, rows_read
):
    rows = [{"user_id": n % 100} for n in range(2000)] + [
        {"user_id": 7, "transaction_id": 1}
    ]
    raw = deliveries(*rows)
    users = real_users(range(100))
    export = Export(
        spark, write_export(tmp_path / "export", transactions_raw=raw, users=users)
    )
    import_tables(warehouse, export, [USERS, TRANSACTIONS_RAW, TRANSACTIONS_CLEAN])
    live_marts.refresh_purchases(warehouse)

    for seq, (is_test, rows_written) in enumerate([(1, 1), (0, 21)]):
        user_rows = [
            (7, "u", is_test, utc_time("06-01"), seq),
            (8, "renamed", 0, utc_time("06-01"), seq),
        ]
        updates_df = spark.createDataFrame(user_rows, USERS.schema)
        update_users(warehouse, updates_df)
        before = warehouse.snapshot()
        assert reclean(warehouse, updates_df).count() == 21
        assert (
            warehouse.snapshot().added_since(before, TRANSACTIONS_CLEAN).count()
            == rows_written
        )
        live_marts.refresh_purchases(warehouse)
        repaired_df = warehouse.read(TRANSACTIONS_CLEAN)
        mart_df = warehouse.read(live_marts.LIVE_PURCHASES_HOURLY)
        assert_rows(mart_df, purchase_totals(repaired_df).collect())

    compact(warehouse, [TRANSACTIONS_CLEAN], whole=True)
    assert rows_read(lambda: live_marts.refresh_purchases(warehouse)) == 0
    compacted_df = warehouse.read(TRANSACTIONS_CLEAN)
    rebuild_clean(warehouse)
    for actual_df in (repaired_df, compacted_df):
        assert_rows(actual_df, warehouse.read(TRANSACTIONS_CLEAN).collect())
