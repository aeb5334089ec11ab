"""Test the repair of partially loaded and double-loaded slots. The malformed line is synthetic."""

from datetime import UTC

from tallyhouse.jobs.cleaning import read_clean
from tallyhouse.jobs.compaction import compact
from tallyhouse.jobs.importing import import_tables
from tallyhouse.jobs.repair import repair_mismatches
from tallyhouse.period import CLOSING_TIME
from tallyhouse.sources.dataset import Export
from tallyhouse.warehouse.tables import TRANSACTIONS_CLEAN, TRANSACTIONS_RAW, USERS
from tests.builders import utc_time, deliveries, real_users, transaction, write_export
from tests.compare import assert_rows


def test_repair_overwrites_slots_and_restores_older_rows(
    spark, warehouse, files, tmp_path, crash
):
    duplicated_batch = {
        "_batch_id": "2026-05-01_10-10",
        "_loaded_at": utc_time("05-01 10:20"),
    }
    raw_rows = deliveries(
        {"transaction_id": 1},
        *[{"transaction_id": n, **duplicated_batch} for n in (3, 3, 4, 5)],
        {
            "transaction_id": 4,
            "amount": 44,
            "_source": "stream_kafka",
            "_batch_id": "stream_",
        },
        {"transaction_id": 6, "_batch_id": "2026-05-01_10-20"},
    )
    export = write_export(
        tmp_path / "export", transactions_raw=raw_rows, users=real_users([1])
    )
    import_tables(
        warehouse, Export(spark, export), [USERS, TRANSACTIONS_RAW, TRANSACTIONS_CLEAN]
    )
    files.put_slot("10-00", transaction(1, amount=11), transaction(2, amount=22))
    files.put_slot("10-10", transaction(3, amount=33))
    files.put_slot("10-20", transaction(6, amount=66), "{")
    files.put_slot("10-30", transaction(7))

    def assert_clean_amounts(*expected):
        assert_rows(read_clean(warehouse).select("transaction_id", "amount"), expected)

    first_slot = utc_time("05-01 10:00").replace(tzinfo=UTC)
    assert (
        repair_mismatches(
            warehouse, files.landing, first_slot, first_slot, CLOSING_TIME
        )
        == []
    )
    with crash("repair_slots"):
        repair_mismatches(warehouse, files.landing, clock=CLOSING_TIME)
    assert_clean_amounts((1, 11), (2, 22), (3, 100), (4, 100), (5, 100), (6, 100))

    repaired = [(1, 11), (2, 22), (3, 33), (4, 44), (6, 100)]
    for _ in range(2):
        failed_slots = repair_mismatches(warehouse, files.landing, clock=CLOSING_TIME)
        assert failed_slots == ["2026-05-01_10-20"]
        assert_clean_amounts(*repaired)
        assert_rows(
            warehouse.read(TRANSACTIONS_RAW).select("transaction_id", "amount"),
            repaired,
        )
        compact(warehouse, [TRANSACTIONS_RAW, TRANSACTIONS_CLEAN])
