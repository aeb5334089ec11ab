"""Check that shared intermediate results are computed once and reused without changing output."""

import random

import pytest

from tallyhouse.jobs.build import publish_marts
from tallyhouse.jobs.catalog import Catalog
from tallyhouse.jobs.cleaning import read_clean
from tallyhouse.jobs.live import CONTROL_COLUMNS, live_warehouse_run
from tallyhouse.jobs.slots import load_slots
from tallyhouse.period import AS_OF
from tallyhouse.session import clone_session
from tallyhouse.warehouse.store import Warehouse
from tallyhouse.warehouse.tables import (
    CANCELLATIONS_RAW,
    EXCHANGE_RATES_RAW,
    FILE_LOADS,
    PROMO_CODES,
    PUBLISHED_TABLES,
    TRANSACTIONS_CLEAN,
    TRANSACTIONS_RAW,
)
from tests.builders import (
    EPOCH,
    utc_time,
    day,
    deliveries,
    real_users,
    transaction,
    write_export,
)
from tests.compare import assert_rows

STORED_ROW_COUNT = 5000


def make_edge_case_rows(spark, ids, first_seq):
    """Build synthetic clean rows with nulls, empty strings, and positive and negative amounts."""
    column_values = [
        [1, 2, None],
        ["u", "", None],
        [2**31 - 1, 7, 0, -7, -(2**31), None],
        ["TGRK", "RUB", None],
        ["purchase", "refund", "transfer", None],
        [1, None],
        ["completed", "completed", "", None],
        [
            utc_time("05-01 23:00"),
            utc_time("05-01 23:59:59"),
            utc_time("05-02 00:00"),
            EPOCH,
            None,
        ],
        ["batch_s3"],
        [utc_time("05-02"), utc_time("05-03"), None],
    ]
    choose = random.Random(first_seq).choice
    rows = [
        (n, *map(choose, column_values), seq, None, None)
        for seq, n in enumerate(ids, first_seq)
    ]
    return spark.createDataFrame(rows, TRANSACTIONS_CLEAN.schema).coalesce(1)


@pytest.fixture(scope="module")
def odd_warehouse(spark, tmp_path_factory):
    """Store edge-case clean rows and pending upserts with new, existing, duplicate and null IDs."""
    warehouse = Warehouse(
        clone_session(spark), str(tmp_path_factory.mktemp("warehouse"))
    )
    lineage = day("05-01"), "batch_s3", utc_time("05-02")
    row_by_table = {
        PROMO_CODES: (1, "CODE", 10, day("12-31")),
        EXCHANGE_RATES_RAW: (1, utc_time("05-01"), 2.0, 3.0, *lineage),
        CANCELLATIONS_RAW: (
            1,
            STORED_ROW_COUNT - 1,
            "error",
            utc_time("05-03"),
            5,
            *lineage,
        ),
    }
    with warehouse.commit("fill") as commit:
        commit.replace(
            TRANSACTIONS_CLEAN,
            make_edge_case_rows(spark, [None, *range(STORED_ROW_COUNT)], 0),
        )
        for table, row in row_by_table.items():
            commit.replace(
                table, spark.createDataFrame([row], table.schema).coalesce(1)
            )
    with warehouse.commit("load") as commit:
        ids = [None, *range(STORED_ROW_COUNT - 100, STORED_ROW_COUNT + 100)] * 2
        commit.append(
            TRANSACTIONS_CLEAN, make_edge_case_rows(spark, ids, 2 * STORED_ROW_COUNT)
        )
    return warehouse


def test_live_run_does_not_rescan_for_superseded_rows_per_view(
    spark, tmp_path, rows_read
):
    export = write_export(
        tmp_path / "export",
        transactions_raw=deliveries(*[{"promo_code_id": 1}] * STORED_ROW_COUNT),
        users=real_users([1]),
        promo_codes=[(1, "CODE", 10, day("12-31"))],
        topic_messages=[(1, utc_time("05-01 10:10"), transaction(1, amount=101))],
    )
    totals = []
    read_count = rows_read(
        lambda: totals.extend(live_warehouse_run(spark, export).collect())
    )
    assert read_count < 22 * STORED_ROW_COUNT
    assert (
        "transactions_clean",
        STORED_ROW_COUNT,
        STORED_ROW_COUNT,
        100 * STORED_ROW_COUNT + 1,
    ) in totals


def test_view_registration_reads_pending_upserts_once(odd_warehouse, rows_read):
    snapshot = odd_warehouse.snapshot()
    pending_count = snapshot.scan(
        TRANSACTIONS_CLEAN, snapshot.uncompacted(TRANSACTIONS_CLEAN)
    ).count()
    assert rows_read(lambda: Catalog(odd_warehouse)) < 2 * pending_count


def test_settle_option_does_not_change_view_results(odd_warehouse):
    default_catalog = Catalog(odd_warehouse, AS_OF)
    expected = {
        name: default_catalog.sql(f"TABLE {name}").collect() for name in CONTROL_COLUMNS
    }
    materialized_catalog = Catalog(odd_warehouse, AS_OF, settle=True)
    for name, rows in expected.items():
        assert_rows(materialized_catalog.sql(f"TABLE {name}"), rows)


def test_hourly_and_revenue_marts_share_one_scan(odd_warehouse, rows_read):
    # One scan each for the upserts, the subtotals, promo uses, cancellations and cohorts.
    assert rows_read(lambda: publish_marts(odd_warehouse, AS_OF)) < 6 * STORED_ROW_COUNT
    baseline_catalog = Catalog(odd_warehouse, AS_OF)
    for mart, table in PUBLISHED_TABLES.items():
        assert_rows(
            odd_warehouse.read(table), baseline_catalog.sql(f"TABLE {mart}").collect()
        )


def test_empty_warehouse_publishes_empty_marts(warehouse):
    publish_marts(warehouse, AS_OF)
    assert set(warehouse.snapshot().tables) == set(PUBLISHED_TABLES.values())
    assert all(warehouse.read(table).isEmpty() for table in PUBLISHED_TABLES.values())


def write_base_and_upserts(warehouse, base_rows, upserts):
    """Write compacted base rows and pending upserts, given as ``(id, amount, load time)``."""
    empty_df = warehouse.read(TRANSACTIONS_CLEAN)
    for rank, rows in enumerate([base_rows, upserts]):
        df = warehouse.spark.createDataFrame(
            [(*row, rank) for row in rows],
            "transaction_id bigint, amount int, _loaded_at timestamp, _channel_rank int",
        )
        with warehouse.commit("fill") as commit:
            write = commit.append if rank else commit.replace
            write(
                TRANSACTIONS_CLEAN, df.unionByName(empty_df, allowMissingColumns=True)
            )


def read_clean_amounts(warehouse):
    return read_clean(warehouse).select("transaction_id", "amount")


def test_base_rows_older_than_pending_upserts_are_read_once(warehouse, rows_read):
    base_rows = [(n, 1, utc_time("05-01")) for n in range(STORED_ROW_COUNT)]
    write_base_and_upserts(
        warehouse,
        base_rows,
        [(n, 2, utc_time("05-02")) for n in range(0, STORED_ROW_COUNT, 100)],
    )
    expected = [(n, 1 if n % 100 else 2) for n in range(STORED_ROW_COUNT)]
    assert (
        rows_read(lambda: assert_rows(read_clean_amounts(warehouse), expected))
        < 1.1 * STORED_ROW_COUNT
    )


@pytest.mark.parametrize(
    ("loaded_at", "amounts"),
    [(utc_time("05-02"), [2, 2, 2, 1, 3]), (None, [2, 1, 1, 1, 3])],
)
def test_compacted_row_supersedes_only_older_upserts(warehouse, loaded_at, amounts):
    times = [
        None,
        utc_time("05-01"),
        utc_time("05-02"),
        utc_time("05-02 00:00:00.000001"),
        utc_time("05-03"),
    ]
    base_rows = [
        (None, 1, utc_time("05-01")),
        *[(n, 1, time) for n, time in enumerate(times)],
    ]
    upserts = [(n, 2, loaded_at) for n, _, _ in base_rows] + [(4, 3, utc_time("05-04"))]
    write_base_and_upserts(warehouse, base_rows, upserts)
    assert_rows(
        read_clean_amounts(warehouse), [(None, 1), (None, 2), *enumerate(amounts)]
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_read_clean_after_deleting_all_pending_upserts(
    warehouse, settings, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    write_base_and_upserts(
        warehouse, [(1, 1, utc_time("05-01"))], [(2, 2, utc_time("05-02"))]
    )
    with warehouse.commit("delete") as commit:
        commit.delete(
            TRANSACTIONS_CLEAN, read_clean_amounts(warehouse).filter("amount = 2")
        )
    assert_rows(read_clean_amounts(warehouse), [(1, 1)])


def test_load_slots_validates_all_files_in_one_pass(
    warehouse, files, settings, rows_read
):
    # Spark counts a cached batch as one row read.
    settings({"spark.sql.inMemoryColumnarStorage.batchSize": "1"})
    lines = [transaction(1)] * 500
    files.put_slot("10-00", *lines, " ")
    files.put_slot("10-10")
    # The truncated lines are synthetic test data.
    files.put_slot("10-20", transaction(2), '{"amount":', '{"amount":')
    # One pass each to parse lines, validate files, write rows and list malformed lines.
    assert rows_read(lambda: load_slots(warehouse, files.landing)) < 5 * len(lines)
    outcomes = warehouse.read(FILE_LOADS).select(
        "outcome", "broken_lines", "appended_rows"
    )
    assert_rows(
        outcomes, [("loaded", 0, len(lines)), ("loaded", 0, 0), ("failed", 2, 0)]
    )
    assert warehouse.read(TRANSACTIONS_RAW).count() == len(lines)
