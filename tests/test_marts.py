"""Check all seven marts, including row order, against hand-computed results for 20 raw records."""

import pytest

from tallyhouse.plans import marts
from tallyhouse.sources.dataset import Export
from tests.builders import utc_time, day, write_export
from tests.compare import physical_plan

BUY = "purchase"
REFUND = "refund"
TRANSFER = "transfer"
DONE, FAILED = "completed", "failed"

# id, user, amount, currency, type, promo, status, created, loaded
DELIVERIES = [
    (1, 1, 100, "TGRK", BUY, 1, DONE, "04-27 10:59", "04-27 11:00"),
    (2, 1, 80, "RUB", BUY, 1, DONE, "04-27 10:10", "04-27 11:00"),
    (3, 2, 999, "PUNK", BUY, None, DONE, "04-27 12:00", "04-27 12:10"),
    (3, 2, 40, "PUNK", BUY, 2, DONE, "04-28 09:00", "04-28 09:10"),
    (1, 1, 0, "TGRK", BUY, None, DONE, "04-28 09:05", "04-28 09:10"),
    (4, 1, 16, "RUB", REFUND, None, DONE, "04-28 09:30", "04-28 09:40"),
    (5, 1, -5, "TGRK", REFUND, None, DONE, "04-28 09:40", "04-28 09:50"),
    (6, 2, -30, "TGRK", TRANSFER, 4, DONE, "04-28 10:00", "04-28 10:10"),
    (7, 2, -20, "TGRK", BUY, None, DONE, "04-29 10:00", "04-29 10:10"),
    (8, 2, 50, "TGRK", BUY, 2, FAILED, "04-29 10:05", "04-29 10:10"),
    (9, 1, 24, "RUB", BUY, 99, DONE, "04-29 10:10", "04-29 10:11"),
    (9, 1, 24, "RUB", BUY, 99, DONE, "04-29 10:10", "04-29 10:20"),
    (10, None, 10, "TGRK", BUY, None, DONE, "04-29 11:00", "04-29 11:10"),
    (11, 99, 10, "TGRK", BUY, None, DONE, "04-29 11:00", "04-29 11:10"),
    (12, 3, 10, "TGRK", BUY, None, DONE, "04-29 11:00", "04-29 11:10"),
    (13, 1, 10, "", BUY, None, DONE, "04-29 11:00", "04-29 11:10"),
    (14, 1, 9, "XXX", BUY, None, DONE, "04-30 23:59", "05-01 00:10"),
    (14, 1, 7, "XXX", BUY, None, DONE, "05-01 00:01", "05-01 00:10"),
    (15, 2, 64, "RUB", BUY, None, DONE, "05-01 08:00", "05-01 08:10"),
    (16, 2, 8, "RUB", BUY, None, DONE, "05-02 08:00", "05-02 08:10"),
]


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    lineage = (day("05-01"), "batch_s3", utc_time("05-02"))
    return write_export(
        tmp_path_factory.mktemp("by_hand"),
        transactions_raw=[
            (
                seq,
                tx,
                user,
                "u",
                *fields,
                utc_time(created),
                "batch",
                "batch_s3",
                utc_time(loaded),
            )
            for seq, (tx, user, *fields, created, loaded) in enumerate(
                DELIVERIES, start=1
            )
        ],
        users=[(1, "u-1", 0), (2, "u-2", 0), (3, "u-3", 1)],
        promo_codes=[
            (1, "OLD", 1, day("04-27")),
            (2, "LIVE", 16, day("04-30")),
            (3, "UNUSED", 10, day("12-31")),
            (4, "ZERO", 0, day("12-31")),
        ],
        exchange_rates_raw=[
            (1, utc_time("04-28 08:00"), 2.0, 10.0, *lineage),
            (2, utc_time("04-28 20:00"), 4.0, 8.0, *lineage),
            (3, utc_time("05-01 09:00"), 5.0, 0.0, *lineage),
        ],
        cancellations_raw=[
            (1, 1, "user_request", utc_time("04-27 11:01"), 100, *lineage),
            (None, 1, "user_request", utc_time("04-27 11:01"), 100, *lineage),
            (2, 2, "user_request", utc_time("04-27 10:50"), 80, *lineage),
            (3, 3, "fraud", utc_time("04-28 08:00"), 40, *lineage),
            (4, 777, "fraud", utc_time("04-28 12:00"), 5, *lineage),
        ],
    )


def test_deduplication_keeps_latest_valid_record(spark, export):
    ingest_seqs = sorted(
        row["_ingest_seq"] for row in Export(spark, export).clean.collect()
    )
    assert ingest_seqs == [1, 2, 4, 6, 7, 8, 9, 10, 12, 18, 19, 20]


def test_hourly_distribution_allows_negative_amounts_only_for_transfers(spark, export):
    assert marts.mart_hourly_distribution(spark, export).collect() == [
        (utc_time("04-27 10:00"), BUY, "RUB", 1, 80),
        (utc_time("04-27 10:00"), BUY, "TGRK", 1, 100),
        (utc_time("04-28 09:00"), BUY, "PUNK", 1, 40),
        (utc_time("04-28 09:00"), REFUND, "RUB", 1, 16),
        (utc_time("04-28 10:00"), TRANSFER, "TGRK", 1, -30),
        (utc_time("04-29 10:00"), BUY, "RUB", 1, 24),
        (utc_time("04-29 10:00"), BUY, "TGRK", 1, 50),
        (utc_time("05-01 00:00"), BUY, "XXX", 1, 7),
        (utc_time("05-01 08:00"), BUY, "RUB", 1, 64),
        (utc_time("05-02 08:00"), BUY, "RUB", 1, 8),
    ]


def test_hourly_purchases_are_completed_and_positive(spark, export):
    assert marts.mart_purchases_hourly(spark, export).collect() == [
        (utc_time("04-27 10:00"), "RUB", 1, 80),
        (utc_time("04-27 10:00"), "TGRK", 1, 100),
        (utc_time("04-28 09:00"), "PUNK", 1, 40),
        (utc_time("04-29 10:00"), "RUB", 1, 24),
        (utc_time("05-01 00:00"), "XXX", 1, 7),
        (utc_time("05-01 08:00"), "RUB", 1, 64),
        (utc_time("05-02 08:00"), "RUB", 1, 8),
    ]


def test_rows_without_valid_exchange_rate_are_counted_but_add_no_revenue(spark, export):
    assert marts.mart_revenue_daily(spark, export).collect() == [
        (day("04-27"), 2, 100.0),
        (day("04-28"), 3, 13.0),
        (day("04-29"), 1, 3.0),
        (day("05-01"), 2, 7.0),
        (day("05-02"), 1, None),
    ]


def test_promo_analysis_handles_unused_codes_and_zero_limits(spark, export):
    assert marts.mart_promo_analysis(spark, export, as_of=day("04-30")).collect() == [
        (1, "OLD", 1, day("04-27"), 2, 200.0, True, True),
        (2, "LIVE", 16, day("04-30"), 1, 6.2, False, False),
        (4, "ZERO", 0, day("12-31"), 1, None, False, True),
        (3, "UNUSED", 10, day("12-31"), 0, 0.0, False, False),
    ]


def test_cancellations_count_duplicates_and_orphans_but_delay_requires_match(
    spark, export
):
    assert marts.mart_cancellations(spark, export).collect() == [
        (day("04-27"), "user_request", 3, 280, 0.7),
        (day("04-28"), "fraud", 2, 45, None),
    ]


def test_traffic_counts_raw_transactions_of_known_users(spark, export):
    assert marts.mart_test_vs_real(spark, export).collect() == [
        (day("04-27"), 0, BUY, DONE, 3, 1179),
        (day("04-28"), 0, BUY, DONE, 2, 40),
        (day("04-28"), 0, REFUND, DONE, 2, 11),
        (day("04-28"), 0, TRANSFER, DONE, 1, -30),
        (day("04-29"), 0, BUY, DONE, 4, 38),
        (day("04-29"), 0, BUY, FAILED, 1, 50),
        (day("04-29"), 1, BUY, DONE, 1, 10),
        (day("04-30"), 0, BUY, DONE, 1, 9),
        (day("05-01"), 0, BUY, DONE, 2, 71),
        (day("05-02"), 0, BUY, DONE, 1, 8),
    ]


def test_updated_transaction_changes_user_cohort_date(spark, export):
    assert marts.mart_cohort_users(spark, export).collect() == [
        (day("04-27"), 2, 0),
        (day("04-28"), 2, 2),
        (day("04-29"), 0, 3),
        (day("05-01"), 0, 2),
        (day("05-02"), 0, 1),
    ]


def test_revenue_plan_has_single_pruned_scan_and_group_limit_before_shuffle(
    spark, export, settings
):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    plan = physical_plan(marts.mart_revenue_daily(spark, export)).splitlines()
    (scan,) = [line for line in plan if "transactions_raw" in line]
    assert "Not(EqualTo(amount,0))" in scan
    assert "promo_code_id" not in scan and "_batch_id" not in scan
    assert sum("Exchange hashpartitioning(transaction_id" in line for line in plan) == 1
    assert any(
        "WindowGroupLimit [transaction_id" in line and "Partial" in line
        for line in plan
    )


@pytest.mark.usefixtures("cluster_plans")
def test_cancellations_plan_applies_semi_join_before_ranking(spark, export):
    plan = physical_plan(marts.mart_cancellations(spark, export))
    window_input_plan = plan.rpartition("WindowGroupLimit [transaction_id")[2]
    assert (
        "LeftSemi" in window_input_plan
        and "original_transaction_id" in window_input_plan
    )


def test_raw_rows_join_flag_bitmaps_without_shuffling_by_user(spark, export, settings):
    for threshold in ("10m", "-1"):
        settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
        plan = physical_plan(marts.mart_test_vs_real(spark, export))
        assert "bit_or" in plan and "hashpartitioning(user_id" not in plan
